"""Casts that tell a blank value from a bad one.

Loading into a declared type treats blank text as NULL for numbers, but any
other value that does not fit must stop the load instead of turning into NULL.
``try_cast`` plus an explicit ``raise_error`` does that whatever the session's
ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT = (T.StringType, T.VarcharType, T.CharType)


def has_text(c: str | Column) -> Column:
    """True when the value is non-NULL and holds a character other than white space."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & c.rlike(r"\S")


def round_whole(c: str | Column) -> Column:
    """A number rounded to DECIMAL(18,0), halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(18,0)")


def cast_check(c: Column, source: T.DataType, target: str) -> tuple[Column, Column]:
    """Cast ``c`` to ``target``; return (value, ok) where ok is False for a bad value.

    Blank text becomes NULL for non-text targets and counts as fine.  Decimal
    targets round halves away from zero.
    """
    if target == "string":
        return c.cast("string"), F.lit(True)
    if isinstance(source, _TEXT):
        blank = ~has_text(c)
        value = F.when(blank, F.lit(None).cast(target)).otherwise(c.try_cast(target))
        ok = blank | value.isNotNull()
        return value, ok
    value = c.try_cast(target)
    return value, c.isNull() | value.isNotNull()


def strict_cast(c: Column, source: T.DataType, target: str, label: str) -> Column:
    """Cast to ``target``, raising on a value that cannot be cast or is out of range."""
    value, ok = cast_check(c, source, target)
    return F.when(ok, value).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot load {label} as {target}: "), c.cast("string")))
        .cast(target))
