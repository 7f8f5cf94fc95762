"""Text rules for matching reported titles and names to the catalogue."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's Python functions by value, so executors run them without
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_WS = r"^\s+|\s+$"


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, not only blanks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_WS, "")


def strip_lower(c: str | Column) -> Column:
    """Trimmed and lower-cased; the identity used for reported artist and song text."""
    return F.lower(strip_ws(c))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form.  Spark has no built-in normalizer, so this small
    Arrow-batched helper does it; callers apply it to distinct values only."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_name(c: str | Column) -> Column:
    """NFC, trimmed, inner white space collapsed to one blank, lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(strip_ws(nfc(c)), r"\s+", " "))


def normalize_match_text(c: str | Column) -> Column:
    """NFC, trimmed and lower-cased (inner spacing kept)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_ws(nfc(c)))
