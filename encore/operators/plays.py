"""Selecting song plays from log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.casting import has_text

PLAY_PAGE = "NextSong"


def filter_plays(events: DataFrame) -> DataFrame:
    """Rows whose page is exactly ``NextSong``: case- and blank-sensitive, NULL dropped.

    The only row filter of the star; written as a plain equality so Catalyst
    pushes it into the Parquet scan.
    """
    return events.where(F.col("page") == PLAY_PAGE)


def clean_plays(events: DataFrame, *, distinct: bool = True, need_ts: bool = True,
                need_user: bool = False, need_session: bool = False,
                need_song: bool = False, need_artist: bool = False) -> DataFrame:
    """Plays for reporting: optionally one copy of replayed rows, and required fields.

    ``distinct`` removes whole-row copies (all columns, NULLs equal) so a
    record delivered twice counts once.  ``need_user`` keeps rows whose
    ``userId`` holds text other than white space.
    """
    cond = F.col("page") == PLAY_PAGE
    if need_ts:
        cond = cond & F.col("ts").isNotNull()
    if need_user:
        cond = cond & has_text("userId")
    if need_session:
        cond = cond & F.col("sessionId").isNotNull()
    if need_song:
        cond = cond & F.col("song").isNotNull()
    if need_artist:
        cond = cond & F.col("artist").isNotNull()
    out = events.where(cond)
    return out.distinct() if distinct else out


def user_int(c: str = "userId"):
    """A user id as INT; blank text is NULL (callers filter blanks beforehand)."""
    return F.when(has_text(c), F.col(c).cast("int"))
