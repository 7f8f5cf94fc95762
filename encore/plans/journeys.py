"""Ordered views of each listener's history: listening sessions, level changes,
level validity periods and song-to-song transitions.

All of them order rows per user (or per session) with the bucketed helpers of
:mod:`encore.operators.sequences`, so a single very active user is spread over
many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.casting import has_text
from encore.functions.time import lake_start_time
from encore.operators.plays import clean_plays, user_int
from encore.operators.sequences import (bucketed, drop_bucket, running_sum, with_next,
                                        with_previous)
from encore.sources import tables

SESSION_GAP_MS = 1_800_000  # thirty minutes of silence ends a listening session


def sessions_by_gap(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Listening sessions per user: a gap above ``gap_ms`` between plays starts a new one."""
    plays = clean_plays(tables.listen_events(spark, root), distinct=False, need_user=True)
    p = bucketed(plays, ["userId"], distinct=True).select("userId", "ts", "_bkt")
    p = with_previous(p, ["userId"], ["ts"], ["ts"])
    starts = p.withColumn("_start", F.when(
        ~F.col("prev_present") | ((F.col("ts") - F.col("prev_ts")) > gap_ms), 1).otherwise(0))
    # A play's session number is the count of session starts up to it.
    numbered = drop_bucket(running_sum(starts, ["userId"], "ts", "_start", "session_number"))
    sessions = numbered.groupBy("userId", "session_number").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("plays"))
    return sessions.select(user_int().alias("userid"),
                           F.col("session_number").cast("int").alias("session_number"),
                           lake_start_time("_first").alias("started"),
                           lake_start_time("_last").alias("ended"), "plays")


SESSIONS_BY_GAP_SQL = """
WITH p AS (SELECT userId, ts FROM (SELECT DISTINCT * FROM listen_events
           WHERE page = 'NextSong' AND ts IS NOT NULL AND regexp_matches(userId, '\\S'))),
f AS (SELECT userId, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000
                              THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY userId ORDER BY ts)),
n AS (SELECT userId, ts, sum(s) OVER (PARTITION BY userId ORDER BY ts
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM f)
SELECT CAST(userId AS INTEGER) AS userid, CAST(k AS INTEGER) AS session_number,
       epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, count(*) AS plays
FROM n GROUP BY userId, k
"""


def _level_rows(events: DataFrame, levels: tuple[str, ...] | None) -> DataFrame:
    cond = has_text("userId") & F.col("ts").isNotNull() & F.col("level").isNotNull()
    if levels:
        cond = cond & F.col("level").isin(*levels)
    return bucketed(events.where(cond).select("userId", "ts", "level"), ["userId"], distinct=True)


def level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of subscription level, with when it happened and the previous record's time."""
    rows = _level_rows(tables.listen_events(spark, root), ("free", "paid"))
    rows = with_previous(rows, ["userId"], ["ts", "level"], ["ts", "level"])
    changed = drop_bucket(rows).where(F.col("prev_present") & (F.col("level") != F.col("prev_level")))
    return changed.select(user_int().alias("userid"), F.col("prev_level").alias("from_level"),
                          F.col("level").alias("to_level"),
                          lake_start_time("ts").alias("changed_at"),
                          lake_start_time("prev_ts").alias("previous_at"))


LEVEL_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT userId, ts, level FROM listen_events
           WHERE regexp_matches(userId, '\\S') AND ts IS NOT NULL AND level IN ('free', 'paid')),
o AS (SELECT userId, ts, level, lag(level) OVER w AS pl, lag(ts) OVER w AS pt
      FROM r WINDOW w AS (PARTITION BY userId ORDER BY ts, level))
SELECT CAST(userId AS INTEGER) AS userid, pl AS from_level, level AS to_level,
       epoch_ms(ts) AS changed_at, epoch_ms(pt) AS previous_at
FROM o WHERE pl IS NOT NULL AND pl <> level
"""


def users_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's level as validity periods: a period runs until the next one starts."""
    rows = _level_rows(tables.listen_events(spark, root), None)
    rows = with_previous(rows, ["userId"], ["ts", "level"], ["level"])
    starts = drop_bucket(rows).where(~F.col("prev_present") | (F.col("level") != F.col("prev_level")))
    # A user can change level often, so the next period start is found with the
    # bucketed helper too.
    starts = drop_bucket(with_next(starts.select("userId", "ts", "level"), ["userId"],
                                   ["ts", "level"], ["ts"]))
    periods = starts.select("userId", "level", F.col("ts").alias("_from"),
                            F.col("next_ts").alias("_to"))
    return periods.select(user_int().alias("userid"), "level",
                          lake_start_time("_from").alias("valid_from"),
                          lake_start_time("_to").alias("valid_to"),
                          F.col("_to").isNull().alias("is_current"))


USERS_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT userId, ts, level FROM listen_events
           WHERE regexp_matches(userId, '\\S') AND ts IS NOT NULL AND level IS NOT NULL),
o AS (SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS pl FROM r),
s AS (SELECT userId, ts, level FROM o WHERE pl IS NULL OR pl <> level)
SELECT CAST(userId AS INTEGER) AS userid, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER (PARTITION BY userId ORDER BY ts, level)) AS valid_to,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) IS NULL AS is_current
FROM s
"""


def next_song_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often one (song, artist) directly follows another within a session."""
    plays = clean_plays(tables.listen_events(spark, root), distinct=False, need_session=True,
                        need_song=True)
    # userId may be NULL here: key on (text, is-NULL) so the keys never hold NULL.
    keyed = plays.withColumn("_uid", F.coalesce("userId", F.lit(""))).withColumn(
        "_uid_null", F.col("userId").isNull())
    keys = ["_uid", "_uid_null", "sessionId"]
    p = bucketed(keyed, keys, distinct=True).select(
        *keys, "_bkt", "ts", "itemInSession", "song", "artist",
        F.col("itemInSession").isNull().alias("_item_null"),
        F.col("artist").isNull().alias("_artist_null"))
    # Ties: ts, then itemInSession, song and artist ascending, NULLs last.
    order = ["ts", "_item_null", "itemInSession", "song", "_artist_null", "artist"]
    p = drop_bucket(with_previous(p, keys, order, ["song", "artist"]))
    pairs = p.where(F.col("prev_present"))
    return pairs.groupBy(F.col("prev_song").alias("song"), F.col("prev_artist").alias("artist"),
                         F.col("song").alias("next_song"), F.col("artist").alias("next_artist")).agg(
        F.count(F.lit(1)).alias("transitions"))


NEXT_SONG_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL
           AND sessionId IS NOT NULL AND song IS NOT NULL),
o AS (SELECT song, artist,
             lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist,
             lead(true) OVER w AS has_next
      FROM p WINDOW w AS (PARTITION BY userId, sessionId
                          ORDER BY ts, itemInSession NULLS LAST, song, artist NULLS LAST))
SELECT song, artist, next_song, next_artist, count(*) AS transitions
FROM o WHERE has_next GROUP BY 1, 2, 3, 4
"""
