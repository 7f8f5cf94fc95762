"""Star-schema builders for both profiles.

Lake profile: dimensions keep the raw inferred types, the fact matches a play
to every catalogue song of the same title and is distinct over its ten
columns.  Warehouse profile: inputs are first conformed to the declared
staging types, the fact matches on title, artist name and rounded duration,
carries an MD5 play id and keeps duplicates.

Every builder is a pure ``DataFrame -> DataFrame`` function; distincts and
joins are left to Catalyst (partial aggregation before each shuffle, adaptive
join selection and skew splitting at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.casting import round_whole, strict_cast
from encore.functions.keys import play_id
from encore.functions.time import (lake_calendar, lake_start_time, warehouse_calendar,
                                   warehouse_start_time)
from encore.operators.plays import PLAY_PAGE, filter_plays
from encore.schemas import LOG_COLUMNS, STAGING_EVENTS, STAGING_SONGS, TableSpec

SONG_STAGING_SOURCE = ["num_songs", "artist_id", "artist_name", "artist_latitude",
                       "artist_longitude", "artist_location", "song_id", "title",
                       "duration", "year"]

# ---------------------------------------------------------------------------
# Lake profile
# ---------------------------------------------------------------------------


def lake_songs(songs: DataFrame) -> DataFrame:
    """Distinct song descriptions; no de-duplication by song id."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def lake_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist descriptions; an artist with two locations keeps two rows."""
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def lake_users(events: DataFrame) -> DataFrame:
    """Distinct profiles of users who played a song, one row per level held."""
    return filter_plays(events).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level",
    ).distinct()


def lake_time(events: DataFrame) -> DataFrame:
    """Calendar parts of each distinct play time (milliseconds kept)."""
    times = filter_plays(events).select(lake_start_time("ts").alias("start_time")).distinct()
    return times.withColumns(lake_calendar("start_time"))


def title_matches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join of plays to songs on exact title; a play matching k songs gives k rows.

    Popular titles are both frequent in the log and shared by several songs;
    adaptive execution splits a skewed play partition and replicates the few
    catalogue rows of that title, so no task holds a whole hot title.
    The catalogue side is hashed, so the far more numerous, wider plays are not
    sorted in memory.
    """
    cat = songs.select(F.col("title").alias("_title"), "song_id", "artist_id")
    joined = plays.join(cat.hint("shuffle_hash"), plays["song"] == cat["_title"], "left")
    return joined.drop("_title")


def lake_songplays(events: DataFrame, songs: DataFrame, with_id: bool = False) -> DataFrame:
    """The lake fact: plays matched by title alone, distinct over all ten columns.

    ``year`` and ``month`` come straight from ``start_time``; the time
    dimension is unique on ``start_time`` so joining it would give the same rows.
    ``with_id`` adds a unique 64-bit ``songplay_id`` after the distinct.
    """
    plays = filter_plays(events).select(
        lake_start_time("ts").alias("start_time"), "userId", "level", "sessionId",
        "location", "userAgent", "song")
    fact = title_matches(plays, songs).select(
        "start_time",
        F.col("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.year("start_time").cast("int").alias("year"),
        F.month("start_time").cast("int").alias("month"),
    ).distinct()
    if with_id:
        fact = fact.select(F.monotonically_increasing_id().alias("songplay_id"), "*")
    return fact


# ---------------------------------------------------------------------------
# Warehouse profile
# ---------------------------------------------------------------------------


def conform(df: DataFrame, spec: TableSpec, columns: list[str] | None = None,
            enforce_length: bool = False) -> DataFrame:
    """Give ``df``'s columns the spec's names and types **by position**.

    Blank text becomes NULL for numeric columns; any other value that cannot
    be cast, or is out of range, raises.  Decimals round halves away from zero.
    With ``enforce_length`` text longer than its VARCHAR limit raises too.
    """
    columns = columns or df.columns
    if len(columns) != len(spec.columns):
        raise ValueError(f"{spec.name} takes {len(spec.columns)} columns, got {len(columns)}")
    exprs = []
    for src, col in zip(columns, spec.columns):
        value = strict_cast(F.col(src), df.schema[src].dataType, col.sql_type,
                            f"{spec.name}.{col.name}")
        if enforce_length and col.max_length:
            value = F.when(F.length(value) <= col.max_length, value).when(
                value.isNull(), value).otherwise(
                F.raise_error(F.lit(f"{spec.name}.{col.name} longer than {col.max_length}"))
                .cast("string"))
        exprs.append(value.alias(col.name))
    return df.select(*exprs)


def stage_events(events: DataFrame, enforce_length: bool = False) -> DataFrame:
    """Parsed log records conformed to ``staging_events`` (18 columns, declared types)."""
    return conform(events.select(*LOG_COLUMNS), STAGING_EVENTS, enforce_length=enforce_length)


def stage_songs(songs: DataFrame, enforce_length: bool = False) -> DataFrame:
    """Catalogue records conformed to ``staging_songs``; durations rounded to whole seconds."""
    return conform(songs.select(*SONG_STAGING_SOURCE), STAGING_SONGS,
                   enforce_length=enforce_length)


def exact_matches(plays: DataFrame, songs: DataFrame, length_col: str = "length") -> DataFrame:
    """Left join on title, artist name and duration rounded to whole seconds.

    Both ``length`` and ``duration`` must already be DECIMAL(18,0) (staged) or
    are rounded here when they are still doubles.  NULL keys never match.
    """
    cat = songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"),
        round_whole("duration").alias("_duration"), "song_id", "artist_id")
    cond = ((plays["song"] == cat["_title"]) & (plays["artist"] == cat["_artist_name"])
            & (round_whole(plays[length_col]) == cat["_duration"]))
    return plays.join(cat, cond, "left").drop("_title", "_artist_name", "_duration")


def warehouse_songplays(staged_events: DataFrame, staged_songs: DataFrame,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """The warehouse fact: every match kept, hashed play id, whole-second start time.

    ``carry`` names extra columns of ``staged_events`` to keep at the end.
    """
    plays = staged_events.where(F.col("page") == PLAY_PAGE).withColumn(
        "start_time", warehouse_start_time("ts"))
    return exact_matches(plays, staged_songs).select(
        play_id("sessionid", "start_time").alias("playid"),
        "start_time", "userid", "level",
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
        "sessionid", "location",
        F.col("useragent").alias("user_agent"),
        *carry,
    )


def warehouse_users(staged_events: DataFrame) -> DataFrame:
    """Distinct profiles of users who played; a user with two levels has two rows."""
    return staged_events.where(F.col("page") == PLAY_PAGE).select(
        "userid",
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender", "level",
    ).distinct()


def warehouse_songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct songs after rounding; two tracks whose durations round alike collapse."""
    return staged_songs.select(
        F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"),
        "year", "duration").distinct()


def warehouse_artists(staged_songs: DataFrame) -> DataFrame:
    """Distinct artists after coordinates are rounded (the column is spelled lattitude)."""
    return staged_songs.select(
        F.col("artist_id").alias("artistid"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("lattitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def warehouse_time(songplays: DataFrame, distinct: bool = False) -> DataFrame:
    """Calendar parts of every fact row's start time; ``distinct`` gives one row per time."""
    times = songplays.select("start_time")
    if distinct:
        times = times.where(F.col("start_time").isNotNull()).distinct()
    return times.withColumns(warehouse_calendar("start_time"))
