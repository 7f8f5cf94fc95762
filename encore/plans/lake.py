"""The lake profile: catalogue and logs to five Parquet datasets.

``run_song_job`` writes ``songs`` (partitioned by year, artist) and
``artists``; ``run_log_job`` reads the stored songs back and writes ``users``,
``time`` and ``songplays`` (both partitioned by year, month); ``run_lake``
runs the two in order.  Each job publishes its datasets as one version
(:mod:`encore.sources.versions`), which replaces the earlier output for readers
(:func:`read_table`).  The ``(spark, root)`` functions below build single tables and
the jobs over the input tables under ``root``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.calendar_sql import CALENDAR_DUCK
from encore.functions.time import calendar_parts as calendar_cols
from encore.functions.time import lake_start_time, warehouse_start_time
from encore.operators import star
from encore.operators.plays import filter_plays
from encore.operators.quality import union_all
from encore.schemas import LAKE_DATASETS, LOG_COLUMNS, MANY_FOLDERS
from encore.session import materialize, scratch_folder, use_utc
from encore.sources import landing, tables, versions
from encore.sources.datasets import dataset_report, read_many_folders, write_many_folders
from encore.sources.json_files import read_log_files, read_song_files

# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def read_table(spark: SparkSession, output: str, name: str, version: int | None = None) -> DataFrame:
    """A dataset of the lake at ``output``, as of its current or an earlier version."""
    schema, parts = LAKE_DATASETS[name]
    return versions.read_version(spark, output, name, schema, version, parts if name in MANY_FOLDERS else ())


def _write(output: str, built: dict[str, DataFrame]) -> versions.Pieces:
    """Write datasets as new runs, which readers do not see yet."""
    changes = {}
    for name, table in built.items():
        schema, parts = LAKE_DATASETS[name]
        changes[name] = [versions.write_run(table.select(*schema.names), output, name, parts, many_folders=name in MANY_FOLDERS)]
    return changes


def _write_song_tables(songs: DataFrame, output: str) -> versions.Pieces:
    src = songs.select("song_id", "title", "artist_id", "year", "duration", "artist_name",
                       "artist_location", "artist_latitude", "artist_longitude")
    return _write(output, {"songs": star.lake_songs(src), "artists": star.lake_artists(src)})


def _write_log_tables(events: DataFrame, songs: DataFrame, output: str) -> versions.Pieces:
    # The three outputs share one pruned scan of the plays.
    plays = filter_plays(events.select(*LOG_COLUMNS)).select(
        "ts", "userId", "firstName", "lastName", "gender", "level", "sessionId",
        "location", "userAgent", "song", "page").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _write(output, {"users": star.lake_users(plays), "time": star.lake_time(plays),
                               "songplays": star.lake_songplays(plays, songs)})
    finally:
        plays.unpersist()


def run_song_job(spark: SparkSession, songs: DataFrame, output: str) -> DataFrame:
    """Write ``songs`` and ``artists``; report rows and distinct keys read back."""
    use_utc(spark)
    versions.publish(spark, output, _write_song_tables(songs, output))
    return _report(spark, output, ("songs", "artists"))


def run_log_job(spark: SparkSession, events: DataFrame, output: str) -> DataFrame:
    """Write ``users``, ``time`` and ``songplays`` from logs and the stored songs dataset."""
    use_utc(spark)
    versions.publish(spark, output, _write_log_tables(events, read_table(spark, output, "songs"), output))
    return _report(spark, output, ("users", "time", "songplays"))


def run_lake(spark: SparkSession, songs: DataFrame, events: DataFrame, output: str) -> DataFrame:
    """The song job, then the log job, published together; five rows of counts read back from storage."""
    use_utc(spark)
    changes = _write_song_tables(songs, output)
    stored = versions.read_pieces(spark, output, "songs", changes["songs"], *LAKE_DATASETS["songs"])
    versions.publish(spark, output, changes | _write_log_tables(events, stored, output))
    return _report(spark, output, tuple(LAKE_DATASETS))


def run_lake_from_files(spark: SparkSession, input_root: str, output: str) -> DataFrame:
    """Rebuild the lake from landed JSON files under ``input_root``."""
    return run_lake(spark, read_song_files(spark, input_root), read_log_files(spark, input_root),
                    output)


def version_report(spark: SparkSession, output: str) -> DataFrame:
    """Rows and distinct keys of every dataset in each readable version, counted from 1."""
    use_utc(spark)
    known = versions.versions(spark, output)
    return union_all([
        dataset_report(name, read_table(spark, output, name, version)).select(
            F.lit(i).alias("version"), "*", F.lit(version == known[-1]).alias("is_current"))
        for i, version in enumerate(known, 1) for name in LAKE_DATASETS])


def _report(spark: SparkSession, output: str, names) -> DataFrame:
    return union_all([dataset_report(name, read_table(spark, output, name)) for name in names])


# ---------------------------------------------------------------------------
# Queries over the input tables
# ---------------------------------------------------------------------------


def filter_plays_query(spark: SparkSession, root: str) -> DataFrame:
    """Every log record whose page is exactly NextSong, all columns, duplicates kept."""
    return filter_plays(tables.listen_events(spark, root))


FILTER_PLAYS_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"


def play_start_times(spark: SparkSession, root: str) -> DataFrame:
    """Each play's ts as the lake (milliseconds) and the warehouse (whole second) start time."""
    plays = filter_plays(tables.listen_events(spark, root))
    return plays.select("ts", lake_start_time("ts").alias("lake_start_time"),
                        warehouse_start_time("ts").alias("warehouse_start_time"))


PLAY_START_TIMES_SQL = """
SELECT ts, epoch_ms(ts) AS lake_start_time,
       make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000) AS warehouse_start_time
FROM listen_events WHERE page = 'NextSong'
"""


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of each distinct play time, with both weekday numberings."""
    plays = filter_plays(tables.listen_events(spark, root)).where(F.col("ts").isNotNull())
    times = plays.select(lake_start_time("ts").alias("start_time")).distinct()
    return times.withColumns(calendar_cols("start_time"))


CALENDAR_PARTS_SQL = f"""
SELECT start_time, {CALENDAR_DUCK.format(t='start_time')},
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday_lake,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday_warehouse
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_events
      WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

_DISTINCT_SONGS_SQL = ("(SELECT DISTINCT song_id, title, artist_id, year, duration "
                       "FROM song_records)")


def plays_matched_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Each play paired with every distinct catalogue song of exactly its title."""
    plays = filter_plays(tables.listen_events(spark, root)).select(
        "sessionId", "itemInSession", "ts", "userId", "song", "artist")
    songs = star.lake_songs(tables.song_records(spark, root))
    return star.title_matches(plays, songs).select(
        "sessionId", "itemInSession", "ts", "userId", "song", "artist", "song_id", "artist_id")


PLAYS_MATCHED_BY_TITLE_SQL = f"""
SELECT p.sessionId, p.itemInSession, p.ts, p.userId, p.song, p.artist, s.song_id, s.artist_id
FROM listen_events p LEFT JOIN {_DISTINCT_SONGS_SQL} s ON p.song = s.title
WHERE p.page = 'NextSong'
"""


def lake_songs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct song descriptions of the catalogue."""
    return star.lake_songs(tables.song_records(spark, root))


LAKE_SONGS_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records"


def lake_artists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artist descriptions of the catalogue."""
    return star.lake_artists(tables.song_records(spark, root))


LAKE_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
"""


def lake_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct profiles of users who played, one row per level held."""
    return star.lake_users(tables.listen_events(spark, root))


LAKE_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
"""


def lake_time(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of each distinct play time (lake numbering)."""
    return star.lake_time(tables.listen_events(spark, root))


LAKE_TIME_SQL = f"""
SELECT start_time, {CALENDAR_DUCK.format(t='start_time')},
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_events WHERE page = 'NextSong')
"""


def lake_songplays(spark: SparkSession, root: str) -> DataFrame:
    """The lake fact: plays matched by title alone, distinct over its ten columns."""
    return star.lake_songplays(tables.listen_events(spark, root),
                               star.lake_songs(tables.song_records(spark, root)))


LAKE_SONGPLAYS_SQL = f"""
SELECT DISTINCT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.level, s.song_id,
       s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year,
       CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM listen_events p LEFT JOIN {_DISTINCT_SONGS_SQL} s ON p.song = s.title
WHERE p.page = 'NextSong'
"""


def surrogate_play_ids(spark: SparkSession, root: str) -> DataFrame:
    """The lake fact with a unique 64-bit ``songplay_id`` added after the distinct."""
    return star.lake_songplays(tables.listen_events(spark, root),
                               star.lake_songs(tables.song_records(spark, root)), with_id=True)


def lake_song_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the song job into a fresh output folder; report the two datasets read back."""
    return run_song_job(spark, tables.song_records(spark, root), scratch_folder(spark, "lake"))


def lake_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the log job (after the song job it depends on) into a fresh output folder."""
    output = scratch_folder(spark, "lake")
    run_song_job(spark, tables.song_records(spark, root), output)
    return run_log_job(spark, tables.listen_events(spark, root), output)


def lake_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all five datasets twice into one folder; the second run must change nothing."""
    output = scratch_folder(spark, "lake")
    songs, events = tables.song_records(spark, root), tables.listen_events(spark, root)
    run_lake(spark, songs, events, output)
    return run_lake(spark, songs, events, output)


def partition_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the songs dataset partitioned by year and artist, then read it back typed."""
    schema, parts = LAKE_DATASETS["songs"]
    path = scratch_folder(spark, "songs-roundtrip")
    write_many_folders(star.lake_songs(tables.song_records(spark, root)), path, parts)
    return read_many_folders(spark, [path], schema, parts)


PARTITION_ROUNDTRIP_SQL = LAKE_SONGS_SQL

_LAKE_USERS_FROM = ("(SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level "
                    "FROM listen_events WHERE page = 'NextSong')")

LAKE_SONG_JOB_SQL = f"""
SELECT 'songs' AS table_name, count(*) AS row_count, count(DISTINCT song_id) AS distinct_keys
FROM {_DISTINCT_SONGS_SQL}
UNION ALL
SELECT 'artists', count(*), count(DISTINCT artist_id)
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_records)
"""

LAKE_LOG_JOB_SQL = f"""
SELECT 'users' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS distinct_keys
FROM {_LAKE_USERS_FROM}
UNION ALL
SELECT 'time', count(*), count(DISTINCT start_time)
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_events WHERE page = 'NextSong')
UNION ALL
SELECT 'songplays', count(*), count(DISTINCT start_time) FROM ({LAKE_SONGPLAYS_SQL})
"""

LAKE_REBUILD_SQL = f"{LAKE_SONG_JOB_SQL} UNION ALL {LAKE_LOG_JOB_SQL}"


# ---------------------------------------------------------------------------
# Late files: rewrite only the months they touch
# ---------------------------------------------------------------------------


def touched_months(records: DataFrame) -> DataFrame:
    """Distinct (year, month) of the plays among ``records`` (NULL times excluded)."""
    plays = filter_plays(records).where(F.col("ts").isNotNull())
    t = lake_start_time("ts")
    return plays.select(F.year(t).cast("int").alias("year"),
                        F.month(t).cast("int").alias("month")).distinct()


def refresh_months(spark: SparkSession, events: DataFrame, new_records: DataFrame,
                   songs: DataFrame, output: str) -> DataFrame:
    """Recompute the fact partitions of the months holding new plays and replace only those.

    Every log row of a touched month (stored and new) feeds the recomputation;
    partitions of other months keep their files.  The first and last touched month bound
    the times read from the logs.  Returns the touched months.
    """
    use_utc(spark)
    months, _ = materialize(touched_months(new_records), "touched-months")
    _, parts = LAKE_DATASETS["songplays"]
    touched = versions.partition_names(months, parts)
    if not touched:
        return months
    month_start = F.make_timestamp("year", "month", F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    first, end = months.agg(F.unix_millis(F.min(month_start)),
                            F.unix_millis(F.max(month_start) + F.expr("INTERVAL 1 MONTH"))).first()
    all_events = events.select(*LOG_COLUMNS).unionByName(new_records.select(*LOG_COLUMNS)).where(
        (F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(end)))
    t = lake_start_time("ts")
    in_months = all_events.withColumn("year", F.year(t).cast("int")).withColumn(
        "month", F.month(t).cast("int")).join(months, ["year", "month"], "left_semi")
    fact = star.lake_songplays(in_months.select(*LOG_COLUMNS), songs)
    versions.publish(spark, output, {"songplays": versions.replace_partitions(fact, output, "songplays", touched, parts)})
    return months


def rebuild_month_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake fact, then fold in the landed log files month by touched month.

    Returns one row per partition after the update with its rows and whether
    it was rewritten.
    """
    use_utc(spark)
    output = scratch_folder(spark, "lake-fact")
    songs = star.lake_songs(tables.song_records(spark, root))
    events = tables.listen_events(spark, root)
    versions.publish(spark, output, _write(output, {"songplays": star.lake_songplays(events, songs)}))
    landed = landing.typed_log_records(tables.landing_lines(spark, root))
    months = refresh_months(spark, events, landed, songs, output)
    counts = read_table(spark, output, "songplays").groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
    flagged = months.withColumn("rewritten", F.lit(True))
    out = counts.join(flagged, ["year", "month"], "left")
    return out.select("year", "month", "rows",
                      F.coalesce("rewritten", F.lit(False)).alias("rewritten"))


def _rebuild_sql() -> str:
    from encore.plans.ingest import LANDED_LOG_RECORDS_SQL
    events = f"(SELECT * FROM listen_events UNION ALL BY NAME {LANDED_LOG_RECORDS_SQL})"
    fact = LAKE_SONGPLAYS_SQL.replace("FROM listen_events p", f"FROM {events} p")
    touched = (f"SELECT DISTINCT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, "
               f"CAST(month(epoch_ms(ts)) AS INTEGER) AS month FROM ({LANDED_LOG_RECORDS_SQL}) "
               f"WHERE page = 'NextSong' AND ts IS NOT NULL")
    return (f"SELECT f.year, f.month, count(*) AS rows, "
            f"bool_or(t.year IS NOT NULL) AS rewritten FROM ({fact}) f "
            f"LEFT JOIN ({touched}) t ON f.year = t.year AND f.month = t.month GROUP BY 1, 2")


REBUILD_MONTH_PARTITIONS_SQL = _rebuild_sql()
