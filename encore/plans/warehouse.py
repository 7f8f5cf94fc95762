"""The warehouse profile: typed staging, the star in the Spark catalog, checks.

``run_warehouse`` is one scheduled run: create the seven tables if absent,
replace both staging tables with the inputs cast to their declared types,
append new fact rows (plays whose id is already stored are skipped), replace
the four dimensions, and report every star table.  The ``(spark, root)``
functions build single tables, checks and loads over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import play_id, play_key_text
from encore.functions.time import warehouse_start_time
from encore.operators import quality, star
from encore.operators.plays import PLAY_PAGE, filter_plays
from encore.schemas import SPECS as STAR_SPECS
from encore.schemas import STAR_TABLES
from encore.session import discard, materialize, scratch_folder, use_utc
from encore.plans import ingest, star_loads
from encore.sources import catalog, json_files, landing, tables

# ---------------------------------------------------------------------------
# Building the star from the input tables
# ---------------------------------------------------------------------------


def staged_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(staging_events, staging_songs) as the inputs conformed to declared types."""
    return (star.stage_events(tables.listen_events(spark, root)),
            star.stage_songs(tables.song_records(spark, root)))


def build_star(staged_events: DataFrame, staged_songs: DataFrame,
               distinct_time: bool = False) -> dict[str, DataFrame]:
    """The five star tables from the two staging tables."""
    songplays = star.warehouse_songplays(staged_events, staged_songs)
    return {
        "songplays": songplays,
        "users": star.warehouse_users(staged_events),
        "songs": star.warehouse_songs(staged_songs),
        "artists": star.warehouse_artists(staged_songs),
        "time": star.warehouse_time(songplays, distinct=distinct_time),
    }


def star_from_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return build_star(*staged_inputs(spark, root))


# Reference SQL fragments: the staging casts in plain SQL.
STAGED_EVENTS_SQL = """
SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS INTEGER) AS iteminsession,
       lastName AS lastname, CAST(round(length) AS DECIMAL(18,0)) AS length, level, location,
       method, page, CAST(round(registration) AS DECIMAL(18,0)) AS registration,
       CAST(sessionId AS INTEGER) AS sessionid, song, CAST(status AS INTEGER) AS status, ts,
       userAgent AS useragent,
       CAST(CASE WHEN regexp_matches(userId, '\\S') THEN userId END AS INTEGER) AS userid
FROM listen_events
"""

STAGED_SONGS_SQL = """
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_name,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
       artist_location, song_id, title, CAST(round(duration) AS DECIMAL(18,0)) AS duration,
       CAST(year AS INTEGER) AS year
FROM song_records
"""

def songplays_sql(events_sql: str, songs_sql: str, carry: str = "") -> str:
    """The warehouse fact in plain SQL over staged events and staged songs."""
    return f"""
SELECT md5(CAST(p.sessionid AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
       p.start_time, p.userid, p.level, s.song_id AS songid, s.artist_id AS artistid,
       p.sessionid, p.location, p.useragent AS user_agent{carry}
FROM (SELECT *, make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000) AS start_time
      FROM ({events_sql}) WHERE page = 'NextSong') p
LEFT JOIN ({songs_sql}) s
  ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""


WAREHOUSE_SONGPLAYS_SQL = songplays_sql(STAGED_EVENTS_SQL, STAGED_SONGS_SQL)

WAREHOUSE_USERS_SQL = f"""
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
FROM ({STAGED_EVENTS_SQL}) WHERE page = 'NextSong'
"""

WAREHOUSE_SONGS_SQL = f"""
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration
FROM ({STAGED_SONGS_SQL})
"""

WAREHOUSE_ARTISTS_SQL = f"""
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
       artist_latitude AS lattitude, artist_longitude AS longitude
FROM ({STAGED_SONGS_SQL})
"""

_WH_TIME_PARTS = ("CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day, "
                  "CAST(weekofyear(start_time) AS INTEGER) AS week, "
                  "CAST(month(start_time) AS VARCHAR) AS month, "
                  "CAST(year(start_time) AS INTEGER) AS year, "
                  "CAST(dayofweek(start_time) AS VARCHAR) AS weekday")

WAREHOUSE_TIME_SQL = f"SELECT start_time, {_WH_TIME_PARTS} FROM ({WAREHOUSE_SONGPLAYS_SQL})"

WAREHOUSE_TIME_DISTINCT_SQL = f"""
SELECT start_time, {_WH_TIME_PARTS}
FROM (SELECT DISTINCT start_time FROM ({WAREHOUSE_SONGPLAYS_SQL}) WHERE start_time IS NOT NULL)
"""


def conform_staging_types(spark: SparkSession, root: str) -> DataFrame:
    """Log records given staging names and types by position; bad values fail the job."""
    staged = star.stage_events(tables.listen_events(spark, root))
    # True for every row, but it needs all columns: a reader of some of them, or of the
    # number of rows alone, meets the bad values too.
    return staged.where(F.xxhash64(*staged.columns) >= F.lit(-(1 << 63)))


CONFORM_STAGING_TYPES_SQL = STAGED_EVENTS_SQL


def play_key(spark: SparkSession, root: str) -> DataFrame:
    """Per play: the key text (session id + whole-second time) and its MD5 play id."""
    plays = filter_plays(tables.listen_events(spark, root)).select("sessionId", "ts")
    start = warehouse_start_time("ts")
    return plays.select("sessionId", "ts", play_key_text("sessionId", start).alias("key_text"),
                        play_id("sessionId", start).alias("playid"))


PLAY_KEY_SQL = """
SELECT sessionId, ts, key_text, md5(key_text) AS playid
FROM (SELECT sessionId, ts, CAST(sessionId AS VARCHAR) ||
             strftime(make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000),
                      '%Y-%m-%d %H:%M:%S') AS key_text
      FROM listen_events WHERE page = 'NextSong')
"""


def plays_matched_exact(spark: SparkSession, root: str) -> DataFrame:
    """Plays matched to every catalogue record on title, artist name and rounded duration."""
    plays = filter_plays(tables.listen_events(spark, root)).select(
        "sessionId", "itemInSession", "ts", "userId", "song", "artist", "length")
    return star.exact_matches(plays, tables.song_records(spark, root)).select(
        "sessionId", "itemInSession", "ts", "userId", "song", "artist", "length",
        "song_id", "artist_id")


PLAYS_MATCHED_EXACT_SQL = """
SELECT p.sessionId, p.itemInSession, p.ts, p.userId, p.song, p.artist, p.length,
       s.song_id, s.artist_id
FROM listen_events p LEFT JOIN song_records s
  ON p.song = s.title AND p.artist = s.artist_name
 AND CAST(round(p.length) AS DECIMAL(18,0)) = CAST(round(s.duration) AS DECIMAL(18,0))
WHERE p.page = 'NextSong'
"""


def warehouse_songplays(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse fact built from the inputs, duplicates and fan-out kept."""
    return star_from_inputs(spark, root)["songplays"]


def warehouse_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct player profiles with integer ids."""
    return star.warehouse_users(star.stage_events(tables.listen_events(spark, root)))


def warehouse_songs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct songs after durations are rounded to whole seconds."""
    return star.warehouse_songs(star.stage_songs(tables.song_records(spark, root)))


def warehouse_artists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artists after coordinates are rounded to whole degrees."""
    return star.warehouse_artists(star.stage_songs(tables.song_records(spark, root)))


def warehouse_time(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every fact row, not de-duplicated."""
    return star_from_inputs(spark, root)["time"]


def warehouse_time_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of each distinct non-NULL fact start time."""
    return star.warehouse_time(star_from_inputs(spark, root)["songplays"], distinct=True)


# ---------------------------------------------------------------------------
# Checks over the star built from the inputs
# ---------------------------------------------------------------------------


def _star_report(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    rows = quality.union_all(parts).collect()
    return quality.report_frame(spark, rows)


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each star table; raises after reporting if any is empty."""
    use_utc(spark)
    report = quality.not_empty(star_from_inputs(spark, root))
    rows = report.collect()
    frame = quality.report_frame(spark, rows)
    quality.gate(frame)
    return frame


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in each column the warehouse declares NOT NULL."""
    star_tables = star_from_inputs(spark, root)
    return _star_report(spark, [quality.not_null(s.name, star_tables[s.name], s.required)
                                for s in STAR_TABLES])


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Declared key values occurring more than once; reported, not removed."""
    star_tables = star_from_inputs(spark, root)
    return _star_report(spark, [quality.primary_key(s.name, star_tables[s.name], list(s.key))
                                for s in STAR_TABLES if s.key])


def star_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Emptiness, required columns, duplicate keys and text lengths of the whole star."""
    star_tables = star_from_inputs(spark, root)
    parts = [quality.table_checks(s.name, star_tables[s.name], s.required,
                                  {c.name: c.max_length for c in s.text_columns},
                                  list(s.key) or None)
             for s in STAR_TABLES]
    return _star_report(spark, parts)


def _star_sql(name: str) -> str:
    return {"songplays": WAREHOUSE_SONGPLAYS_SQL, "users": WAREHOUSE_USERS_SQL,
            "songs": WAREHOUSE_SONGS_SQL, "artists": WAREHOUSE_ARTISTS_SQL,
            "time": WAREHOUSE_TIME_SQL}[name]


def _not_empty_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, 'not_empty' AS check_name, "
        f"CAST(NULL AS VARCHAR) AS column_name, count(*) AS observed, count(*) > 0 AS passed "
        f"FROM ({_star_sql(s.name)})" for s in STAR_TABLES)


def _not_null_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{s.name}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL), "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 FROM ({_star_sql(s.name)})"
        for s in STAR_TABLES for c in s.required)


def _primary_key_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{s.name}', 'primary_key', '{s.key[0]}', count(*), count(*) = 0 FROM "
        f"(SELECT {s.key[0]} FROM ({_star_sql(s.name)}) WHERE {s.key[0]} IS NOT NULL "
        f"GROUP BY 1 HAVING count(*) > 1)" for s in STAR_TABLES if s.key)


def _max_length_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{s.name}', 'max_length', '{c.name}', "
        f"count(*) FILTER (WHERE length({c.name}) > {c.max_length}), "
        f"count(*) FILTER (WHERE length({c.name}) > {c.max_length}) = 0 FROM ({_star_sql(s.name)})"
        for s in STAR_TABLES for c in s.text_columns)


CHECK_NOT_EMPTY_SQL = _not_empty_sql()
CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
STAR_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [CHECK_NOT_EMPTY_SQL, CHECK_NOT_NULL_SQL, CHECK_PRIMARY_KEY_SQL, _max_length_sql()])

# ---------------------------------------------------------------------------
# Loads and runs in the catalog
# ---------------------------------------------------------------------------

CUTOFF = "2020-01-15 00:00:00"


def _before_cutoff(events: DataFrame, before: bool) -> DataFrame:
    cond = F.col("file_time") < F.lit(CUTOFF).cast("timestamp")
    return events.where(cond if before else ~cond)


def _fresh_database(spark: SparkSession, purpose: str) -> str:
    location = scratch_folder(spark, purpose)
    name = location.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    catalog.create_tables(spark, name, location)
    return name


def stage_inputs(spark: SparkSession, songs: DataFrame, events: DataFrame, database: str) -> None:
    """Replace both staging tables."""
    catalog.load_replace(spark, songs, database, "staging_songs")
    catalog.load_replace(spark, events, database, "staging_events")


def run_warehouse(spark: SparkSession, songs: DataFrame, events: DataFrame,
                  database: str, location: str | None = None, fail_on_empty: bool = True,
                  fail_on_duplicates: bool = False, distinct_time: bool = False) -> DataFrame:
    """One warehouse run over catalogue and log records; returns the star report.

    Order: create tables, replace both staging tables, append new facts,
    replace the four dimensions, check.  Every write is validated first, so a
    bad value or a NULL in a required column stops the run before that write.
    ``fail_on_duplicates`` raises when a stored key occurs more than once (after all
    tables are written, so they can be looked at); ``distinct_time`` stores one row per
    time instead of one per play.
    """
    return run_warehouse_staged(spark, star.stage_songs(songs), star.stage_events(events),
                                database, location, fail_on_empty, fail_on_duplicates, distinct_time)


def run_warehouse_staged(spark: SparkSession, staged_songs_in: DataFrame,
                         staged_events_in: DataFrame, database: str,
                         location: str | None = None, fail_on_empty: bool = True,
                         fail_on_duplicates: bool = False, distinct_time: bool = False) -> DataFrame:
    """A warehouse run whose inputs are already in the staging tables' shape and types."""
    use_utc(spark)
    catalog.create_tables(spark, database, location)
    stage_inputs(spark, staged_songs_in, staged_events_in, database)
    staged_events = spark.table(catalog.qualified(database, "staging_events"))
    staged_songs = spark.table(catalog.qualified(database, "staging_songs"))
    catalog.load_new_facts(spark, star.warehouse_songplays(staged_events, staged_songs), database)
    stored_fact = spark.table(catalog.qualified(database, "songplays"))
    catalog.load_replace(spark, star.warehouse_users(staged_events), database, "users")
    catalog.load_replace(spark, star.warehouse_songs(staged_songs), database, "songs")
    catalog.load_replace(spark, star.warehouse_artists(staged_songs), database, "artists")
    catalog.load_replace(spark, star.warehouse_time(stored_fact, distinct=distinct_time), database, "time")
    return star_report(spark, database, fail_on_empty, fail_on_duplicates)


def run_warehouse_from_files(spark: SparkSession, input_root: str, database: str,
                             log_paths: list[str] | None = None,
                             location: str | None = None) -> DataFrame:
    """One warehouse run over landed JSON files under ``input_root``.

    Song files (any depth under ``song_data``) are staged by key name; log
    files (under ``log_data``) with ``log_paths``, one JSON path per staging
    column, by default the keys as the app spells them.  Like a bulk load, the
    run fails on the first bad line instead of skipping it.
    """
    root = input_root.rstrip("/")
    songs = landing.check_lines(json_files.read_lines(spark, f"{root}/song_data"),
                                ingest.STAGING_SONGS, landing.key_paths(ingest.STAGING_SONGS.names))
    events = landing.check_lines(json_files.read_lines(spark, f"{root}/log_data"),
                                 ingest.STAGING_EVENTS, log_paths or landing.log_key_paths())
    bad = (songs.select("path", "reason").unionByName(events.select("path", "reason"))
           .where(F.col("reason").isNotNull()).limit(5).collect())
    if bad:
        raise quality.DataQualityError("bad landed lines: " + "; ".join(
            f"{r['path']} {r['reason']}" for r in bad))
    return run_warehouse_staged(spark, landing.staged(songs, ingest.STAGING_SONGS),
                                landing.staged(events, ingest.STAGING_EVENTS), database, location)


def star_report(spark: SparkSession, database: str, fail_on_empty: bool = True,
                fail_on_duplicates: bool = False) -> DataFrame:
    """Per star table: rows, key values occurring more than once, and rows > 0."""
    parts = []
    for spec in STAR_TABLES:
        df = spark.table(catalog.qualified(database, spec.name))
        if spec.key:
            # One pass: rows per key value (partial aggregation), then totals and repeats.
            per_key = df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n"))
            keyed = F.col(spec.key[0]).isNotNull()
            stats = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                                F.count_if(keyed & (F.col("_n") > 1)).alias("duplicate_keys"))
        else:
            stats = df.agg(F.count(F.lit(1)).alias("row_count"),
                           F.lit(None).cast("long").alias("duplicate_keys"))
        parts.append(stats.select(F.lit(spec.name).alias("table_name"), "row_count",
                                  "duplicate_keys", (F.col("row_count") > 0).alias("passed")))
    rows = quality.union_all(parts).collect()
    report = spark.createDataFrame(rows, "table_name string, row_count bigint, "
                                         "duplicate_keys bigint, passed boolean")
    if fail_on_empty and any(not r["passed"] for r in rows):
        raise quality.DataQualityError(
            "empty star tables: " + ", ".join(r["table_name"] for r in rows if not r["passed"]))
    repeated = [f"{r['table_name']}={r['duplicate_keys']}" for r in rows if r["duplicate_keys"]]
    if fail_on_duplicates and repeated:
        raise quality.DataQualityError("keys stored more than once: " + ", ".join(repeated))
    return report


def warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """One warehouse run over the input tables into a fresh database."""
    use_utc(spark)
    location = scratch_folder(spark, "warehouse")
    database = location.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    return run_warehouse(spark, tables.song_records(spark, root),
                         tables.listen_events(spark, root), database, location)


def _dupes_sql(name: str, key: str | None) -> str:
    if key is None:
        return "CAST(NULL AS BIGINT)"
    return (f"(SELECT count(*) FROM (SELECT {key} FROM ({_star_sql(name)}) WHERE {key} IS NOT NULL "
            f"GROUP BY 1 HAVING count(*) > 1))")


WAREHOUSE_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, count(*) AS row_count, "
    f"{_dupes_sql(s.name, s.key[0] if s.key else None)} AS duplicate_keys, count(*) > 0 AS passed "
    f"FROM ({_star_sql(s.name)})" for s in STAR_TABLES)


def warehouse_run_keyed(spark: SparkSession, root: str) -> DataFrame:
    """One warehouse run whose declared keys and required columns hold; other rows are set aside."""
    use_utc(spark)
    database = _fresh_database(spark, "warehouse-keyed")
    stage_inputs(spark, star.stage_songs(tables.song_records(spark, root)),
                 star.stage_events(tables.listen_events(spark, root)), database)
    return star_loads.load_star(spark, database)


def _keyed_sql() -> str:
    kept = (f"(SELECT * FROM ({WAREHOUSE_SONGPLAYS_SQL}) WHERE playid IS NOT NULL AND start_time IS NOT NULL "
            f"AND userid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY playid) = 1)")
    parts = []
    for spec in STAR_TABLES:
        rows = f"SELECT start_time FROM {kept}" if spec.name == "time" else _star_sql(spec.name)
        missing = " OR ".join(f"{c} IS NULL" for c in spec.required)
        stored = f"count(DISTINCT {spec.key[0]}) FILTER (WHERE NOT ({missing}))" if spec.key else f"count(*) FILTER (WHERE NOT ({missing}))"
        parts.append(f"SELECT '{spec.name}' AS table_name, count(*) AS query_rows, count(*) FILTER (WHERE {missing}) AS missing_rows, "
                     f"count(*) FILTER (WHERE NOT ({missing})) - {stored} AS repeated_rows, {stored} AS stored_rows FROM ({rows})")
    return " UNION ALL ".join(parts)


# Which of a play id's rows is stored is free, so this holds where they agree in start_time.
WAREHOUSE_RUN_KEYED_SQL = _keyed_sql()


def load_fact_append(spark: SparkSession, root: str) -> DataFrame:
    """Two batches of fact rows (split by landing time) appended by position.

    A batch that breaks the table's rules adds nothing and is noted in ``load_record``.
    """
    use_utc(spark)
    database = _fresh_database(spark, "fact-append")
    events = tables.listen_events(spark, root)
    staged_songs = star.stage_songs(tables.song_records(spark, root))
    for before in (True, False):
        batch = star.warehouse_songplays(star.stage_events(_before_cutoff(events, before)),
                                         staged_songs)
        catalog.try_load(spark, catalog.load_append, batch, database, "songplays")
    return spark.table(catalog.qualified(database, "songplays"))


def _users_loads(spark: SparkSession, root: str, second_load) -> DataFrame:
    use_utc(spark)
    database = _fresh_database(spark, "users-load")
    events = tables.listen_events(spark, root)
    for before, load in ((True, catalog.load_replace), (False, second_load)):
        users = star.warehouse_users(star.stage_events(_before_cutoff(events, before)))
        catalog.try_load(spark, load, users, database, "users")
    return spark.table(catalog.qualified(database, "users"))


def load_dimension_replace(spark: SparkSession, root: str) -> DataFrame:
    """The users table after a second load replaced the first one; a failed load changes nothing."""
    return _users_loads(spark, root, catalog.load_replace)


def load_dimension_append(spark: SparkSession, root: str) -> DataFrame:
    """The users table after a second load was appended to the first one; a failed load adds nothing."""
    return _users_loads(spark, root, catalog.load_append)


_CUT_SQL = "file_time < TIMESTAMPTZ '2020-01-15 00:00:00+00'"


def _batch_sql(query: str, cond: str) -> str:
    return query.replace("FROM listen_events", f"FROM listen_events WHERE {cond}")


def _if_sound(batch: str, *required: str) -> str:
    """The batch's rows, or none if a required column is NULL in any."""
    missing = " OR ".join(f"{c} IS NULL" for c in required)
    return f"SELECT * FROM ({batch}) WHERE NOT EXISTS (SELECT 1 FROM ({batch}) WHERE {missing})"


_FACT_BATCHES_SQL = [_if_sound(_batch_sql(WAREHOUSE_SONGPLAYS_SQL, cond), "playid", "start_time", "userid")
                     for cond in (_CUT_SQL, f"NOT ({_CUT_SQL})")]
LOAD_FACT_APPEND_SQL = " UNION ALL ".join(_FACT_BATCHES_SQL)
_FIRST_USERS_SQL, _SECOND_USERS_SQL = [_if_sound(_batch_sql(WAREHOUSE_USERS_SQL, cond), "userid")
                                       for cond in (_CUT_SQL, f"NOT ({_CUT_SQL})")]
LOAD_DIMENSION_APPEND_SQL = f"{_FIRST_USERS_SQL} UNION ALL {_SECOND_USERS_SQL}"
# The first load's rows stay only where the second fails.
LOAD_DIMENSION_REPLACE_SQL = (f"{_SECOND_USERS_SQL} UNION ALL SELECT * FROM ({_FIRST_USERS_SQL}) WHERE EXISTS "
                              f"(SELECT 1 FROM ({_batch_sql(WAREHOUSE_USERS_SQL, f'NOT ({_CUT_SQL})')}) WHERE userid IS NULL)")


# ---------------------------------------------------------------------------
# Reruns after new files land
# ---------------------------------------------------------------------------

STAR_NAMES = [s.name for s in STAR_TABLES]


def landed_staging(spark: SparkSession, lines: DataFrame, jsonpaths: DataFrame,
                   database: str) -> tuple[DataFrame, DataFrame]:
    """(staged songs, staged events) of the valid landed lines.

    Invalid lines go to the quarantine tables of ``database`` with their reasons.
    """
    staged = []
    for spec, checked in [
            (ingest.STAGING_SONGS, ingest.checked_songs(lines)),
            (ingest.STAGING_EVENTS, ingest.checked_events(lines, ingest.event_paths("paths", jsonpaths)))]:
        verdicts, _ = materialize(checked, f"verdicts-{spec.name}")
        ingest.store_quarantine(spark, verdicts, spec, database)
        staged.append(landing.staged(verdicts, spec))
    return tuple(staged)


def warehouse_rerun_append(spark: SparkSession, root: str) -> DataFrame:
    """A first run over the inputs, then a rerun whose staging also holds the landed files.

    The rerun replaces staging, appends only plays whose id is not stored yet
    and rebuilds the dimensions.  Invalid landed lines are quarantined, and rows without a
    required value are set aside.  Returns each star table's rows before and after the rerun.
    """
    use_utc(spark)
    database = _fresh_database(spark, "warehouse-rerun")
    songs = star.stage_songs(tables.song_records(spark, root))
    events = star.stage_events(tables.listen_events(spark, root))
    stage_inputs(spark, songs, events, database)
    star_loads.load_star(spark, database, unique_keys=False, run="first")
    before = catalog.table_counts(spark, database, STAR_NAMES).collect()
    new_songs, new_events = landed_staging(spark, tables.landing_lines(spark, root),
                                           tables.log_jsonpaths(spark, root), database)
    stage_inputs(spark, songs.unionByName(new_songs), events.unionByName(new_events.distinct()), database)
    star_loads.load_star(spark, database, unique_keys=False, run="second")
    after = {r["table_name"]: r["rows"] for r in
             catalog.table_counts(spark, database, STAR_NAMES).collect()}
    rows = [(r["table_name"], r["rows"], after[r["table_name"]]) for r in before]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


_ALL_EVENTS_SQL = f"({STAGED_EVENTS_SQL}) UNION ALL BY NAME (SELECT DISTINCT * FROM ({ingest.STAGE_LOG_FILES_BY_PATHS_SQL}))"
_ALL_SONGS_SQL = f"({STAGED_SONGS_SQL}) UNION ALL BY NAME ({ingest.STAGE_SONG_FILES_SQL})"
_PLAY_HOLDS = "playid IS NOT NULL AND start_time IS NOT NULL AND userid IS NOT NULL"
_FACT_1_SQL = f"SELECT * FROM ({WAREHOUSE_SONGPLAYS_SQL}) WHERE {_PLAY_HOLDS}"
_FACT_AFTER_SQL = (f"{_FACT_1_SQL} UNION ALL SELECT * FROM ({songplays_sql(_ALL_EVENTS_SQL, _ALL_SONGS_SQL)}) "
                   f"WHERE {_PLAY_HOLDS} AND playid NOT IN (SELECT playid FROM ({_FACT_1_SQL}))")


def _rerun_row_sql(name: str, before: str, after: str, required: str) -> str:
    counts = ", ".join(f"(SELECT count(*) FROM ({q}) WHERE {required} IS NOT NULL)" for q in (before, after))
    return f"SELECT '{name}', {counts}"


WAREHOUSE_RERUN_APPEND_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _rerun_row_sql("songplays", _FACT_1_SQL, _FACT_AFTER_SQL, "playid"),
    _rerun_row_sql("users", WAREHOUSE_USERS_SQL, WAREHOUSE_USERS_SQL.replace(STAGED_EVENTS_SQL, _ALL_EVENTS_SQL), "userid"),
    _rerun_row_sql("songs", WAREHOUSE_SONGS_SQL, WAREHOUSE_SONGS_SQL.replace(STAGED_SONGS_SQL, _ALL_SONGS_SQL), "songid"),
    _rerun_row_sql("artists", WAREHOUSE_ARTISTS_SQL, WAREHOUSE_ARTISTS_SQL.replace(STAGED_SONGS_SQL, _ALL_SONGS_SQL),
                   "artistid"),
    _rerun_row_sql("time", _FACT_1_SQL, _FACT_AFTER_SQL, "start_time"),
]) + ") AS t(table_name, rows_before, rows_after)"


# ---------------------------------------------------------------------------
# The hourly schedule
# ---------------------------------------------------------------------------

HOURLY_SCHEMA = ("run_hour timestamp, files bigint, lines bigint, rejected bigint, plays_refused bigint, "
                 "plays_added bigint")


def run_hourly_load(spark: SparkSession, lines: DataFrame, jsonpaths: DataFrame, database: str,
                    hour_start) -> tuple:
    """One scheduled run: stage the log files that landed in ``[hour_start, +1 hour)`` and
    append their plays whose id is not stored yet.  Returns a row of ``HOURLY_SCHEMA``.

    Everything is computed and checked before any table changes: the lines'
    verdicts and the fact batch are written to shared storage first.  Rejected lines go to
    the quarantine, plays without a required value are set aside under the hour's name.
    A run that fails changes no play, and a rerun of the same hour adds none.
    """
    use_utc(spark)
    start = F.lit(str(hour_start)).cast("timestamp")
    window = lines.where((F.col("file_time") >= start)
                         & (F.col("file_time") < start + F.expr("INTERVAL 1 HOUR")))
    spec, staging = STAR_SPECS["songplays"], ingest.STAGING_EVENTS
    verdicts, verdict_folder = materialize(
        ingest.checked_events(window, ingest.event_paths("paths", jsonpaths)), "hourly-verdicts")
    plays = landing.staged(verdicts, staging).where(F.col("page") == PLAY_PAGE)
    # A play lacks its id or start time exactly if the session or the event time is missing.
    refused = F.col("sessionid").isNull() | F.col("ts").isNull() | F.col("userid").isNull()
    counts = verdicts.agg(
        F.count_distinct("path"), F.count(F.lit(1)), F.count_if(F.col("reason").isNotNull()),
        F.count_if(F.col("reason").isNull() & ~F.col("blank") & (F.col("page") == PLAY_PAGE) & refused)).first()
    fact = star.warehouse_songplays(plays.where(~refused), spark.table(catalog.qualified(database, "staging_songs")))
    stored = spark.table(catalog.qualified(database, spec.name)).select("playid").distinct()
    batch, batch_folder = materialize(fact.join(stored, "playid", "left_anti").select(*fact.columns), "hourly-plays")
    catalog.checked_rows(batch, spec)
    added = batch.agg(F.count_distinct("playid")).first()[0]
    catalog.load_replace(spark, landing.staged(verdicts, staging), database, staging.name)
    ingest.store_quarantine(spark, verdicts, staging, database)
    star_loads.store_set_aside(spark, database, str(hour_start), [plays.where(refused).select(
        F.lit(spec.name).alias("table_name"), F.lit(star_loads.MISSING).alias("reason"),
        F.to_json(F.struct(*staging.names)).alias("record"))])
    if added:
        batch.write.insertInto(catalog.qualified(database, spec.name))
    discard(spark, batch_folder)
    discard(spark, verdict_folder)
    return (hour_start, *counts, added)


def landed_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every landing of a log file, growing files with each of their landings."""
    return landing.under(tables.landing_lines(spark, root).unionByName(tables.log_redeliveries(spark, root)),
                         landing.LOG_PREFIX)


def hourly_window_loads(spark: SparkSession, root: str) -> DataFrame:
    """The hourly schedule replayed: one run after another for each hour in which log files landed."""
    use_utc(spark)
    database = _fresh_database(spark, "hourly")
    songs = star.stage_songs(tables.song_records(spark, root))
    catalog.load_replace(spark, songs, database, "staging_songs")
    fact = star.warehouse_songplays(star.stage_events(tables.listen_events(spark, root)), songs)
    fact.write.insertInto(catalog.qualified(database, "songplays"))
    lines, folder = materialize(landed_log_lines(spark, root), "landed-lines")
    paths = tables.log_jsonpaths(spark, root)
    hours = [r[0] for r in lines.select(F.date_trunc("hour", "file_time").alias("h")).distinct().orderBy("h").collect()]
    rows = [run_hourly_load(spark, lines, paths, database, hour) for hour in hours]
    discard(spark, folder)
    return spark.createDataFrame(rows, HOURLY_SCHEMA)


_LANDED_LINES_SQL = "(SELECT * FROM landing_lines UNION ALL BY NAME SELECT * FROM log_redeliveries)"
_HOURLY_CHECKED_SQL = ingest._EVENTS_BY_LIST.replace("FROM landing_lines", f"FROM {_LANDED_LINES_SQL}")
_HOUR_SQL = "date_trunc('hour', file_time AT TIME ZONE 'UTC')"
_HOURLY_FACT_SQL = songplays_sql(f"SELECT v.*, {_HOUR_SQL} AS h FROM ({_HOURLY_CHECKED_SQL}) WHERE NOT blank AND reason IS NULL",
                                 f"SELECT * FROM ({STAGED_SONGS_SQL}) LIMIT 0", carry=", p.h")

HOURLY_WINDOW_LOADS_SQL = f"""
WITH ph AS (SELECT {_HOUR_SQL} AS h, count(DISTINCT path) AS files, count(*) AS lines,
                   count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
            FROM ({_HOURLY_CHECKED_SQL}) GROUP BY 1),
f AS MATERIALIZED ({_HOURLY_FACT_SQL}),
refused AS (SELECT h, count(*) AS n FROM f WHERE NOT ({_PLAY_HOLDS}) GROUP BY h),
added AS (SELECT fh, count(*) AS n
          FROM (SELECT playid, min(h) AS fh FROM f WHERE {_PLAY_HOLDS} AND playid NOT IN
                (SELECT playid FROM ({WAREHOUSE_SONGPLAYS_SQL}) WHERE playid IS NOT NULL) GROUP BY 1) GROUP BY fh)
SELECT ph.h AS run_hour, files, lines, rejected, coalesce(refused.n, 0) AS plays_refused, coalesce(added.n, 0) AS plays_added
FROM ph LEFT JOIN refused ON ph.h = refused.h LEFT JOIN added ON ph.h = added.fh
"""
