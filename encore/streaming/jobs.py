"""Streaming jobs: matched plays, the lake's fact, distinct records, session summaries, hourly counts.

Input: a folder where log files arrive at any depth (the app writes
``log_data/<year>/<month>/*.json``), one JSON record per line with the eighteen log keys.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from encore.functions.casting import has_text
from encore.functions.time import lake_start_time
from encore.operators import star
from encore.operators.plays import PLAY_PAGE
from encore.plans import lake_updates
from encore.schemas import LISTEN_EVENTS_SCHEMA, LOG_COLUMNS
from encore.session import use_utc
from encore.sources.json_files import as_landed
from encore.sources.landing import valid_records

# Ship this module's Python functions by value, so executors run them without
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = LISTEN_EVENTS_SCHEMA


def read_records(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The arriving log records as a stream, with an explicit schema (no inference).

    Files are found in all folders below ``folder``.  ``source_file`` and ``file_time`` are
    the path and modification time of the file, unless a record relayed from another store
    names its own.
    """
    use_utc(spark)
    reader = (spark.readStream.schema(RECORD_SCHEMA).option("mode", "FAILFAST")
              .option("recursiveFileLookup", "true"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(folder).select(
        F.coalesce("source_file", "_metadata.file_path").alias("source_file"),
        F.coalesce("file_time", "_metadata.file_modification_time").alias("file_time"),
        *LOG_COLUMNS)


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                     "HDFSBackedStateStoreProvider")
_ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                     "RocksDBStateStoreProvider")


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (distinct records, open sessions) in RocksDB on local disk
    instead of executor memory, unless the session already chose a provider.  A query
    keeps the provider recorded in its checkpoint, so this only affects new checkpoints."""
    if spark.conf.get(_STATE_PROVIDER, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB_PROVIDER)


def _start(frame: DataFrame, output: str, checkpoint: str, name: str, mode: str = "append",
           fmt: str = "parquet") -> StreamingQuery:
    prefer_rocksdb_state(frame.sparkSession)
    return (frame.writeStream.format(fmt).outputMode(mode).option("path", output)
            .option("checkpointLocation", checkpoint).queryName(name)
            .trigger(availableNow=True).start())


# ---------------------------------------------------------------------------
# Matched plays, appended once per arriving file
# ---------------------------------------------------------------------------


def matched_plays(records: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Warehouse fact rows of streamed records: a stream-static left join on the catalogue."""
    return star.warehouse_songplays(star.stage_events(records), staged_songs)


def start_incremental_plays(spark: SparkSession, folder: str, staged_songs: DataFrame,
                            output: str, checkpoint: str) -> StreamingQuery:
    """Append the matched plays of newly arrived files to ``output`` (each file once).

    No watermark and no de-duplication: late files and old timestamps are
    loaded like any other, and duplicates are kept as the fact keeps them.
    """
    return _start(matched_plays(read_records(spark, folder), staged_songs), output, checkpoint,
                  "incremental_plays")


# ---------------------------------------------------------------------------
# The lake's fact, kept current from the log folders
# ---------------------------------------------------------------------------


def start_lake_songplays(spark: SparkSession, folder: str, songs: DataFrame, output: str,
                         checkpoint: str) -> StreamingQuery:
    """Add the plays of newly arrived log files to the stored fact of the lake at ``output``.

    Blank lines and lines that cannot be staged are skipped.  ``songs`` are catalogue records.
    Each batch appends only rows that the fact does not hold yet and publishes them at once,
    so records that arrive again and batches repeated after a failure add nothing.
    """
    use_utc(spark)
    lines = as_landed(spark.readStream.option("recursiveFileLookup", "true").text(folder))
    catalogue = star.lake_songs(songs)

    def add(records: DataFrame, _: int) -> None:
        lake_updates.add_plays(records.sparkSession, records, catalogue, output)

    return (valid_records(lines).select(*LOG_COLUMNS).writeStream.foreachBatch(add)
            .option("checkpointLocation", checkpoint).queryName("lake_songplays").trigger(availableNow=True).start())


# ---------------------------------------------------------------------------
# Each distinct record once, across restarts
# ---------------------------------------------------------------------------


def record_digest(columns: list[str] = LOG_COLUMNS) -> F.Column:
    """A 256-bit digest of the record's columns (NULLs equal, NULL differs from '')."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]),
                            {"ignoreNullFields": "false"}), 256)


def start_distinct_records(spark: SparkSession, folder: str, output: str,
                           checkpoint: str) -> StreamingQuery:
    """Write each distinct record (its eighteen log columns) once, whenever copies arrive.

    De-duplication state holds one 64-character digest per distinct record,
    kept in the state store of the checkpoint; no watermark, so a copy arriving
    days later is still recognized.
    """
    records = read_records(spark, folder).select(*LOG_COLUMNS).withColumn("_digest", record_digest())
    unique = records.dropDuplicates(["_digest"]).drop("_digest")
    return _start(unique, output, checkpoint, "distinct_records")


# ---------------------------------------------------------------------------
# Session summaries, updated when late records arrive
# ---------------------------------------------------------------------------

SUMMARY_SCHEMA = T.StructType([
    T.StructField("userid", T.IntegerType()),
    T.StructField("sessionid", T.LongType()),
    T.StructField("started", T.LongType()),
    T.StructField("ended", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("plays", T.LongType()),
    T.StructField("songs", T.LongType()),
    T.StructField("listen_seconds", T.DoubleType()),
    T.StructField("logged_out", T.BooleanType()),
    T.StructField("version", T.LongType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("started", T.LongType()),
    T.StructField("ended", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("plays", T.LongType()),
    T.StructField("listen_seconds", T.DoubleType()),
    T.StructField("logged_out", T.BooleanType()),
    T.StructField("version", T.LongType()),
    T.StructField("songs", T.ArrayType(T.StringType())),
])


def _update_session(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold new distinct records of one session into its state; emit the new summary.

    Records arrive here already de-duplicated (one copy per distinct record,
    across all batches), so the state keeps only counts, times and the set of
    distinct (song, artist) pairs played.
    """
    if state.exists:
        started, ended, records, plays, seconds, logged_out, version, songs = state.get
        songs = set(songs)
    else:
        started = ended = None
        records, plays, seconds, logged_out, version, songs = 0, 0, 0.0, False, 0, set()
    changed = False
    for rows in batches:
        if rows.empty:
            continue
        changed = True
        plays_in = rows[rows["page"] == PLAY_PAGE]
        first, last = int(rows["ts"].min()), int(rows["ts"].max())
        started = first if started is None else min(started, first)
        ended = last if ended is None else max(ended, last)
        records += len(rows)
        plays += len(plays_in)
        seconds += float(plays_in["length"].sum())
        songs.update(plays_in["song_key"].unique())
        logged_out = logged_out or bool((rows["page"] == "Logout").any())
    if not changed:
        return
    version += 1
    state.update((started, ended, records, plays, seconds, logged_out, version, list(songs)))
    user_id, session_id = key
    yield pd.DataFrame([{
        "userid": int(str(user_id).strip()), "sessionid": int(session_id), "started": started,
        "ended": ended, "records": records, "plays": plays, "songs": len(songs),
        "listen_seconds": seconds, "logged_out": logged_out, "version": version}])


def session_updates(records: DataFrame) -> DataFrame:
    """Per-session summary updates of a record stream (one row each time a session changes)."""
    rows = records.where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull()
                         & has_text("userId"))
    rows = rows.select("userId", "sessionId", "ts", "page", "length",
                       F.to_json(F.struct("song", "artist"), {"ignoreNullFields": "false"}).alias("song_key"),
                       record_digest(["source_file", "file_time", *LOG_COLUMNS]).alias("digest"))
    # Replayed and re-delivered copies are dropped first, keyed by their digest,
    # so a very long session does not keep every record digest in its state.
    rows = rows.dropDuplicates(["digest"])
    return rows.groupBy("userId", "sessionId").applyInPandasWithState(
        _update_session, SUMMARY_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_session_summaries(spark: SparkSession, folder: str, output: str,
                            checkpoint: str) -> StreamingQuery:
    """Append session summary updates to ``output``; late records update their session."""
    return _start(session_updates(read_records(spark, folder)), output, checkpoint,
                  "session_summaries")


def latest_sessions(spark: SparkSession, output: str) -> DataFrame:
    """The current summary of every session: the latest update of each."""
    updates = spark.read.schema(SUMMARY_SCHEMA).parquet(output)
    latest = updates.groupBy("userid", "sessionid").agg(
        F.max(F.struct("version", *[c for c in SUMMARY_SCHEMA.names
                                    if c not in ("userid", "sessionid", "version")])).alias("s"))
    return latest.select("userid", "sessionid",
                         lake_start_time("s.started").alias("started"),
                         lake_start_time("s.ended").alias("ended"),
                         "s.records", "s.plays", "s.songs", "s.listen_seconds", "s.logged_out")


# ---------------------------------------------------------------------------
# Event-time hourly counts with a watermark
# ---------------------------------------------------------------------------


def hourly_plays(records: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Plays, paid plays and estimated listeners per event-time hour.

    An hour's counts can change until ``lateness`` after the newest event seen; records
    of hours before that are discarded, which bounds the state.
    """
    plays = records.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull()).withColumn(
        "event_time", lake_start_time("ts"))
    counts = plays.withWatermark("event_time", lateness).groupBy(
        F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.approx_count_distinct(F.when(has_text("userId"), F.col("userId")), 0.02)
        .alias("listeners_estimate"))
    return counts.select(F.col("window.start").alias("hour_start"),
                         F.col("window.end").alias("hour_end"), "plays", "paid_plays",
                         "listeners_estimate")


def start_hourly_plays(spark: SparkSession, folder: str, output: str, checkpoint: str,
                       lateness: str = "1 day") -> StreamingQuery:
    """Publish the counts of every hour that new records changed, open hours included.

    Each batch appends its updated hours to ``output`` under the batch's number;
    :func:`current_hours` reads the latest counts.  A batch repeated after a failure appends
    the same rows again, which changes no count.
    """
    def publish(updated: DataFrame, batch: int) -> None:
        updated.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(output)

    prefer_rocksdb_state(spark)
    return (hourly_plays(read_records(spark, folder), lateness).writeStream.outputMode("update")
            .foreachBatch(publish).option("checkpointLocation", checkpoint)
            .queryName("hourly_plays").trigger(availableNow=True).start())


def current_hours(spark: SparkSession, output: str) -> DataFrame:
    """The current counts of every hour: the latest update of each."""
    counts = ["hour_end", "plays", "paid_plays", "listeners_estimate"]
    latest = spark.read.parquet(output).groupBy("hour_start").agg(
        F.max(F.struct("batch", *counts)).alias("h"))
    return latest.select("hour_start", *[f"h.{c}" for c in counts])
