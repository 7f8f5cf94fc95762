"""Read the input tables with their explicit schemas.

The inputs live as one Parquet dataset per table under a root folder:
``song_records`` (the catalogue), ``listen_events`` (parsed log records),
``landing_lines`` (raw lines of newly landed files), ``log_redeliveries`` (raw lines
of log files that land again while they grow) and ``log_jsonpaths``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import INPUT_SCHEMAS
from encore.session import use_utc


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, read with its declared schema (no inference pass)."""
    use_utc(spark)
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def song_records(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "song_records")


def listen_events(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "listen_events")


def _dealt_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw lines, dealt evenly over the shuffle partitions.

    Every use parses each line as JSON, and a batch often lands as a few files that
    cannot be split.
    """
    lines = read_input(spark, root, name)
    return lines.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of newly landed song and log files."""
    return _dealt_lines(spark, root, "landing_lines")


def log_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of log files that land again, with all their lines so far, while they grow."""
    return _dealt_lines(spark, root, "log_redeliveries")


def log_jsonpaths(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "log_jsonpaths")
