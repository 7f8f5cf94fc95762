"""Loading the star so that its declared rules hold, with the rows that break them set aside.

Every row of a star table's query is judged before any table changes:

* ``missing``: a required column is NULL;
* ``repeated``: another row has its key and is stored instead (only where keys must be unique).

Such rows go to the table ``set_aside`` with their table, reason and content.  A strict load
stops at them instead and changes no star table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import quality, star
from encore.schemas import STAR_TABLES, TableSpec
from encore.session import discard, materialize
from encore.sources import catalog

MISSING, REPEATED = "missing", "repeated"
SET_ASIDE_DDL = ("CREATE TABLE IF NOT EXISTS {table} (table_name STRING, reason STRING, record STRING, run STRING) "
                 "USING parquet PARTITIONED BY (run)")
LOADED_SCHEMA = ("table_name string, query_rows bigint, missing_rows bigint, repeated_rows bigint, "
                 "stored_rows bigint")


def lacks_required(spec: TableSpec) -> F.Column:
    """True where a column that the table requires is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required])


def judge(rows: DataFrame, spec: TableSpec, unique_keys: bool) -> DataFrame:
    """Add ``_reason`` to stored rows that carry their own number ``_row``.

    Of the rows that share a key the lowest ``_row`` is kept.  Only keys that repeat are
    joined back, so few rows move where keys are nearly unique.
    """
    missing = lacks_required(spec)
    reason = F.when(missing, MISSING)
    if not (unique_keys and spec.key):
        return rows.withColumn("_reason", reason)
    firsts = (rows.where(~missing).groupBy(*spec.key).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    return rows.join(firsts, list(spec.key), "left").withColumn(
        "_reason", reason.when(F.col("_row") != F.col("_first"), REPEATED)).select(*rows.columns, "_reason")


def store_set_aside(spark: SparkSession, database: str, run: str, rejected: list[DataFrame]) -> None:
    """Replace what the run of this name has set aside: ``(table_name, reason, record)`` rows."""
    target = catalog.qualified(database, "set_aside")
    spark.sql(SET_ASIDE_DDL.format(table=target))
    spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION (run = '{run}') "
              "SELECT table_name, reason, record FROM {rows}", rows=quality.union_all(rejected))


def _as_records(judged: DataFrame, spec: TableSpec) -> DataFrame:
    return judged.where("_reason is not null").select(
        F.lit(spec.name).alias("table_name"), F.col("_reason").alias("reason"),
        F.to_json(F.struct(*spec.names)).alias("record"))


def load_star(spark: SparkSession, database: str, queries: dict[str, DataFrame | str] | None = None,
              unique_keys: bool = True, strict: bool = False, run: str = "latest") -> DataFrame:
    """Load the five star tables from the staging tables of ``database``.

    ``queries`` replaces a table's own query by a DataFrame or by SQL text over the tables of
    the database; for ``time`` the table ``songplays`` there already has the new plays.
    Plays whose id is stored are skipped; the dimensions are replaced.  All rows are judged
    and written before a table changes, so a load that fails leaves all five as they were.
    Returns per table the query's rows and how many were missing, repeated and stored.
    """
    staged_events = spark.table(catalog.qualified(database, "staging_events"))
    staged_songs = spark.table(catalog.qualified(database, "staging_songs"))
    stored_plays = spark.table(catalog.qualified(database, "songplays"))
    given = queries or {}
    judged, folders, report = {}, [], []

    def judge_query(spec: TableSpec, query: DataFrame | str) -> None:
        rows = star.conform(catalog.query_frame(spark, query, database), spec)
        if spec.name == "songplays":
            known = stored_plays.where("playid is not null").select("playid").distinct()
            rows = rows.join(known, "playid", "left_anti").select(*spec.names)
        numbered, first = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), f"rows-{spec.name}")
        judged[spec.name], second = materialize(judge(numbered, spec, unique_keys), f"judged-{spec.name}")
        discard(spark, first)
        folders.append(second)
        counts = {r["_reason"]: r["count"] for r in judged[spec.name].groupBy("_reason").count().collect()}
        report.append((spec.name, sum(counts.values()), counts.get(MISSING, 0), counts.get(REPEATED, 0), counts.get(None, 0)))
        if strict and len(counts.keys() - {None}):
            raise quality.DataQualityError(f"{spec.name} has rows to set aside: " + ", ".join(
                f"{reason}={n}" for reason, n in counts.items() if reason))

    def kept(spec: TableSpec) -> DataFrame:
        return judged[spec.name].where("_reason is null").select(*spec.names)

    specs = {s.name: s for s in STAR_TABLES}
    own = {"songplays": star.warehouse_songplays(staged_events, staged_songs),
           "users": star.warehouse_users(staged_events), "songs": star.warehouse_songs(staged_songs),
           "artists": star.warehouse_artists(staged_songs)}
    try:
        for name, query in own.items():
            judge_query(specs[name], given.get(name, query))
        plays = stored_plays.unionByName(kept(specs["songplays"]))
        if isinstance(given.get("time"), str):
            plays.createOrReplaceTempView("songplays")  # a view hides the table of its name
            try:
                judge_query(specs["time"], catalog.query_frame(spark, given["time"], database))
            finally:
                spark.catalog.dropTempView("songplays")
        else:
            judge_query(specs["time"], given.get("time", star.warehouse_time(plays)))
        written = [(name, catalog.write_replacement(spark, kept(spec), database, name)[0])
                   for name, spec in specs.items() if name != "songplays"]
        store_set_aside(spark, database, run, [_as_records(judged[n], s) for n, s in specs.items()])
        catalog.load_append(spark, kept(specs["songplays"]), database, "songplays")
        for name, folder in written:
            catalog.switch(spark, database, name, folder)
    finally:
        for folder in folders:
            discard(spark, folder)
    return spark.createDataFrame(report, LOADED_SCHEMA)
