"""Data-quality checks.

Each check returns a small report DataFrame with the columns
``table_name, check_name, column_name, observed, passed``; every check of a
table runs as one aggregation pass over it.  :func:`gate` collects only the
report (a handful of rows) to the driver and raises on any failure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class DataQualityError(ValueError):
    """A data-quality gate found failing checks, a missing table or no tables at all."""


def _row(table: str, check: str, column: str | None, observed) -> list:
    return [F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            observed.cast("long").alias("observed")]


def _finish(df: DataFrame, zero_passes: bool = True) -> DataFrame:
    passed = (F.col("observed") == 0) if zero_passes else (F.col("observed") > 0)
    return df.withColumn("passed", passed)


def union_all(reports: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count; passes when the count is above zero."""
    if not tables:
        raise DataQualityError("no tables to check")
    rows = [df.agg(*_row(name, "not_empty", None, F.count(F.lit(1)))) for name, df in tables.items()]
    return _finish(union_all(rows), zero_passes=False)


def _per_column(name: str, df: DataFrame, check: str, counts: dict[str, F.Column]) -> DataFrame:
    """One aggregation pass producing one report row per column."""
    if not counts:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    agg = df.agg(*[c.alias(f"_c{i}") for i, c in enumerate(counts.values())])
    stack = ", ".join(f"'{col}', `_c{i}`" for i, col in enumerate(counts))
    long = agg.selectExpr(f"stack({len(counts)}, {stack}) AS (column_name, observed)")
    return _finish(long.select(
        F.lit(name).alias("table_name"), F.lit(check).alias("check_name"),
        F.col("column_name").cast("string"), F.col("observed").cast("long")))


def not_null(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """NULLs per required column (blank text is not NULL)."""
    return _per_column(name, df, "not_null",
                       {c: F.count_if(F.col(c).isNull()) for c in columns})


def max_length(name: str, df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Values longer than the column's limit, counted in characters (code points)."""
    return _per_column(name, df, "max_length",
                       {c: F.count_if(F.length(F.col(c)) > n) for c, n in limits.items()})


def primary_key(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Distinct non-NULL key values that appear in two or more rows.

    The count per key is a partial aggregation, so even a very hot key sends
    one row per task through the shuffle.
    """
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    dupes = keyed.groupBy(*key).count().where(F.col("count") > 1)
    return _finish(dupes.agg(*_row(name, "primary_key", ", ".join(key), F.count(F.lit(1)))))


def table_checks(name: str, df: DataFrame, required: list[str], limits: dict[str, int],
                 key: list[str] | None = None) -> DataFrame:
    """Emptiness, NULLs in required columns and over-long text in one pass; duplicate
    keys in a second (partially aggregated) pass."""
    counts = {"*": F.count(F.lit(1))}
    counts.update({f"null:{c}": F.count_if(F.col(c).isNull()) for c in required})
    counts.update({f"long:{c}": F.count_if(F.length(F.col(c)) > n) for c, n in limits.items()})
    agg = df.agg(*[v.alias(f"_c{i}") for i, v in enumerate(counts.values())])
    stack = ", ".join(
        f"'{'not_empty' if k == '*' else ('not_null' if k.startswith('null') else 'max_length')}', "
        f"{'CAST(NULL AS STRING)' if k == '*' else repr(k.split(':', 1)[1])}, `_c{i}`"
        for i, k in enumerate(counts))
    long = agg.selectExpr(f"stack({len(counts)}, {stack}) AS (check_name, column_name, observed)")
    report = long.select(F.lit(name).alias("table_name"), "check_name", "column_name",
                         F.col("observed").cast("long").alias("observed")).withColumn(
        "passed", F.when(F.col("check_name") == "not_empty", F.col("observed") > 0)
        .otherwise(F.col("observed") == 0))
    if key:
        report = report.unionByName(primary_key(name, df, key))
    return report


def gate(report: DataFrame, missing: list[str] | None = None) -> list:
    """Collect the (small) report and raise :class:`DataQualityError` on any failure."""
    rows = report.collect()
    if missing:
        raise DataQualityError(f"missing tables: {', '.join(missing)}")
    if not rows:
        raise DataQualityError("empty report: nothing was checked")
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = "; ".join(f"{r['table_name']}.{r['column_name'] or '*'} {r['check_name']}="
                           f"{r['observed']}" for r in failed)
        raise DataQualityError(f"data-quality checks failed: {detail}")
    return rows


def report_frame(spark: SparkSession, rows: list) -> DataFrame:
    """A collected report as a DataFrame again."""
    return spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)
