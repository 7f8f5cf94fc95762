"""Ordered operations per key that stay balanced when one key is huge.

A window partitioned by user alone puts every record of a user in one task;
one user can hold a large share of the log.  These helpers split each key's
rows into time buckets (an hour of ``ts`` by default), order rows only inside
``(key, bucket)`` partitions, and carry what crosses a bucket boundary through
a small table with one row per ``(key, bucket)``.  The largest sort is then
one key's rows of one bucket.

Rows are shuffled once, on ``(key, bucket)``: :func:`bucketed` adds the bucket
and can de-duplicate in the same partitioning, the windows reuse it, and the
boundary table is joined back on the same columns.

Order columns must all sort ascending; encode "NULLs last" or descending
order with extra helper columns before calling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
BUCKET = "_bkt"


def bucketed(df: DataFrame, keys: list[str], ts: str = "ts", bucket_ms: int = HOUR_MS,
             distinct: bool = False) -> DataFrame:
    """Add the time bucket and hash-partition on ``(keys, bucket)``.

    With ``distinct``, whole-row copies are removed inside that partitioning
    (rows that are equal share keys and bucket), so no second shuffle is needed.
    """
    out = df.withColumn(BUCKET, F.floor(F.col(ts) / F.lit(bucket_ms)).cast("long"))
    out = out.repartition(*keys, BUCKET)
    return out.distinct() if distinct else out


def _join_back(rows: DataFrame, edges: DataFrame, cols: list[str], null_safe: bool) -> DataFrame:
    if not null_safe:
        return rows.join(edges, cols, "left")
    renamed = edges.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in edges.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    return rows.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in cols])


def _ensure_bucket(df: DataFrame, keys: list[str], ts: str, bucket_ms: int) -> DataFrame:
    return df if BUCKET in df.columns else bucketed(df, keys, ts, bucket_ms)


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  ts: str = "ts", bucket_ms: int = HOUR_MS, prefix: str = "prev_",
                  null_safe: bool = False) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the value on the previous row of the key.

    Rows are ordered by ``order`` (ascending) within each key; ``ts`` (epoch
    milliseconds, non-NULL) must be the first order column so buckets follow
    the order.  ``prev_present`` is true when a previous row exists.  Set
    ``null_safe`` when a key column can be NULL (NULL keys then group together).
    The bucket column stays on the result so later steps keep the partitioning;
    :func:`drop_bucket` removes it.
    """
    d = _ensure_bucket(df, keys, ts, bucket_ms)
    packed = F.struct(F.lit(True).alias("present"), *[F.col(c).alias(c) for c in carry])
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    w_all = Window.partitionBy(*keys, BUCKET)
    d = (d.withColumn("_rn", F.row_number().over(w_in))
          .withColumn("_lag", F.lag(packed).over(w_in))
          .withColumn("_cnt", F.count(F.lit(1)).over(w_all)))
    # The last row of each (key, bucket) is handed to the next bucket of the key.
    last = d.where(F.col("_rn") == F.col("_cnt")).select(*keys, BUCKET, packed.alias("_v"))
    edges = last.select(*keys, BUCKET, F.lag("_v").over(
        Window.partitionBy(*keys).orderBy(BUCKET)).alias("_edge"))
    joined = _join_back(d, edges, [*keys, BUCKET], null_safe)
    out = joined.withColumn("_prev", F.when(F.col("_rn") == 1, F.col("_edge"))
                            .otherwise(F.col("_lag")))
    out = out.withColumn(f"{prefix}present", F.coalesce(F.col("_prev.present"), F.lit(False)))
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_prev.{c}"))
    return out.drop("_rn", "_lag", "_cnt", "_edge", "_prev")


def running_max(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                ts: str = "ts", bucket_ms: int = HOUR_MS, null_safe: bool = False) -> DataFrame:
    """Running maximum of ``value`` (NULLs ignored) up to and including each row, per key.

    Used to carry the latest "start" marker forward, as in sessionization.
    """
    d = _ensure_bucket(df, keys, ts, bucket_ms)
    upto = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_in", F.max(value).over(upto)).withColumn(
        "_bmax", F.max(value).over(Window.partitionBy(*keys, BUCKET)))
    per_bucket = d.select(*keys, BUCKET, "_bmax").dropDuplicates([*keys, BUCKET])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, BUCKET, F.max("_bmax").over(before).alias("_before"))
    joined = _join_back(d, carried, [*keys, BUCKET], null_safe)
    return joined.withColumn(out, F.greatest("_in", "_before")).drop("_in", "_bmax", "_before")


def drop_bucket(df: DataFrame) -> DataFrame:
    return df.drop(BUCKET) if BUCKET in df.columns else df


def running_count(df: DataFrame, keys: list[str], order: list[str], out: str,
                  ts: str = "ts", bucket_ms: int = HOUR_MS) -> DataFrame:
    """Number of rows of the key up to and including each row (1, 2, ... in order).

    The count inside a bucket is a row number; the rows of earlier buckets come
    from a running sum over the per-bucket counts.
    """
    d = _ensure_bucket(df, keys, ts, bucket_ms)
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, BUCKET).orderBy(*order)))
    sizes = d.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = sizes.select(*keys, BUCKET, F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_before"))
    joined = _join_back(d, carried, [*keys, BUCKET], False)
    return joined.withColumn(out, (F.col("_rn") + F.col("_before")).cast("long")).drop(
        "_rn", "_before")


def with_next(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
              ts: str = "ts", bucket_ms: int = HOUR_MS, prefix: str = "next_") -> DataFrame:
    """Add ``next_<c>`` for each ``carry`` column: the value on the following row of the key.

    The mirror of :func:`with_previous`: the first row of each bucket is handed
    back to the last row of the key's previous non-empty bucket.
    """
    d = _ensure_bucket(df, keys, ts, bucket_ms)
    packed = F.struct(F.lit(True).alias("present"), *[F.col(c).alias(c) for c in carry])
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    d = (d.withColumn("_rn", F.row_number().over(w_in))
          .withColumn("_lead", F.lead(packed).over(w_in))
          .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, BUCKET))))
    first = d.where(F.col("_rn") == 1).select(*keys, BUCKET, packed.alias("_v"))
    edges = first.select(*keys, BUCKET, F.lead("_v").over(
        Window.partitionBy(*keys).orderBy(BUCKET)).alias("_edge"))
    joined = _join_back(d, edges, [*keys, BUCKET], False)
    out = joined.withColumn("_next", F.when(F.col("_rn") == F.col("_cnt"), F.col("_edge"))
                            .otherwise(F.col("_lead")))
    out = out.withColumn(f"{prefix}present", F.coalesce(F.col("_next.present"), F.lit(False)))
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_next.{c}"))
    return out.drop("_rn", "_lead", "_cnt", "_edge", "_next")


def running_sum(df: DataFrame, keys: list[str], ts: str, value: str, out: str,
                bucket_ms: int = HOUR_MS) -> DataFrame:
    """Sum of ``value`` over the key's rows with ``ts`` up to and including this row's ``ts``.

    Rows with equal ``ts`` get the same sum (a range frame), so the result
    does not depend on how ties are ordered.
    """
    d = _ensure_bucket(df, keys, ts, bucket_ms)
    upto = (Window.partitionBy(*keys, BUCKET).orderBy(ts)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_in", F.sum(value).over(upto)).withColumn(
        "_btotal", F.sum(value).over(Window.partitionBy(*keys, BUCKET)))
    per_bucket = d.select(*keys, BUCKET, "_btotal").dropDuplicates([*keys, BUCKET])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, BUCKET, F.coalesce(F.sum("_btotal").over(before), F.lit(0))
                                .alias("_before"))
    joined = _join_back(d, carried, [*keys, BUCKET], False)
    return joined.withColumn(out, F.col("_in") + F.col("_before")).drop("_in", "_btotal", "_before")
