"""Running sums along an order, split so that no task holds a whole group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096


def running_sum(df: DataFrame, group: list[str], order: Column, top: int, ties: list[str],
                value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the group.

    ``order`` is an integer from 0 to below ``top``, spread evenly; rows that agree in
    it follow ``ties``.  Each group is cut into ``RANGES`` ranges of ``order``: a window
    runs inside every range, and another over one row per range.  NULL groups count
    as groups.
    """
    width = F.lit(max(1, -(-top // RANGES)))
    rows = df.withColumn("_order", order.cast("long")).withColumn("_value", value)
    rows = rows.withColumn("_range", F.col("_order") - F.pmod("_order", width))
    inside = Window.partitionBy(*group, "_range").orderBy("_order", *ties).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*[F.col(g).alias(f"_of_{g}") for g in group], F.col("_range").alias("_from")).agg(
        F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*[f"_of_{g}" for g in group]).orderBy("_from").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = ranges.withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    # A plain equality keeps the rows where the window has put them.
    null_safe = {g: df.schema[g].nullable for g in group}
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) if null_safe[g] else F.col(g) == F.col(f"_of_{g}")
                                       for g in group],
                  F.col("_range") == F.col("_from"))
    return (rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_order", "_value", "_range", "_inside", "_from", "_start", *[f"_of_{g}" for g in group]))
