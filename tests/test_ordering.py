"""Ordered per-key helpers give the same answer whatever the bucket width, and the
hourly loads run one after another."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from encore.operators.sequences import (drop_bucket, running_count, running_max, running_sum,
                                        with_next, with_previous)
from encore.operators.quality import DataQualityError
from tests.compare import spark_rows


def _plays(spark):
    # Made-up plays: one busy user over several hours with equal timestamps, one quiet user.
    rows = []
    for i in range(300):
        rows.append(("u1", 1_000_000 + i * 97_000 + (i % 3) * 0, f"s{i % 7}"))
    rows += [("u1", 1_000_000 + 5 * 97_000, "tie"), ("u2", 5_000, "a"), ("u2", 9_000_000, "b")]
    return spark.createDataFrame(rows, "user string, ts long, song string")


def test_previous_row_does_not_depend_on_bucket_width(spark):
    df = _plays(spark)
    whole = Window.partitionBy("user").orderBy("ts", "song")
    want = spark_rows(df.select("user", "ts", "song", F.lag("song").over(whole).alias("p")))
    for width in (1_000, 60_000, 3_600_000, 10**12):
        got = drop_bucket(with_previous(df, ["user"], ["ts", "song"], ["song"], bucket_ms=width))
        assert spark_rows(got.select("user", "ts", "song", F.col("prev_song").alias("p"))) == want


def test_running_max_does_not_depend_on_bucket_width(spark):
    df = _plays(spark).withColumn("v", F.when(F.col("ts") % 5 == 0, F.col("ts")))
    whole = (Window.partitionBy("user").orderBy("ts", "song")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    want = spark_rows(df.select("user", "ts", "song", F.max("v").over(whole).alias("m")))
    for width in (1_000, 3_600_000):
        got = drop_bucket(running_max(df, ["user"], ["ts", "song"], "v", "m", bucket_ms=width))
        assert spark_rows(got.select("user", "ts", "song", "m")) == want


def test_running_count_and_next_do_not_depend_on_bucket_width(spark):
    df = _plays(spark)
    whole = Window.partitionBy("user").orderBy("ts", "song")
    want = spark_rows(df.select("user", "ts", "song", F.row_number().over(whole).alias("n"),
                                F.lead("song").over(whole).alias("nx")))
    for width in (1_000, 60_000, 3_600_000, 10**12):
        got = drop_bucket(running_count(df, ["user"], ["ts", "song"], "n", bucket_ms=width))
        got = drop_bucket(with_next(got, ["user"], ["ts", "song"], ["song"], bucket_ms=width))
        assert spark_rows(got.select("user", "ts", "song", "n", F.col("next_song").alias("nx"))) == want


def test_running_sum_gives_ties_one_value_whatever_the_bucket(spark):
    df = _plays(spark).withColumn("one", F.lit(1))
    whole = (Window.partitionBy("user").orderBy("ts")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    want = spark_rows(df.select("user", "ts", "song", F.sum("one").over(whole).alias("s")))
    for width in (1_000, 3_600_000, 10**12):
        got = drop_bucket(running_sum(df, ["user"], "ts", "one", "s", bucket_ms=width))
        assert spark_rows(got.select("user", "ts", "song", "s")) == want


def _log_line(session, ts, song="Blue", user="5"):
    return ('{"artist":"Ana","auth":"Logged In","firstName":"F","gender":"F","itemInSession":1,'
            '"lastName":"L","length":200.4,"level":"free","location":"Oslo, NO","method":"PUT",'
            f'"page":"NextSong","registration":1.0,"sessionId":{session},"song":"{song}",'
            f'"status":200,"ts":{ts},"userAgent":"x","userId":"{user}"}}')
