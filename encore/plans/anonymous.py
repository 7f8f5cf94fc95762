"""Plays for outside analysts, without what tells who listened."""

from __future__ import annotations

import hashlib
import hmac
import secrets
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import lake_start_time
from encore.operators.plays import clean_plays
from encore.plans.reports import state_of
from encore.session import scratch_folder, use_utc
from encore.sources import tables
from encore.sources.datasets import write_dataset

# Executors run the function below without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_LISTENERS = 5
PROFILE = ("gender", "state")


def pseudonym(user_id: str, secret: bytes) -> Column:
    """HMAC-SHA256 of a text under ``secret``, as hex digits.

    Spark could hash by itself, but a key among its expressions shows up in plans and event logs.
    """
    @F.pandas_udf("string")
    def keyed(ids: pd.Series) -> pd.Series:
        return ids.map({i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest() for i in ids.dropna().unique()})

    return keyed(F.col(user_id))


def anonymize_plays(events: DataFrame, secret: bytes, least: int = LEAST_LISTENERS) -> DataFrame:
    """One row per distinct play with a listener and a time.

    Listeners get the same pseudonym as long as the secret is the same.  Gender and state are
    left out where fewer than ``least`` listeners share them.  Blank or missing users and
    missing times have no row.
    """
    plays = clean_plays(events, need_user=True).select(
        "userId", F.to_date(lake_start_time("ts")).alias("play_date"), "song", "artist", "level", "gender", state_of().alias("state"))
    common = plays.groupBy(*PROFILE).agg(F.count_distinct("userId").alias("listeners")).where(F.col("listeners") >= least)
    common = common.select(*[F.col(c).alias(f"common_{c}") for c in PROFILE], F.lit(True).alias("common"))
    same = [plays[c].eqNullSafe(common[f"common_{c}"]) for c in PROFILE]
    # NULL both where the profile is rare and where it is NULL itself.
    return plays.join(common, same, "left").select(
        pseudonym("userId", secret).alias("listener"), "play_date", "song", "artist", "level",
        *[F.when(F.col("common"), F.col(c)).alias(c) for c in PROFILE])


def publish_plays(spark: SparkSession, events: DataFrame, secret: bytes, output: str) -> DataFrame:
    """Write the anonymous plays to ``output``, replacing what is there; returns them read back.

    The secret is kept by the caller alone.
    """
    use_utc(spark)
    plays = anonymize_plays(events, secret)
    write_dataset(plays, output)
    return spark.read.schema(plays.schema).parquet(output)


def anonymous_plays(spark: SparkSession, root: str) -> DataFrame:
    """The anonymous plays under a new secret that nobody keeps, so that no later run can be linked to them."""
    return publish_plays(spark, tables.listen_events(spark, root), secrets.token_bytes(32), scratch_folder(spark, "anonymous-plays"))


# All but the pseudonyms, which depend on the secret.
ANONYMOUS_PLAYS_SQL = """
WITH p AS (SELECT userId, CAST(epoch_ms(ts) AS DATE) AS play_date, song, artist, level, gender,
                  CASE WHEN contains(location, ', ') THEN trim(split_part(regexp_extract(location, '^.*, (.*)$', 1), '-', 1)) END AS state
           FROM (SELECT DISTINCT * FROM listen_events)
           WHERE page = 'NextSong' AND ts IS NOT NULL AND regexp_matches(userId, '\\S')),
common AS (SELECT gender AS g, state AS s FROM p GROUP BY ALL HAVING count(DISTINCT userId) >= 5)
SELECT play_date, song, artist, level, CASE WHEN found THEN gender END AS gender, CASE WHEN found THEN state END AS state
FROM p LEFT JOIN (SELECT *, true AS found FROM common) ON gender IS NOT DISTINCT FROM g AND state IS NOT DISTINCT FROM s
"""
