"""Approximate reports stay within their error bounds of the exact answers."""

import os

from pyspark.sql import functions as F

from encore.functions.text import strip_lower
from encore.operators.plays import clean_plays
from encore.plans import reports
from encore.sources import tables


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_daily_active_users_estimate(spark):
    exact = {r["play_date"]: r["dau"] for r in reports.daily_active_users(spark, _root()).collect()}
    est = {r["play_date"]: r["dau_estimate"]
           for r in reports.daily_active_users_approx(spark, _root()).collect()}
    errors = [abs(v - exact[d]) / exact[d] for d, v in est.items()]
    assert set(est) == {d for d, v in exact.items() if v > 0}
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_artist_listeners_estimate(spark):
    events = tables.listen_events(spark, _root())
    plays = clean_plays(events, distinct=False, need_user=True, need_artist=True)
    exact = {r["a"]: r["n"] for r in plays.groupBy(strip_lower("artist").alias("a")).agg(
        F.count_distinct("userId").alias("n")).collect()}
    est = {r["artist"]: r["listeners_estimate"]
           for r in reports.artist_listeners_approx(spark, _root()).collect()}
    errors = [abs(est[a] - n) / n for a, n in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(est[a] - n) / n <= 0.10 for a, n in exact.items() if n >= 100)


def test_song_play_quantiles_are_actual_counts_within_rank_error(spark):
    plays = clean_plays(tables.listen_events(spark, _root()), distinct=False, need_song=True)
    counts = sorted(r["n"] for r in plays.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("n")).collect())
    n = len(counts)
    for r in reports.song_play_quantiles_approx(spark, _root()).collect():
        if r["q"] == 1.0:
            assert r["value"] == counts[-1]
            continue
        lo = sum(c < r["value"] for c in counts)
        hi = sum(c <= r["value"] for c in counts)
        assert r["value"] in counts
        assert lo - 0.005 * n <= r["q"] * n <= hi + 0.005 * n


def test_session_length_quantiles_are_actual_values_within_rank_error(spark):
    sessions = reports.session_summary(spark, _root()).select(
        "plays", ((F.unix_millis("ended") - F.unix_millis("started")) / 1000.0).alias("duration_seconds")).collect()
    estimates = reports.session_length_quantiles_approx(spark, _root()).collect()
    assert {(r["metric"], r["q"]) for r in estimates} == {
        (m, q) for m in ("plays", "duration_seconds") for q in (0.5, 0.9, 0.99)}
    for r in estimates:
        exact = [s[r["metric"]] for s in sessions]
        assert r["value"] in exact
        below, up_to = sum(v < r["value"] for v in exact), sum(v <= r["value"] for v in exact)
        assert below - 0.005 * len(exact) <= r["q"] * len(exact) <= up_to + 0.005 * len(exact)
