"""Plan shape: the play filter reaches the Parquet scan, reads are pruned, no Python
runs row by row in the main reports, and no Cartesian product appears."""

import os

import pytest

from encore.operators import star
from encore.plans import journeys, lake, reports, warehouse


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [lake.lake_songplays, warehouse.warehouse_songplays,
                                reports.daily_active_users, reports.top_songs_per_day,
                                reports.session_summary, journeys.sessions_by_gap,
                                journeys.next_song_transitions, lake.lake_time])
def test_no_python_and_no_cartesian(spark, fn):
    plan = _plan(fn(spark, _root()))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_play_filter_reaches_scan(spark):
    plan = _plan(lake.lake_songplays(spark, _root()))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "listen_events" in line]
    assert scan and "EqualTo(page,NextSong)" in scan[0]


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(lake.lake_users(spark, _root()))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "userAgent" not in scan.split("ReadSchema")[-1]
    assert "firstName" in scan.split("ReadSchema")[-1]


def test_top_songs_limits_before_shuffle(spark):
    plan = _plan(reports.top_songs_per_day(spark, _root()))
    assert "WindowGroupLimit" in plan


def test_plays_are_not_sorted_to_find_their_songs(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large catalogue
    try:
        plays = spark.createDataFrame([("Blue", 1), ("Blue", 2), ("Red", 3), (None, 4)], "song string, n int")
        songs = spark.createDataFrame([("Blue", "S1", "A1"), ("Blue", "S2", "A1")], "title string, song_id string, artist_id string")
        matched = star.title_matches(plays, songs)
        assert "SortMergeJoin" not in matched._jdf.queryExecution().toString()
        assert sorted((r["n"], r["song_id"] or "") for r in matched.collect()) == [
            (1, "S1"), (1, "S2"), (2, "S1"), (2, "S2"), (3, ""), (4, "")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
