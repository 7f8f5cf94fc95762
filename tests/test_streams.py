"""The streaming jobs over log files that land in year and month folders.

All songs, listeners and plays here are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from encore.operators import star
from encore.schemas import LOG_COLUMNS, SONG_RECORDS_SCHEMA
from encore.streaming import jobs

HOUR = 3_600_000
START = 1_541_030_400_000  # 2018-11-01 00:00 UTC


def play(ts, user="7", session=1, page="NextSong", song="Blue Tram", length=200.0):
    record = dict.fromkeys(LOG_COLUMNS)
    record.update(ts=ts, userId=user, sessionId=session, page=page, level="paid", status=200)
    if page == "NextSong":
        record.update(song=song, artist="The Examples", length=length)
    return record


@pytest.fixture
def log_tree(tmp_path):
    def land(name, *records):
        path = tmp_path / "log_data" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(json.dumps(r) + "\n" for r in records))
    return land, str(tmp_path / "log_data"), str(tmp_path / "output"), str(tmp_path / "checkpoint")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_plays_of_the_log_tree_are_appended_once(spark, log_tree):
    land, folder, output, checkpoint = log_tree
    song = ("T1", "A1", None, None, None, "The Examples", 200.0, 1, "S1", "Blue Tram", 2001)
    songs = star.stage_songs(spark.createDataFrame([song], SONG_RECORDS_SCHEMA))
    land("2018/11/2018-11-01-events.json", play(START), play(START + 1000, page="Home"))
    run(jobs.start_incremental_plays(spark, folder, songs, output, checkpoint))
    land("2018/12/2018-12-01-events.json", play(START + 30 * 24 * HOUR, song="Unlisted"))
    for _ in range(2):  # the second restart finds no new file
        run(jobs.start_incremental_plays(spark, folder, songs, output, checkpoint))
    rows = spark.read.parquet(output).orderBy("start_time").collect()
    assert [(r["userid"], r["songid"]) for r in rows] == [(7, "S1"), (7, None)]


def test_records_carry_the_file_they_came_in(spark, log_tree):
    land, folder, output, checkpoint = log_tree
    land("2018/11/a.json", play(START))
    land("2018/11/b.json", {**play(START), "source_file": "relayed.json"})
    run(jobs._start(jobs.read_records(spark, folder), output, checkpoint, "files"))
    rows = spark.read.parquet(output).orderBy("source_file").collect()
    assert rows[0]["source_file"].endswith("log_data/2018/11/a.json")
    assert rows[1]["source_file"] == "relayed.json"
    assert all(r["file_time"] is not None for r in rows)


def test_distinct_records_survive_a_restart(spark, log_tree):
    land, folder, output, checkpoint = log_tree
    land("2018/11/a.json", play(START), play(START))
    run(jobs.start_distinct_records(spark, folder, output, checkpoint))
    land("2018/11/replayed.json", play(START), play(START + 1))
    run(jobs.start_distinct_records(spark, folder, output, checkpoint))
    assert sorted(r["ts"] for r in spark.read.parquet(output).collect()) == [START, START + 1]


def test_late_records_update_their_session(spark, log_tree):
    land, folder, output, checkpoint = log_tree
    land("2018/11/a.json", play(START + 5000), play(START + 9000, length=None), play(START + 9500, page="Logout"))
    run(jobs.start_session_summaries(spark, folder, output, checkpoint))
    land("2018/11/late.json", play(START + 1000, song="Red Tram", length=50.5))
    run(jobs.start_session_summaries(spark, folder, output, checkpoint))
    row, = jobs.latest_sessions(spark, output).withColumn(
        "span", F.unix_millis("ended") - F.unix_millis("started")).collect()
    assert (row["records"], row["plays"], row["songs"], row["listen_seconds"], row["logged_out"]) == (
        4, 3, 2, 250.5, True)
    assert row["span"] == 8500


def test_open_hours_are_published_and_very_late_records_dropped(spark, log_tree):
    land, folder, output, checkpoint = log_tree
    land("2018/11/a.json", play(START), play(START + 50 * HOUR))
    run(jobs.start_hourly_plays(spark, folder, output, checkpoint))
    land("2018/11/b.json", play(START + 50 * HOUR + 1, user="8"), play(START + 49 * HOUR), play(START + 1))
    run(jobs.start_hourly_plays(spark, folder, output, checkpoint))
    counts = {(r["h"] - START) // HOUR: (r["plays"], r["listeners_estimate"]) for r in
              jobs.current_hours(spark, output).withColumn("h", F.unix_millis("hour_start")).collect()}
    assert counts == {0: (1, 1), 49: (1, 1), 50: (2, 2)}
