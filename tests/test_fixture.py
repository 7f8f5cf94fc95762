"""Hand-made fixture: a few songs and log records that exercise each rule.

All names, ids and times below are made up for the test.
"""

import datetime as dt
import pytest
from pyspark.sql import functions as F

from encore.operators.quality import DataQualityError, not_empty
from encore.plans import lake, warehouse
from encore.schemas import LANDING_LINES_SCHEMA, LISTEN_EVENTS_SCHEMA, SONG_RECORDS_SCHEMA
from encore.sources import landing
from encore.sources.tables import landing_lines

SONGS = [  # track_id, artist_id, lat, location, lon, name, duration, num_songs, song_id, title, year
    ("T1", "A1", 59.91, "Oslo", 10.75, "Ana", 200.4, 1, "S1", "Blue", 2001),
    ("T1", "A1", 59.91, "Oslo", 10.75, "Ana", 200.4, 1, "S1", "Blue", 2001),
    ("T2", "A2", None, "", None, "Bo", 180.5, 1, "S2", "Blue", 0),
    ("T3", "A1", 60.39, "Bergen", 5.32, "Ana", 240.0, 1, "S3", "Red", 2001),
    ("T4", "A3", -33.5, None, -70.5, "Cy", 99.5, 1, "S4", "Été", 1999),
]

LOGS = [  # page, userId, level, sessionId, ts, song, artist, length
    ("NextSong", "1", "free", 7, 1541903636796, "Blue", "Ana", 200.4),
    ("NextSong", "1", "free", 7, 1541903636796, "Blue", "Ana", 200.4),
    ("NextSong", "1", "paid", 8, 1546300799999, "Red", "Ana", 239.6),
    ("NextSong", "2", "free", 9, 1609459200000, "Red", "Zed", 240.0),
    ("NextSong", "2", "free", 9, 1609459200500, "red", "Ana", 240.0),
    ("Home", "", "free", 10, 1541903640000, None, None, None),
    ("NextSong", "3", "paid", 11, 1582977600000, None, None, None),
    ("nextsong", "4", "free", 12, 1541903650000, "Blue", "Bo", 180.5),
]


def _event(page, user, level, session, ts, song, artist, length):
    row = dict.fromkeys(LISTEN_EVENTS_SCHEMA.names)
    row.update(source_file="log_data/2018/11/2018-11-11-events.json",
               file_time=dt.datetime(2018, 11, 12), page=page, userId=user, level=level,
               sessionId=session, ts=ts, song=song, artist=artist, length=length,
               firstName=f"First{user}", lastName=f"Last{user}", gender="F")
    return tuple(row[n] for n in LISTEN_EVENTS_SCHEMA.names)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    spark.createDataFrame(SONGS, SONG_RECORDS_SCHEMA).write.parquet(f"{root}/song_records.parquet")
    spark.createDataFrame([_event(*r) for r in LOGS], LISTEN_EVENTS_SCHEMA).write.parquet(
        f"{root}/listen_events.parquet")
    return root


def test_lake_counts(spark, golden):
    assert lake.lake_songs(spark, golden).count() == 4
    assert lake.lake_artists(spark, golden).count() == 4
    assert lake.lake_users(spark, golden).count() == 4
    fact = lake.lake_songplays(spark, golden)
    assert fact.count() == 6
    assert fact.where(F.col("song_id").isNull()).count() == 2
    assert lake.lake_time(spark, golden).count() == 5


def test_warehouse_counts_and_keys(spark, golden):
    star = warehouse.star_from_inputs(spark, golden)
    assert star["songplays"].count() == 8
    assert star["songplays"].where(F.col("songid").isNull()).count() == 3
    assert star["time"].count() == 8
    assert warehouse.warehouse_time_distinct(spark, golden).count() == 4
    dupes = {r["table_name"]: r["observed"] for r in
             warehouse.check_primary_key(spark, golden).collect()}
    assert dupes == {"songplays": 2, "users": 1, "songs": 0, "time": 2}
    durations = {r["songid"]: int(r["duration"]) for r in star["songs"].collect()}
    assert (durations["S1"], durations["S2"], durations["S4"]) == (200, 181, 100)


def test_play_id_and_calendar(spark, golden):
    keys = warehouse.play_key(spark, golden).where(F.col("ts") == 1541903636796).first()
    assert keys["key_text"] == "72018-11-11 02:33:56"
    assert keys["playid"] == "3f5db8d5fb51ac894dc6b3d36df6a28f"
    parts = {r["start_time"]: r for r in lake.calendar_parts(spark, golden).collect()}
    want = {  # start time: hour, day, ISO week, month, year, weekday (Sunday 1), weekday (Sunday 0)
        dt.datetime(2018, 11, 11, 2, 33, 56, 796000): (2, 11, 45, 11, 2018, 1, 0),
        dt.datetime(2018, 12, 31, 23, 59, 59, 999000): (23, 31, 1, 12, 2018, 2, 1),
        dt.datetime(2021, 1, 1, 0, 0): (0, 1, 53, 1, 2021, 6, 5),
        dt.datetime(2020, 2, 29, 12, 0): (12, 29, 9, 2, 2020, 7, 6),
    }
    for t, values in want.items():
        r = parts[t]
        assert (r["hour"], r["day"], r["week"], r["month"], r["year"], r["weekday_lake"],
                r["weekday_warehouse"]) == values


def test_bad_number_fails_conform(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([_event("NextSong", "abc", "free", 1, 1, "x", "y", 1.0)],
                          LISTEN_EVENTS_SCHEMA).write.parquet(f"{root}/listen_events.parquet")
    with pytest.raises(Exception, match="cannot load"):
        warehouse.conform_staging_types(spark, root).collect()


def test_blank_user_becomes_null(spark, golden):
    staged = warehouse.conform_staging_types(spark, golden).where(F.col("page") == "Home")
    assert staged.first()["userid"] is None


def test_not_empty_gate(spark):
    empty = spark.range(0)
    with pytest.raises(DataQualityError):
        not_empty({})
    from encore.operators.quality import gate
    with pytest.raises(DataQualityError):
        gate(not_empty({"users": empty}))


def _lines(spark, rows):
    stamped = [(p, n, line, dt.datetime(2020, 3, 2, 1, 0)) for p, n, line in rows]
    return spark.createDataFrame(stamped, LANDING_LINES_SCHEMA)


def test_scan_fails_fast_even_when_only_counting(spark):
    lines = _lines(spark, [("log_data/2020/03/2020-03-01-events.json", 1, '{"status": "200"}')])
    with pytest.raises(Exception):
        landing.scan_log_lines(lines, fail_fast=True).count()


def test_partition_values_keep_text(spark, tmp_path):
    root = str(tmp_path)
    rows = [("T9", "007", None, None, None, "Bond", 1.0, 1, "S9", "Nine", 2001),
            ("T8", None, None, None, None, "Anon", 2.0, 1, "S8", "Eight", None)]
    spark.createDataFrame(rows, SONG_RECORDS_SCHEMA).write.parquet(f"{root}/song_records.parquet")
    back = {r["song_id"]: r for r in lake.partition_roundtrip(spark, root).collect()}
    assert back["S9"]["artist_id"] == "007" and back["S9"]["year"] == 2001
    assert back["S8"]["artist_id"] is None and back["S8"]["year"] is None


def test_lake_rerun_changes_nothing(spark, golden):
    report = {r["table_name"]: (r["row_count"], r["distinct_keys"])
              for r in lake.lake_rebuild(spark, golden).collect()}
    assert report["songplays"] == (6, 5)
    assert report["songs"][0] == 4


def test_landing_table_reader(spark, tmp_path):
    root = str(tmp_path)
    _lines(spark, [("song_data/A/B/C/T1.json", 1, "{}")]).write.parquet(
        f"{root}/landing_lines.parquet")
    assert landing_lines(spark, root).count() == 1
