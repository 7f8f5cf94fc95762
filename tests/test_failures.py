"""Failure, rerun and layout cases: raw JSON folders, NULL keys, nested paths,
time zones and reruns.  All rows are made up for the test."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from encore.operators import star
from encore.operators.quality import DataQualityError
from encore.plans import lake, warehouse
from encore.schemas import LISTEN_EVENTS_SCHEMA, LOG_COLUMNS, SONG_RECORDS_SCHEMA, STAGING_EVENTS
from encore.session import scratch_folder
from encore.sources import landing

SONG = {"num_songs": 1, "artist_id": "A1", "artist_latitude": None, "artist_longitude": None,
        "artist_location": "Oslo", "artist_name": "Ana", "song_id": "S1", "title": "Blue",
        "duration": 200.4, "year": 2001}


def _log(ts, session=7, page="NextSong", user="1", song="Blue"):
    rec = dict.fromkeys(LOG_COLUMNS)
    rec.update(page=page, ts=ts, sessionId=session, userId=user, song=song, artist="Ana",
               length=200.4, level="free", firstName="F", lastName="L", gender="F")
    return rec


def _write_lines(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")


def test_lake_from_json_folders(spark, tmp_path):
    root = str(tmp_path / "in")
    _write_lines(f"{root}/song_data/A/B/C/TR1.json", [SONG])
    _write_lines(f"{root}/song_data/A/B/TR2.json", [dict(SONG, song_id="S2")])  # too shallow
    _write_lines(f"{root}/log_data/2018/11/2018-11-11-events.json",
                 [_log(1541903636796), _log(1541903636796), _log(1541903640000, page="Home")])
    report = {r["table_name"]: r["row_count"]
              for r in lake.run_lake_from_files(spark, root, str(tmp_path / "out")).collect()}
    assert report == {"songs": 1, "artists": 1, "users": 1, "time": 1, "songplays": 1}


def _events(spark, rows):
    full = []
    for r in rows:
        rec = dict.fromkeys(LISTEN_EVENTS_SCHEMA.names)
        rec.update(r, source_file="log_data/2018/11/x.json", file_time=dt.datetime(2018, 11, 12))
        full.append(tuple(rec[n] for n in LISTEN_EVENTS_SCHEMA.names))
    return spark.createDataFrame(full, LISTEN_EVENTS_SCHEMA)


def _songs(spark):
    return spark.createDataFrame([("T1", "A1", None, "Oslo", None, "Ana", 200.4, 1, "S1", "Blue",
                                   2001)], SONG_RECORDS_SCHEMA)


def test_null_ts_play_kept_by_lake_refused_by_warehouse(spark):
    events = _events(spark, [_log(None), _log(1541903636796)])
    fact = star.lake_songplays(events, star.lake_songs(_songs(spark)))
    assert fact.where(F.col("start_time").isNull()).count() == 1
    location = scratch_folder(spark, "null-ts")
    database = location.rsplit("/", 1)[-1].replace("-", "_")
    with pytest.raises(DataQualityError):
        warehouse.run_warehouse(spark, _songs(spark), events, database, location)


@pytest.mark.parametrize("bad", [{"sessionId": None}, {"userId": ""}])
def test_play_without_session_or_user_refused(spark, bad):
    events = _events(spark, [dict(_log(1541903636796), **bad)])
    location = scratch_folder(spark, "null-key")
    database = location.rsplit("/", 1)[-1].replace("-", "_")
    with pytest.raises(DataQualityError):
        warehouse.run_warehouse(spark, _songs(spark), events, database, location)


def test_warehouse_rerun_changes_nothing(spark):
    events = _events(spark, [_log(1541903636796), _log(1541903636796), _log(1546300799999, 8)])
    location = scratch_folder(spark, "rerun")
    database = location.rsplit("/", 1)[-1].replace("-", "_")
    first = warehouse.run_warehouse(spark, _songs(spark), events, database, location).collect()
    second = warehouse.run_warehouse(spark, _songs(spark), events, database).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert {r["table_name"]: r["row_count"] for r in first}["songplays"] == 3


def test_nested_path_is_extracted(spark):
    line = '{"a": {"b": [10, {"c": "deep"}]}, "artist": "x"}'
    lines = spark.createDataFrame([("log_data/2020/03/f.json", 1, line, dt.datetime(2020, 3, 2))],
                                  "path string, line_no bigint, line string, file_time timestamp")
    paths = ["$['a']['b'][1]['c']"] + ["$['missing']"] * (len(STAGING_EVENTS.columns) - 1)
    row = landing.check_lines(lines, STAGING_EVENTS, paths).first()
    assert row["artist"] == "deep" and row["reason"] is None


def test_results_do_not_depend_on_session_time_zone(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    rows = lake.calendar_parts(spark, root).orderBy("start_time").limit(3).collect()
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    for r in rows:
        assert r["hour"] == r["start_time"].hour


def test_warehouse_from_json_folders(spark, tmp_path):
    root = str(tmp_path / "in")
    _write_lines(f"{root}/song_data/A/B/C/TR1.json", [SONG])
    _write_lines(f"{root}/log_data/2018/11/2018-11-11-events.json",
                 [_log(1541903636796), _log(1541903636796), _log(1541903640000, page="Home")])
    location = scratch_folder(spark, "wh-files")
    database = location.rsplit("/", 1)[-1].replace("-", "_")
    report = {r["table_name"]: r["row_count"] for r in
              warehouse.run_warehouse_from_files(spark, root, database, location=location).collect()}
    assert report == {"songplays": 2, "users": 1, "songs": 1, "artists": 1, "time": 2}
    with open(f"{root}/log_data/2018/11/2018-11-12-events.json", "w") as fh:
        fh.write('{"page": "NextSong", "sessionId": "abc"}\n')
    with pytest.raises(DataQualityError, match="bad_type"):
        warehouse.run_warehouse_from_files(spark, root, database)


def test_month_refresh_leaves_other_partitions_untouched(spark, tmp_path):
    songs = star.lake_songs(_songs(spark))
    events = _events(spark, [_log(1541903636796), _log(1546300799999, 8)])  # Nov and Dec 2018
    lake.run_lake(spark, _songs(spark), events, str(tmp_path))

    def november():
        plays = lake.read_table(spark, str(tmp_path), "songplays").where("month = 11")
        return {r[0] for r in plays.select("_metadata.file_path").collect()}

    before = november()
    late = _events(spark, [_log(1546300000000, 9)])  # a late December play
    months = lake.refresh_months(spark, events, late, songs, str(tmp_path))
    assert [(r["year"], r["month"]) for r in months.collect()] == [(2018, 12)]
    assert november() == before
    assert lake.read_table(spark, str(tmp_path), "songplays").count() == 3
