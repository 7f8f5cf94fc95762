"""Plays at the same time, feedback and published plays on small logs.

All names, ids and times are made up for the test.
"""

import datetime as dt
import os

import pytest

from encore.plans import anonymous, playback
from encore.schemas import LISTEN_EVENTS_SCHEMA
from tests.compare import assert_same, spark_rows

NOON = 1_541_937_600_000  # 2018-11-11 12:00 UTC
MINUTE = 60_000
HOUR = 60 * MINUTE


def log(spark, tmp_path, *records):
    """A folder of tables whose log holds these records, with other fields missing."""
    rows = [tuple((dict.fromkeys(LISTEN_EVENTS_SCHEMA.names) | {
        "source_file": "x", "file_time": dt.datetime(2018, 11, 12), "page": "NextSong"} | r).values()) for r in records]
    spark.createDataFrame(rows, LISTEN_EVENTS_SCHEMA).write.parquet(f"{tmp_path}/listen_events.parquet")
    return str(tmp_path)


def song(ts, seconds, **others):
    return {"ts": ts, "length": float(seconds), **others}


def at(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None).isoformat()


def test_peaks_of_long_touching_and_repeated_plays(spark, tmp_path):
    root = log(spark, tmp_path,
               song(NOON - MINUTE, 3 * 3600),                      # runs through two hours in which nothing begins
               song(NOON + 5, 60), song(NOON + 5, 60),             # one record delivered twice
               song(NOON + 5 + MINUTE, 10),                        # begins as the one before ends
               song(NOON + 4 * HOUR - 10_000, 10),                 # ends with its hour
               song(NOON, float("nan")), song(NOON, 0), song(NOON, float("inf")), song(None, 5))
    found = playback.peak_concurrent_plays(spark, root)
    assert spark_rows(found) == [
        (at(NOON - HOUR), 1, 1, at(NOON - MINUTE)), (at(NOON), 2, 2, at(NOON + 5)), (at(NOON + HOUR), 0, 1, at(NOON + HOUR)),
        (at(NOON + 2 * HOUR), 0, 1, at(NOON + 2 * HOUR)), (at(NOON + 3 * HOUR), 1, 1, at(NOON + 4 * HOUR - 10_000))]
    assert_same(found, playback.PEAK_CONCURRENT_PLAYS_SQL, root)


def test_shared_accounts_across_hours_and_within_sessions(spark, tmp_path):
    def play(user, session, ts, seconds, **others):
        return song(ts, seconds, userId=user, sessionId=session, **others)

    root = log(spark, tmp_path,
               play("a", 1, NOON - MINUTE, 120), play("a", 2, NOON - 30_000, 60.5), play("a", 3, NOON, 1), play("a", 3, NOON + HOUR, 9),
               play("b", 1, NOON, 100), play("b", 1, NOON + 5, 100),           # one session over itself
               play("c", 1, NOON, 60), play("c", 2, NOON + MINUTE, 60),        # one after the other
               play("d", 1, NOON, 10, song="x"), play("d", 1, NOON, 10, song="y"), play("d", 2, NOON + 9_999, 10),
               play(" ", 1, NOON, 10), play(" ", 2, NOON, 10), play("e", None, NOON, 10), play("e", 1, NOON, 10))
    found = playback.shared_accounts(spark, root)
    assert spark_rows(found) == [("a", 4, 3, 60.5, 3), ("d", 3, 3, 0.001, 2)]
    assert_same(found, playback.SHARED_ACCOUNTS_SQL, root)


def test_feedback_goes_to_the_play_before_it(spark, tmp_path):
    def record(item, page="NextSong", name=None, **others):
        return {"userId": "a", "sessionId": 1, "itemInSession": item, "page": page, "song": name, "artist": "Ana"} | others

    root = log(spark, tmp_path,
               record(0, "Thumbs Up"), record(1, name="Blue"), record(1, name=" BLUE"), record(1, name="Red"), record(1, "Thumbs Down"),
               record(2, "Thumbs Up"), record(2, name=None), record(2999, "Add to Playlist"), record(3000, "Thumbs Up", userId="b"))
    found = playback.song_feedback(spark, root)
    assert spark_rows(found) == [("blue", "ana", 2, 1, 0, 0), ("red", "ana", 1, 1, 0, 0), (None, "ana", 1, 0, 0, 1)]
    assert_same(found, playback.SONG_FEEDBACK_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_anonymous_plays_match_reference_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(anonymous.anonymous_plays(spark, root).drop("listener"), anonymous.ANONYMOUS_PLAYS_SQL, root)


def test_pseudonyms_depend_on_the_secret_alone(spark, tmp_path):
    records = [song(NOON + i, 9, userId=u) for i, u in enumerate(("1", "1", "2", "01", " "))]
    events = spark.read.parquet(f"{log(spark, tmp_path, *records)}/listen_events.parquet")

    def listeners(secret):
        return sorted(r["listener"] for r in anonymous.anonymize_plays(events, secret).collect())

    first = listeners(b"made up")
    assert len(first) == 4 and len(set(first)) == 3 and first == listeners(b"made up")
    assert not set(first) & set(listeners(b"another"))
    assert "made up" not in anonymous.anonymize_plays(events, b"made up")._jdf.queryExecution().toString()
