"""Properties over generated plays and songs (all values made up by the generator):
results do not depend on partitioning, no join loses a play, and the lake fact is
the same with or without joining the time dimension."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.operators import star
from encore.schemas import LISTEN_EVENTS_SCHEMA, SONG_RECORDS_SCHEMA
from tests.compare import spark_rows

TITLES = ["Blue", "Red", "red", "Blue ", "Été", None]
ARTISTS = ["Ana", "Bo", None]

song = st.tuples(st.sampled_from(["T1", "T2", "T3"]), st.sampled_from(["A1", "A2"]),
                 st.sampled_from(ARTISTS), st.sampled_from([180.5, 200.4, 99.5]),
                 st.sampled_from(["S1", "S2", "S3"]), st.sampled_from(TITLES),
                 st.sampled_from([0, 2001]))
play = st.tuples(st.sampled_from(["NextSong", "Home", "nextsong"]),
                 st.sampled_from(["1", "2", ""]), st.sampled_from(["free", "paid"]),
                 st.integers(1, 3), st.integers(1_541_903_636_000, 1_541_903_999_999),
                 st.sampled_from(TITLES), st.sampled_from(ARTISTS),
                 st.sampled_from([180.4, 200.4, 240.0, None]))


def _frames(spark, songs, plays):
    s = spark.createDataFrame(
        [(t, a, None, "Oslo", None, n, d, 1, sid, title, y) for t, a, n, d, sid, title, y in songs],
        SONG_RECORDS_SCHEMA)
    rows = []
    for page, user, level, session, ts, title, artist, length in plays:
        rec = dict.fromkeys(LISTEN_EVENTS_SCHEMA.names)
        rec.update(source_file="log_data/x.json", page=page, userId=user, level=level,
                   sessionId=session, ts=ts, song=title, artist=artist, length=length,
                   userAgent=string.ascii_letters[:5], location="Oslo, NO")
        rows.append(tuple(rec[n] for n in LISTEN_EVENTS_SCHEMA.names))
    return s, spark.createDataFrame(rows, LISTEN_EVENTS_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(song, min_size=1, max_size=8), st.lists(play, min_size=1, max_size=15))
def test_profiles_are_partitioning_independent_and_lossless(spark, songs, plays):
    s, e = _frames(spark, songs, plays)
    one = spark_rows(star.lake_songplays(e.repartition(1), star.lake_songs(s.repartition(1))))
    many = spark_rows(star.lake_songplays(e.repartition(5), star.lake_songs(s.repartition(3))))
    assert one == many

    n_plays = e.where(F.col("page") == "NextSong").count()
    p = e.where(F.col("page") == "NextSong").withColumn("_id", F.monotonically_increasing_id())
    by_title = star.title_matches(p, star.lake_songs(s))
    assert by_title.select("_id").distinct().count() == n_plays
    exact = star.exact_matches(p, s)
    assert exact.select("_id").distinct().count() == n_plays

    fact = star.lake_songplays(e, star.lake_songs(s))
    time = star.lake_time(e).select("start_time", F.col("year").alias("ty"),
                                    F.col("month").alias("tm"))
    joined = fact.join(time, "start_time", "left")
    assert joined.where(F.col("start_time").isNotNull()
                        & ((F.col("year") != F.col("ty")) | (F.col("month") != F.col("tm")))).count() == 0
