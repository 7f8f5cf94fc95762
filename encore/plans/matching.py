"""How well plays link to the catalogue, under each profile's rule and a tolerant one.

The tolerant match works on distinct ``(song, artist, length)`` tuples: the
catalogue lookup, the Unicode normalization (a small Python helper, Spark has
no NFC function) and the choice among ties all run once per distinct tuple,
and plays pick up the result with one equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.casting import round_whole
from encore.functions.text import normalize_match_text, strip_lower
from encore.functions.time import lake_start_time
from encore.operators import star
from encore.operators.plays import filter_plays
from encore.sources import tables

_PLAY_KEY = ["sessionId", "itemInSession", "ts"]


def _title_keys(songs: DataFrame) -> DataFrame:
    return songs.select(F.col("title").alias("_t")).where(F.col("_t").isNotNull()).distinct()


def _exact_keys(songs: DataFrame) -> DataFrame:
    return songs.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a"),
                        round_whole("duration").alias("_d")).where(
        F.col("_t").isNotNull() & F.col("_a").isNotNull() & F.col("_d").isNotNull()).distinct()


def song_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of plays with a title match and with an exact (warehouse) match.

    Both lookups join against distinct keys, so a play is counted once however
    many catalogue rows share its title.
    """
    plays = filter_plays(tables.listen_events(spark, root)).where(F.col("ts").isNotNull())
    songs = tables.song_records(spark, root)
    titles = _title_keys(songs).withColumn("_tm", F.lit(True))
    exact = _exact_keys(songs).withColumn("_em", F.lit(True))
    j = plays.join(titles, plays["song"] == titles["_t"], "left").drop("_t")
    j = j.join(exact, (j["song"] == exact["_t"]) & (j["artist"] == exact["_a"])
               & (round_whole(j["length"]) == exact["_d"]), "left")
    out = j.groupBy(F.to_date(lake_start_time("ts")).alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("_tm").isNotNull()).alias("title_matched"),
        F.count_if(F.col("_em").isNotNull()).alias("exact_matched"))
    return out.select("play_date", "plays", "title_matched", "exact_matched",
                      (F.col("title_matched") / F.col("plays")).cast("double").alias("title_rate"),
                      (F.col("exact_matched") / F.col("plays")).cast("double").alias("exact_rate"))


SONG_MATCH_RATE_SQL = """
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL),
t AS (SELECT DISTINCT title FROM song_records WHERE title IS NOT NULL),
e AS (SELECT DISTINCT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS d FROM song_records
      WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL),
m AS (SELECT CAST(epoch_ms(p.ts) AS DATE) AS play_date, t.title IS NOT NULL AS tm, e.title IS NOT NULL AS em
      FROM p LEFT JOIN t ON p.song = t.title
      LEFT JOIN e ON p.song = e.title AND p.artist = e.artist_name
                 AND CAST(round(p.length) AS DECIMAL(18,0)) = e.d)
SELECT play_date, count(*) AS plays, count(*) FILTER (WHERE tm) AS title_matched,
       count(*) FILTER (WHERE em) AS exact_matched,
       CAST(count(*) FILTER (WHERE tm) AS DOUBLE) / count(*) AS title_rate,
       CAST(count(*) FILTER (WHERE em) AS DOUBLE) / count(*) AS exact_rate
FROM m GROUP BY 1
"""


def profile_match_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per play key: songs the lake rule and the warehouse rule match, and how they compare."""
    plays = filter_plays(tables.listen_events(spark, root)).where(F.col("ts").isNotNull()).select(
        *_PLAY_KEY, "song", "artist", "length")
    songs = tables.song_records(spark, root)
    lake = star.title_matches(plays, star.lake_songs(songs)).select(
        *_PLAY_KEY, "song_id", F.lit(True).alias("_l"), F.lit(False).alias("_w"))
    wh = star.exact_matches(plays, songs).select(
        *_PLAY_KEY, "song_id", F.lit(False).alias("_l"), F.lit(True).alias("_w"))
    per_song = lake.unionByName(wh).groupBy(*_PLAY_KEY, "song_id").agg(
        F.bool_or("_l").alias("_l"), F.bool_or("_w").alias("_w"))
    has_song = F.col("song_id").isNotNull()
    out = per_song.groupBy(*_PLAY_KEY).agg(
        F.count_if(has_song & F.col("_l")).alias("lake_matches"),
        F.count_if(has_song & F.col("_w")).alias("warehouse_matches"),
        F.count_if(has_song & F.col("_l") & F.col("_w")).alias("_shared"))
    lm, wm = F.col("lake_matches"), F.col("warehouse_matches")
    outcome = (F.when((lm > 0) & (wm > 0) & (F.col("_shared") > 0), "both")
               .when((lm > 0) & (wm > 0), "disagree")
               .when(lm > 0, "lake_only").when(wm > 0, "warehouse_only").otherwise("neither"))
    return out.select(*_PLAY_KEY, "lake_matches", "warehouse_matches", outcome.alias("outcome"))


PROFILE_MATCH_DIFF_SQL = """
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
l AS (SELECT p.sessionId, p.itemInSession, p.ts, s.song_id FROM p LEFT JOIN s ON p.song = s.title),
w AS (SELECT p.sessionId, p.itemInSession, p.ts, r.song_id FROM p LEFT JOIN song_records r
      ON p.song = r.title AND p.artist = r.artist_name
     AND CAST(round(p.length) AS DECIMAL(18,0)) = CAST(round(r.duration) AS DECIMAL(18,0))),
k AS (SELECT DISTINCT sessionId, itemInSession, ts FROM p),
lm AS (SELECT sessionId, itemInSession, ts, count(DISTINCT song_id) AS n FROM l GROUP BY ALL),
wm AS (SELECT sessionId, itemInSession, ts, count(DISTINCT song_id) AS n FROM w GROUP BY ALL),
sh AS (SELECT sessionId, itemInSession, ts, count(DISTINCT song_id) AS n FROM
       (SELECT * FROM l WHERE song_id IS NOT NULL INTERSECT SELECT * FROM w WHERE song_id IS NOT NULL)
       GROUP BY ALL)
SELECT k.sessionId, k.itemInSession, k.ts, coalesce(lm.n, 0) AS lake_matches,
       coalesce(wm.n, 0) AS warehouse_matches,
       CASE WHEN coalesce(lm.n, 0) > 0 AND coalesce(wm.n, 0) > 0 AND coalesce(sh.n, 0) > 0 THEN 'both'
            WHEN coalesce(lm.n, 0) > 0 AND coalesce(wm.n, 0) > 0 THEN 'disagree'
            WHEN coalesce(lm.n, 0) > 0 THEN 'lake_only'
            WHEN coalesce(wm.n, 0) > 0 THEN 'warehouse_only' ELSE 'neither' END AS outcome
FROM k
LEFT JOIN lm ON k.sessionId IS NOT DISTINCT FROM lm.sessionId
 AND k.itemInSession IS NOT DISTINCT FROM lm.itemInSession AND k.ts = lm.ts
LEFT JOIN wm ON k.sessionId IS NOT DISTINCT FROM wm.sessionId
 AND k.itemInSession IS NOT DISTINCT FROM wm.itemInSession AND k.ts = wm.ts
LEFT JOIN sh ON k.sessionId IS NOT DISTINCT FROM sh.sessionId
 AND k.itemInSession IS NOT DISTINCT FROM sh.itemInSession AND k.ts = sh.ts
"""


def normalized_matches(plays: DataFrame, songs: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Best catalogue song per distinct (song, artist, length) under the tolerant rule.

    Text is NFC-normalized, trimmed and lower-cased; durations must differ by
    less than ``tolerance`` seconds.  Among several candidates the smallest
    duration difference wins, then the smallest song id.
    """
    tuples = plays.select("song", "artist", "length").where(
        F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull()
    ).distinct().withColumn("_ns", normalize_match_text("song")).withColumn(
        "_na", normalize_match_text("artist"))
    cat = songs.select("song_id", "title", "artist_name", "duration", "artist_id").where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).distinct().select("song_id", "artist_id", "duration",
                        normalize_match_text("title").alias("_nt"),
                        normalize_match_text("artist_name").alias("_nn"))
    cand = tuples.join(cat, (tuples["_ns"] == cat["_nt"]) & (tuples["_na"] == cat["_nn"])
                       & (F.abs(tuples["length"] - cat["duration"]) < tolerance))
    best = cand.groupBy("song", "artist", "length").agg(F.min(F.struct(
        F.abs(F.col("length") - F.col("duration")).alias("diff"), F.col("song_id").alias("song_id"),
        F.col("artist_id").alias("artist_id"))).alias("_best"))
    return best.select(F.col("song").alias("_song"), F.col("artist").alias("_artist"),
                       F.col("length").alias("_length"), F.col("_best.song_id").alias("song_id"),
                       F.col("_best.artist_id").alias("artist_id"))


def plays_matched_normalized(spark: SparkSession, root: str) -> DataFrame:
    """One row per play with the song it matches ignoring case, outer blanks and sub-second drift."""
    plays = filter_plays(tables.listen_events(spark, root)).select(
        "sessionId", "itemInSession", "ts", "userId", "song", "artist", "length")
    best = normalized_matches(plays, tables.song_records(spark, root))
    j = plays.join(best, (plays["song"] == best["_song"]) & (plays["artist"] == best["_artist"])
                   & (plays["length"] == best["_length"]), "left")
    return j.select("sessionId", "itemInSession", "ts", "userId", "song_id", "artist_id")


_NORM_SQL = "lower(regexp_replace(nfc_normalize({c}), '^\\s+|\\s+$', '', 'g'))"

PLAYS_MATCHED_NORMALIZED_SQL = f"""
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
s AS (SELECT DISTINCT song_id, title, artist_name, duration, artist_id FROM song_records
      WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL),
c AS (SELECT DISTINCT song, artist, length FROM p
      WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL),
m AS (SELECT c.song, c.artist, c.length, s.song_id, s.artist_id,
             row_number() OVER (PARTITION BY c.song, c.artist, c.length
                                ORDER BY abs(c.length - s.duration), s.song_id, s.artist_id) AS r
      FROM c JOIN s ON {_NORM_SQL.format(c='c.song')} = {_NORM_SQL.format(c='s.title')}
       AND {_NORM_SQL.format(c='c.artist')} = {_NORM_SQL.format(c='s.artist_name')}
       AND abs(c.length - s.duration) < 1)
SELECT p.sessionId, p.itemInSession, p.ts, p.userId, m.song_id, m.artist_id
FROM p LEFT JOIN (SELECT * FROM m WHERE r = 1) m
  ON p.song = m.song AND p.artist = m.artist AND p.length = m.length
"""


def unmatched_song_titles(spark: SparkSession, root: str) -> DataFrame:
    """Played (song, artist) whose title is not in the catalogue, with reach and a near-title hint."""
    plays = filter_plays(tables.listen_events(spark, root)).where(F.col("song").isNotNull())
    songs = tables.song_records(spark, root)
    missing = plays.join(_title_keys(songs), plays["song"] == F.col("_t"), "left_anti")
    groups = missing.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId").rlike(r"\S"), F.col("userId"))).alias("listeners"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    near = songs.select(strip_lower("title").alias("_nt")).where(F.col("_nt").isNotNull()).distinct()
    j = groups.join(near, strip_lower(groups["song"]) == near["_nt"], "left")
    return j.select("song", "artist", "plays", "listeners",
                    lake_start_time("_first").alias("first_played"),
                    lake_start_time("_last").alias("last_played"),
                    F.col("_nt").isNotNull().alias("near_title"))


UNMATCHED_SONG_TITLES_SQL = """
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL
           AND song NOT IN (SELECT title FROM song_records WHERE title IS NOT NULL)),
n AS (SELECT DISTINCT lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS nt FROM song_records
      WHERE title IS NOT NULL)
SELECT song, artist, count(*) AS plays,
       count(DISTINCT CASE WHEN regexp_matches(userId, '\\S') THEN userId END) AS listeners,
       epoch_ms(min(ts)) AS first_played, epoch_ms(max(ts)) AS last_played,
       bool_or(nt IS NOT NULL) AS near_title
FROM p LEFT JOIN n ON lower(regexp_replace(p.song, '^\\s+|\\s+$', '', 'g')) = n.nt
GROUP BY song, artist
"""
