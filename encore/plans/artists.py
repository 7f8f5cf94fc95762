"""Reports by reported artist: royalties, regional shares and catalogue coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import normalize_match_text, strip_lower
from encore.functions.time import lake_start_time
from encore.operators.plays import clean_plays
from encore.plans.reports import state_of
from encore.sources import tables


def artist_royalty_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's share of a month's paid listening, from one pool and listener by listener.

    A listener's seconds are added up per artist before anything else, so very active
    listeners and popular artists weigh little in the later steps.
    """
    plays = clean_plays(tables.listen_events(spark, root), need_user=True).where(
        (F.col("level") == "paid") & (F.col("length") > 0) & (F.col("length") < F.lit(float("inf"))))
    start = lake_start_time("ts")
    own = plays.groupBy(F.year(start).alias("year"), F.month(start).alias("month"), "userId",
                        strip_lower("artist").alias("artist")).agg(F.sum("length").alias("seconds"))
    part = F.col("seconds") / F.sum("seconds").over(Window.partitionBy("year", "month", "userId"))
    artists = own.withColumn("part", part).groupBy("year", "month", "artist").agg(
        F.sum("seconds").alias("listen_seconds"), F.sum("part").alias("parts"))
    months = own.groupBy("year", "month").agg(F.sum("seconds").alias("all_seconds"), F.count_distinct("userId").alias("listeners"))
    return artists.join(months, ["year", "month"]).select(
        "year", "month", "artist", "listen_seconds", (F.col("listen_seconds") / F.col("all_seconds")).alias("pool_share"),
        (F.col("parts") / F.col("listeners")).alias("listener_share"))


_ARTIST = r"lower(regexp_replace(artist, '^\s+|\s+$', '', 'g'))"

ARTIST_ROYALTY_SHARES_SQL = f"""
WITH own AS (SELECT year(epoch_ms(ts)) AS year, month(epoch_ms(ts)) AS month, userId, {_ARTIST} AS artist, sum(length) AS s
             FROM (SELECT DISTINCT * FROM listen_events)
             WHERE page = 'NextSong' AND level = 'paid' AND ts IS NOT NULL AND regexp_matches(userId, '\\S')
               AND isfinite(length) AND length > 0 GROUP BY ALL),
listeners AS (SELECT year, month, userId, sum(s) AS s FROM own GROUP BY ALL),
months AS (SELECT year, month, sum(s) AS s, count(*) AS n FROM listeners GROUP BY ALL)
SELECT o.year, o.month, o.artist, sum(o.s) AS listen_seconds, sum(o.s) / any_value(m.s) AS pool_share,
       sum(o.s / l.s) / any_value(m.n) AS listener_share
FROM own o JOIN listeners l USING (year, month, userId) JOIN months m ON o.year = m.year AND o.month = m.month
GROUP BY o.year, o.month, o.artist
"""


def artist_play_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Plays per state and artist, with the artist's share of the state's plays."""
    plays = clean_plays(tables.listen_events(spark, root)).groupBy(
        state_of().alias("state"), strip_lower("artist").alias("artist")).agg(F.count(F.lit(1)).alias("plays"))
    return plays.withColumn("share", F.col("plays") / F.sum("plays").over(Window.partitionBy("state")))


ARTIST_PLAY_SHARE_BY_STATE_SQL = f"""
SELECT state, artist, count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM (SELECT CASE WHEN contains(location, ', ') THEN trim(split_part(regexp_extract(location, '^.*, (.*)$', 1), '-', 1)) END AS state,
             {_ARTIST} AS artist
      FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' AND ts IS NOT NULL)
GROUP BY state, artist
"""


def catalogue_coverage_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Per artist, how many of the played titles the catalogue has, as written and normalized.

    Plays are counted per reported song and artist first; names are normalized once for each.
    """
    plays = clean_plays(tables.listen_events(spark, root), need_song=True, need_artist=True)
    songs = tables.song_records(spark, root).select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    names = ("song", "artist")
    played = plays.groupBy(*names).agg(F.count(F.lit(1)).alias("plays")).join(
        songs.withColumn("exact", F.lit(1)), list(names), "left")
    plain = [normalize_match_text(c).alias(c) for c in names]
    titles = played.select(*plain, "plays", F.coalesce("exact", F.lit(0)).alias("exact")).groupBy(*names).agg(
        F.sum("plays").alias("plays"), F.max("exact").alias("exact"))
    known = songs.select(*plain).distinct().withColumn("normalized", F.lit(1))
    counts = titles.join(known, list(names), "left").groupBy("artist").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("titles"), F.sum("exact").cast("long").alias("exact_titles"),
        F.count("normalized").alias("normalized_titles"))
    return counts.select("*", (F.col("exact_titles") / F.col("titles")).alias("exact_share"),
                         (F.col("normalized_titles") / F.col("titles")).alias("normalized_share"))


def _plain_sql(column: str) -> str:
    return rf"lower(regexp_replace(nfc_normalize({column}), '^\s+|\s+$', '', 'g'))"


CATALOGUE_COVERAGE_BY_ARTIST_SQL = f"""
WITH p AS (SELECT song, artist, {_plain_sql('song')} AS s, {_plain_sql('artist')} AS a FROM (SELECT DISTINCT * FROM listen_events)
           WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL),
t AS (SELECT a, s, count(*) AS plays,
             bool_or((song, artist) IN (SELECT (title, artist_name) FROM song_records WHERE title IS NOT NULL AND artist_name IS NOT NULL)) AS e,
             bool_or((s, a) IN (SELECT ({_plain_sql('title')}, {_plain_sql('artist_name')}) FROM song_records
                                WHERE title IS NOT NULL AND artist_name IS NOT NULL)) AS n
      FROM p GROUP BY a, s)
SELECT a AS artist, sum(plays) AS plays, count(*) AS titles, count(*) FILTER (WHERE e) AS exact_titles,
       count(*) FILTER (WHERE n) AS normalized_titles, count(*) FILTER (WHERE e) / count(*) AS exact_share,
       count(*) FILTER (WHERE n) / count(*) AS normalized_share
FROM t GROUP BY a
"""
