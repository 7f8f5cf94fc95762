"""What plays at the same time: load per hour, shared accounts, and feedback on the song that plays.

A play runs from its ``ts`` for ``length`` seconds, its end not included.  Times are whole
microseconds, so sums and comparisons do not depend on the order of rows.  Every play is
cut at full hours, and each hour is worked on by itself: no task holds a whole account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.casting import has_text
from encore.functions.text import strip_lower
from encore.functions.time import lake_start_time
from encore.operators.plays import PLAY_PAGE, clean_plays
from encore.operators.sequences import HOUR_MS, bucketed, running_max
from encore.sources import tables

HOUR_US = HOUR_MS * 1000
FEEDBACK = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def _running_plays(plays: DataFrame) -> DataFrame:
    """Plays of a finite length above 0, with the microseconds ``begins`` and ``ends``."""
    begins = F.col("ts") * 1000
    lasts = F.greatest(F.round(F.col("length") * 1_000_000).cast("long"), F.lit(1))
    return plays.where((F.col("length") > 0) & (F.col("length") < F.lit(float("inf")))).withColumns(
        {"begins": begins, "ends": begins + lasts})


def _full(time: Column, unit: int) -> Column:
    """``time`` rounded down to a multiple of ``unit``."""
    return time - F.pmod(time, F.lit(unit))


_RUNNING_SQL = """
SELECT *, ts * 1000 AS b, ts * 1000 + greatest(CAST(round(length * 1000000) AS BIGINT), 1) AS e
FROM (SELECT DISTINCT * FROM listen_events)
WHERE page = 'NextSong' AND ts IS NOT NULL AND isfinite(length) AND length > 0"""


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """The most songs playing at once in each UTC hour, and the first moment of that many.

    Starts and ends are added up per millisecond first, so an hour's running count goes over
    3.6 million rows at most, however many people listen.
    """
    plays = _running_plays(clean_plays(tables.listen_events(spark, root)))
    over = F.ceil(F.col("ends") / 1000).cast("long")  # the first whole millisecond without the play

    def change(at: Column, by: int, started: int) -> Column:
        return F.struct(at.alias("at"), F.lit(by).alias("by"), F.lit(started).alias("started"))

    changes = plays.select(F.inline(F.array(
        change(F.col("ts"), 1, 1), change(over, -1, 0),
        change(_full(F.col("ts"), HOUR_MS), 0, 0), change(_full(over, HOUR_MS), 0, 0))))
    moments = changes.groupBy("at").agg(F.sum("by").alias("by"), F.sum("started").alias("started")).withColumn(
        "hour", _full(F.col("at"), HOUR_MS))
    inside = Window.partitionBy("hour").orderBy("at")
    hours = moments.withColumn("playing", F.sum("by").over(inside)).groupBy("hour").agg(
        F.sum("started").alias("plays_started"), F.sum("by").alias("by"),
        F.max(F.struct("playing", (-F.col("at")).alias("at"))).alias("peak"))
    # One row per hour: what still plays from earlier hours, and the hours in which nothing begins or ends.
    in_turn = Window.orderBy("hour")
    hours = hours.withColumn("after", F.sum("by").over(in_turn)).withColumn("next", F.lead("hour").over(in_turn))
    quiet = F.when((F.col("after") > 0) & (F.col("next") > F.col("hour") + HOUR_MS), F.transform(
        F.sequence(F.col("hour") + HOUR_MS, F.col("next") - HOUR_MS, F.lit(HOUR_MS)),
        lambda hour: F.struct(hour.alias("hour"), F.lit(0).cast("long").alias("plays_started"),
                              F.col("after").alias("peak_plays"), hour.alias("peak_at"))))
    own = F.struct("hour", "plays_started", (F.col("after") - F.col("by") + F.col("peak.playing")).alias("peak_plays"),
                   (-F.col("peak.at")).alias("peak_at"))
    rows = hours.select(F.inline(F.concat(F.array(own), F.coalesce(quiet, F.array()))))
    return rows.where("peak_plays > 0").select(lake_start_time("hour").alias("hour"), "plays_started", "peak_plays",
                                               lake_start_time("peak_at").alias("peak_at"))


PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH p AS ({_RUNNING_SQL}),
hours AS (SELECT DISTINCT unnest(generate_series(CAST(floor(b / {HOUR_US}) AS BIGINT), CAST(floor((e - 1) / {HOUR_US}) AS BIGINT))) AS h
          FROM p),
moments AS (SELECT h, h * {HOUR_US} AS t FROM hours UNION SELECT CAST(floor(b / {HOUR_US}) AS BIGINT), b FROM p),
playing AS (SELECT h, t, count(*) AS n FROM moments JOIN p ON b <= t AND e > t GROUP BY h, t)
SELECT make_timestamp(h * {HOUR_US}) AS hour,
       (SELECT count(*) FROM p WHERE b >= h * {HOUR_US} AND b < (h + 1) * {HOUR_US}) AS plays_started,
       max(n) AS peak_plays, make_timestamp(arg_max(t, (n, -t))) AS peak_at
FROM playing GROUP BY h
"""


def shared_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that play songs in two or more sessions at once, and for how long.

    A sweep over each account's hour counts the sessions that play.  A play clashes if the
    time with two or more of them grows between its begin and its end.
    """
    plays = _running_plays(clean_plays(tables.listen_events(spark, root), need_user=True, need_session=True))
    plays = plays.groupBy("userId", "sessionId", "begins", "ends").agg(F.count(F.lit(1)).alias("plays"))
    account = ["userId", "hour"]
    hours = F.sequence(_full(F.col("begins"), HOUR_US), _full(F.col("ends") - 1, HOUR_US), F.lit(HOUR_US))
    points = plays.withColumn("hour", F.explode(hours)).select("*", F.inline(F.array(
        F.struct(F.greatest("begins", "hour").alias("at"), F.lit(1).alias("by")),
        F.struct(F.least("ends", F.col("hour") + HOUR_US).alias("at"), F.lit(-1).alias("by")))))
    # A session plays while any of its plays runs, and counts once.
    changes = points.groupBy(*account, "sessionId", "at").agg(F.sum("by").alias("by"))
    running = F.sum("by").over(Window.partitionBy(*account, "sessionId").orderBy("at"))
    begun = (running > 0).cast("int") - (running - F.col("by") > 0).cast("int")
    moments = changes.withColumn("by", begun).groupBy(*account, "at").agg(F.sum("by").alias("by"))
    in_turn, whole = Window.partitionBy(*account).orderBy("at"), Window.partitionBy(*account)
    moments = moments.withColumn("sessions", F.sum("by").over(in_turn)).withColumn(
        "shared", F.when(F.col("sessions") > 1, F.lead("at").over(in_turn) - F.col("at")).otherwise(0))
    moments = moments.withColumn("clock", F.sum("shared").over(in_turn) - F.col("shared")).withColumn(
        "most", F.max("sessions").over(whole)).where("most > 1")
    totals = moments.groupBy("userId").agg((F.sum("shared") / 1_000_000).alias("clash_seconds"),
                                           F.max("most").alias("most_sessions"))
    clashing = (points.join(moments.select(*account, "at", "clock"), [*account, "at"])
                .groupBy("userId", "sessionId", "begins", "ends").agg(
                    F.max("plays").alias("plays"), F.sum(-F.col("by") * F.col("clock")).alias("shared"))
                .where("shared > 0").groupBy("userId").agg(F.sum("plays").alias("clashing_plays")))
    played = plays.groupBy("userId").agg(F.sum("plays").alias("plays"))
    return played.join(clashing, "userId").join(totals, "userId").select(
        F.col("userId").alias("user_id"), "plays", "clashing_plays", "clash_seconds", "most_sessions")


SHARED_ACCOUNTS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS id, userId AS u, sessionId AS s, b, e FROM ({_RUNNING_SQL})
           WHERE regexp_matches(userId, '\\S') AND sessionId IS NOT NULL),
clashing AS (SELECT p.u, count(DISTINCT p.id) AS n FROM p JOIN p q ON p.u = q.u AND p.s <> q.s AND p.b < q.e AND q.b < p.e GROUP BY p.u),
moments AS (SELECT u, t, lead(t) OVER (PARTITION BY u ORDER BY t) AS until FROM (SELECT u, b AS t FROM p UNION SELECT u, e FROM p)),
playing AS (SELECT m.u, t, until, count(DISTINCT s) AS n FROM moments m JOIN p ON m.u = p.u AND b <= t AND e > t GROUP BY ALL)
SELECT u AS user_id, (SELECT count(*) FROM p WHERE p.u = c.u) AS plays, any_value(c.n) AS clashing_plays,
       sum(until - t) FILTER (WHERE playing.n > 1) / 1000000 AS clash_seconds, max(playing.n) AS most_sessions
FROM clashing c JOIN playing USING (u) GROUP BY u
"""


def song_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Thumbs and playlist adds per song, credited to the song that was playing.

    The log names no song with them; it is the play before them in the session.  Long
    sessions are cut into stretches of items, so none is ordered as a whole.
    """
    session = ["userId", "sessionId"]
    names = {"song": strip_lower("song"), "artist": strip_lower("artist")}
    records = tables.listen_events(spark, root).where(
        F.col("page").isin(PLAY_PAGE, *FEEDBACK) & has_text("userId") & F.col("sessionId").isNotNull()
        & F.col("itemInSession").isNotNull())
    records = bucketed(records, session, ts="itemInSession", bucket_ms=1000, distinct=True)
    is_play = F.col("page") == PLAY_PAGE
    position = F.when(is_play, F.col("itemInSession"))
    # Feedback comes before a play at its own position, which is not the one it is about.
    placed = running_max(records.withColumns({"position": position, "is_play": is_play}), session,
                         ["itemInSession", "is_play"], "position", "playing", ts="itemInSession", bucket_ms=1000)
    given = placed.where(~is_play).groupBy(*session, F.col("playing").alias("itemInSession")).agg(
        *[F.count_if(F.col("page") == page).alias(name) for page, name in FEEDBACK.items()])
    plays = records.where(is_play).groupBy(*session, "itemInSession", *[c.alias(n) for n, c in names.items()]).agg(
        F.count(F.lit(1)).alias("plays"))
    return plays.join(given, [*session, "itemInSession"], "left").groupBy(*names).agg(
        F.sum("plays").alias("plays"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in FEEDBACK.values()])


def _stripped_sql(column: str) -> str:
    return rf"lower(regexp_replace({column}, '^\s+|\s+$', '', 'g'))"


SONG_FEEDBACK_SQL = f"""
WITH r AS (SELECT userId AS u, sessionId AS s, itemInSession AS i, page, {_stripped_sql('song')} AS song, {_stripped_sql('artist')} AS artist
           FROM (SELECT DISTINCT * FROM listen_events)
           WHERE regexp_matches(userId, '\\S') AND sessionId IS NOT NULL AND itemInSession IS NOT NULL),
p AS (SELECT * FROM r WHERE page = 'NextSong'),
f AS (SELECT page, u, s, (SELECT max(p.i) FROM p WHERE p.u = r.u AND p.s = r.s AND p.i < r.i) AS i FROM r
      WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
credited AS (SELECT song, artist, f.page FROM f JOIN (SELECT DISTINCT u, s, i, song, artist FROM p) d ON f.u = d.u AND f.s = d.s AND f.i = d.i)
SELECT song, artist, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
FROM (SELECT song, artist, page FROM p UNION ALL SELECT song, artist, page FROM credited) GROUP BY song, artist
"""
