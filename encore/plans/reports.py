"""Listening reports over the log and the catalogue.

Every report is one or two aggregations.  Aggregations run partially before
the shuffle, so a very active user or a very popular song adds one row per
task to the exchange, not all of its records.  Only small, bounded results
(one row per calendar day, per week or per report bucket) are ever ordered
without a partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.casting import has_text, round_whole
from encore.functions.text import strip_lower, strip_ws
from encore.functions.time import lake_start_time
from encore.operators.plays import PLAY_PAGE, clean_plays, user_int
from encore.schemas import LISTEN_EVENTS_SCHEMA
from encore.sources import tables

# Plain-SQL fragments shared by the reference SQL of the reports.
_DPLAYS = "(SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)"
_HAS_TEXT = "regexp_matches({c}, '\\S')"
_LISTENER = f"CASE WHEN {_HAS_TEXT.format(c='userId')} THEN userId END"
_STRIP_LOWER = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def _listener() -> F.Column:
    return F.when(has_text("userId"), F.col("userId"))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.listen_events(spark, root)


def _play_date() -> F.Column:
    return F.to_date(lake_start_time("ts"))


# ---------------------------------------------------------------------------
# When people listen
# ---------------------------------------------------------------------------


def weekday_hour_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per UTC weekday (Sunday 1) and hour."""
    p = clean_plays(_events(spark, root)).withColumn("t", lake_start_time("ts"))
    return p.groupBy(F.dayofweek("t").cast("int").alias("weekday"),
                     F.hour("t").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners"))


WEEKDAY_HOUR_PLAYS_SQL = f"""
SELECT CAST(dayofweek(t) + 1 AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners
FROM (SELECT epoch_ms(ts) AS t, * FROM {_DPLAYS}) GROUP BY 1, 2
"""


def plays_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and paid plays per UTC hour that has plays."""
    p = clean_plays(_events(spark, root))
    return p.groupBy(F.date_trunc("hour", lake_start_time("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"))


PLAYS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, count(*) AS plays,
       count(DISTINCT {_LISTENER}) AS listeners, count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM {_DPLAYS} GROUP BY 1
"""


def level_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly plays split by free and paid level, with paying listeners."""
    p = clean_plays(_events(spark, root)).withColumn("t", lake_start_time("ts"))
    paid = F.col("level") == "paid"
    out = p.groupBy(F.year("t").cast("int").alias("year"), F.month("t").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "free").alias("free_plays"),
        F.count_if(paid).alias("paid_plays"),
        F.count_distinct(F.when(paid, _listener())).alias("paying_users"))
    return out.select("year", "month", "plays", "free_plays", "paid_plays",
                      (F.col("paid_plays") / F.col("plays")).cast("double").alias("paid_share"),
                      "paying_users")


LEVEL_MIX_BY_MONTH_SQL = f"""
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, count(*) AS plays,
       count(*) FILTER (WHERE level = 'free') AS free_plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       CAST(count(*) FILTER (WHERE level = 'paid') AS DOUBLE) / count(*) AS paid_share,
       count(DISTINCT CASE WHEN level = 'paid' THEN {_LISTENER} END) AS paying_users
FROM (SELECT epoch_ms(ts) AS t, * FROM {_DPLAYS}) GROUP BY 1, 2
"""


def listening_time_per_user_month(spark: SparkSession, root: str) -> DataFrame:
    """Plays and seconds listened (all and paid) per user and month."""
    p = clean_plays(_events(spark, root), need_user=True).withColumn("t", lake_start_time("ts"))
    return p.groupBy(user_int().alias("userid"), F.year("t").cast("int").alias("year"),
                     F.month("t").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
        F.coalesce(F.sum(F.when(F.col("level") == "paid", F.col("length"))), F.lit(0.0))
        .alias("paid_seconds"))


LISTENING_TIME_PER_USER_MONTH_SQL = f"""
SELECT CAST(userId AS INTEGER) AS userid, CAST(year(t) AS INTEGER) AS year,
       CAST(month(t) AS INTEGER) AS month, count(*) AS plays,
       coalesce(sum(length), 0.0) AS listen_seconds,
       coalesce(sum(length) FILTER (WHERE level = 'paid'), 0.0) AS paid_seconds
FROM (SELECT epoch_ms(ts) AS t, * FROM {_DPLAYS} WHERE {_HAS_TEXT.format(c='userId')})
GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------------------
# Where and on what
# ---------------------------------------------------------------------------


def state_of(location: str = "location") -> F.Column:
    """First state code of ``City, ST-ST``: text after the last ', ', split on '-', trimmed."""
    loc = F.col(location)
    after = F.substring_index(loc, ", ", -1)
    return F.when(loc.contains(", "), strip_ws(F.split(after, "-").getItem(0)))


def plays_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners by the user's state code."""
    p = clean_plays(_events(spark, root))
    return p.groupBy(state_of().alias("state")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners"))


PLAYS_BY_STATE_SQL = f"""
SELECT CASE WHEN location LIKE '%, %' THEN
         regexp_replace(split_part(string_split(location, ', ')[-1], '-', 1), '^\\s+|\\s+$', '', 'g')
       END AS state,
       count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners
FROM {_DPLAYS} GROUP BY 1
"""

# Client platforms, tested in this order on the user agent (case-sensitive
# substring); the first that holds names the platform.
PLATFORM_RULES = [
    ("iPhone", "iPhone"),
    ("iPad", "iPad"),
    ("Android", "Android"),
    ("Windows", "Windows"),
    ("Macintosh", "Mac"),
    ("Linux", "Linux"),
]


def platform_of(agent: str = "userAgent") -> F.Column:
    """Platform named by the user agent; 'Other' when no rule holds, 'Unknown' for NULL."""
    ua = F.col(agent)
    expr = F.when(ua.isNull(), F.lit("Unknown"))
    for needle, name in PLATFORM_RULES:
        expr = expr.when(ua.contains(needle), F.lit(name))
    return expr.otherwise(F.lit("Other"))


def plays_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners by client platform."""
    p = clean_plays(_events(spark, root))
    return p.groupBy(platform_of().alias("platform")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners"))


_PLATFORM_CASE = ("CASE WHEN userAgent IS NULL THEN 'Unknown' "
                  + " ".join(f"WHEN contains(userAgent, '{n}') THEN '{p}'" for n, p in PLATFORM_RULES)
                  + " ELSE 'Other' END")

PLAYS_BY_PLATFORM_SQL = f"""
SELECT {_PLATFORM_CASE} AS platform, count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners
FROM {_DPLAYS} GROUP BY 1
"""


def plays_by_release_decade(spark: SparkSession, root: str) -> DataFrame:
    """Plays by release decade of the played song (title and artist name, exact)."""
    p = clean_plays(_events(spark, root)).select("song", "artist")
    years = tables.song_records(spark, root).groupBy(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist")).agg(
        F.max(F.when(F.col("year") > 0, F.col("year"))).alias("_year"))
    joined = p.join(years, (p["song"] == years["_title"]) & (p["artist"] == years["_artist"]), "left")
    decade = (F.when(joined["_title"].isNull(), F.lit("unmatched"))
              .when(F.col("_year").isNull(), F.lit("unknown"))
              .otherwise(F.concat((F.floor(F.col("_year") / 10) * 10).cast("long").cast("string"),
                                  F.lit("s"))))
    counts = joined.groupBy(decade.alias("decade")).agg(F.count(F.lit(1)).alias("plays"))
    # One row per decade: a window over the whole (tiny) result gives the total.
    total = F.sum("plays").over(Window.partitionBy())
    return counts.select("decade", "plays", (F.col("plays") / total).cast("double").alias("share"))


PLAYS_BY_RELEASE_DECADE_SQL = f"""
WITH y AS (SELECT title, artist_name, max(CASE WHEN year > 0 THEN year END) AS yr
           FROM song_records GROUP BY 1, 2),
d AS (SELECT CASE WHEN y.title IS NULL THEN 'unmatched' WHEN y.yr IS NULL THEN 'unknown'
                  ELSE CAST(CAST(floor(y.yr / 10) * 10 AS BIGINT) AS VARCHAR) || 's' END AS decade
      FROM {_DPLAYS} p LEFT JOIN y ON p.song = y.title AND p.artist = y.artist_name)
SELECT decade, count(*) AS plays, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM d GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Sessions and listeners
# ---------------------------------------------------------------------------


def session_rows(events: DataFrame) -> DataFrame:
    """One row per (userId, sessionId) with times, counts, listening time and logout."""
    rows = events.where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull()
                        & has_text("userId")).distinct()
    is_play = F.col("page") == PLAY_PAGE
    return rows.groupBy("userId", "sessionId").agg(
        F.min("ts").alias("_min_ts"), F.max("ts").alias("_max_ts"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_play).alias("plays"),
        F.count_distinct(F.when(is_play, F.struct("song", "artist"))).alias("songs"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.coalesce(F.bool_or(F.col("page") == "Logout"), F.lit(False)).alias("logged_out"))


def session_summary_of(events: DataFrame) -> DataFrame:
    s = session_rows(events)
    return s.select(user_int().alias("userid"), F.col("sessionId").alias("sessionid"),
                    lake_start_time("_min_ts").alias("started"),
                    lake_start_time("_max_ts").alias("ended"),
                    "records", "plays", "songs", "listen_seconds", "logged_out")


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per app session: span, records, plays, songs, seconds, whether it logged out."""
    return session_summary_of(_events(spark, root))


SESSION_SUMMARY_SQL = f"""
SELECT CAST(userId AS INTEGER) AS userid, sessionId AS sessionid, epoch_ms(min(ts)) AS started,
       epoch_ms(max(ts)) AS ended, count(*) AS records,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(s := song, a := artist) END) AS songs,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listen_seconds,
       coalesce(bool_or(page = 'Logout'), false) AS logged_out
FROM (SELECT DISTINCT * FROM listen_events
      WHERE sessionId IS NOT NULL AND ts IS NOT NULL AND {_HAS_TEXT.format(c='userId')})
GROUP BY userId, sessionId
"""


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: plays, songs, sessions, seconds, paid share, first and last play."""
    p = clean_plays(_events(spark, root), need_user=True)
    out = p.groupBy(user_int().alias("userid")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.struct("song", "artist")).alias("songs"),
        F.count_distinct("sessionId").alias("sessions"),
        F.sum("length").alias("listen_seconds"),
        F.count_if(F.col("level") == "paid").alias("_paid"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return out.select("userid", "plays", "songs", "sessions", "listen_seconds",
                      (F.col("_paid") / F.col("plays")).cast("double").alias("paid_share"),
                      lake_start_time("_first").alias("first_play"),
                      lake_start_time("_last").alias("last_play"))


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT CAST(userId AS INTEGER) AS userid, count(*) AS plays,
       count(DISTINCT struct_pack(s := song, a := artist)) AS songs,
       count(DISTINCT sessionId) AS sessions, sum(length) AS listen_seconds,
       CAST(count(*) FILTER (WHERE level = 'paid') AS DOUBLE) / count(*) AS paid_share,
       epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play
FROM {_DPLAYS} WHERE {_HAS_TEXT.format(c='userId')} GROUP BY 1
"""


def heavy_repeat_listens(spark: SparkSession, root: str) -> DataFrame:
    """(listener, day, song) with five or more plays, song and artist trimmed and lower-cased."""
    p = clean_plays(_events(spark, root), need_user=True, need_song=True)
    out = p.groupBy(_play_date().alias("play_date"), user_int().alias("userid"),
                    strip_lower("song").alias("song"), strip_lower("artist").alias("artist")).agg(
        F.count(F.lit(1)).alias("plays"))
    return out.where(F.col("plays") >= 5)


HEAVY_REPEAT_LISTENS_SQL = f"""
SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, CAST(userId AS INTEGER) AS userid,
       {_STRIP_LOWER.format(c='song')} AS song, {_STRIP_LOWER.format(c='artist')} AS artist,
       count(*) AS plays
FROM {_DPLAYS} WHERE {_HAS_TEXT.format(c='userId')} AND song IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5
"""


def new_vs_returning_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily active listeners split into first-day and returning listeners."""
    p = clean_plays(_events(spark, root), distinct=False, need_user=True)
    days = p.select("userId", _play_date().alias("play_date")).distinct()
    first = days.groupBy("userId").agg(F.min("play_date").alias("_first"))
    flagged = days.join(first, "userId")
    out = flagged.groupBy("play_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("play_date") == F.col("_first")).alias("new_users"))
    return out.withColumn("returning_users", F.col("active_users") - F.col("new_users"))


_USER_DAYS_SQL = f"""(SELECT DISTINCT userId, CAST(epoch_ms(ts) AS DATE) AS d FROM listen_events
WHERE page = 'NextSong' AND ts IS NOT NULL AND {_HAS_TEXT.format(c='userId')})"""

NEW_VS_RETURNING_USERS_SQL = f"""
WITH ud AS {_USER_DAYS_SQL}, f AS (SELECT userId, min(d) AS fd FROM ud GROUP BY 1)
SELECT ud.d AS play_date, count(*) AS active_users, count(*) FILTER (WHERE ud.d = f.fd) AS new_users,
       count(*) - count(*) FILTER (WHERE ud.d = f.fd) AS returning_users
FROM ud JOIN f USING (userId) GROUP BY 1
"""


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct listeners on each day and in the 7 and 30 days ending on it.

    A user-day ``d`` followed by the user's next active day ``n`` keeps the
    user counted for the days ``d .. min(n, d + L) - 1`` of a window of ``L``
    days.  Each user-day therefore adds +1 at ``d`` and -1 at that end, and a
    running sum over the calendar gives the exact count: no user-day is
    repeated 30 times and no set of users is gathered per day.
    """
    p = clean_plays(_events(spark, root), distinct=False, need_user=True)
    days = p.select("userId", _play_date().alias("d")).distinct()
    nxt = F.lead("d").over(Window.partitionBy("userId").orderBy("d"))
    days = days.withColumn("n", nxt)

    def end(span: int) -> F.Column:
        stop = F.date_add("d", span)
        return F.when(F.col("n").isNull() | (F.col("n") > stop), stop).otherwise(F.col("n"))

    deltas = days.select(F.explode(F.array(
        F.struct(F.col("d").alias("day"), F.lit(1).alias("a"), F.lit(1).alias("b"), F.lit(1).alias("c")),
        F.struct(end(1).alias("day"), F.lit(-1).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("c")),
        F.struct(end(7).alias("day"), F.lit(0).alias("a"), F.lit(-1).alias("b"), F.lit(0).alias("c")),
        F.struct(end(30).alias("day"), F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(-1).alias("c")),
    )).alias("e")).select("e.*")
    per_day = deltas.groupBy("day").agg(F.sum("a").alias("a"), F.sum("b").alias("b"),
                                        F.sum("c").alias("c"))
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per calendar day: ordering the whole (small) calendar is cheap.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = calendar.join(per_day, "day", "left").na.fill(0, ["a", "b", "c"])
    return filled.select(
        F.col("day").alias("play_date"),
        F.sum("a").over(running).cast("long").alias("dau"),
        F.sum("b").over(running).cast("long").alias("wau"),
        F.sum("c").over(running).cast("long").alias("mau"))


DAILY_ACTIVE_USERS_SQL = f"""
WITH ud AS {_USER_DAYS_SQL},
cal AS (SELECT CAST(range AS DATE) AS play_date
        FROM range((SELECT min(d) FROM ud), (SELECT max(d) FROM ud) + INTERVAL 1 DAY, INTERVAL 1 DAY))
SELECT play_date,
       (SELECT count(DISTINCT userId) FROM ud WHERE d = play_date) AS dau,
       (SELECT count(DISTINCT userId) FROM ud WHERE d BETWEEN play_date - 6 AND play_date) AS wau,
       (SELECT count(DISTINCT userId) FROM ud WHERE d BETWEEN play_date - 29 AND play_date) AS mau
FROM cal
"""


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Listeners by ISO week of first play, and how many play in each later week."""
    p = clean_plays(_events(spark, root), distinct=False, need_user=True)
    weeks = p.select("userId", F.to_date(F.date_trunc("week", lake_start_time("ts"))).alias("week")).distinct()
    cohort = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    active = (weeks.join(cohort, "userId")
              .withColumn("weeks_after", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "weeks_after").agg(F.count(F.lit(1)).alias("active_users")))
    last_week = weeks.agg(F.max("week")).scalar()
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("weeks_after", F.explode(F.sequence(
        F.lit(0), (F.datediff(last_week, F.col("cohort_week")) / 7).cast("int"))))
    out = grid.join(active, ["cohort_week", "weeks_after"], "left").na.fill(0, ["active_users"])
    return out.select("cohort_week", "weeks_after", "cohort_size", "active_users",
                      (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention"))


WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH uw AS (SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS w
            FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL
            AND {_HAS_TEXT.format(c='userId')}),
c AS (SELECT userId, min(w) AS cw FROM uw GROUP BY 1),
sz AS (SELECT cw, count(*) AS n FROM c GROUP BY 1),
g AS (SELECT cw, n, CAST(k AS INTEGER) AS k FROM sz,
      range(0, CAST(date_diff('day', cw, (SELECT max(w) FROM uw)) / 7 AS BIGINT) + 1) AS t(k)),
a AS (SELECT c.cw, CAST(date_diff('day', c.cw, uw.w) / 7 AS INTEGER) AS k, count(*) AS m
      FROM uw JOIN c USING (userId) GROUP BY 1, 2)
SELECT g.cw AS cohort_week, g.k AS weeks_after, g.n AS cohort_size, coalesce(a.m, 0) AS active_users,
       CAST(coalesce(a.m, 0) AS DOUBLE) / g.n AS retention
FROM g LEFT JOIN a ON g.cw = a.cw AND g.k = a.k
"""

# ---------------------------------------------------------------------------
# Charts
# ---------------------------------------------------------------------------


def top_songs_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played (song, artist) of each day.

    ``row_number() <= 10`` lets Spark keep only ten rows per day in each task
    before the shuffle (a window group limit), so a day is never sorted whole.
    """
    p = clean_plays(_events(spark, root), need_song=True)
    counts = p.groupBy(_play_date().alias("play_date"), "song", "artist").agg(
        F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("play_date").orderBy(F.col("plays").desc(), F.col("song").asc(),
                                                F.col("artist").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
    return ranked.select("play_date", F.col("rank").cast("int"), "song", "artist", "plays")


TOP_SONGS_PER_DAY_SQL = f"""
SELECT play_date, CAST(rank AS INTEGER) AS rank, song, artist, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song ASC,
                               artist ASC NULLS LAST) AS rank
  FROM (SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, song, artist, count(*) AS plays
        FROM {_DPLAYS} WHERE song IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 10
"""


def top_artists(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most played artists (trimmed, lower-cased identity) with listeners."""
    p = clean_plays(_events(spark, root), need_artist=True).withColumn("_norm", strip_lower("artist"))
    spellings = p.groupBy("_norm", "artist").agg(F.count(F.lit(1)).alias("n"))
    names = spellings.groupBy("_norm").agg(
        F.sum("n").alias("plays"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("artist").alias("name"))).alias("_pick"))
    listeners = p.groupBy("_norm").agg(F.count_distinct(_listener()).alias("listeners"))
    ranked = names.join(listeners, "_norm").orderBy(F.col("plays").desc(), F.col("_norm")).limit(k)
    # At most k rows remain, so numbering them without a partition key is cheap.
    w = Window.orderBy(F.col("plays").desc(), F.col("_norm"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         F.col("_pick.name").alias("artist"), "plays", "listeners")


TOP_ARTISTS_SQL = f"""
WITH p AS (SELECT *, {_STRIP_LOWER.format(c='artist')} AS nrm FROM {_DPLAYS} WHERE artist IS NOT NULL),
sp AS (SELECT nrm, artist, count(*) AS n FROM p GROUP BY 1, 2),
nm AS (SELECT nrm, sum(n) AS plays, arg_min(artist, (-n, artist)) AS name FROM sp GROUP BY 1),
li AS (SELECT nrm, count(DISTINCT {_LISTENER}) AS listeners FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, nrm) AS INTEGER) AS rank, name AS artist,
       CAST(plays AS BIGINT) AS plays, listeners
FROM nm JOIN li USING (nrm) ORDER BY plays DESC, nrm LIMIT 100
"""

# ---------------------------------------------------------------------------
# Log health
# ---------------------------------------------------------------------------


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Files holding records of an earlier day than the file's own date."""
    e = _events(spark, root).where(F.col("ts").isNotNull())
    e = e.withColumn("file_date", F.to_date(F.regexp_extract(
        "source_file", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1))).withColumn(
        "event_date", F.to_date(lake_start_time("ts")))
    late = e.where(F.col("event_date") < F.col("file_date"))
    return late.groupBy("source_file").agg(
        F.first("file_date").alias("file_date"),
        F.count(F.lit(1)).alias("late_records"),
        F.max(F.datediff("file_date", "event_date")).cast("int").alias("max_days_late"),
        F.max("file_time").alias("file_time"))


LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT source_file, file_time,
                  CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})[^/]*$', 1) AS DATE) AS fd,
                  CAST(epoch_ms(ts) AS DATE) AS ed
           FROM listen_events WHERE ts IS NOT NULL)
SELECT source_file, any_value(fd) AS file_date, count(*) AS late_records,
       CAST(max(date_diff('day', ed, fd)) AS INTEGER) AS max_days_late,
       max(file_time) AS file_time
FROM e WHERE ed < fd GROUP BY source_file
"""


def replayed_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day file: records, distinct records and the extra copies of replayed ones."""
    e = _events(spark, root)
    copies = e.groupBy(*e.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = copies.groupBy("source_file").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).alias("distinct_records"),
        F.sum(F.col("_n") - 1).alias("extra_copies"),
        F.sum(F.when(F.col("page") == PLAY_PAGE, F.col("_n") - 1).otherwise(0)).alias("extra_plays"))
    return out.where(F.col("extra_copies") > 0).select(
        "source_file", F.col("records").cast("long"), "distinct_records",
        F.col("extra_copies").cast("long"), F.col("extra_plays").cast("long"))


_ALL_EVENT_COLUMNS = ", ".join(f'"{f.name}"' for f in LISTEN_EVENTS_SCHEMA.fields)

REPLAYED_EVENT_REPORT_SQL = f"""
WITH c AS (SELECT source_file, page, count(*) AS n FROM listen_events GROUP BY {_ALL_EVENT_COLUMNS})
SELECT source_file, CAST(sum(n) AS BIGINT) AS records, count(*) AS distinct_records,
       CAST(sum(n - 1) AS BIGINT) AS extra_copies,
       CAST(sum(CASE WHEN page = 'NextSong' THEN n - 1 ELSE 0 END) AS BIGINT) AS extra_plays
FROM c GROUP BY 1 HAVING sum(n - 1) > 0
"""

# ---------------------------------------------------------------------------
# Approximate reports: mergeable sketches, one pass, no exact distinct sets
# ---------------------------------------------------------------------------

RSD = 0.01  # relative standard deviation of the HyperLogLog++ estimates


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per day (HyperLogLog++, about 1% error)."""
    p = clean_plays(_events(spark, root), distinct=False, need_user=True)
    return p.groupBy(_play_date().alias("play_date")).agg(
        F.approx_count_distinct("userId", RSD).cast("double").alias("dau_estimate"))


LISTENER_SKETCH_BITS = 13  # 2^13 registers: a standard error of about 1 %


def artist_listeners_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per artist (trimmed, lower-cased).

    Most artists have few listeners, so each gets a sketch that starts as a short list.
    """
    p = clean_plays(_events(spark, root), distinct=False, need_user=True, need_artist=True)
    sketch = F.hll_sketch_agg("userId", LISTENER_SKETCH_BITS)
    return p.groupBy(strip_lower("artist").alias("artist")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("listeners_estimate"))


QUANTILE_ACCURACY = 20000  # percentile_approx relative rank error is 1 / accuracy


def _quantile_rows(df: DataFrame, metric: str | None, column: str, qs: list[float],
                   exact_max: bool = False) -> DataFrame:
    agg = df.agg(F.percentile_approx(F.col(column).cast("double"), qs, QUANTILE_ACCURACY).alias("v"),
                 F.max(F.col(column).cast("double")).alias("mx"))
    pairs = [F.struct(F.lit(q).alias("q"), F.col("v")[i].alias("value")) for i, q in enumerate(qs)]
    if exact_max:
        pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("value")))
    out = agg.select(F.explode(F.array(*pairs)).alias("r")).select("r.q", "r.value")
    if metric is not None:
        out = out.select(F.lit(metric).alias("metric"), "q", "value")
    return out


def song_play_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of plays per (song, artist), with the exact maximum."""
    p = clean_plays(_events(spark, root), distinct=False, need_song=True)
    per_song = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n"))
    return _quantile_rows(per_song, None, "n", [0.5, 0.9, 0.99, 0.999], exact_max=True)


def session_length_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of plays per session and session duration in seconds."""
    s = session_rows(_events(spark, root)).withColumn(
        "duration_seconds", (F.col("_max_ts") - F.col("_min_ts")) / 1000.0)
    qs = [0.5, 0.9, 0.99]
    return _quantile_rows(s, "plays", "plays", qs).unionByName(
        _quantile_rows(s, "duration_seconds", "duration_seconds", qs))


# ---------------------------------------------------------------------------
# Catalogue health
# ---------------------------------------------------------------------------


def catalogue_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Song ids carrying more than one description or more than one track."""
    s = tables.song_records(spark, root).where(F.col("song_id").isNotNull())
    out = s.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct(F.struct("title", "artist_id", "year", "duration")).alias("descriptions"),
        F.count_distinct(F.struct("title", "artist_id", "year",
                                  round_whole("duration").alias("d"))).alias("rounded_descriptions"))
    return out.where((F.col("descriptions") > 1) | (F.col("tracks") > 1))


CATALOGUE_DUPLICATE_REPORT_SQL = """
SELECT song_id, count(*) AS records, count(DISTINCT track_id) AS tracks,
       count(DISTINCT struct_pack(t := title, a := artist_id, y := year, d := duration)) AS descriptions,
       count(DISTINCT struct_pack(t := title, a := artist_id, y := year,
                                  d := CAST(round(duration) AS DECIMAL(18,0)))) AS rounded_descriptions
FROM song_records WHERE song_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT struct_pack(t := title, a := artist_id, y := year, d := duration)) > 1
    OR count(DISTINCT track_id) > 1
"""


def _most_frequent(rows: DataFrame, value: F.Column, name: str) -> DataFrame:
    """Per artist, the value carried by most distinct song ids; ties to the smallest value."""
    freq = rows.where(value.isNotNull()).groupBy("artist_id", value.alias("_v")).agg(
        F.count_distinct("song_id").alias("_n"))
    return freq.groupBy("artist_id").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_v").alias("v"))).getField("v").alias(name))


def artists_canonical(spark: SparkSession, root: str) -> DataFrame:
    """One row per artist id with its most common name, location and coordinates."""
    rows = tables.song_records(spark, root).where(F.col("artist_id").isNotNull()).select(
        "artist_id", "song_id", "artist_name", "artist_location", "artist_latitude",
        "artist_longitude").distinct()
    location = F.when(has_text("artist_location"), F.col("artist_location"))
    pair = F.when(F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull(),
                  F.struct(F.col("artist_latitude").alias("lat"), F.col("artist_longitude").alias("lon")))
    base = rows.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct(location).alias("locations"))
    out = (base.join(_most_frequent(rows, F.col("artist_name"), "name"), "artist_id", "left")
           .join(_most_frequent(rows, location, "location"), "artist_id", "left")
           .join(_most_frequent(rows, pair, "coords"), "artist_id", "left"))
    return out.select("artist_id", "name", "location", F.col("coords.lat").alias("latitude"),
                      F.col("coords.lon").alias("longitude"), "songs", "locations")


ARTISTS_CANONICAL_SQL = """
WITH r AS (SELECT DISTINCT artist_id, song_id, artist_name, artist_location, artist_latitude,
                  artist_longitude FROM song_records WHERE artist_id IS NOT NULL),
nm AS (SELECT artist_id, arg_min(v, (-n, v)) AS name FROM
       (SELECT artist_id, artist_name AS v, count(DISTINCT song_id) AS n FROM r
        WHERE artist_name IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
lc AS (SELECT artist_id, arg_min(v, (-n, v)) AS location FROM
       (SELECT artist_id, artist_location AS v, count(DISTINCT song_id) AS n FROM r
        WHERE regexp_matches(artist_location, '\\S') GROUP BY 1, 2) GROUP BY 1),
co AS (SELECT artist_id, arg_min(la, (-n, la, lo)) AS lat, arg_min(lo, (-n, la, lo)) AS lon FROM
       (SELECT artist_id, artist_latitude AS la, artist_longitude AS lo, count(DISTINCT song_id) AS n
        FROM r WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL GROUP BY 1, 2, 3)
       GROUP BY 1),
b AS (SELECT artist_id, count(DISTINCT song_id) AS songs,
             count(DISTINCT CASE WHEN regexp_matches(artist_location, '\\S') THEN artist_location END)
               AS locations FROM r GROUP BY 1)
SELECT b.artist_id, nm.name, lc.location, co.lat AS latitude, co.lon AS longitude, b.songs, b.locations
FROM b LEFT JOIN nm USING (artist_id) LEFT JOIN lc USING (artist_id) LEFT JOIN co USING (artist_id)
"""


def session_end_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per UTC day of their last record, by how they ended: 'logout' when a last
    record is a Logout page, else 'error' when one is an Error page, else 'idle'.

    One aggregation per session: the maximum of (ts, is Logout, is Error) picks
    the last record and, among records sharing that time, a logout first.
    """
    rows = _events(spark, root).where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull()
                                      & has_text("userId")).distinct()
    last = rows.groupBy("userId", "sessionId").agg(F.max(F.struct(
        F.col("ts").alias("ts"),
        F.coalesce(F.col("page") == "Logout", F.lit(False)).alias("logout"),
        F.coalesce(F.col("page") == "Error", F.lit(False)).alias("error"))).alias("last"))
    reason = (F.when(F.col("last.logout"), "logout").when(F.col("last.error"), "error")
              .otherwise("idle"))
    return last.groupBy(F.to_date(lake_start_time("last.ts")).alias("end_date"),
                        reason.alias("end_reason")).agg(F.count(F.lit(1)).alias("sessions"))


SESSION_END_REASONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM listen_events
           WHERE sessionId IS NOT NULL AND ts IS NOT NULL AND {_HAS_TEXT.format(c='userId')}),
s AS (SELECT userId, sessionId, max(ts) AS last_ts FROM r GROUP BY 1, 2),
e AS (SELECT s.userId, s.sessionId, s.last_ts, bool_or(r.page = 'Logout') AS lo,
             bool_or(r.page = 'Error') AS er
      FROM s JOIN r ON r.userId = s.userId AND r.sessionId = s.sessionId AND r.ts = s.last_ts
      GROUP BY 1, 2, 3)
SELECT CAST(epoch_ms(last_ts) AS DATE) AS end_date,
       CASE WHEN lo THEN 'logout' WHEN er THEN 'error' ELSE 'idle' END AS end_reason,
       count(*) AS sessions
FROM e GROUP BY 1, 2
"""
