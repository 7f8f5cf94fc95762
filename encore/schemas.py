"""Schemas and table specs.

One ``TableSpec`` per warehouse table drives its DDL, the casts that conform a
query's result to it (by position), the NOT NULL and VARCHAR checks and the
primary-key audit.  Raw input schemas are explicit so no job pays for schema
inference or silently changes a type between runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Raw inputs
# ---------------------------------------------------------------------------

# The ten keys of a song file, with the JSON types the files use.
SONG_JSON_SCHEMA = T.StructType([
    T.StructField("num_songs", T.LongType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.LongType()),
])

# The eighteen keys of a log record, spelled as in the files, in staging order.
LOG_JSON_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])
LOG_COLUMNS = [f.name for f in LOG_JSON_SCHEMA.fields]

SONG_RECORDS_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("num_songs", T.LongType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.LongType()),
])

LISTEN_EVENTS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("file_time", T.TimestampType())]
    + list(LOG_JSON_SCHEMA.fields))

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
])

LOG_JSONPATHS_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("path", T.StringType()),
])

INPUT_SCHEMAS = {
    "song_records": SONG_RECORDS_SCHEMA,
    "listen_events": LISTEN_EVENTS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "log_redeliveries": LANDING_LINES_SCHEMA,
    "log_jsonpaths": LOG_JSONPATHS_SCHEMA,
}

# ---------------------------------------------------------------------------
# Warehouse table specs
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Column:
    name: str
    sql_type: str            # Spark SQL type used for storage and casts
    max_length: int | None = None  # VARCHAR(n) limit in characters
    not_null: bool = False

    @property
    def ddl_type(self) -> str:
        return f"VARCHAR({self.max_length})" if self.max_length else self.sql_type.upper()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    partitions: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)

    @property
    def text_columns(self) -> list[Column]:
        return [c for c in self.columns if c.max_length]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    def ddl(self, database: str | None = None) -> str:
        cols = ",\n  ".join(f"`{c.name}` {c.ddl_type}" for c in self.columns)
        qualified = f"`{database}`.`{self.name}`" if database else f"`{self.name}`"
        return f"CREATE TABLE IF NOT EXISTS {qualified} (\n  {cols}\n) USING parquet"


def _text(name: str, n: int = 256, not_null: bool = False) -> Column:
    return Column(name, "string", n, not_null)


DEC = "decimal(18,0)"

STAGING_EVENTS = TableSpec("staging_events", (
    _text("artist"), _text("auth"), _text("firstname"), _text("gender"),
    Column("iteminsession", "int"), _text("lastname"), Column("length", DEC),
    _text("level"), _text("location"), _text("method"), _text("page"),
    Column("registration", DEC), Column("sessionid", "int"), _text("song"),
    Column("status", "int"), Column("ts", "bigint"), _text("useragent"),
    Column("userid", "int"),
))

STAGING_SONGS = TableSpec("staging_songs", (
    Column("num_songs", "int"), _text("artist_id"), _text("artist_name"),
    Column("artist_latitude", DEC), Column("artist_longitude", DEC),
    _text("artist_location"), _text("song_id"), _text("title"),
    Column("duration", DEC), Column("year", "int"),
))

SONGPLAYS = TableSpec("songplays", (
    _text("playid", 32, not_null=True), Column("start_time", "timestamp", not_null=True),
    Column("userid", "int", not_null=True), _text("level"), _text("songid"), _text("artistid"),
    Column("sessionid", "int"), _text("location"), _text("user_agent"),
), key=("playid",))

USERS = TableSpec("users", (
    Column("userid", "int", not_null=True), _text("first_name"), _text("last_name"),
    _text("gender"), _text("level"),
), key=("userid",))

SONGS = TableSpec("songs", (
    _text("songid", not_null=True), _text("title"), _text("artistid"),
    Column("year", "int"), Column("duration", DEC),
), key=("songid",))

ARTISTS = TableSpec("artists", (
    _text("artistid", not_null=True), _text("name"), _text("location"),
    Column("lattitude", DEC), Column("longitude", DEC),
))

TIME = TableSpec("time", (
    Column("start_time", "timestamp", not_null=True), Column("hour", "int"),
    Column("day", "int"), Column("week", "int"), _text("month"), Column("year", "int"),
    _text("weekday"),
), key=("start_time",))

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = (ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS)
SPECS = {s.name: s for s in ALL_TABLES}

# The staging column each log key lands in, by position.
LOG_KEY_TO_STAGING = dict(zip(LOG_COLUMNS, STAGING_EVENTS.names))

# ---------------------------------------------------------------------------
# Lake dataset layouts
# ---------------------------------------------------------------------------

LAKE_SONGS_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("duration", T.DoubleType()),
])
LAKE_ARTISTS_SCHEMA = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
LAKE_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("level", T.StringType()),
])
LAKE_TIME_SCHEMA = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])
LAKE_SONGPLAYS_SCHEMA = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

# name -> (schema, partition columns)
LAKE_DATASETS = {
    "songs": (LAKE_SONGS_SCHEMA, ("year", "artist_id")),
    "artists": (LAKE_ARTISTS_SCHEMA, ()),
    "users": (LAKE_USERS_SCHEMA, ()),
    "time": (LAKE_TIME_SCHEMA, ("year", "month")),
    "songplays": (LAKE_SONGPLAYS_SCHEMA, ("year", "month")),
}
# Datasets with a folder for nearly every row.
MANY_FOLDERS = ("songs",)
