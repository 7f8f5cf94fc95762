"""Landed JSON lines: typed scans, typed staging, the quarantine and a schema profile.

A landed line is one JSON object as the app wrote it.  Three ways to read them:

* **Scans** (:func:`scan_song_lines`, :func:`scan_log_lines`) read lines with
  the JSON types of the files and an explicit schema.  Each value is judged by its
  own JSON type: one that does not fit is NULL, the line's other values stay, and
  ``bad_line`` keeps the line's text.  ``fail_fast`` stops at such a line instead.
* **Staging** (:func:`check_lines`) maps each line to a staging table's
  columns, either by key name or by a path list (one JSON path per column, by
  position), and casts to the declared types.  Blank lines are skipped.  A
  line that is not a JSON object, holds a value that cannot take its
  column's type, or text over the column's limit is not staged; it is listed
  in the quarantine with the first reason that applies.
* **Profiles** (:func:`key_types`) list the keys and JSON types that lines carry.

Each line is parsed once into a VARIANT and each value is taken out of it once.
Generators carry both results, because Spark copies plain columns into the filters
above them and would parse the line again there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.casting import cast_check, has_text
from encore.schemas import (LOG_COLUMNS, LOG_JSON_SCHEMA, SONG_JSON_SCHEMA, STAGING_EVENTS,
                            TableSpec)

SONG_PREFIX = "song_data/"
LOG_PREFIX = "log_data/"
# File layouts the scans accept: three folders under song_data, two under log_data.
SONG_LAYOUT = r"^song_data/[^/]+/[^/]+/[^/]+/[^/]+\.json$"
LOG_LAYOUT = r"^log_data/[^/]+/[^/]+/[^/]+\.json$"

MALFORMED, BAD_TYPE, TOO_LONG = "malformed", "bad_type", "too_long"


def under(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("path").startswith(prefix))


def key_paths(names: list[str]) -> list[str]:
    """JSON paths that read each key by its exact name."""
    return [f"$['{n}']" for n in names]


def log_key_paths() -> list[str]:
    """Paths for the log keys spelled as in the files (``userId``, ``sessionId`` ...)."""
    return key_paths(LOG_COLUMNS)


def path_list(jsonpaths: DataFrame, expected: int) -> list[str]:
    """The path list ordered by position; raises unless it has one path per column.

    The list is a fixed, tiny table (one row per staging column), so it is
    collected to the driver to build the column expressions.
    """
    rows = jsonpaths.orderBy("position").collect()
    if len(rows) != expected:
        raise ValueError(f"path list has {len(rows)} entries, the table has {expected} columns")
    if [r["position"] for r in rows] != list(range(1, expected + 1)):
        raise ValueError("path list positions must run 1..n without gaps")
    return [r["path"] for r in rows]


# Text that loads as a number: digits, not "2e2"; large JSON numbers read back as 1.0E20.
PLAIN_NUMBER = r"^\s*[+-]?[0-9]+(\.[0-9]+(E-?[0-9]+)?)?\s*$"
NUMBER_TYPES = ("int", "integer", "bigint", "smallint", "double", "float", "decimal")


def with_objects(lines: DataFrame) -> DataFrame:
    """Add ``_v``: the line as a VARIANT if it is exactly one JSON object, else NULL.

    The parser stops after the first value, so the line is read as the first of two list
    entries.  The second is a hash of the line: found in its place, it shows that the line
    closed what it opened and held no further value.
    """
    mark = F.xxhash64("line")
    listed = F.try_parse_json(F.concat(F.lit("["), "line", F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.col("line").rlike(r"^[ \t\r\n]*\{") & (F.try_variant_get("_listed", "$[1]", "bigint") == mark)
    return lines.select("*", F.explode(F.array(listed)).alias("_listed")).select(
        *lines.columns, F.when(whole, F.variant_get("_listed", "$[0]", "variant")).alias("_v"))


def with_values(objects: DataFrame, paths: list[str], kind: str) -> DataFrame:
    """Add ``_values``: a struct of what ``_v`` holds at each path, as ``kind``, named ``c0``, ``c1`` ..."""
    values = F.struct(*[F.variant_get("_v", path, kind).alias(f"c{i}") for i, path in enumerate(paths)])
    return objects.select("*", F.explode(F.array(values)).alias("_values"))


def check_lines(lines: DataFrame, spec: TableSpec, paths: list[str],
                keep_variant: bool = False) -> DataFrame:
    """Every line with ``blank``, ``reason`` (NULL when it stages) and the typed columns.

    Columns: path, line_no, file_time, blank, reason, then the spec's columns.
    Quoted digits cast to numbers, blank text is NULL for numbers, decimals
    round halves away from zero, text limits count characters.
    """
    if len(paths) != len(spec.columns):
        raise ValueError(f"{spec.name} takes {len(spec.columns)} paths, got {len(paths)}")
    d = with_values(with_objects(lines.select("path", "line_no", "file_time", "line")), paths, "string")
    blank = ~has_text("line")
    values, oks, longs = [], [], []
    for i, col in enumerate(spec.columns):
        raw = F.col(f"_values.c{i}")
        value, ok = cast_check(raw, T.StringType(), col.sql_type)
        values.append(value.alias(col.name))
        if col.sql_type.split("(")[0] in NUMBER_TYPES:
            ok = ok & (~has_text(raw) | raw.rlike(PLAIN_NUMBER))
        oks.append(ok)
        if col.max_length:
            longs.append(F.coalesce(F.length(raw) > col.max_length, F.lit(False)))
    all_ok = reduce(lambda a, b: a & b, oks)
    any_long = reduce(lambda a, b: a | b, longs) if longs else F.lit(False)
    reason = (F.when(blank, F.lit(None).cast("string"))
              .when(F.col("_v").isNull(), F.lit(MALFORMED))
              .when(~all_ok, F.lit(BAD_TYPE))
              .when(any_long, F.lit(TOO_LONG)))
    extra = ["_v"] if keep_variant else []
    return d.select("path", "line_no", "file_time", blank.alias("blank"), reason.alias("reason"), *values, *extra)


def staged(checked: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of lines that pass every check, in the spec's column order."""
    return checked.where(~F.col("blank") & F.col("reason").isNull()).select(*spec.names)


def quarantined(checked: DataFrame) -> DataFrame:
    """Lines that cannot be staged: path, line number and the first failing reason."""
    return checked.where(F.col("reason").isNotNull()).select("path", "line_no", "reason")


def raw_text_values(lines: DataFrame, spec: TableSpec, paths: list[str]) -> DataFrame:
    """Raw text of each text column for lines that are JSON objects (before any rejection)."""
    d = with_objects(lines.select("line")).where(F.col("_v").isNotNull())
    cols = [F.variant_get("_v", p, "string").alias(c.name)
            for c, p in zip(spec.columns, paths) if c.max_length]
    return d.select(*cols)


# The JSON types, as named for a VARIANT value, that fit each column type; null always fits.
FITTING = {"string": r"^(STRING|VOID)$", "bigint": r"^(BIGINT|VOID)$", "double": r"^(BIGINT|DECIMAL.*|DOUBLE|FLOAT|VOID)$"}


def _scan(lines: DataFrame, layout: str, schema: T.StructType, fail_fast: bool) -> DataFrame:
    picked = lines.where(F.col("path").rlike(layout) & has_text("line")).select("path", "line_no", "line")
    read = with_values(with_objects(picked), key_paths(schema.names), "variant")
    values, fits = [], F.col("_v").isNotNull()
    for i, field in enumerate(schema.fields):
        value, to = F.col(f"_values.c{i}"), field.dataType.simpleString()
        fit = F.coalesce(F.schema_of_variant(value).rlike(FITTING[to]), F.lit(True))
        values.append(F.when(fit, F.try_variant_get(value, "$", to)).alias(field.name))
        fits = fits & fit
    records = read.select("path", "line_no", *values, F.when(~fits, F.col("line")).alias("bad_line"))
    if not fail_fast:
        return records
    # A filter judges every line, also for a reader of some columns or of the number of rows.
    stop = F.raise_error(F.concat(F.lit("not one JSON object of the expected types: "), "bad_line"))
    return records.where(F.when(F.col("bad_line").isNull(), F.lit(True)).otherwise(stop.cast("boolean")))


def scan_song_lines(lines: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Typed song records from lines of files three folders under song_data, with ``bad_line``."""
    return _scan(lines, SONG_LAYOUT, SONG_JSON_SCHEMA, fail_fast)


def scan_log_lines(lines: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Typed log records from lines of files two folders under log_data, with ``bad_line``."""
    return _scan(lines, LOG_LAYOUT, LOG_JSON_SCHEMA, fail_fast)


def key_types(lines: DataFrame, expected: list[str]) -> DataFrame:
    """One row per line and key: ``key`` as written and its ``json_type``, with path and file_time.

    Only lines that are one JSON object count.  A line that lacks an ``expected`` key has a
    row for it with the type ``missing``.
    """
    objects = with_objects(lines.select("path", "file_time", "line")).where(F.col("_v").isNotNull())
    found = F.map_entries(F.variant_get("_v", "$", "map<string,variant>"))
    typed = F.transform(found, lambda e: F.struct(e["key"].alias("key"), F.schema_of_variant(e["value"]).alias("kind")))
    keys = F.transform(found, lambda e: e["key"])
    absent = F.transform(F.array_except(F.array(*[F.lit(k) for k in expected]), keys),
                         lambda k: F.struct(k.alias("key"), F.lit("MISSING").alias("kind")))
    rows = objects.select("path", "file_time", F.explode(F.concat(typed, absent)).alias("_k"))
    kind = F.regexp_extract("_k.kind", "^[A-Z]+", 0)
    name = (F.when(kind.isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"), "number").when(kind == "VOID", "null")
            .otherwise(F.lower(kind)))
    return rows.select("path", "file_time", F.col("_k.key").alias("key"), name.alias("json_type"))


def typed_log_records(lines: DataFrame) -> DataFrame:
    """Valid landed lines under log_data/ as records, see :func:`valid_records`."""
    return valid_records(under(lines, LOG_PREFIX))


def valid_records(lines: DataFrame) -> DataFrame:
    """Valid log lines, whatever their path, as records with the listen_events names and JSON types.

    Valid means: non-blank and not quarantined when checked by exact key names.
    Values are read with the file types (quoted digits are accepted, as staging
    accepts them).
    """
    checked = check_lines(lines, STAGING_EVENTS, log_key_paths(), keep_variant=True)
    good = checked.where(~F.col("blank") & F.col("reason").isNull())
    cols = []
    for f in LOG_JSON_SCHEMA.fields:
        raw = F.variant_get("_v", f"$['{f.name}']", "string")
        typed = raw if isinstance(f.dataType, T.StringType) else F.when(
            has_text(raw), raw.try_cast(f.dataType))
        cols.append(typed.alias(f.name))
    return good.select(F.col("path").alias("source_file"), "file_time", *cols, "line_no")
