"""Find credentials in texts: known formats, and strings too random to be words.

Three known formats are matched by pattern.  Beyond them, every long unbroken string
of letters, digits and ``+/_=-`` is a candidate.  A window slides over it; counts of
the characters inside are updated by the one that enters and the one that leaves, and
with them the window's Shannon entropy.  A string whose most random window passes the
threshold of its character class is reported, unless it reads as words and numbers or an
allow-list pattern matches it.
Everything is Spark SQL expressions.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGNED = f"({KEY_NAMES})" r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}+"
KINDS = ("assign", "access", "hex")
ADDED_KIND = "entropy"

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
# Bits per character from which a window counts as random, by the class that all of a
# string's characters belong to; the first class that fits holds.  About 99 of 100 random
# windows of a class reach its value.  So do many identifiers, which their words tell apart.
CLASSES = (("[0-9a-fA-F]+", 2.9), ("[a-z0-9]+|[A-Z0-9]+", 3.4), (r"(?=.*[0-9]).*", 3.6))
# Words and numbers in one case change seldom between letters and digits; in mixed case,
# little is left of a string without its words and the marks between them.
ONE_CASE, CHANGE, LEAST_CHANGES = "^(?:[a-z0-9]+|[A-Z0-9]+)$", "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])", 3
WORD, LEAST_LEFT = "[A-Z]?[a-z]{3,}|[A-Z]{3,}|[+/_=-]", 8
# Strings that look random but are public: ordered alphabets, identifiers in links and
# paths, rows of dashes or equal signs, UUIDs.
ALLOWED = (r"(?i)0123456789|abcdefghij|qwertyuiop", r"^/|//|(/[a-z]+){2}", r"[=_-]{4}",
           r"(?i)example|placeholder|changeme", "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
FIRST_CODE, LAST_CODE = ord("+"), ord("z")


def spans_of(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern``: start, end (code points, end exclusive) and text."""
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,text:string>>)")
    return F.when(text.rlike(pattern), F.aggregate(
        F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, match: F.struct(
            F.length(gap).alias("gap"), match.alias("text"))),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda done, next_: F.struct(
            (done["at"] + next_["gap"] + F.length(next_["text"])).alias("at"),
            F.array_append(done["spans"], F.struct(
                (done["at"] + next_["gap"]).alias("start"),
                (done["at"] + next_["gap"] + F.length(next_["text"])).alias("end"),
                next_["text"].alias("text"))).alias("spans")),
        lambda done: done["spans"])).otherwise(empty)


def _weight(count: Column) -> Column:
    """``count * log2(count)``, the share of a character in a window's entropy."""
    return F.element_at(F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(WINDOW + 2)]), count + 1)


def highest_entropy(candidate: Column) -> Column:
    """The entropy, in bits per character, of the most random ``WINDOW`` characters."""
    codes = F.transform(F.split(candidate, ""), lambda c: F.ascii(c) - FIRST_CODE + 1)

    def slide(state: Column, step: Column) -> Column:
        entering, leaving = step["entering"], step["leaving"]
        fewer = F.when(leaving > 0, F.transform(
            state["counts"], lambda count, at: count - (at + 1 == leaving).cast("int"))).otherwise(state["counts"])
        lost = F.when(leaving > 0, _weight(F.element_at(state["counts"], leaving))
                      - _weight(F.element_at(state["counts"], leaving) - 1)).otherwise(0.0)
        before = F.element_at(fewer, entering)
        total = state["total"] - lost + _weight(before + 1) - _weight(before)
        return F.struct(
            F.transform(fewer, lambda count, at: count + (at + 1 == entering).cast("int")).alias("counts"),
            total.alias("total"),
            F.when(step["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    steps = F.transform(codes, lambda code, at: F.struct(
        code.alias("entering"), F.when(at >= WINDOW, F.get(codes, at - WINDOW)).otherwise(0).alias("leaving"),
        (at >= WINDOW - 1).alias("full")))
    start = F.struct(F.array_repeat(F.lit(0), LAST_CODE - FIRST_CODE + 1).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(WINDOW * log2(WINDOW)).alias("least"))
    return F.aggregate(steps, start, slide, lambda state: F.lit(log2(WINDOW)) - state["least"] / WINDOW)


def _is_wordy(candidate: Column) -> Column:
    """Whether a string reads as words and numbers, as identifiers do."""
    return F.when(candidate.rlike(ONE_CASE), F.regexp_count(candidate, F.lit(CHANGE)) < LEAST_CHANGES).otherwise(
        F.length(F.regexp_replace(candidate, WORD, "")) < LEAST_LEFT)


def _is_random(candidate: Column) -> Column:
    needed = F.lit(99.0)
    for pattern, bits in reversed(CLASSES):
        needed = F.when(candidate.rlike(f"^(?:{pattern})$"), bits).otherwise(needed)
    listed = F.lit(False)
    for pattern in ALLOWED:
        listed = listed | candidate.rlike(pattern)
    return ~listed & candidate.rlike("[0-9]") & ~_is_wordy(candidate) & (highest_entropy(candidate) >= needed)


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``document`` beside its ``secrets``.

    ``secrets`` holds ``start``, ``order``, ``kind`` and ``end`` of every find, by start
    and then in the order of ``KINDS``; positions are code points, the end exclusive.
    Finds by entropy come last and never overlap another.  A null text is empty.
    """
    text = F.coalesce(F.col(f"document.{text_column}"), F.lit(""))
    kept = [F.filter(spans_of(text, ASSIGNED), lambda s: F.length(F.regexp_extract(s["text"], ASSIGNED, 2)) >= 12),
            spans_of(text, ACCESS_KEY), spans_of(text, HEX_STRING)]
    named = [_finds(spans, order, kind) for order, (kind, spans) in enumerate(zip(KINDS, kept, strict=True))]
    found = docs.select(F.struct("*").alias("document")).withColumn("known", F.concat(*named)).withColumn(
        "strings", spans_of(text, CANDIDATE))
    fresh = F.filter("strings", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    added = _finds(F.filter(fresh, lambda s: _is_random(s["text"])), len(KINDS), ADDED_KIND)
    return found.select("document", F.array_sort(F.concat("known", added)).alias("secrets"))


def _finds(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                                                 F.lit(kind).alias("kind"), s["end"].alias("end")))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def _listed(finds: Column) -> Column:
    return F.array_join(F.transform(finds, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: how many of each known format, and where all are."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("secrets", lambda s: s["kind"] != ADDED_KIND)
    return found.select("document.doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
