"""Find passages of benchmark items inside documents by multi-pattern search.

Words are runs of letters and digits (every character outside ASCII counts as
one), with A-Z lower-cased.  A benchmark item gives one pattern per run of
``window`` words; a shorter item is one pattern.  The search is Wu and Manber's,
on words: a table of two-word blocks tells how far the next possible match end
lies, so most positions are never looked at; where the shift is zero, the
patterns that end in this block are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql import functions as F

from encore.llm.packed_counts import stored

WINDOW = 10
# Benchmark text that is searched for in one pass over the documents.
PASS_BYTES = 32 << 20
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
FOUND = T.StructType([T.StructField("n_words", T.LongType()),
                      T.StructField("hits", T.ArrayType(T.ArrayType(T.LongType()))),
                      T.StructField("items", T.ArrayType(T.StringType())),
                      T.StructField("full_window", T.BooleanType()),
                      T.StructField("short_words", T.LongType())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_SPACED).split()


class PatternTables:
    """Shift and suffix tables of patterns that all have ``length`` words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(length - end, self.shifts.get(block, self.longest_shift))
            self.endings[pattern[-self.block:]].append((list(pattern), items))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The start and the items of every occurrence, in order."""
        shifts, far, length, block = self.shifts, self.longest_shift, self.length, self.block
        end = length
        while end <= len(words):
            ending = tuple(words[end - block:end])
            shift = shifts.get(ending, far)
            if shift:
                end += shift
                continue
            candidate = words[end - length:end]
            for pattern, items in self.endings[ending]:
                if pattern == candidate:
                    yield end - length, items
            end += 1


def pattern_tables(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[PatternTables]:
    """One table per pattern length: ``window``, and each length of a shorter item."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            patterns[length][tuple(words[start:start + length])].add(item)
    return [PatternTables(length, patterns[length]) for length in sorted(patterns)]


def _merged(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                            window: int = WINDOW) -> DataFrame:
    """Each row of ``docs`` as ``document`` beside ``found``, what it shares with the benchmark.

    ``found`` holds ``n_words``, ``hits`` (disjoint [start, end) word ranges in
    order), ``items`` (sorted ids, as text, of the items with an occurring
    pattern), ``full_window`` (whether a run of ``window`` words occurs) and
    ``short_words`` (the most words that any one shorter item covers).  Null and wordless texts have no words and no hits; such items, and
    items without an id, have no patterns.  Repeated rows are searched each.

    The benchmark is taken in passes of about ``PASS_BYTES`` of text, so the tables
    sent to the executors are bounded; each pass adds its finds to the last one's.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).head()[0] or 1) // PASS_BYTES)
    result = docs.select(F.struct("*").alias("document"), F.lit(None).cast(FOUND).alias("found"))
    schema = T.StructType([result.schema["document"], T.StructField("found", FOUND)])
    for part in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        result = _one_pass(result if part == 0 else stored(result, "benchmark-finds"), schema,
                           [tuple(row) for row in some], text_column, window)
    return result


def _one_pass(rows: DataFrame, schema: T.StructType, items: list[tuple[str, str]], text_column: str,
              window: int) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pattern_tables(sent.value, window)
        for batch in batches:
            documents, before = batch.column("document"), batch.column("found").to_pylist()
            found = []
            for text, known in zip(documents.field(text_column), before, strict=True):
                words = words_of(text.as_py())
                spans, ids = list(known["hits"]) if known else [], set(known["items"]) if known else set()
                full, most = (known["full_window"], known["short_words"]) if known else (False, 0)
                for table in tables:
                    covered: dict[tuple[bytes, ...], tuple[int, int]] = {}  # words, and where the last one ends
                    for start, items_here in table.search(words):
                        ids |= items_here
                        if spans and spans[-1][0] <= start <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], start + table.length)
                        else:
                            spans.append([start, start + table.length])
                        if table.length == window:
                            full = True
                            continue
                        pattern, end = tuple(words[start:start + table.length]), start + table.length
                        count, last = covered.get(pattern, (0, 0))
                        covered[pattern] = count + end - max(start, last), end
                    most = max([most, *(count for count, _ in covered.values())])
                found.append({"n_words": len(words), "hits": _merged(spans), "items": sorted(ids),
                              "full_window": full, "short_words": most})
            yield pa.RecordBatch.from_arrays(
                [documents, pa.array(found, batch.schema.field("found").type)], schema=batch.schema)

    return rows.mapInArrow(search, schema)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = find_benchmark_passages(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                                    spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select("document.doc_id", "found.n_words", hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
