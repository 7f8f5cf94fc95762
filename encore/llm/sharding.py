"""Cut a corpus into shards of equal bytes by histogram sort.

Documents are ordered by a hash of their text and then of their id, so equal texts
go to one shard, unless a border must fall among them.  The
borders are found by counting: each round sums the exact bytes between candidate
keys over all partitions, keeps the stretches in which a border must lie and
divides only those further, until every border is within tolerance.  The documents
themselves are exchanged once, when the borders are known.  Inside a shard they are
shuffled, so that copies neither follow each other nor meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.packed_counts import stored
from encore.llm.running import running_sum

TEXT_BITS, ID_BITS = 36, 27
KEY_BITS = TEXT_BITS + ID_BITS
ROUND_BITS = 9
ROW_BYTES = 16


def shard_key(id_column: str, text_column: str) -> Column:
    text = F.pmod(F.xxhash64(text_column), F.lit(1 << TEXT_BITS))
    return F.shiftleft(text, ID_BITS) + F.pmod(F.xxhash64(id_column), F.lit(1 << ID_BITS))


def find_borders(sized: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The first key of every shard but the first, from rows of ``key`` and ``size``.

    A border is accepted once the bytes before it are within ``tolerance`` of a shard's
    share from what they should be, or no finer key exists.
    """
    total = sized.agg(F.sum("size")).head()[0] or 0
    targets = {border: total * border / shards for border in range(1, shards)}
    found: dict[int, int] = {}
    open_stretches = {0: 0}  # stretch of keys at the current fineness: bytes before it
    shift = KEY_BITS
    while len(found) < len(targets):
        width = min(ROUND_BITS, shift)
        rows = sized
        if shift < KEY_BITS:
            rows = rows.where(F.shiftright("key", shift).isin(list(open_stretches)))
        shift -= width
        # At most 2**ROUND_BITS rows for each border.
        counted = rows.groupBy(F.shiftright("key", shift).alias("stretch")).agg(F.sum("size").alias("size")).collect()
        sizes = {row["stretch"]: row["size"] for row in counted}
        further: dict[int, int] = {}
        for parent, before in open_stretches.items():
            for stretch in sorted(s for s in sizes if s >> width == parent):
                after = before + sizes[stretch]
                for border, target in targets.items():
                    if border in found or not before <= target <= after:
                        continue
                    nearest = min((abs(before - target), stretch), (abs(after - target), stretch + 1))
                    if nearest[0] <= tolerance * total / shards or not shift:
                        found[border] = nearest[1] << shift
                    else:
                        further[stretch] = before
                before = after
        open_stretches = further
        if not total:
            return [0] * (shards - 1)
    return [found[border] for border in sorted(found)]


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                    tolerance: float = 0.002) -> DataFrame:
    """Each row of ``docs`` as ``document`` beside its ``size``, ``shard`` and ``slot``.

    The size is the UTF-8 bytes of the text and ``ROW_BYTES`` for the row; a null text has
    none.  Shards count from 0; slots count from 0 in each shard without gaps.  Repeated
    rows get a slot each; null ids are hashed like any other.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + ROW_BYTES
    rows = docs.select(F.struct("*").alias("document"), size.alias("size"), shard_key(id_column, text_column).alias("key"))
    borders = find_borders(stored(rows.select("key", "size"), "shard-keys"), shards, tolerance)
    shard = sum((F.when(F.col("key") >= border, 1).otherwise(0) for border in borders), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int"))
    shuffled = F.pmod(F.xxhash64("key"), F.lit(1 << KEY_BITS - 1))
    return running_sum(placed, ["shard"], shuffled, 1 << KEY_BITS - 1, ["key"], F.lit(1), "slot").drop("key")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_documents(docs, 40).select("document.doc_id", "size", "document.text_crc32", F.lit("bytes").alias("law"),
                                            "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
