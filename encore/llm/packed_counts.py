"""Exact counts of hashed items over a whole corpus, answered block by block.

Documents are dealt into blocks of bounded size.  A block sends each of its
distinct items once, packed into one binary row per *bucket* (a range of the
hash space); a bucket adds up what all blocks sent and answers each block with
the totals in the order asked.  An item that every document holds therefore
costs one entry per block, and no task sees more than a block or a bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import materialize

BLOCK_BYTES = 8 << 20
REQUEST = "bucket int, block int, items binary, weights binary"
ANSWER = "block int, bucket int, totals binary"
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_removed(spark: SparkSession):
    """Let Spark delete the shuffle files of each write as it ends.

    Corpus-sized shuffles would otherwise pile up on the executors' disks until
    the driver collects its garbage.
    """
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEAN_UP)
        else:
            spark.conf.set(CLEAN_UP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    with shuffle_files_removed(df.sparkSession):
        return materialize(df, purpose)[0]


def block_count(docs: DataFrame, text: str) -> int:
    """Blocks of about ``BLOCK_BYTES`` of text, and at least one per shuffle partition."""
    total = docs.agg(F.sum(F.octet_length(text))).head()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               -(-total // BLOCK_BYTES))


def block_of(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def bucket_edges(items: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted 64-bit ``items``."""
    width = 2**64 // buckets
    firsts = np.array([b * width for b in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(items, firsts), [len(items)]])


def small(values: np.ndarray) -> np.ndarray:
    """The same numbers in the narrowest unsigned type."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def unpacked(payload: bytes, count: int) -> np.ndarray:
    """Numbers packed by :func:`small`; their width follows from their count."""
    return np.frombuffer(payload, f"u{len(payload) // count}")


def requests(block: int, items: np.ndarray, weights: np.ndarray, buckets: int,
             short: bool = False) -> pa.Table:
    """The rows a block sends for its sorted distinct ``items``.

    ``short`` sends only the low 32 bits of each item: two items of a bucket that
    agree in them share one total, which callers must tolerate.
    """
    edges = bucket_edges(items, buckets)
    used = np.flatnonzero(np.diff(edges))
    kept = items.astype(np.uint32) if short else items
    return pa.table({
        "bucket": pa.array(used, pa.int32()),
        "block": pa.array(np.full(len(used), block), pa.int32()),
        "items": pa.array([kept[edges[b]:edges[b + 1]].tobytes() for b in used], pa.binary()),
        "weights": pa.array([small(weights[edges[b]:edges[b + 1]]).tobytes() for b in used],
                            pa.binary()),
    })


def answers(sent: DataFrame, short: bool = False, most: int | None = None,
            summary: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Total weight of every item sent, per block and bucket (``ANSWER`` rows).

    Totals above ``most`` are given as ``most``.  ``summary(items, totals)`` gives
    figures of the bucket's distinct items; they come, as big-endian 64-bit
    integers, in a row of block -1.
    """
    width = 4 if short else 8

    def add_up(table: pa.Table) -> pa.Table:
        packed = table.column("items").to_pylist()
        lengths = [len(p) // width for p in packed]
        items = np.concatenate([np.frombuffer(p, f"u{width}") for p in packed])
        weights = np.concatenate([unpacked(w, n) for w, n in
                                  zip(table.column("weights").to_pylist(), lengths, strict=True)])
        distinct, place = np.unique(items, return_inverse=True)
        totals = np.bincount(place, weights=weights).astype(np.uint64)
        found = totals if most is None else np.minimum(totals, np.uint64(most))
        ends = np.cumsum(lengths)
        parts = [small(found[place[end - n:end]]).tobytes() for end, n in zip(ends, lengths, strict=True)]
        blocks = table.column("block").to_pylist()
        if summary:
            blocks, parts = [*blocks, -1], [*parts, summary(distinct, totals).astype(">i8").tobytes()]
        bucket = table.column("bucket")[0].as_py()
        return pa.table({"block": pa.array(blocks, pa.int32()),
                         "bucket": pa.array([bucket] * len(blocks), pa.int32()),
                         "totals": pa.array(parts, pa.binary())})

    return sent.groupBy("bucket").applyInArrow(add_up, ANSWER)


def read_answers(table: pa.Table, items: np.ndarray, buckets: int) -> np.ndarray:
    """The totals of a block's sorted distinct ``items``, in their order."""
    edges = bucket_edges(items, buckets)
    totals = np.zeros(len(items), np.int64)
    for bucket, payload in zip(table.column("bucket").to_pylist(),
                               table.column("totals").to_pylist(), strict=True):
        first, last = edges[bucket], edges[bucket + 1]
        totals[first:last] = unpacked(payload, last - first)
    return totals
