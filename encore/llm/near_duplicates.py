"""Near-duplicate documents by an exact n-gram Jaccard join over groups.

A document is the set of its distinct word n-grams.  Two documents link when
``100 * |A and B| >= percent * |A or B|``.  Linked sets share at least one of
their *prefix* n-grams: the rarest ``n - ceil(percent * n / 100) + 1`` of each.

1. Equal texts are reduced to one row each.
2. Corpus-wide n-gram frequencies order every set from rare to common.  A set
   whose whole prefix occurs nowhere else has no partner and is done.
3. Documents with identical prefix and size form one group.  Groups that share
   prefix n-grams, directly or through others, are placed together.
4. Each placement filters its group pairs by size and shared prefix, expands
   the pairs left and verifies the members on their full sets.  Only one link
   per document leaves it, so a large group of copies never becomes a list of
   pairs.  Placements beyond ``PLACE_DOCS`` documents are cut into pieces.  The
   first piece meets every other; whoever it thereby joins to its largest crowd
   needs no more comparing within that crowd, so only the documents left over
   meet all pieces.  A large group of copies costs work in line with its size.
5. Linked documents are joined into components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.packed_counts import (REQUEST, answers, block_count, block_of, read_answers, requests,
                                      stored)
from encore.llm.words import shingle_sets
from encore.operators.graph import components

PLACE_DOCS = 512
CANDIDATE = "key string, node long, n_shingles long, prefix array<long>, shingles binary"


def prefix_length(size: int, percent: int) -> int:
    return size + percent * -size // 100 + 1


def _first_of_each(table: pa.Table) -> pa.Table:
    """One row per distinct text whose smallest id lies in this block."""
    firsts = {key: at for at, (key, chosen) in enumerate(
        zip(table.column("key").to_pylist(), table.column("chosen").to_pylist(), strict=True)) if chosen}
    return table.take(pa.array(sorted(firsts.values()), pa.int64()))


def _set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([len(s) for s in sets], np.int64)


def _linked(sizes: np.ndarray, prefixes: list[np.ndarray], sets: list[np.ndarray],
            percent: int) -> np.ndarray:
    """Per document the first document it is linked with, directly or through others."""
    _, group, first = _groups(sizes, prefixes)
    shared = _overlaps([prefixes[i] for i in first]) > 0
    size = sizes[first]
    near = 100 * np.minimum.outer(size, size) >= percent * np.maximum.outer(size, size)
    pairs = (shared & near)[group][:, group]
    common = _overlaps(sets)
    links = pairs & (100 * common >= percent * (np.add.outer(sizes, sizes) - common))
    np.fill_diagonal(links, True)
    labels = np.arange(len(sizes))
    while True:
        lower = np.where(links, labels, len(labels)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _groups(sizes: np.ndarray, prefixes: list[np.ndarray]) -> tuple[list, np.ndarray, np.ndarray]:
    """Documents of identical prefix and size: the groups, each document's, and a member of each."""
    known: dict[tuple[int, bytes], int] = {}
    group = np.array([known.setdefault((int(n), p.tobytes()), len(known))
                      for n, p in zip(sizes, prefixes, strict=True)])
    return list(known), group, np.unique(group, return_index=True)[1]


def _overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of all pairwise intersections, over items that at least two sets hold."""
    items, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), _set_sizes(sets))
    several = count > 1
    column = np.cumsum(several)[place] - 1
    owner, column = owner[several[place]], column[several[place]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(several.sum()), columns):
        first, last = np.searchsorted(column, [start, start + columns])
        held = np.zeros((len(sets), columns), np.float32)
        held[owner[first:last], column[first:last] - start] = 1
        common += held @ held.T
    np.fill_diagonal(common, _set_sizes(sets))
    return common.astype(np.int64)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs`` that has an id.

    ``component_id`` is the smallest id reachable through links, itself included.
    Ids are integers.  Null, empty and blank texts have no n-grams and link with
    nothing; a text of fewer words than ``words`` is one n-gram.  Rows of one id
    count as one document's.  Rows without an id are left out.  Other columns of
    ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text")).where("doc_id is not null")
    blocks = buckets = block_count(docs, "text")
    keyed = stored(docs.select("doc_id", F.md5("text").alias("key")), "text-keys")
    texts = keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    firsts = texts.select(block_of("doc_id", blocks).alias("block"), "key", "doc_id")
    placed = docs.select(block_of("doc_id", blocks).alias("block"), "doc_id", F.md5("text").alias("key"), "text")

    def distinct_texts(rows: pa.Table, chosen: pa.Table) -> pa.Table:
        wanted = set(zip(chosen.column("key").to_pylist(), chosen.column("doc_id").to_pylist(), strict=True))
        flags = [pair in wanted for pair in zip(rows.column("key").to_pylist(),
                                                rows.column("doc_id").to_pylist(), strict=True)]
        return _first_of_each(rows.append_column("chosen", pa.array(flags, pa.bool_())))

    def ask(rows: pa.Table, chosen: pa.Table) -> pa.Table:
        rows = distinct_texts(rows, chosen)
        sets = shingle_sets(rows.column("text"), words) if len(rows) else []
        items, counts = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
        block = rows.column("block")[0].as_py() if len(rows) else 0
        return requests(block, items, counts, buckets, short=True)

    sent = placed.groupBy("block").cogroup(firsts.groupBy("block")).applyInArrow(ask, REQUEST)
    # A frequency of 255 or more is as common as any: ties go by hash, the same everywhere.
    frequencies = stored(answers(sent, short=True, most=255), "shingle-frequencies")

    def prefixes(rows: pa.Table, told: pa.Table) -> pa.Table:
        chosen = told.filter(pa.compute.is_valid(told.column("key")))
        rows = distinct_texts(rows, chosen)
        sets = shingle_sets(rows.column("text"), words) if len(rows) else []
        items = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]))
        totals = read_answers(told.filter(pa.compute.is_null(told.column("key"))), items, buckets)
        heads, bodies = [], []
        for shingles in sets:
            often = totals[np.searchsorted(items, shingles)]
            length = prefix_length(len(shingles), percent)
            if len(shingles) == 0 or (often < 2).sum() >= length:
                heads.append(None)
                bodies.append(None)
                continue
            rarest = np.lexsort((shingles, often))[:length]
            heads.append(np.sort(shingles[rarest[often[rarest] > 1]]).view(np.int64))
            bodies.append(shingles.tobytes())
        return pa.table({"key": rows.column("key"), "node": rows.column("doc_id"),
                         "n_shingles": pa.array(_set_sizes(sets), pa.int64()),
                         "prefix": pa.array(heads, pa.list_(pa.int64())),
                         "shingles": pa.array(bodies, pa.binary())})

    told = frequencies.select("block", "bucket", "totals", F.lit(None).cast("string").alias("key"),
                              F.lit(None).cast("long").alias("doc_id")).unionByName(
        firsts.select("block", F.lit(None).cast("int").alias("bucket"),
                      F.lit(None).cast("binary").alias("totals"), "key", "doc_id"))
    measured = stored(placed.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(prefixes, CANDIDATE),
                      "shingle-prefixes")
    linked = _component_ids(measured, percent)
    results = (measured.select("key", "node", "n_shingles").join(linked, "node", "left")
               .select("key", "n_shingles", F.coalesce("component_id", "node").alias("component_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return keyed.join(results, "key").select("doc_id", "n_shingles", component.alias("component_id"))


def _component_ids(measured: DataFrame, percent: int) -> DataFrame:
    """``(node, component_id)`` of every document that has a link."""
    members = measured.where("prefix is not null").withColumn("head", F.xxhash64("n_shingles", "prefix"))
    groups = members.groupBy("head").agg(F.min("node").alias("member"), F.count(F.lit(1)).alias("members"),
                                         F.min("prefix").alias("prefix"))
    groups = stored(groups, "prefix-groups")
    places = components(groups.select("head"), groups.select("head", F.explode("prefix").alias("item")),
                        "head", "item").select("head", F.col("component").alias("place"))
    sized = places.join(groups.select("head", "members"), "head")
    pieces = sized.groupBy("place").agg(
        F.ceil(F.sum("members") / PLACE_DOCS).cast("int").alias("pieces"),
        F.sum("members").alias("documents")).where("documents > 1")
    placed = stored(members.select("key", "head").join(places.join(pieces, "place"), "head").select(
        "key", "place", "pieces", F.pmod(F.xxhash64("key"), "pieces").cast("int").alias("piece")), "document-places")
    # The first piece goes to every other; a lone piece stays by itself.
    met = F.when((F.col("piece") == 0) & (F.col("pieces") > 1), F.sequence(F.lit(1), F.col("pieces") - 1))
    links = stored(_verified(measured, placed.select(
        "key", "place", F.lit(0).alias("part"), F.explode(F.coalesce(met, F.array("piece"))).alias("piece"),
        (F.col("piece") == 0).alias("leads")), percent), "near-duplicate-links")
    left = stored(_left_over(placed, links), "left-over-documents")
    if left.head(1):
        links = links.unionByName(stored(_verified(measured, _second_meetings(placed, left), percent),
                                         "near-duplicate-links"))
    return components(links.select("node").distinct(), links, "node", "hub").select(
        "node", F.col("component").alias("component_id"))


def _left_over(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Documents outside the first piece and its largest crowd, where pieces have yet to meet."""
    crowds = links.groupBy("place", "hub").agg(F.count(F.lit(1)).alias("members"))
    largest = crowds.groupBy("place").agg(F.max(F.struct("members", "hub")).alias("crowd"))
    joined = links.join(largest.select("place", F.col("crowd.hub").alias("hub")), ["place", "hub"]).select("key")
    return placed.where("pieces > 2 and piece > 0").join(joined, "key", "left_anti").select("key", "place")


def _second_meetings(placed: DataFrame, left: DataFrame) -> DataFrame:
    """Each part of the documents ``left`` over beside each piece of its place but the first."""
    parts = left.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / PLACE_DOCS).cast("int").alias("parts"))
    own = left.join(parts, "place").select("key", F.pmod(F.xxhash64("key", F.lit(1)), "parts").cast("int").alias("own"))
    pieces = placed.where("piece > 0").join(parts, "place").join(own, "key", "left")
    # Two parts need to meet once only: a document left over skips the parts after its own.
    last = F.coalesce("own", F.col("parts") - 1)
    seated = pieces.select("key", "place", F.explode(F.sequence(F.lit(0), last)).alias("part"), "piece", F.lit(False).alias("leads"))
    visiting = pieces.where("own is not null").select(
        "key", "place", F.col("own").alias("part"), F.explode(F.sequence(F.lit(1), F.col("pieces") - 1)).alias("piece"),
        F.lit(True).alias("leads"))
    return seated.unionByName(visiting)


def _verified(measured: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Links among the documents of each meeting: ``hub`` is the first of those linked, leading ones before others."""

    def verify(rows: pa.Table) -> pa.Table:
        nodes = np.array(rows.column("node").to_pylist(), np.int64)
        order = np.lexsort((nodes, ~np.array(rows.column("leads").to_pylist(), bool)))
        sizes = np.array(rows.column("n_shingles").to_pylist(), np.int64)[order]
        heads, bodies = rows.column("prefix").to_pylist(), rows.column("shingles").to_pylist()
        first = _linked(sizes, [np.array(heads[i], np.int64) for i in order],
                        [np.frombuffer(bodies[i], np.uint64) for i in order], percent)
        held = np.flatnonzero(np.bincount(first, minlength=len(nodes))[first] > 1)
        return pa.table({"place": rows.column("place").take(pa.array(order[held])),
                         "key": rows.column("key").take(pa.array(order[held])),
                         "node": pa.array(nodes[order[held]]), "hub": pa.array(nodes[order[first[held]]])})

    return (measured.join(meetings, "key").select("place", "part", "piece", "leads", "key", "node", "n_shingles", "prefix", "shingles")
            .groupBy("place", "part", "piece").applyInArrow(verify, "place long, key string, node long, hub long"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)
