"""Exact top-k search by inner product with a KD-tree per shard.

Each shard of vectors is split at medians, widest dimension first, down to small
leaves; every node keeps the tight box around its vectors.  No vector in a box can
score higher with a query than the sum, over dimensions, of the better of the box's
two sides.  A query walks each tree from the node with the best such bound and stops
when no bound beats its k-th best score so far.  That score is found in one shard
first and sent along to all others.  A task holds one shard; the queries pass by it in
blocks, however many there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.packed_counts import block_of, stored

SHARD_ROWS = 1 << 14
QUERY_BLOCK = 1 << 10
LEAF_ROWS = 256
FOUND = "query_id long, vec_id long, score long"
FLOAT_EXACT, LONG_MOST = 2.0**53, 2**63 - 1


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL for a vector with a missing or non-finite one."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double")))


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors.to_pylist(), strict=True):
        row[:len(vector)] = vector
    return rows


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products, at the ends of the 64-bit range where they exceed it."""
    most = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(1, left.shape[-1])
    if most < FLOAT_EXACT:
        return (left @ right.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(left) @ whole(right).T, -LONG_MOST - 1, LONG_MOST).astype(np.int64)


class KdTree:
    """Nodes as (left, right) or, for a leaf, (start, end) of the reordered rows, with their boxes."""

    def __init__(self, rows: np.ndarray):
        self.order = np.arange(len(rows))
        self.leaf: list[bool] = []
        self.links: list[tuple[int, int]] = []
        low, high = [], []
        waiting = [(0, len(rows), -1, 0)]
        while waiting:
            start, end, parent, side = waiting.pop()
            inside = rows[self.order[start:end]]
            low.append(inside.min(axis=0))
            high.append(inside.max(axis=0))
            node = len(self.leaf)
            self.leaf.append(end - start <= LEAF_ROWS)
            self.links.append((start, end))
            if parent >= 0:
                links = self.links[parent]
                self.links[parent] = (node, links[1]) if side == 0 else (links[0], node)
            if not self.leaf[node]:
                middle = (end - start) // 2
                widest = int((high[-1] - low[-1]).argmax())
                self.order[start:end] = self.order[start:end][np.argpartition(inside[:, widest], middle)]
                waiting += [(start, start + middle, node, 0), (start + middle, end, node, 1)]
        self.low, self.high = np.array(low), np.array(high)
        self.rows = rows[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each query could reach in each node's box."""
        bound = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        return bound + np.abs(bound) * 1e-9


def search_shard(tree: KdTree, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 known: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The shard's members of each query's top ``k``: (query_id, vec_id, score).

    ``ids`` are those of the tree's rows, in its order.  ``known`` has a score for each
    query that at least ``k`` other vectors reach.
    """
    bounds = tree.bounds(queries)
    found = []
    for place, query in enumerate(queries):
        worst, best = known[place], []  # best: a heap of (score, -vec_id)
        waiting = [(-bounds[place, 0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < worst:
                break
            if not tree.leaf[node]:
                for child in tree.links[node]:
                    if bounds[place, child] >= worst:
                        heapq.heappush(waiting, (-bounds[place, child], child))
                continue
            start, end = tree.links[node]
            scores = _products(query[None], tree.rows[start:end])[0]
            for at in np.flatnonzero(scores >= worst):
                entry = (int(scores[at]), -int(ids[start + at]))
                if -entry[1] == query_ids[place] or len(best) == k and entry <= best[0]:
                    continue
                (heapq.heappushpop if len(best) == k else heapq.heappush)(best, entry)
            if len(best) == k:
                worst = max(worst, best[0][0])
        found += [(int(query_ids[place]), -other, score) for score, other in best]
    return found


def top_scores(vectors: DataFrame, queries: Column, k: int = 10, id_column: str = "vec_id",
               vector_column: str = "embedding", scale: int = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query.

    ``queries`` selects the query rows; candidates are all rows of another id.  Ties go to
    the smaller id.  Components are scaled and rounded down to whole numbers first.  Rows
    without an id or with a null, missing or non-finite component take no part; a vector
    shorter than another counts as zero where it ends; rows repeated under one id are
    candidates each.  Scores beyond 64 bits stand at the end of the range.
    """
    usable = vectors.select(F.col(id_column).cast("long").alias("vec_id"), scaled(F.col(vector_column), scale).alias("vector"),
                            queries.alias("asked")).where("vec_id is not null and vector is not null")
    usable = stored(usable, "scaled-vectors")
    rows, asked, width = usable.agg(F.count(F.lit(1)), F.count_if("asked"), F.max(F.size("vector"))).head()
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-asked // QUERY_BLOCK))
    placed = usable.select(block_of("vec_id", shards).alias("shard"), "vec_id", "vector")
    questions = stored(usable.where("asked").dropDuplicates(["vec_id"]).select(
        block_of("vec_id", blocks).alias("block"), "vec_id", "vector"), "query-vectors")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, tree = [], [], None
        for batch in batches:
            members = batch.column("known").null_count  # the shard's vectors come before all queries
            if members:
                ids.append(batch.column("vec_id")[:members].to_numpy())
                rows.append(_matrix(batch.column("vector")[:members], width))
            for start in range(members, batch.num_rows, QUERY_BLOCK):
                if not ids:
                    break
                if tree is None:
                    tree = KdTree(np.concatenate(rows))
                    ids, rows = [np.concatenate(ids)[tree.order]], []
                asked = batch.slice(start, QUERY_BLOCK)
                found = search_shard(tree, ids[0], asked.column("vec_id").to_numpy(), _matrix(asked.column("vector"), width),
                                     asked.column("known").to_numpy(), k)
                columns = list(zip(*found, strict=True)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in columns],
                                                 names=["query_id", "vec_id", "score"])

    def searched(asked: DataFrame) -> DataFrame:
        # Grouping keeps the order of rows that are already sorted by shard.
        together = placed.withColumn("known", F.lit(None).cast("long")).unionByName(asked)
        ordered = together.repartition("shard").sortWithinPartitions("shard", F.col("known").isNotNull())
        return ordered.groupBy("shard").applyInArrow(look_up, FOUND)

    home = F.pmod("block", F.lit(shards)).cast("int")
    first = stored(searched(questions.select(home.alias("shard"), "vec_id", "vector", F.lit(-LONG_MOST - 1).alias("known"))),
                   "first-shard-scores")
    kth = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth"))
    others = (questions.join(kth, questions["vec_id"] == kth["query_id"], "left")
              .withColumn("shard", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), home)))
              .select("shard", "vec_id", "vector", F.coalesce("kth", F.lit(-LONG_MOST - 1)).alias("known")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(searched(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    return top_scores(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
