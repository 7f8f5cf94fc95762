"""Align the tokens of two tokenizers over the same texts, and find each token's usual partner.

Both tokenizers cut a text's bytes into intervals.  All intervals are sorted by start, and a
running maximum of their ends shows where one begins at the end of everything before it:
there both tokenizers cut, and a new group begins.  Inside the groups every overlapping pair
is a link.

How many documents of the corpus link two ids is counted per block of documents first.  Only
one row for each pair of a block is exchanged, whatever the number of its documents, and the
counts come back to the block the same way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from encore.llm.byte_pairs import Encoder, joined_bytes, read_vocabulary, text_parts, token_bytes
from encore.llm.packed_counts import stored

# Bytes of text after which a block of documents ends.
BLOCK_BYTES = 4 << 20
ALIGNED = ("doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>")
SUMMED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def piece_bytes(model: SentencePieceProcessor) -> pa.Array:
    """The bytes of every piece, by id: U+2581 is a blank, ``<0xHH>`` a byte."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return pa.array([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in enumerate(pieces)], pa.large_binary())


def starts_and_ends(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(lengths[ids])
    return ends - lengths[ids], ends


def groups_of(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each interval's group, for both sides; an interval that begins where all before it end opens one."""
    starts, ends = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return group[:len(a[0])], group[len(a[0]):]


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all overlapping intervals, one from each side; both sides are sorted and without gaps."""
    first = np.searchsorted(b[1], a[0], side="right")
    count = np.searchsorted(b[0], a[1], side="left") - first
    left = np.repeat(np.arange(len(first)), count)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(count) - count - first, count)


class Aligner:
    """Aligns blocks of texts; holds both tokenizers and the bytes of their tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a, self.b = Encoder(vocabulary, specials=False), SentencePieceProcessor(model_proto=model)
        self.bytes_b = piece_bytes(self.b)
        tables = [token_bytes(vocabulary), self.bytes_b]
        self.lengths = [np.diff(np.frombuffer(t.buffers()[1], np.int64)[:len(t) + 1]) for t in tables]
        # Each id as text with the sign behind it: a comma inside a group's side, else the side's end.
        sides = [(len(t), signs) for t, signs in zip(tables, (",|", ",;"), strict=True)]
        self.labels = pa.array([f"{i}{sign}" for n, signs in sides for sign in signs for i in range(n)], pa.large_string())
        self.sizes = [n for n, _ in sides]

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both tokenizers' ids of each text; none where B does not give back the text's bytes."""
        b = [np.array(ids, np.int32) for ids in self.b.encode([text or "" for text in texts], num_threads=1)]
        given = [bool(text) and joined_bytes(self.bytes_b, ids) == (" " + text).encode() for text, ids in zip(texts, b, strict=True)]
        return (self.a.encode([" " + text if kept else None for text, kept in zip(texts, given, strict=True)]),
                [ids if kept else ids[:0] for ids, kept in zip(b, given, strict=True)])

    def _written(self, ids: list[np.ndarray], groups: list[np.ndarray]) -> pa.Array:
        """All tokens as text in the order of groups, side A first."""
        labels = []
        for side, (i, g) in enumerate(zip(ids, groups, strict=True)):
            last = np.append(g[1:] != g[:-1], True)[:len(g)]
            labels.append(i + last * self.sizes[side] + side * 2 * self.sizes[0])
        side = np.repeat([0, 1], [len(i) for i in ids])
        order = np.lexsort((side, np.concatenate(groups)))
        return self.labels.take(pa.array(np.concatenate(labels)[order]))

    def align(self, doc_ids: pa.Array, texts: list[str | None], block: int) -> pa.RecordBatch:
        found = self.tokens(texts)
        ids = [np.concatenate(side) for side in found]
        counts = [np.array([len(i) for i in side]) for side in found]
        spans = [starts_and_ends(i, n) for i, n in zip(ids, self.lengths, strict=True)]
        # Both sides end together at the end of each document, so no group or link crosses it.
        groups = groups_of(*spans)
        owner = np.repeat(np.arange(len(texts)), counts[0])
        left, right = overlaps(*spans)
        # Document and both ids in one number, which sorts much faster than three.
        bits_a, bits_b = (n.bit_length() for n in self.sizes)
        links = np.sort((owner[left] << bits_a | ids[0][left]) << bits_b | ids[1][right])
        at = np.flatnonzero(np.append(True, links[1:] != links[:-1])[:len(links)])
        kinds = np.searchsorted(links[at] >> bits_a + bits_b, np.arange(len(texts) + 1)).astype(np.int32)
        pairs = (links[at] >> bits_b & (1 << bits_a) - 1) << 32 | links[at] & (1 << bits_b) - 1
        written = self._written(ids, list(groups))
        ends = np.cumsum(np.concatenate([[0], counts[0] + counts[1]]))
        places = np.frombuffer(written.buffers()[1], np.int64)[:len(written) + 1]
        signs = written.buffers()[2].to_pybytes() if len(written) else b""
        opened = np.searchsorted(owner, np.arange(len(texts)))
        n_groups = [int(groups[0][o + n - 1] - groups[0][o] + 1) if n else 0 for o, n in zip(opened, counts[0], strict=True)]
        n_links = np.bincount(owner[left], minlength=len(texts))
        return pa.RecordBatch.from_arrays([
            doc_ids, pa.array([block] * len(texts), pa.int64()), pa.array(counts[0], pa.int64()),
            pa.array(counts[1], pa.int64()), pa.array(n_groups, pa.int64()), pa.array(n_links, pa.int64()),
            pa.array([signs[places[a]:max(places[a], places[b] - 1)].decode() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string()),
            pa.ListArray.from_arrays(kinds, pa.array(pairs)),
            pa.ListArray.from_arrays(kinds, pa.array(np.diff(np.append(at, len(links))).astype(np.int32))),
        ], names=[c.split()[0] for c in ALIGNED.split(", ")])


@lru_cache(1)
def aligner_of(vocabulary: str, model: bytes) -> Aligner:
    """The worker's aligner, which its next tasks find with all pieces it remembers."""
    return Aligner(vocabulary, model)


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row the aligned tokens of its whole text (``ALIGNED``).

    ``vocabulary`` is the content of a ``tokenizers`` file (A, read with a blank before the
    text), ``model`` that of a ``sentencepiece`` one (B, which adds the blank).  ``groups``
    lists ids as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds each linked pair once, as A's id
    times 2^32 plus B's, and ``times`` how often it is linked.  Rows whose text is null, empty
    or not given back by B byte for byte have no tokens.  ``block`` numbers groups of rows that
    were aligned together; store the result before relying on it.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = aligner_of(vocabulary, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_parts(batch, 1, BLOCK_BYTES):
                yield aligner.align(part.column(0), part.column(1).to_pylist(), block)
                block += 1

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(align, ALIGNED)


def _sum_links(rows: pa.Table, told: pa.Table) -> pa.Table:
    """Per document of a block: its links whose pair is the A id's most common one, and the sum of their counts."""
    lists, times = rows.column("pairs").combine_chunks(), rows.column("times").combine_chunks()
    pairs, weights = lists.flatten().to_numpy(), times.flatten().to_numpy()
    owner = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
    known, order = told.column("pair").to_numpy(), np.argsort(told.column("pair").to_numpy())
    at = order[np.searchsorted(known, pairs, sorter=order)] if len(known) else np.empty(0, np.int64)
    docs, best = told.column("docs").to_numpy(), told.column("best").to_numpy()

    def per_document(values: np.ndarray) -> pa.Array:
        sums = np.zeros(len(rows), np.int64)
        np.add.at(sums, owner, values)
        return pa.array(sums)

    out = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    out = out.append_column("n_best", per_document(weights * best[at])).append_column("count_sum", per_document(weights * docs[at]))
    return out.append_column("groups_sha256", rows.column("groups_sha256"))


def link_strengths(aligned: DataFrame) -> DataFrame:
    """Per document, how common its links are in the whole corpus (``SUMMED``).

    A pair's count is the number of documents that link it.  ``n_best`` counts the links whose
    pair has the highest count of all pairs of its A id, ties included; ``count_sum`` adds up
    the counts of all links.  ``aligned`` is stored output of :func:`align_tokens` with
    ``groups_sha256`` in place of ``groups``.
    """
    asked = stored(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(
        F.count(F.lit(1)).alias("n")), "block-pairs")
    totals = asked.groupBy("pair").agg(F.sum("n").alias("docs")).withColumn("a", F.shiftright("pair", 32))
    highest = totals.groupBy("a").agg(F.max("docs").alias("highest"))
    marked = totals.join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).cast("int").alias("best"))
    told = asked.select("block", "pair").join(marked, "pair")
    return aligned.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_sum_links, SUMMED)


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens under two tokenizers, aligned, with the corpus-wide strength of its links."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(f"{root}/documents.parquet")
    aligned = align_tokens(docs, read_vocabulary("byte_bpe_50k.json", folder), model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return link_strengths(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens"))
