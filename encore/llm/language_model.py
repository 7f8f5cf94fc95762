"""Score texts with a bigram model smoothed by deleted interpolation.

The chance of a token after its predecessor mixes three estimates: its share of
the bigrams of that context, its share of all tokens, and an even share of the
vocabulary.  The mixture weights depend on how often the context was seen (one
set per power of two).  They are learned by expectation-maximisation on held-out
counts: every training token in turn is deleted from the counts it gave, and the
weights maximise the likelihood of the tokens so held out.

Counts cover the whole training part, and no task or driver holds them all: see
:mod:`encore.llm.packed_counts`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.language_id import is_held_out
from encore.llm.packed_counts import (REQUEST, answers, block_count, block_of, read_answers, requests,
                                      stored)
from encore.llm.words import mix, word_hashes

END = np.uint64(0x2545F4914F6CDD1D)
CONTEXT_CLASSES = 64
# Estimates are told apart by this many steps per power of two when the weights are learned.
STEPS = 4
ROUNDS = 60
SCORED = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


class TokenPairs:
    """The tokens of a block's texts, each text closed by an end mark, and their hashed items.

    The first token of a text follows the end mark, as if another text preceded it.
    """

    def __init__(self, rows: pa.Table):
        hashes, offsets = word_hashes(rows.column("text"))
        tokens = np.insert(hashes, offsets[1:], END)
        self.lengths = np.diff(offsets) + 1
        self.owner = np.repeat(np.arange(len(rows)), self.lengths)
        self.learned = np.asarray(rows.column("learned").to_pylist(), bool)[self.owner]
        before = np.concatenate([[END], tokens[:-1]])
        level = np.uint64(1)
        single, pair = tokens & ~level, mix(mix(before) + tokens) | level
        self.items, place = np.unique(np.concatenate([single, pair]), return_inverse=True)
        self.token, self.pair = place[:len(tokens)], place[len(tokens):]
        self.context = np.searchsorted(self.items, before & ~level)

    def weights(self) -> np.ndarray:
        """How often the training texts among these hold each item."""
        return np.bincount(np.concatenate([self.token, self.pair])[np.tile(self.learned, 2)],
                           minlength=len(self.items))


def _vocabulary(items: np.ndarray, totals: np.ndarray) -> np.ndarray:
    single = totals[(items & np.uint64(1)) == 0]
    return np.array([single.sum(), (single > 0).sum()])


def _context_class(times: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(times + 1.0)).astype(np.int64)


def fit_weights(context: np.ndarray, estimates: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Mixture weights per context class, by expectation-maximisation.

    ``estimates`` has a row of three probabilities for each kind of held-out token,
    ``times`` says how many there are.  Each estimate starts, and is kept, with one
    token's worth of belief, so no weight is zero.
    """
    weights = np.full((CONTEXT_CLASSES, 3), 1 / 3)
    for _ in range(ROUNDS):
        parts = weights[context] * estimates
        parts *= (times / parts.sum(axis=1))[:, None]
        sums = np.ones((CONTEXT_CLASSES, 3))
        np.add.at(sums, context, parts)
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn_from: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Per row with an id: token counts and base-10 log probabilities of the whole text.

    ``learn_from`` is true for the rows that counts and weights are learned from.
    Tokens are words between blanks, A-Z lower-cased, and one end mark.
    ``base_score`` uses token counts alone, with half a count added to each;
    ``score`` is the interpolated model's.  ``train_tokens`` is the number of
    training tokens.  A null text is empty; ids are integers; rows without an id
    are left out; repeated rows are counted and scored each.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(learn_from, F.lit(False)).alias("learned"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text")).where("doc_id is not null")
    blocks = buckets = block_count(docs, "text")
    placed = docs.withColumn("block", block_of("doc_id", blocks))

    def ask(rows: pa.Table) -> pa.Table:
        pairs = TokenPairs(rows)
        return requests(rows.column("block")[0].as_py(), pairs.items, pairs.weights(), buckets)

    totals = stored(answers(placed.groupBy("block").applyInArrow(ask, REQUEST), summary=_vocabulary),
                    "token-pair-counts")
    figure = [F.conv(F.hex(F.substring("totals", at, 8)), 16, 10).cast("long") for at in (1, 9)]
    tokens, kinds = totals.where("block = -1").agg(F.sum(figure[0]), F.sum(figure[1])).head()
    tokens, kinds = tokens or 0, kinds or 0
    told = totals.where("block >= 0").groupBy("block")

    def held_out_counts(rows: pa.Table, told: pa.Table) -> pa.Table:
        pairs = TokenPairs(rows)
        counts = read_answers(told, pairs.items, buckets)
        kept = pairs.learned
        context = counts[pairs.context[kept]] - 1
        estimates = np.stack([(counts[pairs.pair[kept]] - 1) / np.maximum(context, 1),
                              (counts[pairs.token[kept]] - 1) / max(tokens - 1, 1)])
        steps = np.where(estimates > 0, np.rint(-STEPS * np.log2(np.maximum(estimates, 1e-300))) + 1, 0)
        kind = (_context_class(context) << 32) + (steps[0].astype(np.int64) << 16) + steps[1].astype(np.int64)
        kind, times = np.unique(kind, return_counts=True)
        return pa.table({"kind": kind, "times": times})

    seen = (placed.groupBy("block").cogroup(told).applyInArrow(held_out_counts, "kind long, times long")
            .groupBy("kind").agg(F.sum("times").alias("times")))
    # At most one row for each context class and pair of steps, however large the corpus.
    seen = np.array([tuple(row) for row in stored(seen, "held-out-counts").collect()], np.int64).reshape(-1, 2)
    kind, times = seen[:, 0], seen[:, 1]
    steps = np.stack([(kind >> 16) & 0xFFFF, kind & 0xFFFF], axis=1)
    estimates = np.where(steps > 0, np.exp2(-(steps - 1) / STEPS), 0.0)
    weights = fit_weights(kind >> 32, np.column_stack([estimates, np.full(len(kind), 1 / (kinds + 1))]), times)

    def score(rows: pa.Table, told: pa.Table) -> pa.Table:
        pairs = TokenPairs(rows)
        counts = read_answers(told, pairs.items, buckets)
        token, context = counts[pairs.token], counts[pairs.context]
        mixed = weights[_context_class(context)] * np.stack(
            [counts[pairs.pair] / np.maximum(context, 1), token / max(tokens, 1),
             np.full(len(token), 1 / (kinds + 1))], axis=1)
        base = np.log10((token + 0.5) / (tokens + 0.5 * (kinds + 1)))
        sums = [np.bincount(pairs.owner, weights=w, minlength=len(rows))
                for w in (token > 0, base, np.log10(mixed.sum(axis=1)))]
        return pa.table({"doc_id": rows.column("doc_id"), "learned": rows.column("learned"),
                         "n_tokens": pa.array(pairs.lengths, pa.int64()),
                         "n_known": pa.array(sums[0].astype(np.int64)), "base_score": sums[1], "score": sums[2]})

    return (placed.groupBy("block").cogroup(told).applyInArrow(score, SCORED)
            .withColumn("train_tokens", F.lit(tokens).cast("long")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability; four fifths of them are learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, ~is_held_out("doc_id", 5)).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
