"""Predict a text's language by how short each language's context model would code it.

One model of prediction by partial matching per language: a byte is predicted
from the longest known context of up to ``ORDER`` bytes; a byte never seen there
escapes to the next shorter context, with the escape probability of method C and
the bytes already ruled out excluded.  The counts are frozen after learning, so
the code length of a byte depends only on the last bytes.  It is worked out once
for every context and byte, and whole texts are then scored by table look-ups.
Letters A-Z are folded to lower case and all other ASCII bytes to one symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, types as T
from pyspark.sql import functions as F

from encore.llm.words import text_slices

ORDER = 4
# Learning reads this many documents of each language, chosen by a hash of their id.
DOCUMENTS_PER_LANGUAGE = 300
# Contexts seen fewer times than this over all languages are left to shorter ones.
LEAST_SEEN = 12
# Learning runs on Spark's driver: it counts so many bytes and fills so many contexts at a time.
LEARN_BYTES, LEARN_CONTEXTS = 1 << 17, 1 << 10

SYMBOL = np.zeros(256, np.int64)
SYMBOL[ord("a"):ord("z") + 1] = SYMBOL[ord("A"):ord("Z") + 1] = range(1, 27)
SYMBOL[128:] = range(27, 155)
SYMBOLS = 155


def _histories(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Symbols, and for each the one 1, 2, ... ``ORDER`` before; blank before a text begins."""
    symbols = SYMBOL[data]
    starts, ends = offsets[:-1], offsets[1:]
    before = []
    for back in range(1, ORDER + 1):
        earlier = np.zeros_like(symbols)
        earlier[back:] = symbols[:-back]
        for place in range(back):
            earlier[(starts + place)[starts + place < ends]] = 0
        before.append(earlier)
    return symbols, before


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts and the sum of their counts."""
    keys = np.concatenate([*(k for k, _ in parts), np.empty(0, np.int64)])
    distinct, place = np.unique(keys, return_inverse=True)
    times = np.concatenate([*(t for _, t in parts), np.empty(0, np.int64)])
    return distinct, np.bincount(place, weights=times, minlength=len(distinct)).astype(np.int64)


class ContextModels:
    """The frozen models of all languages: next context and code length by context and byte."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        counts: list[list[tuple[np.ndarray, np.ndarray]]] = []
        for language in self.languages:
            seen: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(ORDER + 1)]
            for _, data, offsets in text_slices(pa.array(texts[language], pa.string()), LEARN_BYTES):
                symbols, before = _histories(data, offsets)
                context = np.zeros_like(symbols)
                for order in range(ORDER + 1):
                    if order:
                        context = context + before[order - 1] * SYMBOLS**(order - 1)
                    seen[order].append(np.unique(context * SYMBOLS + symbols, return_counts=True))
            counts.append([_added_up(parts) for parts in seen])
        self._build(counts)

    def _build(self, counts: list) -> None:
        # A context is (length, number in base SYMBOLS, latest byte lowest).
        state_of = {(0, 0): 0}
        lengths, parents = [0], [0]
        for order in range(1, ORDER + 1):
            contexts, times = _added_up([(c[order][0] // SYMBOLS, c[order][1]) for c in counts])
            for context in contexts[times >= LEAST_SEEN].tolist():
                shorter = state_of.get((order - 1, context % SYMBOLS**(order - 1)))
                if shorter is not None and (order - 1, context // SYMBOLS) in state_of:
                    state_of[order, context] = len(lengths)
                    lengths.append(order)
                    parents.append(shorter)
        states = len(lengths)
        self.next_state = np.zeros((states, SYMBOLS), np.int32)
        self.bits = np.zeros((states, SYMBOLS, len(self.languages)), np.float32)
        for (order, context), state in state_of.items():
            if order:
                self.next_state[state_of[order - 1, context // SYMBOLS], context % SYMBOLS] = state
        for state in range(1, states):  # shorter contexts come first
            unset = self.next_state[state] == 0
            self.next_state[state][unset] = self.next_state[parents[state]][unset]
        number, length, parent = np.array([context for _, context in state_of]), np.array(lengths), np.array(parents)
        for place, by_order in enumerate(counts):
            chance = np.full((states, SYMBOLS), 1 / SYMBOLS)
            for order, (keys, times) in enumerate(by_order):
                contexts = keys // SYMBOLS
                filled = np.flatnonzero(length == order)
                for start in range(0, len(filled), LEARN_CONTEXTS):
                    here = filled[start:start + LEARN_CONTEXTS]
                    first, last = np.searchsorted(contexts, [number[here[0]], number[here[-1]] + 1])
                    row = np.searchsorted(number[here], contexts[first:last])
                    known = number[here][row] == contexts[first:last]
                    table = np.zeros((len(here), SYMBOLS))
                    table[row[known], (keys[first:last] % SYMBOLS)[known]] = times[first:last][known]
                    shorter = chance[parent[here]]
                    total, distinct = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
                    left = np.maximum((shorter * (table == 0)).sum(1, keepdims=True), 1e-12)
                    escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1)
                    chance[here] = np.where(table > 0, table / np.maximum(total + distinct, 1), escape * shorter / left)
                    self.bits[here, :, place] = -np.log2(np.maximum(chance[here], 1e-12))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language's model needs for each whole text."""
        found = np.zeros((len(texts), len(self.languages)))
        following, bits = self.next_state.ravel(), self.bits.reshape(-1, len(self.languages))
        for first, data, offsets in text_slices(texts):
            symbols, before = _histories(data, offsets)
            state = np.zeros(len(symbols), np.int64)
            for earlier in reversed(before):
                state = following[state * SYMBOLS + earlier].astype(np.int64)
            sums = np.cumsum(bits[state * SYMBOLS + symbols], axis=0, dtype=np.float64)
            sums = np.concatenate([np.zeros((1, len(self.languages))), sums])
            found[first:first + len(offsets) - 1] = np.diff(sums[offsets], axis=0)
        return found


def learn_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang",
                    per_language: int = DOCUMENTS_PER_LANGUAGE) -> ContextModels | None:
    """Models of every language labelled in ``docs``; None where no text is labelled."""
    labelled = docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(language_column).count().collect()}
    if not sizes:
        return None
    # About twice the documents needed pass by their hash alone, so that ranking never sees a whole language.
    share = F.create_map(*[F.lit(x) for name, size in sizes.items() for x in (name, (2 * per_language + 40) / size)])
    first = Window.partitionBy("language").orderBy("pick", "id")
    chosen = (labelled.select(F.col(language_column).alias("language"), F.col(id_column).alias("id"),
                              F.xxhash64(id_column).alias("pick"))
              .where(F.col("pick") / 2.0**64 + 0.5 < share[F.col("language")])
              .withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language)
              .select("id").distinct())
    ids = [row[0] for row in chosen.collect()]
    texts: dict[str, list[str]] = {}
    for row in labelled.where(F.col(id_column).isin(ids)).select(language_column, text_column).collect():
        texts.setdefault(row[0], []).append(row[1])
    return ContextModels(texts) if texts else None


def identify_languages(docs: DataFrame, models: ContextModels | None, text_column: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``document`` beside its ``language`` and ``score``.

    The score is the language's share of probability among all learned languages.
    A text that is null or has no letter, and every text where nothing was learned,
    is ``und`` with score 0.  Ties go to the first language by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)
    rows = docs.select(F.struct("*").alias("document"))
    schema = T.StructType([rows.schema["document"], T.StructField("language", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            texts = batch.column("document").field(text_column)
            if known is None:
                names, scores = ["und"] * len(texts), [0.0] * len(texts)
            else:
                lengths = known.code_lengths(texts)
                best = lengths.argmin(axis=1)
                share = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
                lettered = _has_letter(texts)
                names = [known.languages[i] if ok else "und" for i, ok in zip(best, lettered, strict=True)]
                scores = np.where(lettered, share, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["document", "language", "score"])

    return rows.mapInArrow(predict, schema)


def _has_letter(texts: pa.Array) -> np.ndarray:
    plain = pa.compute.match_substring_regex(texts, "[A-Za-z]").fill_null(False).to_numpy(zero_copy_only=False)
    found = plain.copy()
    for i in np.flatnonzero(~plain):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
    return found


def is_held_out(id_column: str, parts: int) -> Column:
    """Whether a document is kept out of learning: the remainder 1 of its id's CRC."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; two thirds of the labels are learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    models = learn_languages(docs.where(~is_held_out("doc_id", 3)))
    return identify_languages(docs.select("doc_id", "text"), models).select(
        "document.doc_id", is_held_out("document.doc_id", 3).alias("held_out"),
        F.col("language").alias("lang_pred"), "score")
