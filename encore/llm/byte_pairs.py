"""Encode texts to byte-pair tokens and decode tokens to text, as streams.

A byte-pair tokenizer splits a text into pieces and merges the bytes of each piece, always
the pair that comes first in its merge list.  A piece can be as long as the text.  How far
a merge can depend on what follows is a property of the list alone
(:func:`sufficient_lookahead`), so the encoder emits a token as soon as that many bytes
behind it are known and never holds more than a window.  The decoder keeps only the bytes
of an unfinished character.  Both give what the ``tokenizers`` library gives.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Bytes that stand for themselves in a vocabulary file; the others follow, in order, from U+0100.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in PRINTED} | {
    chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(PRINTED)))}
# The split pattern of byte-level tokenizers: contractions, letters, digits, other signs, blanks.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for ASCII texts, in the faster of the two libraries.
ASCII_PIECE = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
WORD_CHARACTER = regex.compile(r"[\p{L}\p{N}]")
# No piece depends on more than this many characters behind it.
PIECE_LOOKAHEAD = 3
TEXT_SLICE = 1 << 18
# Bytes up to which pieces are merged together, many at a time, and remembered; how many are.
SHORT, REMEMBERED = 64, 400_000
# Pieces that are looked up together, and bytes of text after which a batch of rows is handed on.
PIECES_AT_ONCE, BATCH_BYTES = 1 << 18, 4 << 20
NEVER = np.iinfo(np.int32).max


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes behind a token end that decide whether it stays one, whatever follows them.

    More text can change a merge at its front, which changes what the symbol before it meets,
    and so on to the left.  Each such step is a later merge in the list, and its right side
    begins with the left side of the step before.  The longest chain of steps is the bound.
    """
    reach: dict[bytes, int] = {}
    begins_with: dict[bytes, bytes] = {}
    longest = 0
    for left, right in merges:
        behind, part = 0, right
        while part is not None:
            behind = max(behind, reach.get(part, 0))
            part = begins_with.get(part)
        begins_with.setdefault(left + right, left)
        reach[left] = max(reach.get(left, 0), len(left) + behind)
        longest = max(longest, reach[left])
    return longest


class Encoder(dict):
    """Text to token ids; maps pieces seen before to theirs, as packed 32-bit numbers.

    ``specials`` tells whether the names of special tokens inside a text are those tokens
    or plain text.
    """

    def __init__(self, vocabulary: str, specials: bool = True):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.symbols = np.array([ids[c] for c, _ in sorted(BYTE_OF.items(), key=lambda pair: pair[1])], np.int64)
        # The merge list once more, sorted by pair for lookups of many.
        rules = np.array([(a << 32 | b, *found) for (a, b), found in self.ranks.items()], np.int64).reshape(-1, 3)
        self.pairs, self.order, self.made = rules[np.argsort(rules[:, 0])].T.copy()
        self.lengths = {i: len(token) for token, i in ids.items()}
        # Every byte is one character in the vocabulary, so lengths agree.
        self.lookahead = sufficient_lookahead((a, b) for a, b in merges)
        self.window = 4 * (self.lookahead + max(self.lengths.values()))
        names = {t["content"]: t["id"] for t in spec["added_tokens"]} if specials else {}
        self.special = {name: np.int32(i).tobytes() for name, i in names.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.splitter = Tokenizer.from_str(vocabulary).pre_tokenizer
        self.seen: set[str] = set()
        self.newer: set[str] = set()

    def merged(self, data: bytes) -> list[int]:
        """The tokens of ``data`` taken alone: the first pair of the list merges first, then the leftmost."""
        ids: list[int] = self.symbols[np.frombuffer(data, np.uint8)].tolist()
        ranks = self.ranks
        queue = [(*found, i) for i, pair in enumerate(zip(ids, ids[1:])) if (found := ranks.get(pair))]
        if not queue:
            return ids
        heapify(queue)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        while queue:
            rank, token, i = heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or ranks.get((ids[i], ids[j])) != (rank, token):
                continue  # one side has merged otherwise
            ids[i], ids[j] = token, -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if found := ranks.get((token, ids[k])):
                    heappush(queue, (*found, i))
            if (h := before[i]) >= 0 and (found := ranks.get((ids[h], token))):
                heappush(queue, (*found, h))
        return [i for i in ids if i >= 0]

    def stream(self, data: bytes) -> Iterator[list[int]]:
        """The tokens of one piece of any length, emitted once they are stable."""
        start = 0
        while len(data) - start > self.window:
            stable, end = [], 0
            for token in self.merged(data[start:start + self.window]):
                if end + self.lengths[token] > self.window - self.lookahead:
                    break
                stable.append(token)
                end += self.lengths[token]
            yield stable
            start += end
        yield self.merged(data[start:])

    def _merged_together(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The packed tokens of each of many short pieces, one rank of each merged in a round."""
        ids = self.symbols[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ended = []
        while len(ids):
            pair = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            listed = (self.pairs[at] == pair) & (piece[1:] == piece[:-1])
            rank = np.append(np.where(listed, self.order[at], NEVER), NEVER)
            starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            going = lowest < NEVER
            ended.append((piece[~going], ids[~going]))
            hits = np.flatnonzero(going & (rank == lowest))
            # In a run of one symbol every second pair is free.
            run = np.append(True, hits[1:] != hits[:-1] + 1)[:len(hits)]
            hits = hits[(hits - np.maximum.accumulate(np.where(run, hits, 0))) % 2 == 0]
            ids[hits] = self.made[at[hits]]
            going[hits + 1] = False
            ids, piece = ids[going], piece[going]
        owner, ids = (np.concatenate(part) for part in zip(*ended, strict=True))
        order = np.argsort(owner, kind="stable")
        packed, ends = ids[order].astype(np.int32).tobytes(), 4 * np.searchsorted(owner[order], np.arange(len(pieces) + 1))
        yield from (packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))

    def _look_up(self, waiting: list[tuple[list, list[str]]]) -> None:
        """Append to each list the tokens of its pieces."""
        new = set().union(*[pieces for _, pieces in waiting]) - self.keys()
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = set().union(*[pieces for _, pieces in waiting])
        self.update(self.special)
        data = {piece: piece.encode() for piece in new - self.special.keys()}
        short = [piece for piece, b in data.items() if len(b) <= SHORT]
        if short:
            self.update(zip(short, self._merged_together([data[p] for p in short]), strict=True))
        long = data.keys() - self.keys()
        for piece in long:
            self[piece] = b"".join(np.array(ids, np.int32).tobytes() for ids in self.stream(data[piece]))
        for ids, pieces in waiting:
            ids.append(b"".join(map(self.__getitem__, pieces)))
        for piece in long:
            del self[piece]

    def _pieces(self, text: str) -> Iterator[list[str]]:
        at, piece = 0, ASCII_PIECE if text.isascii() else PIECE
        while at < len(text):
            part = text[at:at + TEXT_SLICE]
            found, end = piece.findall(part), len(part)
            if at + end < len(text):
                while found and end > len(part) - PIECE_LOOKAHEAD:
                    end -= len(found.pop())
                if not found:  # one piece fills the slice
                    found = [piece.match(text, at).group()]
                    end = len(found[0])
            yield found
            at += end

    def _newer(self, text: str) -> bool:
        """Whether the text has letters or digits that this Python does not know as such."""
        if text.isascii():
            return False
        for c in set(text) - self.seen:
            self.seen.add(c)
            if not c.isalnum() and WORD_CHARACTER.match(c):
                self.newer.add(c)
        return not self.newer.isdisjoint(text)

    def _split(self, text: str) -> Iterator[list[str]]:
        """The text's pieces, in lists of bounded length."""
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                yield [part]
            elif self._newer(part):
                # Unicode tables differ in their newest characters: the library itself splits such texts.
                yield [part[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(part)]
            else:
                yield from self._pieces(part)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text; a null text has none."""
        ids: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for own, text in zip(ids, texts, strict=True):
            for pieces in self._split(text or ""):
                waiting.append((own, pieces))
                size += len(pieces)
                if size >= PIECES_AT_ONCE:
                    self._look_up(waiting)
                    waiting, size = [], 0
        self._look_up(waiting)
        return [np.frombuffer(b"".join(own), np.int32) for own in ids]


@lru_cache(1)
def encoder_of(vocabulary: str, specials: bool = True) -> Encoder:
    """The worker's encoder, which its next tasks find with all pieces it remembers."""
    return Encoder(vocabulary, specials)


def token_bytes(vocabulary: str) -> pa.Array:
    """The bytes of every token, by id."""
    spec = json.loads(vocabulary)
    table = {i: bytes(BYTE_OF[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    table |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return pa.array([table.get(i, b"") for i in range(max(table) + 1)], pa.large_binary())


def joined_bytes(table: pa.Array, ids: np.ndarray) -> bytes:
    """The bytes of all ``ids`` in a row."""
    taken = table.take(pa.array(ids))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)
    return taken.buffers()[2].to_pybytes()[offsets[taken.offset]:offsets[taken.offset + len(taken)]] if len(ids) else b""


def decoded(table: pa.Array, ids: np.ndarray, step: int = TEXT_SLICE) -> Iterator[str]:
    """Text as it becomes complete; bytes that form no character become U+FFFD."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), step):
        yield state.decode(joined_bytes(table, ids[at:at + step]))
    yield state.decode(b"", final=True)


def text_parts(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a part have about ``most`` bytes; one longer text is a part."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield batch.slice(first, last - first)
        first = last


def encode_texts(docs: DataFrame, vocabulary: str, text_column: str = "text", specials: bool = True) -> DataFrame:
    """Add ``tokens``: the ids of each whole text, as an array.

    ``vocabulary`` is the content of a ``tokenizers`` file.  All rows and columns stay, but for
    the text and a column that is called ``tokens`` already.  A null text is empty.
    """
    kept = [c for c in docs.columns if c not in (text_column, "tokens")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary, specials)
        for batch in batches:
            for part in text_parts(batch, len(kept), BATCH_BYTES):
                ids = encoder.encode(part.column(len(kept)).to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], tokens], [*kept, "tokens"])

    rows = docs.select(*kept, F.col(text_column).alias("_text"))
    schema = rows.drop("_text").withColumn("tokens", F.lit(None).cast("array<int>")).schema
    return rows.mapInArrow(encode, schema)


def decode_tokens(rows: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``: the text of ``tokens``.  Null tokens are empty."""
    kept = [c for c in rows.columns if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(vocabulary)
        for batch in batches:
            ids = batch.column(kept.index("tokens"))
            texts = ["".join(decoded(table, ids[i].values.to_numpy(zero_copy_only=False) if ids[i].is_valid else ()))
                     for i in range(len(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*kept, "decoded"])

    schema = rows.select(*kept).withColumn("decoded", F.lit(None).cast("string")).schema
    return rows.select(*kept).mapInArrow(decode, schema)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """A vocabulary file's content, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rows = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    return rows.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
