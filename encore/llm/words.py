"""Word hashing over Arrow text columns.

Words are the longest runs of bytes outside the ASCII blanks (space and
``\\x09`` to ``\\x0D``), with A-Z lower-cased.  Each word becomes one 64-bit
number, so later steps sort and count numbers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds temporary
# memory (about 40 bytes per byte of text); one longer text is one slice.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers, so that their high bits are even too."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets of each row in them); a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(len(texts), max(first + 1, last))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_power_tables = {"up": _powers(_BASE, 1 << 12), "down": _powers(_BASE_INVERSE, 1 << 12)}


def _power_table(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_power_tables["up"]) < count:
        _power_tables["up"] = _powers(_BASE, 2 * count)
        _power_tables["down"] = _powers(_BASE_INVERSE, 2 * count)
    return _power_tables["up"], _power_tables["down"]


def _hash_slice(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and the number of words of each text."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~BLANK[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[lasts] = inside[lasts]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _power_table(len(data))
    sums = np.cumsum(_BYTE_VALUE[LOWER[data]] * up[:len(data)])
    before = np.where(start > 0, sums[np.maximum(start, 1) - 1], np.uint64(0))
    counts = np.diff(np.searchsorted(start, offsets))
    return mix((sums[end] - before) * down[start]), counts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, text after text, and the offsets of each text's words."""
    parts = [_hash_slice(data, offsets) for _, data, offsets in text_slices(texts)]
    if not parts:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    counts = np.concatenate([counts for _, counts in parts])
    return np.concatenate([hashes for hashes, _ in parts]), np.concatenate([[0], np.cumsum(counts)])


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Per text, its distinct runs of ``words`` words as sorted hashes.

    A text of fewer words, but not none, is one run; a text without words has none.
    """
    hashes, offsets = word_hashes(texts)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for place in range(words):
        rolled = mix(rolled + hashes[place:place + len(rolled)] + np.uint64(place + 1))
    sets = []
    for first, last in zip(offsets[:-1], offsets[1:], strict=True):
        if last - first >= words:
            sets.append(np.unique(rolled[first:last - words + 1]))
        else:
            short = np.zeros(min(1, last - first), np.uint64)
            for place, value in enumerate(hashes[first:last]):
                short = mix(short + value + np.uint64(place + 1))
            sets.append(short)
    return sets
