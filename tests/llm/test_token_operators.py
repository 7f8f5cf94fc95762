"""Tokens, their alignment and spelling variants against plain versions; all texts are made up or from the odd tables."""

import hashlib
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from encore.llm import byte_pairs, spelling, token_alignment

DOCS = "doc_id long, text string, tokens string, block string"
# Made up: signs that tokenizers treat in their own ways, and characters of the newest tables.
PARTS = ["a", "the", "ing", " ", "  ", "\n", "'ll", "'", "é", "漢字", "\U00016e00", "࢏", "퟿", "1", "²", "<|endoftext|>", "<|",
         "!", "...", "\t", " ", "🙂", "▁", "<0x41>", " ", "x" * 70, "\x00"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def odd_texts(count=300):
    rng = np.random.default_rng(3)
    return ["".join(rng.choice(PARTS, rng.integers(0, 40))) for _ in range(count)] + [None, "", " "]


def frame(spark, texts):
    """Documents with columns more, whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], DOCS)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Byte pairs


def test_tokens_equal_the_librarys_and_decode_to_the_text(spark, vocabulary, odd_root, monkeypatch):
    library = Tokenizer.from_str(vocabulary)
    texts = odd_texts() + [r.text for r in spark.read.parquet(f"{odd_root}/documents.parquet").where("doc_id % 9 = 0").collect()]
    rows = byte_pairs.decode_tokens(byte_pairs.encode_texts(frame(spark, texts), vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert (row.tokens, row.decoded) == (want, library.decode(want, skip_special_tokens=False))


@pytest.mark.parametrize("size", [40, 1000])
def test_streams_cut_anywhere_give_the_same_tokens(vocabulary, monkeypatch, size):
    monkeypatch.setattr(byte_pairs, "TEXT_SLICE", size)
    library, encoder = Tokenizer.from_str(vocabulary), byte_pairs.Encoder(vocabulary)
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2000, 6000))) for _ in range(12)]
    texts = [*(t or "" for t in odd_texts()), *words, "=" * 5001, " " * 4000 + "a", "\n" * 3000, "ab" * 3000, "aaaaaaa" * 3]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_broken_characters_decode_as_the_library_does(vocabulary):
    library, table = Tokenizer.from_str(vocabulary), byte_pairs.token_bytes(vocabulary)
    rng = np.random.default_rng(7)
    for _ in range(200):
        ids = rng.integers(0, 50257, 30).astype(np.int32)
        assert "".join(byte_pairs.decoded(table, ids, 7)) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_lookahead_of_a_small_list():
    # "b" after "a" depends on "c" behind it: bc merges first, which keeps a and b apart.
    assert byte_pairs.sufficient_lookahead([(b"b", b"c"), (b"a", b"b")]) == 2
    assert byte_pairs.sufficient_lookahead([(b"a", b"b"), (b"b", b"c")]) == 1
    assert byte_pairs.sufficient_lookahead([]) == 0


def test_long_text_of_one_piece_and_empty_table(spark, vocabulary):
    text = "ab" * 1_000_000
    rows = byte_pairs.decode_tokens(byte_pairs.encode_texts(frame(spark, [text]), vocabulary), vocabulary)
    assert rows.where(F.col("decoded") == text).count() == 1
    assert byte_pairs.encode_texts(frame(spark, []), vocabulary).count() == 0


# Alignment


def plain_alignment(texts, vocabulary, model):
    first, second = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    table = byte_pairs.token_bytes(vocabulary).to_pylist()
    found, holders = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if b"".join(pieces) != (" " + (text or "")).encode():
            a, b, pieces = [], [], []
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in ([table[i] for i in a], pieces)]
        groups, links, at = [], [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            upto = [side.index(cut) + 1 for side in ends]
            groups.append("|".join(",".join(map(str, ids[f:t])) for ids, f, t in zip((a, b), at, upto)))
            at = upto
        starts = [[0, *side[:-1]] for side in ends]
        for i, x in enumerate(a):
            links += [(x, y) for j, y in enumerate(b) if starts[1][j] < ends[0][i] and starts[0][i] < ends[1][j]]
        holders.update(set(links))
        found.append((a, b, groups, links))
    highest = {}
    for (a, _), n in holders.items():
        highest[a] = max(n, highest.get(a, 0))
    for i, (a, b, groups, links) in enumerate(found):
        yield (i, len(a), len(b), len(groups), len(links), sum(holders[p] == highest[p[0]] for p in links),
               sum(holders[p] for p in links), digest(";".join(groups)) if a else "")


@pytest.mark.parametrize("block", [300, 4 << 20])
def test_alignment_equals_plain_intervals(spark, vocabulary, model, odd_root, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    docs = spark.read.parquet(f"{odd_root}/documents.parquet").where("doc_id % 50 = 3 and length(text) < 3000")
    texts = odd_texts(60) + [r.text for r in docs.collect()] * 2
    aligned = token_alignment.align_tokens(frame(spark, texts), vocabulary, model)
    hashed = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = token_alignment.stored(aligned.withColumn("groups_sha256", hashed).drop("groups"), "test-aligned")
    got = token_alignment.link_strengths(stored).collect()
    assert sorted(map(tuple, got)) == list(plain_alignment(texts, vocabulary, model))


def test_alignment_without_tokens(spark, vocabulary, model):
    for texts in ([], [None, ""]):
        aligned = token_alignment.align_tokens(frame(spark, texts), vocabulary, model).withColumn("groups_sha256", F.lit(""))
        got = token_alignment.link_strengths(token_alignment.stored(aligned.drop("groups"), "test-aligned")).collect()
        assert sorted(map(tuple, got)) == [(i, 0, 0, 0, 0, 0, 0, "") for i in range(len(texts))]


# Spelling variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def plain_variants(counts):
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        yield w, form[w], root, counts[w], len(near[w]), counts.get(form[w])


def test_variants_equal_all_pairs(spark):
    # Made up: words of few letters, most of them edits of one another, with counts of all sizes.
    rng = np.random.default_rng(11)
    words = {"".join(rng.choice(list("abé"), rng.integers(2, 9))) for _ in range(700)}
    counts = {w: int(10 ** rng.uniform(0, 6)) for w in sorted(words)}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted(map(tuple, got)) == sorted(plain_variants(counts))
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_texts(spark):
    texts = ["Élan ÉLAN don't x1Straße×", None, "", "ab" * 500_000, "Don"]
    words = spelling.word_runs(frame(spark, texts).withColumn("word", F.lit("own")))
    assert Counter(r.word for r in words.collect()) == Counter(
        ["Élan", "Élan", "don", "t", "x", "straße×", "ab" * 500_000, "don"])
    assert [tuple(r) for r in spelling.count_words(words, 3, 2).orderBy("word").collect()] == [("don", 2), ("Élan", 2)]


def test_ascii_texts_split_like_all_others():
    rng = np.random.default_rng(3)
    letters = np.array(list("'stmdrevl 10 \t\n\x0b\x1c\x1f\x00.!\r"))
    for row in letters[rng.integers(0, len(letters), (20_000, 14))]:
        text = "".join(row)
        assert byte_pairs.ASCII_PIECE.findall(text) == byte_pairs.PIECE.findall(text), repr(text)
