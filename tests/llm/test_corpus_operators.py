"""Chat examples, vector search, mixing, sharding and the pipeline against plain versions."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import chat_examples, mixing, sharding, vector_search


# Chat examples: all turns here are made up for the test.


def test_one_example_per_reply_reads_back(spark):
    marks = "\\### Assistant: </turn> ok\n"
    rows = [(1, 0, "system", marks), (1, 1, "user", "hi"), (1, 2, "assistant", marks), (1, 3, "user", "more"),
            (1, 4, "assistant", ""), (1, 5, "user", "bye"), (2, 0, "us:er", None), (3, 1, "assistant", "b"),
            (3, 0, "assistant", "a"), (3, 0, "assistant", "a"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_examples.prefix_target_examples(turns).withColumn("turns", chat_examples.read_turns(F.col("text")))
    got = {(r.conv_id, r.example): r for r in examples.collect()}
    assert {key: len(r.turns) for key, r in got.items()} == {
        (1, 0): 3, (1, 1): 5, (1, 2): 6, (2, 0): 1, (3, 0): 1, (3, 1): 2, (3, 2): 3, (None, 0): 1}
    assert [tuple(t) for t in got[1, 2].turns] == [(role, text) for _, _, role, text in rows[:6]]
    target = got[1, 0].text[got[1, 0].loss_start:got[1, 0].loss_end]
    assert target == marks.replace("\\", "\\\\").replace("#", "\\#").replace("<", "\\<").replace(":", "\\:")
    assert got[1, 2].loss_start == got[1, 2].loss_end
    digest = {r.conv_id: r for r in chat_examples.conversation_digests(turns).collect()}
    assert digest[1].loss_chars == len(marks) and digest[3].loss_chars == 3
    assert chat_examples.prefix_target_examples(turns.limit(0)).count() == 0


# Vector search



def test_roles_that_hold_marks_are_read_back(spark):
    # Made up: roles that look like parts of the template.
    turns = [(1, 0, "user: admin", "hi: there"), (1, 1, "a:", ""), (1, 2, " \\: ", "x"), (1, 3, "assistant", "### User: ok </turn>")]
    made = chat_examples.prefix_target_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = made.select(chat_examples.read_turns(made["text"]).alias("turns")).first().turns
    assert [(t.role, t.text) for t in read] == [t[2:] for t in turns]


def test_top_scores_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 8)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(600)]
    rows[7:60] = [(i, rows[7][1]) for i in range(7, 60)]  # a crowd of ties
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (None, [1.0] * 6), (1004, [9.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in vector_search.top_scores(vectors, F.col("vec_id") % 50 == 7, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(1024 * np.array((v + [0.0] * 6)[:6])).astype(int) for i, v in [*rows, odd[-1]]}
    for query in range(7, 600, 50):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert got.pop(query) == [(rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert not got


def test_a_shard_meets_its_queries_in_blocks(spark, monkeypatch):
    search = vector_search.search_shard

    def search_few(*args):
        assert len(args[2]) <= 16, "too many queries at a time"
        return search(*args)

    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 16)
    monkeypatch.setattr(vector_search, "search_shard", search_few)
    rng = np.random.default_rng(7)
    rows = rng.integers(-9, 9, (500, 4))
    vectors = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    got = vector_search.top_scores(vectors, F.lit(True), k=1, scale=1).collect()
    products = rows @ rows.T
    np.fill_diagonal(products, -10**6)
    assert {r.query_id: (r.vec_id, r.score) for r in got} == {
        i: (int(row.argmax()), int(row.max())) for i, row in enumerate(products)}


def test_few_and_huge_vectors(spark):
    vectors = spark.createDataFrame([(0, [1e30]), (1, [1e30]), (2, [-1e30])], "vec_id long, embedding array<double>")
    got = vector_search.top_scores(vectors, F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2**63 - 1), (2, -2**63)]
    assert vector_search.top_scores(vectors.limit(0), F.lit(True)).count() == 0


# Mixing


def plain_targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    budget, targets, left = 1.5 * sum(sizes.values()), {}, set(names)
    while left:
        share = (budget - sum(targets.values())) / sum(weight[s] for s in left)
        full = [s for s in left if share * weight[s] > 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] for s in full} if full else {s: share * weight[s] for s in left}
        left = left - set(full) if full else set()
    return targets


def test_mix_meets_its_targets_evenly(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join("w" * rng.integers(0, 60)), ["big", "é", None, "tiny"][min(3, i % 7 % 4 if i % 3 else 0)]) for i in range(900)]
    rows += [(5000, None, "empty"), (5001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = mixing.mix_sources(docs, block_words=16).toPandas()
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = plain_targets(sizes)
    pieces["source"] = pieces["source"].where(pieces["source"].notna(), None)
    for source, target in targets.items():
        own = pieces[pieces["source"].isna() if source is None else pieces["source"] == source]
        assert own["target"].iloc[0] == pytest.approx(target) and abs(own["n_words"].sum() - target) <= 1
    taken = pieces.groupby("doc_id")["n_words"].sum()
    size = pieces.groupby("doc_id")["size"].first()
    assert len(taken) == len(rows) and (taken <= 2 * size).all() and (pieces["n_words"] >= 0).all()
    placed = pieces[pieces["slot"].notna()]
    early = placed[placed["slot"] < placed.loc[placed["slot"] < 2**40, "slot"].max() / 4]
    share = early.groupby("source")["n_words"].sum() / placed.groupby("source")["n_words"].sum()
    assert share["big"] == pytest.approx(0.25, abs=0.05)
    # Every slot of the schedule takes words of one source, about as many as a block should have.
    slots = placed.groupby("slot")
    assert slots["source"].nunique(dropna=False).max() == 1 and slots["n_words"].sum().max() <= 2 * 16
    assert mixing.mix_sources(docs.limit(0)).count() == 0


# Sharding


def test_shards_are_equal_gapless_and_keep_copies_together(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "x" * int(rng.integers(0, 400)) + str(i % 700)) for i in range(2000)]
    rows += [(10_000 + i, "copy" * 20) for i in range(1000)] + [(None, None), (None, None)]  # a third are copies
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.shard_documents(docs, 8).select("document.*", "size", "shard", "slot").toPandas()
    assert len(got) == len(rows)
    by_shard = got.groupby("shard")
    sizes = by_shard["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * 450
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by_shard["slot"])
    assert (got[got["text"] != "copy" * 20].groupby("text")["shard"].nunique() > 1).sum() <= 7
    # Copies lie all over their shards.
    copies = got[got["text"] == "copy" * 20]
    assert (copies.groupby("shard")["slot"].apply(lambda slots: slots.diff().abs().max()) > 1).any()
    assert sharding.shard_documents(docs.limit(0), 8).count() == 0


def test_documents_are_exchanged_once(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many shards
    try:
        plan = sharding.shard_documents(docs, 4)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Next to the documents, only counts of each range are exchanged.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 4 and sum("_of_shard" in line for line in exchanges) == 2, plan


# Pipeline


def test_stages_keep_clean_documents_and_columns(spark, odd_root):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    columns, result = docs.columns, corpus_pipeline.run(spark, odd_root)
    assert result.columns == [*columns, "shard", "slot"]
    kept = corpus_pipeline.keep_known_languages(spark, docs, odd_root)
    assert kept.count() == docs.where("text rlike '\\\\p{L}'").count()


def test_one_document_of_each_group_stays(spark):
    # Made up: copies, a repeated row, and rows without an id.
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (2, text), (2, text), (3, text + " more"), (4, "other words"), (4, "other words"),
                                  (None, text), (None, text)], "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "4", "None", "None"]


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "é", None), (3, "12 ?", None), (4, None, None), (None, "more", "en")],
                                 "doc_id long, text string, lang string")
    for rows, kept in ((docs, {1, 2, None}), (docs.where("doc_id is not null"), {1, 2})):
        assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, rows, "").collect()} == kept


def test_short_benchmark_items_drop_only_documents_made_of_them(spark, tmp_path):
    # Made up: two short items and one longer than a window.
    long_item = " ".join(f"q{i}" for i in range(12))
    spark.createDataFrame([("a", "Yes"), ("b", "forty two"), ("c", long_item)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    texts = ["yes, this is a clean text", "Yes! Yes.", "it is forty two", "so forty two", "yes forty two or not", "yes " * 12 + "and no " * 9,
             f"much more text around it {long_item} " + "w " * 50, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 4, 5, 7, 8]


def test_rows_without_or_of_one_id_are_mixed_each_by_itself(spark):
    # Made up: half of the rows have no id, the others share one.
    docs = spark.createDataFrame([(None if i % 2 else 7, f"t{i} " + "w " * 9, "one") for i in range(100)],
                                 "doc_id long, text string, source string")
    times = corpus_pipeline.mix_to_weights(spark, docs, "").groupBy("text").count().collect()
    assert len(times) == 100 and sum(r["count"] for r in times) == 150 and max(r["count"] for r in times) == 2


def test_held_out_rule_is_the_crc_of_the_id(spark):
    from encore.llm.language_id import is_held_out
    got = spark.range(50).select("id", is_held_out("id", 3)).collect()
    assert all(flag == (zlib.crc32(str(i).encode()) % 3 == 1) for i, flag in got)
