"""Prepare a training corpus: five stages, each over all that the one before kept.

A stage is a function of the session, the documents and the folder of tables.  It
returns the documents to go on with, in their own columns; the last adds the shard and
slot of each.  :func:`run` writes every stage's result to the shared folder named by
``spark.checkpoint.dir`` and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import find_benchmark_passages
from encore.llm.language_id import identify_languages, learn_languages
from encore.llm.mixing import mix_sources
from encore.llm.near_duplicates import near_duplicate_groups
from encore.llm.packed_counts import stored
from encore.llm.sharding import shard_documents

SHARDS = 40


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that no language can be told of: null, empty and letterless ones.

    All others stay, whatever their language, also where no label is there to learn from.
    """
    models = learn_languages(docs)
    if models is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, models).where("language <> 'und'").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of smallest id of every group of near duplicates.

    Of rows repeated under one id one stays; rows without an id all stay.
    """
    copies = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or are mostly a shorter one.

    A short item such as "Yes" stands in many texts that have nothing to do with it.
    """
    found = find_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where("not found.full_window and 2 * found.short_words <= found.n_words").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that their sources come near their targets.

    The mix may take a part of a document; it stays as often as the words taken from it,
    divided by its size, round to.
    """
    # Ids may be missing or repeated, so each row is told by a key of its own.
    rows = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    sized = rows.select("row", F.coalesce(F.col("document.doc_id").cast("long"), "row").alias("doc_id"), "document.text", "document.source")
    times = (mix_sources(sized, row_column="row").groupBy("row", "size").agg(F.sum("n_words").alias("taken"))
             .select("row", F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("times")).where("times > 0"))
    return rows.join(times, "row").select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with the ``shard`` and ``slot`` of each; shards hold nearly equal bytes.

    Columns that have these names already are replaced.  Null texts count as empty, and
    repeated rows get a slot each.
    """
    return shard_documents(docs.drop("shard", "slot"), SHARDS).select("document.*", "shard", "slot")


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
