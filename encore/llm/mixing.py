"""Mix sources of documents to target weights along a low-discrepancy schedule.

Sources share a budget of words by weight; none is taken more than a set number of
times, and what it cannot use is shared among the others.  Each source's documents
are shuffled into one stream and repeated as often as needed.  Slot ``i`` of the mix
belongs to the source in whose stretch of the cumulative targets the ``i``-th van der
Corput point falls, so every stretch of the mix holds the sources in proportion.  A
source's stream is cut into as many blocks of equal words as it has slots, which take
them in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.packed_counts import stored
from encore.llm.running import running_sum

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 512
POINT_BITS = 48
CELLS = 4096
HASHES = 1 << 62


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII blanks; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def van_der_corput(index: Column) -> Column:
    """The point in [0, 1) whose binary digits are those of ``index`` backwards."""
    digits = F.reverse(F.lpad(F.bin(index), POINT_BITS, "0"))
    return F.conv(digits, 2, 10).cast("double") / 2.0**POINT_BITS


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5,
                   most_times: float = 2.0) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: the words that each source gives.

    Weights repeat over the sources in code point order, NULL last.  The targets sum to
    ``budget`` times all words, as far as no source gives more than ``most_times`` its own.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_times)))
    # Sources reach their limit in the order of limit per weight.  ``level`` is what one
    # unit of weight gets if all earlier sources are at their limit and no later one is;
    # it is highest at the first source for which that is so.
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, all_rows = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = (F.sum("source_size").over(all_rows) * F.lit(float(budget))
            - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level", left / weight_left)
    open_level = F.max(F.when(F.col("most") / F.col("weight") >= F.col("level"), F.col("level"))).over(all_rows)
    share = F.coalesce(open_level * F.col("weight"), F.col("most"))
    return rows.select("source", "source_size", F.least("most", share).alias("target"))


def _cell(point: str) -> Column:
    return F.least(F.floor(F.col(point) * CELLS), F.lit(CELLS - 1)).cast("int")


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """``(of_source, turn, slot)``: the slots of the mix that each source has, in order.

    ``sources`` holds ``source`` and its ``target`` of words.  A source that gives less than
    two blocks can lie between all points; it gets one slot behind them.
    """
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    stretches = (sources.where("target > 0")
                 .withColumn("all_words", F.sum("target").over(Window.partitionBy()))
                 .withColumn("low", F.coalesce(F.sum("target").over(before), F.lit(0.0)) / F.col("all_words"))
                 .withColumn("high", F.col("low") + F.col("target") / F.col("all_words")))
    stretches = stretches.select(F.col("source").alias("of_source"), "low", "high", F.explode(
        F.sequence(_cell("low"), _cell("high"))).alias("cell"))
    slots = int(-(-(sources.agg(F.sum("target")).head()[0] or 0) // block_words))
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), van_der_corput(F.col("id")).alias("at"))
    owned = (points.withColumn("cell", _cell("at")).join(stretches, "cell")
             .where("at >= low and at < high").select("of_source", "slot"))
    met = owned.select(F.col("of_source").alias("source")).distinct()
    missed = sources.where("target > 0").join(met, sources["source"].eqNullSafe(met["source"]), "left_anti").select(
        F.col("source").alias("of_source"), (F.row_number().over(Window.orderBy("source")) - 1 + slots).cast("long").alias("slot"))
    owned = owned.unionByName(missed)
    slots += sources.count()
    return running_sum(owned, ["of_source"], F.col("slot"), slots, [], F.lit(1), "turn")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5,
                most_times: float = 2.0, block_words: int = BLOCK_WORDS, row_column: str | None = None) -> DataFrame:
    """The pieces of documents that make up the mix.

    Each row is a run of ``n_words`` words from ``first_word`` of one document, at
    ``slot`` of the mix and ``place`` words into its source's part of it, beside the
    document's ``size``, ``source_size`` and the source's ``target``.  A document that
    the mix leaves out has one row of no words and no slot, as have empty and null texts.
    Rows that agree in id, source and size count as copies at one place of the order and
    are kept apart by nothing but ``row_column``, a key of each row, which then is in the
    result as ``row``; a null source is a source, a null id an id.
    """
    row = [] if row_column is None else ["row"]
    sized = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                               word_count(text_column).alias("size"), *[F.col(row_column).alias(r) for r in row]),
                   "document-sizes")
    sources = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights,
                                    budget, most_times), "source-targets")
    shuffled = running_sum(sized, ["source"], F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)), HASHES,
                           ["doc_id", "size", *row], F.col("size"), "start")
    plan = stored(schedule(sources, block_words).withColumnRenamed("turn", "its_turn"), "mix-schedule")
    won = plan.groupBy("of_source").agg(F.count(F.lit(1)).alias("slots"))
    block = F.greatest(F.ceil(F.round("target") / F.coalesce("slots", F.lit(1))), F.lit(1)).cast("long")
    # One row per source: once stored, its size is known, and a few sources are sent to where the documents are.
    totals = stored(sources.join(won, sources["source"].eqNullSafe(won["of_source"]), "left").select(
        F.col("source").alias("of_source"), "source_size", "target", block.alias("block")), "source-blocks")
    rows = shuffled.join(totals, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    # One part for each time that the source's stream is begun.
    last_pass = F.greatest(F.lit(0), F.ceil(F.col("target") / F.greatest("source_size", F.lit(1))) - 1)
    rows = rows.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), last_pass.cast("long"))))
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    end = F.least(begin + F.col("size"), F.round("target").cast("long"))
    rows = rows.withColumn("begin", begin).withColumn("end", end)
    turns = F.when(F.col("end") > F.col("begin"), F.sequence(
        F.floor(F.col("begin") / F.col("block")), F.floor((F.col("end") - 1) / F.col("block"))))
    pieces = rows.withColumn("turn", F.explode_outer(turns))
    place = F.greatest("begin", F.col("turn") * F.col("block"))
    pieces = (pieces.where("turn is not null or pass = 0")
              .withColumn("place", place).withColumn("first_word", F.col("place") - F.col("begin"))
              .withColumn("n_words", F.least("end", (F.col("turn") + 1) * F.col("block")) - F.col("place")))
    # Words are taken by the slots alone.
    taken = F.when(F.col("slot").isNotNull(), F.col("n_words")).otherwise(0).alias("n_words")
    return pieces.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("turn") == F.col("its_turn")),
                       "left").select("slot", "place", "source", "doc_id", "first_word", taken, "size", "source_size",
                                      "target", *row)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mixed.groupBy("doc_id", "size", "source_size", "target").agg(F.sum("n_words").alias("taken"))
