"""Group words that are spelling variants of a far more frequent word.

Two words are near if they differ by one inserted, deleted or replaced character.  To find
such pairs, the shorter word (or either of two of one length) gives two disjoint chunks, its
halves, and the other gives its grams at the places where they can lie.  One edit leaves a
chunk whole: the first in its place, or the second moved by the difference in length.  It
also leaves a half of the chunk that it hits.  So near words meet in a join on both, and each
candidate is then verified.  Everything runs on built-in functions.
"""

from __future__ import annotations

from math import ceil, log2, log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.packed_counts import stored

UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))


def word_runs(docs: DataFrame, shortest: int = 1, text_column: str = "text") -> DataFrame:
    """One row per word of every whole text, as ``word``, with the other columns.

    Words are the longest runs of ASCII letters and U+00C0 to U+00FF, A-Z lower-cased; those of
    fewer than ``shortest`` characters are left out.  A null text has none.
    """
    kept = [c for c in docs.columns if c not in (text_column, "word")]
    words = F.regexp_extract_all(F.translate(text_column, UPPER, UPPER.lower()), F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select(*kept, F.explode(words).alias("word"))


def count_words(words: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of at least ``shortest`` characters and ``fewest`` occurrences."""
    return (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= fewest))


def _left_whole(size: Column) -> Column:
    """The join keys of ``word`` as, or against, one of ``size`` characters that gives the chunks.

    One for each half of each chunk that an edit can hit: what stands before it, unmoved, and
    what stands behind it, counted from the word's end.
    """
    word, length = F.col("word"), F.length("word")
    first = F.ceil(size / 2).cast("int")
    cuts = [F.lit(0), F.ceil(first / 2).cast("int"), first, first + F.ceil((size - first) / 2).cast("int"), size]
    return F.array(*[F.struct(size.alias("size"), F.lit(hit).alias("hit"), F.concat(
        F.substring(word, F.lit(1), before), F.substring(word, length - size + behind + 1, length)).alias("rest"))
        for hit, (before, behind) in enumerate(zip(cuts, cuts[1:]))])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words once: ``word``, ``n`` and ``other``, ``other_n``."""
    length = F.length("word")
    chunks = words.select("word", "n", F.explode(_left_whole(length)).alias("key"))
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(
        F.concat(_left_whole(length), _left_whole(length - 1))).alias("key"))
    once = (F.length("other") > length) | (F.col("word") < F.col("other"))
    # An edit between two parts, or in a run of one letter, is found in both.
    return (chunks.join(grams, "key").where(once).where(F.levenshtein("word", "other", 1) == 1)
            .select("word", "n", "other", "other_n").distinct())


def spelling_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """Per word its near words and the form it is a variant of.

    ``words`` has distinct ``word`` values of two characters or more and their counts ``n``.
    ``form`` is the near word of largest count (ties: the smallest) if that is at least
    ``factor`` times the word's own, ``form_n`` its count and ``root`` where forms lead in the
    end; a word without a form is its own root.  ``n_near`` counts the near words.
    """
    words = stored(words.select("word", "n"), "word-counts")
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                 F.col("n").alias("other_n")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    known = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= factor * F.col("n"), F.struct(F.col("best.other").alias("form"), (-F.col("best.less")).alias("form_n")))
        .alias("of")).select("word", "n", "n_near", "of.form", "of.form_n"), "near-words")
    # Counts grow by the factor with every step, which bounds the steps; each round doubles them.
    steps = log10(max(1, known.agg(F.max("n")).first()[0] or 1)) / log10(factor)
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
