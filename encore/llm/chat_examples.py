"""Turn conversations into training examples, one for each assistant turn.

An example is the formatted text of all turns up to and including one assistant
turn; only the text of that turn is trainable.  A turn is written as

    ### Role: text </turn>

and a newline.  Whatever in a role or text could be read as such a mark is escaped
with a backslash, so every example can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "### ", ": ", " </turn>\n"


def escaped(text: Column) -> Column:
    """``text`` with a backslash before each backslash, ``#``, ``<`` and ``:``."""
    return F.regexp_replace(text, r"([\\#<:])", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_end)`` from ``conv_id, turn, role, text``.

    ``loss_start`` and ``loss_end`` bound, in code points, the trainable part of ``text``,
    which is the escaped reply.  Examples count from 0 in the order of the turns.  Turns
    after the last reply end a last example with nothing trainable, so that no turn is
    lost; so does a conversation without any reply.

    Null texts and roles are empty.  Rows are ordered by turn, null first, then role and
    text, so repeated rows follow each other.  Null ids form one conversation.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-(1 << 63))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))))
    written = F.transform("turns", lambda t: F.struct(
        # A role's blanks are escaped too, so the first mark behind it is the template's own.
        F.concat(F.lit(OPEN), F.replace(escaped(t["role"]), F.lit(" "), F.lit("\\ ")), F.lit(MIDDLE)).alias("head"), escaped(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("reply")))
    conversations = turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", written.alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda n: F.element_at("turns", n)["reply"] | (n == F.size("turns")))
    examples = conversations.select("conv_id", "turns", F.posexplode(ends).alias("example", "last"))
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("last") - 1),
                                       lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "")
    examples = examples.select("conv_id", "example", context.alias("context"), F.element_at("turns", F.col("last")).alias("target"))
    start = F.length("context") + F.length("target.head")
    return examples.select(
        "conv_id", "example", F.concat("context", "target.head", "target.body", F.lit(CLOSE)).alias("text"),
        start.cast("long").alias("loss_start"),
        (start + F.when(F.col("target.reply"), F.length("target.body")).otherwise(0)).cast("long").alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of ``role`` and ``text``."""
    pieces = F.slice(F.split(text, CLOSE), 1, F.greatest(F.size(F.split(text, CLOSE)) - 1, F.lit(0)))
    return F.transform(pieces, lambda piece: F.struct(
        unescaped(F.substring_index(F.substr(piece, F.lit(len(OPEN) + 1)), MIDDLE, 1)).alias("role"),
        unescaped(F.substr(piece, F.length(F.substring_index(piece, MIDDLE, 1)) + len(MIDDLE) + 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read back from their formatted text."""
    examples = prefix_target_examples(turns)
    loss = unescaped(F.expr("substr(text, cast(loss_start + 1 as int), cast(loss_end - loss_start as int))"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))),
                                 lambda part: part["loss"]), "").alias("loss"))
    read = read.withColumn("turns", read_turns(F.col("longest")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long"))
