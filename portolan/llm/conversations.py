"""Logged conversations rendered as chat texts, each only in its longest form.

Logs often hold a snapshot of a conversation after every answer.  A snapshot
is a prefix of the longer ones: the rolling hash of all its turns equals the
hash of as many first turns there.  Such prefixes are dropped before
anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.text import written
from portolan.operators.joins import small_side
from portolan.sources.tables import read_source

TURN = "<|{role}|>\n{text}\n<|end|>\n"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order with the hash of all turns up to each.

    Columns ``conv_id``, ``n`` (turns so far), ``prefix`` and ``n_turns``.
    The hash of a prefix is the sum of its turns' hashes, each salted with
    its place, so it rolls over a window without gathering a conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "own")
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("n", F.row_number().over(order))

    def salted(seed: int) -> Column:
        """A turn's hash as a number whose sums can't overflow."""
        return F.xxhash64(F.lit(seed), "n", "own").cast("decimal(38,0)")

    return placed.select(
        "conv_id",
        "n",
        F.concat_ws("-", *[F.sum(salted(seed)).over(rolling) for seed in (1, 2)]).alias("prefix"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of conversations that prefix no other; of equal ones the smallest id."""
    prefixes = written(turn_prefixes(turns), "conversations-prefixes")
    whole = prefixes.where("n = n_turns")
    first = written(
        whole.groupBy("prefix", "n_turns").agg(F.min("conv_id").alias("conv_id")), "conversations-whole"
    )
    longer = prefixes.where("n < n_turns").select("prefix", F.col("n").alias("n_turns")).distinct()
    return first.join(longer, ["prefix", "n_turns"], "left_anti").select("conv_id", "n_turns")


def render(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and the chat ``text`` of each maximal conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows that
    repeat a turn exactly count once; different texts of one turn follow each
    other in a fixed order.  A missing role is ``unknown``, a missing text
    empty; turns without a number come first.  Rows without ``conv_id``
    belong to no conversation.  Texts travel once, for what is rendered.
    """
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    clean = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    own = F.concat_ws("-", F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "role", "text"))
    narrow = clean.select("conv_id", "turn", own.alias("own")).distinct()
    kept = written(maximal_conversations(narrow), "conversations-kept")
    before, after = TURN.split("{role}")[0], TURN.split("{role}")[1]
    middle, end = after.split("{text}")
    piece = F.concat(F.lit(before), "role", F.lit(middle), "text", F.lit(end))
    return (
        clean.join(small_side(kept), "conv_id")
        .select("conv_id", "n_turns", "turn", own.alias("own"), piece.alias("piece"))
        .groupBy("conv_id", "n_turns")
        .agg(F.array_sort(F.collect_set(F.struct("turn", "own", "piece"))).alias("pieces"))
        .select("conv_id", "n_turns", F.array_join(F.col("pieces.piece"), "").alias("text"))
    )


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """The ``conversations`` table as chat texts."""
    return render(read_source(spark, root, "conversations", ["conv_id", "turn", "role", "text"]))
