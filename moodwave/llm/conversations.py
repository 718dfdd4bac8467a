"""Rendering logged conversations for training, without their earlier snapshots.

A chat service that logs a conversation after every turn leaves a snapshot for each
state.  A rolling hash over the turns gives every prefix of a conversation a number.  A
conversation whose last number is that of a shorter prefix elsewhere is a snapshot of
a longer one and is dropped; of equal conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Frame of a rendered turn: role, then text.
TURN = "<|im_start|>%s\n%s<|im_end|>\n"


def rolling_prefixes(turns: DataFrame) -> DataFrame:
    """``place`` of each distinct turn in its conversation and the 128-bit ``prefix`` that ends there.

    Turns run by number (null last); turns that share a number run in the order of a hash of
    what is said.  Each turn's hash depends on its place, and a prefix joins those so far, so it
    follows from the last prefix and one turn.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "said")
    distinct = turns.select("conv_id", "turn", F.sha2(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}), 256).alias("said")).distinct()
    placed = distinct.withColumn("place", F.row_number().over(order))
    half = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "place", "said")).over(order)
    return (placed.select("conv_id", "place", half(1).alias("p1"), half(2).alias("p2"),
                          F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and ``copies`` (equal conversations) of those that no other one continues."""
    prefixes = rolling_prefixes(turns)
    whole = (prefixes.where("place = n_turns").groupBy("p1", "p2", "n_turns")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")))
    continued = prefixes.where("place < n_turns").select("p1", "p2", F.col("place").alias("n_turns")).distinct()
    return whole.join(continued, ["p1", "p2", "n_turns"], "left_anti").select("conv_id", "n_turns", "copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, copies and its ``text`` in chat markup.

    ``turns`` has conv_id, turn, role and text.  Exact repeats of a turn count once; a null role is
    rendered as ``unknown`` and a null text as empty.  Turns without a conv_id belong to none.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    line = F.format_string(TURN, F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit("")))
    said = F.sha2(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}), 256)
    lines = F.array_sort(F.collect_set(F.struct(F.col("turn").isNull().alias("last"), "turn", said.alias("said"), line.alias("line"))))
    return (turns.join(maximal_conversations(turns), "conv_id").groupBy("conv_id", "n_turns", "copies")
            .agg(F.array_join(F.transform(lines, lambda x: x.line), "").alias("text")))
