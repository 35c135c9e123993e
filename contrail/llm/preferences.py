"""Formatting preference pairs of conversations for training.

A chosen and a rejected conversation share their first turns. These are rendered
once, as the prompt; the rest of each is a completion in segments, of which only
what the assistant says is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns are counted in ranges of so many turn numbers.
RANGE = 256


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _segments(turns: Column, side: str) -> Column:
    """``text, train`` of the turns of one side after the prompt."""
    own = F.filter(turns, lambda t: t["after"] & t[side])
    return F.flatten(F.transform(own, lambda t: F.when(
        F.lower(t["role"]) == "assistant",
        F.array(F.struct(_header(t).alias("text"), F.lit(False).alias("train")),
                F.struct(F.concat(t["text"], F.lit("<|end|>\n")).alias("text"), F.lit(True).alias("train"))),
    ).otherwise(F.array(F.struct(F.concat(_header(t), t["text"], F.lit("<|end|>\n")).alias("text"), F.lit(False).alias("train"))))))


def format_preferences(chosen: DataFrame, rejected: DataFrame, max_turns: int = 4096) -> DataFrame:
    """``pair_id, block, prompt, chosen, rejected`` from two tables of turns,
    ``(pair_id, turn, role, text)``.

    The prompt is the longest common prefix of turns. ``chosen`` and ``rejected`` are
    arrays of ``(text, train)``; joined with the prompt, their texts are the whole
    conversations. A pair has one row. Only a pair of more than ``max_turns`` different
    turns has several, of about as many turns, in the order of ``block``: its strings and
    arrays continue those of the block before.

    Turns are ordered by number, then role and text; repeated rows count once.
    Null roles and texts count as empty. Turns without ``pair_id`` or number have no
    place and are left out. If one side is missing, the prompt is empty and that
    side has no segments.
    """
    def turns(side: DataFrame, name: str) -> DataFrame:
        return side.where("pair_id IS NOT NULL AND turn IS NOT NULL").select(
            "pair_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            F.lit(name == "chosen").alias("chosen"), F.lit(name == "rejected").alias("rejected"))

    both = turns(chosen, "chosen").union(turns(rejected, "rejected")).groupBy("pair_id", "turn", "role", "text").agg(
        F.max("chosen").alias("chosen"), F.max("rejected").alias("rejected"))
    # The first turn that only one side has ends the prompt. A pair's ranges of turns, few
    # beside its turns, tell this and how many turns come before each.
    pair = Window.partitionBy("pair_id")
    before = F.sum("n").over(pair.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    number = F.floor(F.col("turn") / RANGE).alias("range")
    ranges = both.groupBy("pair_id", number).agg(
        F.count("*").alias("n"), F.min(F.when(~(F.col("chosen") & F.col("rejected")), F.col("turn"))).alias("parting"),
    ).select("pair_id", "range", F.when(F.sum("n").over(pair) > max_turns, F.floor(F.coalesce(before, F.lit(0)) / max_turns)).otherwise(
        0).alias("block"), F.min("parting").over(pair).alias("parting"))
    after = F.coalesce(F.col("turn") >= F.col("parting"), F.lit(False))
    blocks = both.withColumn("range", number).join(ranges, ["pair_id", "range"]).groupBy("pair_id", "block").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", after.alias("after"), "chosen", "rejected"))).alias("turns"))
    prompt = F.array_join(F.transform(F.filter("turns", lambda t: ~t["after"]),
                                      lambda t: F.concat(_header(t), t["text"], F.lit("<|end|>\n"))), "")
    return blocks.select("pair_id", "block", prompt.alias("prompt"), _segments(F.col("turns"), "chosen").alias("chosen"),
                         _segments(F.col("turns"), "rejected").alias("rejected"))
