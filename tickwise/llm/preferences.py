"""Preference pairs: one shared prompt and two completions with loss masks.

A chosen and a rejected conversation often begin with the same turns. These
become the prompt, rendered once; the rest of each conversation is a
completion in which only the assistant's words count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _segments(turns: Column) -> Column:
    """Each turn as its header and its words; only an assistant's words have ``loss``."""
    both = F.transform(
        turns,
        lambda t: F.array(
            F.struct(_header(t).alias("text"), F.lit(False).alias("loss")),
            F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == "assistant").alias("loss")),
        ),
    )
    return F.flatten(both)


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs of conversations as prompt, chosen completion and rejected completion.

    ``turns`` has ``pair_id``, ``side`` ("chosen" or "rejected"), ``turn``,
    ``role`` and ``text``. Returns one row per pair: ``pair_id``,
    ``n_shared`` (turns in the longest common prefix), ``prompt``, and
    ``chosen`` and ``rejected`` as segments of ``text`` and ``loss``, whose
    texts joined in order are the completion.

    Turns go by ``turn``, then role and text; rows that repeat a turn in full
    count once. A null role is "user", a null text is empty and a null turn
    comes first. Equal conversations, or a pair without one of its sides, give
    completions without segments on the sides that have no more turns. Rows
    without a pair or with another side are left out, and other columns are
    not read.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.transform(
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == name, turn)))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")),
    )
    pairs = turns.where("pair_id is not null and side in ('chosen', 'rejected')").groupBy("pair_id").agg(side("chosen").alias("c"), side("rejected").alias("r"))
    first_apart = F.array_position(F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b)), False)
    pairs = pairs.withColumn("n_shared", F.when(first_apart > 0, first_apart - 1).otherwise(F.size("c")).cast("int"))
    shared = F.slice("c", F.lit(1), F.col("n_shared"))
    rest = lambda turns: _segments(F.slice(turns, F.col("n_shared") + 1, F.size(turns)))
    return pairs.select(
        "pair_id",
        "n_shared",
        F.array_join(F.transform(shared, lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END))), "").alias("prompt"),
        rest("c").alias("chosen"),
        rest("r").alias("rejected"),
    )
