"""Preference pairs for training: the turns that two conversations share as a
prompt, and the two ways to go on as completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|turn|>"
TURN_END = "<|end|>"
TRAINED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _content(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(f"{TURN_END}\n"))


def _segments(turns: Column) -> Column:
    """Text segments with ``trained``, whether the loss counts them: what the
    trained role says does, headers and other turns don't."""
    return F.flatten(F.transform(turns, lambda turn: F.array(
        F.struct(_header(turn).alias("text"), F.lit(False).alias("trained")),
        F.struct(_content(turn).alias("text"),
                 (F.coalesce(turn["role"], F.lit("")) == TRAINED_ROLE).alias("trained")))))


def _joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Formats pairs of conversations, each an array of structs with ``role``
    and ``text`` in order.

    Every column but the two is kept, and one with a result's name is
    replaced.  The results are ``prompt_turns``, the length of the longest
    common prefix of turns (equal in role and text, nulls equal); ``prompt``,
    that prefix rendered once; and ``chosen_text``, ``chosen_segments``,
    ``rejected_text`` and ``rejected_segments``, the turns after it, rendered
    and cut into segments that the loss counts or masks.  A null conversation
    has no turns; null roles and texts are rendered as empty.  When both are
    the same, both completions are empty."""
    def turns(name):
        return F.transform(F.coalesce(F.col(name), F.array().cast(pairs.schema[name].dataType)),
                           lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    # The first position at which the two differ, counted from 1; the shorter
    # one is padded with nulls, so that its end differs from any turn.
    differs = F.array_position(
        F.transform(F.arrays_zip(F.col("__c").alias("c"), F.col("__r").alias("r")),
                    lambda both: ~both["c"].eqNullSafe(both["r"])), True)
    results = ["prompt_turns", "prompt", "chosen_text", "chosen_segments", "rejected_text", "rejected_segments"]
    kept = [F.col(f"`{name}`") for name in pairs.columns
            if name.lower() not in {chosen.lower(), rejected.lower(), *results}]

    def after(name):
        return F.slice(name, F.col("__n") + 1, F.greatest(F.size(name) - F.col("__n"), F.lit(0)))

    return (pairs.select(*kept, turns(chosen).alias("__c"), turns(rejected).alias("__r"))
            .withColumn("__d", differs.cast("int"))
            .withColumn("__n", F.when(F.col("__d") == 0, F.size("__c")).otherwise(F.col("__d") - 1))
            .withColumns({"__p": _segments(F.slice("__c", F.lit(1), F.col("__n"))),
                          "__cs": _segments(after("__c")), "__rs": _segments(after("__r"))})
            .select(*[F.col(c) for c in pairs.select(*kept).columns], F.col("__n").alias("prompt_turns"),
                    _joined(F.col("__p")).alias("prompt"),
                    _joined(F.col("__cs")).alias("chosen_text"), F.col("__cs").alias("chosen_segments"),
                    _joined(F.col("__rs")).alias("rejected_text"), F.col("__rs").alias("rejected_segments")))


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of a table of turns: ``conv_id`` and ``turns``
    in order of ``turn``.  Exact copies of a turn count once; rows without a
    ``conv_id`` belong to no conversation."""
    return (turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text")
            .groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")))
