"""Preference pairs for training: one shared prompt, and two completions with masks.

The turns that the chosen and the rejected conversation have in common, from the
first on, are rendered once as the prompt. What follows differs and becomes two
completions, in which only the assistant's words are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|", "|>\n", "\n"


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns``, role and text in order, from a row per turn."""
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"]))
    return turns.groupBy("conv_id").agg(ordered.alias("turns"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit(ROLE_END), t["text"], F.lit(TURN_END))), "")


def _learned(turns: str) -> Column:
    """Start and exclusive end, in code points of the rendered turns, of each assistant text."""
    frame = len(TURN_START) + len(ROLE_END)
    return F.expr(f"""
        aggregate({turns}, named_struct('at', 0, 'spans', cast(array() AS array<struct<start:int,end:int>>)),
          (a, t) -> named_struct('at', a.at + {frame + len(TURN_END)} + length(t.role) + length(t.text),
            'spans', if(t.role = 'assistant', concat(a.spans, array(named_struct('start', a.at + {frame} + length(t.role), 'end', a.at + {frame} + length(t.role) + length(t.text)))), a.spans)),
          a -> a.spans)""")


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``prompt``, ``chosen`` and ``rejected`` with ``chosen_mask`` and ``rejected_mask``, for each row of ``pairs``.

    ``pairs`` has ``pair_id`` and two arrays of turns, ``chosen`` and ``rejected``. A NULL array
    has no turns. Where one conversation continues the other, the shorter one's
    completion is empty; equal ones leave both empty. Other columns are ignored.
    """
    empty = F.expr("cast(array() AS array<struct<role:string,text:string>>)")
    pairs = pairs.select("pair_id", F.coalesce("chosen", empty).alias("chosen"), F.coalesce("rejected", empty).alias("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    pairs = pairs.withColumn("shared_turns", F.when(differs == 0, F.size("chosen")).otherwise(differs - 1).cast("int"))
    rest = lambda name: F.slice(name, F.col("shared_turns") + 1, F.greatest(F.size(name) - F.col("shared_turns"), F.lit(0)))
    parts = pairs.select("pair_id", "shared_turns", F.slice("chosen", F.lit(1), F.col("shared_turns")).alias("common"), rest("chosen").alias("good"), rest("rejected").alias("bad"))
    return parts.select(
        "pair_id", "shared_turns", _rendered(F.col("common")).alias("prompt"),
        _rendered(F.col("good")).alias("chosen"), _learned("good").alias("chosen_mask"),
        _rendered(F.col("bad")).alias("rejected"), _learned("bad").alias("rejected_mask"))
