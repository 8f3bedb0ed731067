"""Preference examples for chat models: one prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns of each conversation in order, as (role, text).

    Repeated rows count once. A null role or text counts as empty, and a null
    turn number comes first.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _runs(turns: Column, learn: str) -> Column:
    """Rendered turns as runs of text; only what the learning role says, and its end mark, is learned."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_opening(t).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(t["text"], F.lit("<|end|>\n")).alias("text"), (t["role"] == learn).alias("learn")))))


def preference_examples(pairs: DataFrame, learn: str = "assistant") -> DataFrame:
    """Format pairs (pair_id, chosen, rejected) of conversations for preference training.

    The longest run of turns that both begin with becomes ``prompt``, rendered
    once; ``n_shared`` is its length. ``chosen`` and ``rejected`` hold the rest
    of each as runs of (text, learn): training masks the runs where ``learn``
    is false, and the runs joined give the text. Equal conversations leave two
    empty completions; a null conversation counts as having no turns.
    """
    none = F.array().cast("array<struct<role string, text string>>")
    pairs = pairs.select("pair_id", *(F.coalesce(c, none).alias(c) for c in ("chosen", "rejected")))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differ = F.array_position(F.zip_with(F.slice("chosen", 1, shorter), F.slice("rejected", 1, shorter),
                                         lambda a, b: ~a.eqNullSafe(b)), True)
    pairs = pairs.withColumn("n_shared", F.when(differ > 0, differ - 1).otherwise(shorter).cast("int"))
    prompt = F.transform(F.slice("chosen", F.lit(1), F.col("n_shared")),
                         lambda t: F.concat(_opening(t), t["text"], F.lit("<|end|>\n")))
    rest = {c: F.slice(c, F.col("n_shared") + 1, F.size(c)) for c in ("chosen", "rejected")}
    return pairs.select("pair_id", "n_shared", F.array_join(prompt, "").alias("prompt"),
                        *(_runs(turns, learn).alias(c) for c, turns in rest.items()))
