"""Preference pairs for training: one shared prompt and two masked completions.

The longest common run of turns at the start of the chosen and the rejected
conversation is rendered once as the prompt. What follows in each is its
completion, as segments of which only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias(name))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn.role, F.lit("|>\n"))


def _segments(turns: Column, after: Column) -> Column:
    rest = F.slice(turns, after + 1, F.greatest(F.size(turns) - after, F.lit(0)))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(t.text, F.lit("<|end|>\n")).alias("text"), (t.role == "assistant").alias("train")))))


def preference_samples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(conv_id, prompt_turns, prompt, chosen, rejected) for each conv_id that both tables (conv_id, turn, role, text) hold.

    ``chosen`` and ``rejected`` are arrays of (text, train); their texts joined
    are the completion. Turns are taken in order of turn, role and text, with a
    null turn first; a null role or text counts as empty. Equal conversations
    give two empty completions. Rows with null conv_id are left out, and so are
    conversations that only one table has. Further columns are ignored.
    """
    pairs = _turns(chosen, "_chosen").join(_turns(rejected, "_rejected"), "conv_id")
    a, b = F.col("_chosen"), F.col("_rejected")
    shortest = F.least(F.size(a), F.size(b))
    differs = F.filter(F.sequence(F.lit(0), shortest - 1), lambda i: F.get(a, i) != F.get(b, i))
    shared = F.col("prompt_turns")
    prompt = F.array_join(F.transform(F.slice(a, F.lit(1), shared), lambda t: F.concat(_head(t), t.text, F.lit("<|end|>\n"))), "")
    return pairs.withColumn("prompt_turns", F.coalesce(F.get(differs, F.lit(0)), shortest)).select(
        "conv_id", "prompt_turns", prompt.alias("prompt"), _segments(a, shared).alias("chosen"), _segments(b, shared).alias("rejected"))
