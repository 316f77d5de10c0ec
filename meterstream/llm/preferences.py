"""Format pairs of chosen and rejected conversations for preference training.

Both conversations of a pair usually begin alike. Their longest common run of
first turns is rendered once, as the prompt; what follows in each becomes a
completion of its own, with a mask that lets only the assistant's words count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatMarkup:
    """A turn is ``start``, its role, ``middle``, its text and ``end``; the turns of ``trained`` count in training."""

    start: str = "<|im_start|>"
    middle: str = "\n"
    end: str = "<|im_end|>\n"
    trained: str = "assistant"


def common_turns(a: Column, b: Column) -> Column:
    """How many first turns, by role and text, two conversations share."""
    same = F.zip_with(a, b, lambda x, y: x.isNotNull() & y.isNotNull() & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def _head(turn: Column, markup: ChatMarkup) -> Column:
    return F.concat(F.lit(markup.start), F.coalesce(turn["role"], F.lit("")), F.lit(markup.middle))


def _body(turn: Column, markup: ChatMarkup) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(markup.end))


def rendered(turns: Column, markup: ChatMarkup) -> Column:
    """The turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t, markup), _body(t, markup))), "")


def training_mask(turns: Column, markup: ChatMarkup) -> Column:
    """Runs of characters of the rendered turns, in order, each with whether it is trained on."""

    def runs(turn: Column) -> Column:
        trained = F.coalesce(turn["role"] == markup.trained, F.lit(False))
        head = F.struct(F.length(_head(turn, markup)).alias("chars"), F.lit(False).alias("trained"))
        return F.array(head, F.struct(F.length(_body(turn, markup)).alias("chars"), trained.alias("trained")))

    return F.flatten(F.transform(turns, runs))


def format_preferences(pairs: DataFrame, markup: ChatMarkup = ChatMarkup()) -> DataFrame:
    """Replace ``chosen`` and ``rejected`` by prompt, chosen, chosen_mask, rejected and rejected_mask.

    ``chosen`` and ``rejected`` are arrays of turns with role and text; the
    pair's other columns stay, except ones named like a result. A null
    conversation has no turns; a null turn is left out; a null role or text is
    empty. Equal conversations are all prompt and have empty completions. A
    pair is one row throughout, so memory is bounded by its two conversations.
    """
    made = {"prompt", "prompt_turns", "chosen", "chosen_mask", "rejected", "rejected_mask"}
    kept = [c for c in pairs.columns if c not in made]
    none = F.array().cast(pairs.schema["chosen"].dataType)
    chosen, rejected = (F.filter(F.coalesce(c, none), lambda t: t.isNotNull()) for c in ("chosen", "rejected"))
    rows = pairs.select(*kept, chosen.alias("chosen"), rejected.alias("rejected"))
    rows = rows.withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    first = F.slice("chosen", F.lit(1), F.col("prompt_turns"))
    a, b = (F.slice(c, F.col("prompt_turns") + 1, F.size(c)) for c in ("chosen", "rejected"))
    return rows.select(
        *kept,
        "prompt_turns",
        rendered(first, markup).alias("prompt"),
        rendered(a, markup).alias("chosen"),
        training_mask(a, markup).alias("chosen_mask"),
        rendered(b, markup).alias("rejected"),
        training_mask(b, markup).alias("rejected_mask"),
    )
