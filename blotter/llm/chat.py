"""Formatting conversations as training text, with a flag for what is learned.

A template says how turns are marked, which roles may follow which, and whose
words count for the loss.  Marks can't be forged: where a text spells one out, a
backslash breaks it, and reading the text back removes the backslash.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID = "invalid"


@dataclass(frozen=True)
class Template:
    """Turns read ``<|role|>``, line end, text, ``<|end|>``, line end.

    ``order`` maps a state to the roles that may follow and the state each leads
    to; a conversation begins in ``start`` and may end in any state of ``ends``.
    """

    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    ends: tuple[str, ...] = ("answered",)
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })


OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
TURN = r"(?s)^<\|(.*?)\|>\n(.*)$"


def escape(text: Column) -> Column:
    """Break every mark that ``text`` spells out; null reads as empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text; others are ignored).

    Turns are ordered by number (null first), then by role and text; repeated rows stay.
    Null roles and texts read as empty.  Returns conv_id, segments (pieces of text
    with the flag ``learned``), formatted (the pieces joined) and in_order
    (whether the roles follow the template's order).  Conversations that don't
    are formatted all the same.
    """
    steps = [F.lit(x) for state, roles in template.order.items() for role, to in roles.items() for x in (f"{state} {role}", to)]
    follow = F.create_map(*steps)

    def step(state: Column, turn: Column) -> Column:
        return F.coalesce(F.try_element_at(follow, F.concat_ws(" ", state, turn.role)), F.lit(INVALID))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def pieces(turn: Column) -> Column:
        return F.array(
            piece(F.concat(F.lit(OPEN), escape(turn.role), F.lit(CLOSE)), F.lit(False)),
            piece(escape(turn.text), turn.role.isin(*template.learned)),
            piece(F.lit(END), F.lit(False)),
        )

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", pieces)).alias("segments"),
            F.aggregate("turns", F.lit(template.start), step).isin(*template.ends).alias("in_order"),
        )
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    texts = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")
    return F.transform(texts, lambda t: F.struct(
        unescape(F.regexp_extract(t, TURN, 1)).alias("role"), unescape(F.regexp_extract(t, TURN, 2)).alias("text")
    ))


def read_learned(segments: Column) -> Column:
    """The texts that count for the loss, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s.learned), lambda s: unescape(s.text))


def summarize_formatted(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from their text.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end for
    each turn), loss_chars and loss_sha256 (of all learned text), formatted_chars
    and in_order.
    """
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (
        conversations.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learned", F.array_join(read_learned(F.col("segments")), ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(whole, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "in_order",
        )
    )
