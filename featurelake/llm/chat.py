"""Conversations as training text, built and read back with Spark expressions only.

A conversation becomes one string of runs, one per speaker in a row::

    <|start|>role<|text|>first turn<|next|>second turn<|end|>

Control strings inside roles and texts get a backslash after their first
character, which reading back takes away again, so no text can end its turn
or open another.  ``loss_spans`` marks the assistant's texts, markers excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"

# What follows "<" or "[" in this template's markers and in those of other common chat templates.
_TAILS = r"\||/?s>|/?INST\]"


def escape(text: Column) -> Column:
    """Put one more backslash into each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_TAILS})", "$1$2$3")


def format_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    loss_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and ``loss_spans``.

    Turns are sorted by the order column, ties by role and text, nulls first.
    Null roles and texts count as empty; repeated rows are repeated turns.
    Spans are (start, length) in characters, start from 0.  Other columns are
    left out.  A conversation has to fit one row.
    """
    turn = F.struct(
        F.col(order_column).alias("at"),
        escape(F.coalesce(F.col(role_column), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(text_column), F.lit(""))).alias("text"),
    )
    sorted_turns = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.array_agg(turn)).alias("turns"))
    roles, texts = F.col("turns.role"), F.col("turns.text")
    heads = sorted_turns.select(
        "id",
        roles.alias("roles"),
        texts.alias("texts"),
        F.filter(
            F.sequence(F.lit(0), F.size("turns") - 1),
            lambda i: (i == 0) | (F.get("turns.role", i) != F.get("turns.role", i - 1)),
        ).alias("heads"),
    )
    runs = heads.select(
        "id",
        F.transform(
            "heads",
            lambda at, k: F.struct(
                F.get("roles", at).alias("role"),
                F.slice("texts", at + 1, F.coalesce(F.get("heads", k + 1), F.size("texts")) - at).alias("texts"),
            ),
        ).alias("runs"),
    )
    opening = lambda run: F.concat(F.lit(START), run["role"], F.lit(TEXT))
    formatted = F.array_join(
        F.transform("runs", lambda run: F.concat(opening(run), F.array_join(run["texts"], NEXT), F.lit(END))), ""
    )

    def texts_in(state: Column, text: Column, marked: Column) -> Column:
        span = F.struct(state["at"].alias("start"), F.char_length(text).alias("length"))
        return F.struct(
            (state["at"] + F.char_length(text) + len(NEXT)).alias("at"),
            F.when(marked, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    def run_in(state: Column, run: Column) -> Column:
        begun = F.struct((state["at"] + F.char_length(opening(run))).alias("at"), state["spans"].alias("spans"))
        done = F.aggregate(run["texts"], begun, lambda s, text: texts_in(s, text, run["role"] == loss_role))
        return F.struct((done["at"] - len(NEXT) + len(END)).alias("at"), done["spans"].alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,length:int>>)").alias("spans"))
    spans = F.aggregate("runs", nothing, run_in, lambda state: state["spans"])
    return runs.select(F.col("id").alias(id_column), formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""
    runs = F.filter(F.split(formatted, rf"\Q{END}\E", -1), lambda run: run != "")
    return F.flatten(
        F.transform(
            runs,
            lambda run: F.transform(
                F.split(F.substring_index(run, TEXT, -1), rf"\Q{NEXT}\E", -1),
                lambda text: F.struct(
                    unescape(F.substring_index(F.substring_index(run, TEXT, 1), START, -1)).alias("role"),
                    unescape(text).alias("text"),
                ),
            ),
        )
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    per turn), loss_chars, loss_sha256 and formatted_chars.
    """
    back = format_conversations(turns).select(
        "conv_id",
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
