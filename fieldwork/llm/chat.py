"""Chat transcripts for training, rebuilt from a log of events.

A log holds what happened to each message of a conversation: it was begun,
streamed on, edited or generated again. Folding the log gives the messages as
they ended up, and rendering gives one marked-up text per conversation, in parts
that say whether they count in the training loss.

Everything is a DataFrame expression. Messages are folded before conversations
are gathered, so a long conversation's log is spread over the cluster and only
its final text comes together in a row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks of the template: before a role, between role and text, after a text.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: All strings that a tokenizer may take for a mark. Inside roles and texts they are escaped.
CONTROL_STRINGS = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"

#: Kinds of events that put a new text in place of all that came before.
RESETS = ("message", "edit", "regenerate")

_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS) + ")"


def escape(text: Column) -> Column:
    """Break up control strings by a backslash after their first character.

    Strings broken up already get one more, so ``unescape`` restores any text.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*){_REST}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_REST}", "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, turn, role, text`` from a log of events.

    ``events`` has ``conv_id, turn, seq, kind, role, text``. In the order of
    ``seq``, a ``message``, ``edit`` or ``regenerate`` sets a message's text and a
    ``delta`` adds to it. Events delivered twice, with the same ``seq``, count
    once. Null roles and texts are empty; null ids group like any other value.
    """
    latest_first = Window.partitionBy("conv_id", "turn").orderBy(F.desc("seq"))
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    resets_later = F.coalesce(F.sum(F.col("kind").isin(*RESETS).cast("int")).over(later), F.lit(0))
    again = F.coalesce(F.lag("seq").over(latest_first) == F.col("seq"), F.lit(False))
    standing = events.select(
        "conv_id",
        "turn",
        F.struct(
            "seq",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("event"),
        resets_later.alias("resets_later"),
        again.alias("again"),
    ).where("resets_later = 0 and not again")
    parts = F.array_sort(F.collect_list("event"))
    return (
        standing.groupBy("conv_id", "turn")
        .agg(parts.alias("parts"))
        .select("conv_id", "turn", F.col("parts")[0]["role"].alias("role"), F.array_join("parts.text", "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of ``text`` and ``in_loss``.

    The segments' texts joined make the formatted conversation. Only the texts of
    the assistant count in the loss, without any marks.
    """
    turn = F.struct("turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))

    def segments(m: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), m["role"], F.lit(MIDDLE)).alias("text"), F.lit(False).alias("in_loss")),
            F.struct(m["text"].alias("text"), (m["role"] == TRAINED_ROLE).alias("in_loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss")),
        )

    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests of what a reader of the formatted conversations gets back.

    ``turns_sha256`` is of each turn's role and text, each followed by a line
    break; ``loss_sha256`` is of the texts that count in the loss.
    """
    whole = rendered.select(
        "conv_id",
        F.array_join("segments.text", "").alias("formatted"),
        F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])).alias("loss"),
    )
    plain = F.replace("formatted", F.lit(START), F.lit(""))
    for mark in (MIDDLE, END):
        plain = F.replace(plain, F.lit(mark), F.lit("\n"))
    n_turns = (F.length("formatted") - F.length(F.replace("formatted", F.lit(END), F.lit("")))) / len(END)
    return whole.withColumn("loss", F.array_join("loss", "")).select(
        "conv_id",
        n_turns.cast("long").alias("n_turns"),
        F.sha2(unescape(plain), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold a log of events, render its conversations, and report what can be read back from them."""
    return read_back(render(fold_events(events)))
