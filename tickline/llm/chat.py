"""Chat training text from the event log of conversations.

A log holds, per conversation and in sequence, messages being started,
streamed in pieces, edited and regenerated. Folding it gives the final
messages; rendering marks their turns and which text the model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without control strings: a backslash goes before every backslash and into every ``<|``."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, message, role, text`` of a conversation log.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation),
    ``message`` (place of the message), ``kind``, ``role`` and ``text``. A
    ``delta`` adds its text to the message; ``start``, ``edit`` and
    ``regenerate`` replace all earlier text by theirs. An event delivered twice
    counts once. A null text adds nothing; the last role that is not null
    holds, and is empty if there is none.
    """
    fresh = F.max(F.when(F.col("kind") != "delta", F.col("seq")))
    parts = F.array_sort(F.collect_set(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq")))
    folded = events.groupBy("conv_id", "message").agg(fresh.alias("fresh"), parts.alias("parts"), role.alias("role"))
    last = F.filter("parts", lambda p: F.col("fresh").isNull() | (p["seq"] >= F.col("fresh")))
    text = F.array_join(F.transform(last, lambda p: p["text"]), "")
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, segments``: each conversation as segments ``text, loss`` that joined give its training text.

    ``loss`` marks the text of assistant messages, which the model learns to write.
    """
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))

    def segments(turn: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    rendered = messages.groupBy("conv_id").agg(turns.alias("turns"))
    return rendered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Figures and digests of rendered conversations, taken from the rendered text alone.

    ``n_turns``; ``turns_sha256`` over role, line break, text, line break of
    every turn; ``loss_chars`` and ``loss_sha256`` of the text under the loss
    mask; ``formatted_chars``.
    """
    formatted = rendered.select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"),
    )

    def turn(marked: Column) -> Column:
        halves = F.split(F.substr(marked, F.lit(len(START) + 1)), r"\Q" + SEPARATOR + r"\E")
        return F.concat(unescape(halves[0]), F.lit("\n"), unescape(halves[1]), F.lit("\n"))

    turns = F.filter(F.split("formatted", r"\Q" + END + r"\E"), lambda t: t != "")
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, turn), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def format_log(events: DataFrame) -> DataFrame:
    """Rendered conversations of an event log, read back as figures and digests."""
    return read_back(render(fold_events(events)))
