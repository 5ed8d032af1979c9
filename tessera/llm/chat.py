"""Chat conversations as training examples, one per assistant turn.

Each example holds all turns before the reply as context and the reply
itself; only the reply's text is trainable. Turns are written as
``<|turn:ROLE|>TEXT<|end|>``. Control strings inside roles and texts, those of
this template and the common ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``,
are broken up by a backslash after their first character, and backslashes are
doubled, so that :func:`unescape` restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, CLOSE, END = "<|turn:", "|>", "<|end|>"
CONTROL = r"(<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: ``conv_id``, ``example`` (from 1), ``text``,
    ``loss_start`` and ``loss_end`` (code points of the trainable part, end
    exclusive) and ``complete`` (it holds the whole conversation).

    Turns are ordered by ``turn``, ties by role and text; a null role or text
    counts as empty, and rows with a null ``conv_id`` form one conversation.
    Turns after the last reply become a last example with nothing to train,
    so that every turn is in the output. Repeated rows are turns of their own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit(START), escape(t["role"]), F.lit(CLOSE)).alias("head"),
        escape(t["text"]).alias("body"))).alias("turns"))
    number = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), number),
                    lambda i: F.element_at("turns", i)["reply"] | (i == number))
    rows = written.select("conv_id", "turns", F.posexplode(ends).alias("at", "last"))
    last = F.element_at("turns", F.col("last"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("last") - 1), lambda t: F.concat(
        t["head"], t["body"], F.lit(END))), "")
    rows = rows.select("conv_id", (F.col("at") + 1).alias("example"), (F.col("last") == number).alias("complete"),
                       F.concat(context, last["head"]).alias("before"), last["body"].alias("body"),
                       last["reply"].alias("reply"))
    start = F.length("before").cast("long")
    return rows.select("conv_id", "example", F.concat("before", "body", F.lit(END)).alias("text"),
                       start.alias("loss_start"),
                       (start + F.when(F.col("reply"), F.length("body")).otherwise(0)).alias("loss_end"),
                       "complete")


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: number and fingerprint of the
    turns, length and fingerprint of all trainable text, and formatted size."""
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    found = examples.groupBy("conv_id").agg(
        F.element_at(F.collect_list(F.when(F.col("complete"), F.col("text"))), 1).alias("text"),
        F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"))
    parts = F.split("text", r"<\|end\|>", -1)
    turns = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda t: F.concat(
        unescape(F.substring_index(F.substr(t, F.lit(len(START) + 1)), CLOSE, 1)), F.lit("\n"),
        unescape(F.substr(t, F.position(F.lit(CLOSE), t) + len(CLOSE))), F.lit("\n")))
    loss = F.array_join(F.col("losses.loss"), "")
    return found.select("conv_id", F.size(turns).cast("long").alias("n_turns"),
                        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")


def chat_examples(conversations: DataFrame, path: str) -> DataFrame:
    """Write the examples of all conversations to ``path`` as Parquet and
    summarize what was written."""
    format_examples(conversations).write.parquet(path)
    return summarize_examples(conversations.sparkSession.read.parquet(path))
