"""Chat formatting: turns of a conversation as one marked text with a loss mask.

Everything is column expressions over the sorted array of a conversation's
turns.
"""

from __future__ import annotations

from collections.abc import Sequence
from re import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, NEXT, CLOSE = "<|role|>", "<|text|>", "<|next|>", "<|end|>"

# Control strings of common chat templates; a text that holds one is no turn of its own.
CONTROL_STRINGS = (
    OPEN, BODY, NEXT, CLOSE,
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)

# Inserted after the first character of a control string inside a text (word joiner, invisible).
GUARD = "\u2060"



def escape_controls(text: Column, strings: Sequence[str] = CONTROL_STRINGS) -> Column:
    """Put one more guard into every control string, guarded or not, so that none is left whole."""
    starts = "|".join(f"{escape(s[0])}(?={GUARD}*{escape(s[1:])})" for s in strings)
    return F.regexp_replace(text, f"({starts})", f"$1{GUARD}")


def unescape_controls(text: Column, strings: Sequence[str] = CONTROL_STRINGS) -> Column:
    """Undo ``escape_controls``."""
    starts = "|".join(f"{escape(s[0])}(?={GUARD}+{escape(s[1:])})" for s in strings)
    return F.regexp_replace(text, f"({starts}){GUARD}", "$1")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text) with its marked text.

    ``segments`` is an array of (text, loss) whose texts, joined, are the
    formatted conversation; ``loss`` is true for the texts of
    ``learned_role`` alone, never for marks.  Neighbouring turns of a role
    share one role mark and are kept apart by a mark between them, so the
    turns can be read back.  Turns are ordered by ``turn``, then role and
    text, nulls first; a null role or text is empty; rows without a
    ``conv_id`` form one conversation.  A conversation has to fit into one
    row.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    turn = F.col("turns")
    mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))

    def parts(t: Column, i: Column) -> Column:
        same = (i > 0) & (turn[F.greatest(i - 1, F.lit(0))]["role"] == t["role"])
        lead = F.when(same, F.lit(NEXT)).otherwise(
            F.concat(F.when(i > 0, F.lit(CLOSE)).otherwise(F.lit("")), F.lit(OPEN), escape_controls(t["role"]), F.lit(BODY))
        )
        return F.array(mark(lead), F.struct(escape_controls(t["text"]).alias("text"), (t["role"] == learned_role).alias("loss")))

    segments = F.concat(F.flatten(F.transform(turn, parts)), F.array(mark(F.lit(CLOSE))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", segments.alias("segments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    messages = F.filter(F.split(formatted, escape(OPEN)), lambda m: m != "")

    def turns(message: Column) -> Column:
        role = F.substring_index(message, BODY, 1)
        body = F.substring(message, F.length(role) + len(BODY) + 1, F.length(message) - F.length(role) - len(BODY) - len(CLOSE))
        return F.transform(F.split(body, escape(NEXT)), lambda t: F.struct(unescape_controls(role).alias("role"), unescape_controls(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of the turns and of the learned text, both read back from the formatted text."""
    joined = F.array_join("segments.text", "")
    read = format_conversations(turns).select("conv_id", "segments", joined.alias("formatted")).withColumn("turns", read_turns(F.col("formatted")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape_controls(s["text"])), "")
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        learned.alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"
    )
