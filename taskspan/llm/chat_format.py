"""Conversations as training texts with a loss mask, and back.

A turn is written as ``<|turn|>role<|text|>its text<|end|>`` and a line feed.  Adjacent turns
of one role share a block, in which ``<|text|>`` stands before each text, so that the turns
can be told apart again.  Control strings inside texts and roles get a backslash after their
first character; one that has backslashes there already gets one more, which makes the
escape reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
# All that starts a control string: of this template, and of others that a tokenizer may know.
CONTROL = r"(\||s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    """Keep control strings in a text from being read as such."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def format_chats(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of ``text`` and ``in_loss``.

    ``conversations`` has one row per turn with ``conv_id``, ``turn``, ``role`` and ``text``.
    Rows are ordered by turn (null first), rows of one turn by role and text; repeated rows
    are turns of their own.  Null roles and texts count as empty; rows with a null ``conv_id``
    form one conversation.  The texts of all segments in a row are the formatted conversation.
    The model is trained on the segments ``in_loss``: exactly the texts of ``trained_role``,
    one segment each.  A conversation has to fit into a task.
    """
    empty = F.lit("")
    turns = F.sort_array(F.collect_list(F.struct("turn", escape(F.coalesce("role", empty)).alias("role"), F.coalesce("text", empty).alias("text"))))
    chats = conversations.groupBy("conv_id").agg(turns.alias("turns"))
    # The turns at which the role changes start a block; each block ends where the next one starts.
    changes = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda at: (at == 0) | (F.get("turns", at)["role"] != F.get("turns", at - 1)["role"]))
    chats = chats.select("conv_id", "turns", changes.alias("starts"))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns")))
    blocks = F.zip_with("starts", ends, lambda start, end: F.slice("turns", start + 1, end - start))

    def outside(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("in_loss"))

    def segments(block: Column) -> Column:
        role = block[0]["role"]
        texts = F.flatten(F.transform(block, lambda turn: F.array(
            outside(F.lit(TEXT)), F.struct(escape(turn["text"]).alias("text"), (role == trained_role).alias("in_loss")))))
        return F.concat(F.array(outside(F.concat(F.lit(TURN), role))), texts, F.array(outside(F.lit(END))))

    return chats.select("conv_id", F.flatten(F.transform(blocks, segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def trained_texts(segments: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(F.filter(segments, lambda segment: segment["in_loss"]), lambda segment: unescape(segment["text"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"<\|turn\|>")

    def turns(block: Column) -> Column:
        parts = F.split(F.left(block, F.length(block) - len(END)), r"<\|text\|>")
        return F.transform(parts, lambda part, at: F.struct(unescape(parts[0]).alias("role"), unescape(part).alias("text"), at.alias("at")))

    found = F.flatten(F.transform(F.filter(blocks, lambda block: block != ""), turns))
    return F.transform(F.filter(found, lambda turn: turn["at"] > 0), lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
