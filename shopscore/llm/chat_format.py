r"""Format conversations as training text, with Spark expressions only.

A formatted conversation is a row of blocks, one per speaker change::

    <|turn|>assistant<|text|>first message<|next|>second message<|end|>

Control strings start with ``<|``. Inside a text, a backslash is put between
``<`` and ``|``, and one more if there are some already, so that no text can
pass for a control string and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """A text in which no control string starts."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``formatted`` and ``segments``: the same text in pieces, each
    with ``loss`` telling whether a model learns from it, which holds for the
    texts of the role ``learn_from``. Turns are sorted by number, then role and
    text; repeated rows stay. Neighbouring turns of one role share a block.
    Null roles and texts count as empty, and rows without a ``conv_id`` form
    one conversation. An empty table gives an empty result.
    """
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    ).alias("turns"))

    def at(i: Column) -> Column:
        return F.get("turns", i)

    last = F.size("turns") - 1
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (at(i)["role"] != at(i - 1)["role"]))
    chats = chats.withColumn("starts", starts)

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(start: Column, i: Column) -> Column:
        to = F.coalesce(F.get("starts", i + 1), F.size("turns"))
        learn = at(start)["role"] == learn_from
        texts = F.transform(F.slice("turns", start + 1, to - start), lambda t, j: F.array(
            piece(F.when(j == 0, F.concat(F.lit(TURN), escape(at(start)["role"]), F.lit(TEXT))).otherwise(NEXT),
                  F.lit(False)),
            piece(escape(t["text"]), learn)))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    return chats.select("conv_id", F.flatten(F.transform("starts", block)).alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text: an array of ``role`` and ``text``."""

    def literal(marker: str) -> str:
        return rf"\Q{marker}\E"

    def turns(block: Column) -> Column:
        halves = F.split(block, literal(TEXT))
        role = unescape(F.substr(F.get(halves, F.lit(0)), F.lit(len(TURN) + 1)))
        return F.transform(F.split(F.get(halves, F.lit(1)), literal(NEXT)),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, literal(END))
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def digest_conversations(chats: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, read back from them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of every
    turn, each with a line end), ``loss_chars`` and ``loss_sha256`` (what a
    model learns from), and ``formatted_chars``.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")
