"""Turn conversations into training examples, one for each assistant reply.

A formatted turn reads ``[INST]role[/INST]text</s>``.  Marks inside a role or a
text get a backslash after their first character, and so do marks that already
have backslashes there; taking one away restores the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + MARK, "$1$2$3")


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of ``conversations(conv_id, turn, role, text)``.

    ``context`` holds all turns before the reply and the reply's own heading;
    ``reply`` is the only trainable text; ``</s>`` follows it.  ``closes`` marks
    a conversation's last row, with which all its turns have been given: if it
    ends without a reply, that row has the rest as context and a null reply.

    Turns go by ``turn``, then role and text; a null turn comes first, a null
    role or text is empty, repeated rows are turns of their own, other columns
    are dropped.  Contexts add up to the square of a conversation's length; they
    are only built where they are used, one at a time.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    each = whole.select("conv_id", "turns", F.posexplode("turns").alias("position", "own"))
    heading = lambda t: F.concat(F.lit("[INST]"), escape(t["role"]), F.lit("[/INST]"))
    replies = F.col("own.role") == "assistant"
    before = F.array_join(F.transform(F.slice("turns", 1, F.col("position")), lambda t: F.concat(
        heading(t), escape(t["text"]), F.lit("</s>"))), "")
    closes = F.col("position") == F.size("turns") - 1
    return each.where(replies | closes).select(
        "conv_id", "position", closes.alias("closes"),
        F.when(replies, F.concat(before, heading(F.col("own")))).otherwise(
            F.concat(before, heading(F.col("own")), escape(F.col("own.text")), F.lit("</s>"))).alias("context"),
        F.when(replies, escape(F.col("own.text"))).alias("reply"))


def example_digests(conversations: DataFrame) -> DataFrame:
    """Read the turns and the trainable text back from each conversation's examples."""
    examples = training_examples(conversations)
    text = F.when(F.col("closes"), F.concat("context", F.coalesce(F.concat("reply", F.lit("</s>")), F.lit(""))))
    read = examples.groupBy("conv_id").agg(
        F.max(text).alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("position", "reply")))).alias("replies"))
    part = lambda k: F.regexp_extract_all("formatted", F.lit(r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"), F.lit(k))
    read = read.select("conv_id", "formatted", part(1).alias("roles"), part(2).alias("texts"),
                       F.array_join(F.transform("replies", lambda r: unescape(r["reply"])), "").alias("loss"))
    turns = F.array_join(F.zip_with("roles", "texts", lambda role, text: F.concat(
        unescape(role), F.lit("\n"), unescape(text), F.lit("\n"))), "")
    return read.select("conv_id", F.size("roles").cast("long").alias("n_turns"),
                       F.sha2(turns, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
