"""Chat conversations of typed content parts as training strings, in Spark expressions only.

A turn is ``<|turn|>role<|text|>body<|end|>``. Its content is a list of parts of type
text, image, audio or document. Parts are flattened in order: a text stands for itself, any
other part becomes a placeholder, and its reference and the tokens that it will expand to
are recorded beside the string. Control strings inside texts and roles are escaped with a
backslash after their first character, so marks found in the output are always the
template's own, and unescaping gives the exact text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTENT = "array<struct<type:string,text:string,ref:string,units:int>>"
# Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
# What follows the first character of a control string: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL_REST = r"(?=\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL_REST, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL_REST, "$1")


def text_content(text: Column) -> Column:
    """Plain text as a content list of one text part."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), nothing.cast("string").alias("ref"),
                            nothing.cast("int").alias("units"))).cast(CONTENT)


def _tokens(part: Column) -> Column:
    per_unit = F.lit(0)
    for kind, tokens in UNIT_TOKENS.items():
        per_unit = F.when(part["type"] == kind, tokens).otherwise(per_unit)
    return (per_unit * F.coalesce(part["units"], F.lit(1))).cast("long")


def _flattened(part: Column) -> Column:
    """What a part puts into the string."""
    attached = part["type"].isin(*UNIT_TOKENS)
    return F.when(attached, F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, content).

    Returns conv_id, n_turns, formatted, loss_spans (start and length, in characters, of
    every assistant body), attachments (type, ref and tokens, in order) and
    attachment_tokens. Turns are ordered by turn, nulls first; equal turns by role and
    content; repeated rows are repeated turns. A null role, content or text is empty, a part of
    an unknown type is a text, and rows with a null conv_id form one conversation. Other
    columns are ignored. An empty table gives no rows.
    """
    spoken = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.col("content").cast(CONTENT), F.array().cast(CONTENT)).alias("content")).alias("said"))
    head = lambda said: F.concat(F.lit(TURN), escape(said["role"]), F.lit(TEXT))
    body = lambda said: F.concat_ws("", F.transform(said["content"], _flattened))
    said = F.col("said")
    # Each turn starts where those before it end; turns are shuffled by conversation once for both steps.
    earlier = Window.partitionBy("conv_id").orderBy("said").rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length(head(said)) + F.char_length(body(said)) + len(END)
    placed = spoken.withColumn("start", F.coalesce(F.sum(length).over(earlier), F.lit(0)).cast("int"))
    talks = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("said", "start"))).alias("turns"))
    pieces = F.transform("turns", lambda t: F.struct(
        (t["said"]["role"] == "assistant").alias("trained"), t["start"].alias("start"), head(t["said"]).alias("head"), body(t["said"]).alias("body")))
    talks = talks.select("conv_id", F.transform("turns", lambda t: t["said"]).alias("said"), pieces.alias("pieces"))
    spans = F.transform(F.filter("pieces", lambda p: p["trained"]), lambda p: F.struct(
        (p["start"] + F.char_length(p["head"])).alias("start"), F.char_length(p["body"]).alias("length")))
    parts = F.filter(F.flatten(F.transform("said", lambda t: t["content"])), lambda p: p["type"].isin(*UNIT_TOKENS))
    attachments = F.transform(parts, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    return talks.select(
        "conv_id", F.size("said").cast("long").alias("n_turns"),
        F.concat_ws("", F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END)))).alias("formatted"),
        spans.alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), texts unescaped."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.split_part(t, F.lit(TEXT), F.lit(1))).alias("role"),
        unescape(F.split_part(F.split_part(t, F.lit(TEXT), F.lit(2)), F.lit(END), F.lit(1))).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.concat_ws("", F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain (conv_id, turn, role, text) rows and digest what the output holds.

    The turns and the loss text are read back from the formatted string, so equal digests
    of input and output prove a lossless format.
    """
    turns = conversations.select("conv_id", "turn", "role", text_content(F.col("text")).alias("content"))
    out = format_conversations(turns)
    said = F.concat_ws("", F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    out = out.withColumn("_loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    return out.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
                      F.char_length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                      F.char_length("formatted").cast("long").alias("formatted_chars"), "attachment_tokens")
