r"""Formatting conversations as training text with a mask of what to learn.

A turn is ``<turn><role>user</role>...</turn>`` and a line feed.  Its content is a
list of typed parts, visited in order: text stands as it is, with ``&`` and ``<``
written as ``&amp;`` and ``&lt;`` so that no text can form a mark of the template;
images, audio and documents become placeholders ``<image 0>`` that count the
attachments of the conversation and take as many tokens as the part says.

Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TYPE = "struct<type: string, text: string, uri: string, tokens: int>"

#: Parts that are attached rather than written out.
ATTACHED = ("image", "audio", "document")

TURN, ROLE, SAID, END = "<turn>", "<role>", "</role>", "</turn>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def text_parts(text: Column) -> Column:
    """A plain text (null is empty) as the parts of a turn."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), none.alias("uri"), none.alias("tokens")).cast(PART_TYPE))


def format_chats(turns: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of
    ``PART_TYPE``.  The result has ``conv_id``, ``n_turns``, ``formatted``,
    ``loss_spans`` (start, from 0, and length in characters of the content of each
    turn whose role is in ``learn``), ``attachments`` (turn, type, uri, tokens, in the
    order of the placeholders' numbers) and ``attachment_tokens``.

    Turns are in the order of ``turn``; null comes first, and of equals role and
    content decide.  Repeated rows are turns of their own.  A null role is empty,
    null parts and null texts are empty, parts of an unknown type count as text, and
    rows with a null ``conv_id`` form one conversation.  Further columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    attached = F.filter("parts", lambda p: p["type"].isin(*ATTACHED))
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>")).alias("parts"))
        .withColumn("attached", attached)
        .withColumn("place", F.row_number().over(order))
        .withColumn("before", F.coalesce(F.sum(F.size("attached")).over(upto), F.lit(0)))
    )
    number = lambda i: F.col("before") + F.size(F.filter(F.slice("parts", 1, i), lambda p: p["type"].isin(*ATTACHED)))
    visit = lambda part, i: F.when(
        part["type"].isin(*ATTACHED), F.concat(F.lit("<"), part["type"], F.lit(" "), number(i).cast("string"), F.lit(">"))
    ).otherwise(escaped(F.coalesce(part["text"], F.lit(""))))
    rows = (
        rows.withColumn("content", F.array_join(F.transform("parts", visit), ""))
        .withColumn("head", F.concat(F.lit(TURN + ROLE), escaped(F.col("role")), F.lit(SAID)))
        .withColumn("written", F.concat("head", "content", F.lit(END)))
        .withColumn("start", (F.coalesce(F.sum(F.length("written")).over(upto), F.lit(0)) + F.length("head")).cast("long"))
    )
    span = F.when(F.col("role").isin(*learn), F.struct("start", F.length("content").cast("long").alias("length")))
    listed = F.transform("attached", lambda p: F.struct(F.col("turn"), p["type"].alias("type"), p["uri"].alias("uri"), p["tokens"].alias("tokens")))
    one = rows.select("conv_id", F.struct("place", "written", span.alias("span"), listed.alias("attachments")).alias("one"))
    said = one.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    attachments = F.flatten("all.attachments")
    return said.select(
        "conv_id",
        F.size("all").cast("long").alias("n_turns"),
        F.array_join("all.written", "").alias("formatted"),
        F.filter("all.span", lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))).alias("attachment_tokens"),
    )


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, placeholders left in."""
    pieces = F.slice(F.split(formatted, TURN + ROLE), 2, F.greatest(F.size(F.split(formatted, TURN + ROLE)) - 1, F.lit(0)))
    turn = lambda p: F.struct(
        unescaped(F.substring_index(p, SAID, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(p, END, 1), SAID, -1)).alias("text"),
    )
    return F.transform(pieces, turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """What the loss mask covers, unescaped and end to end."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
