"""Formatting conversations of typed content parts as training text.

A turn is a list of parts.  Text parts are written out; image, audio and
document parts become numbered placeholders, while their references and the
tokens they expand to are recorded beside the text.  Inside texts and roles the
characters that markup starts with are escaped, so a turn that quotes the
markup cannot end early, and ``turns`` reads every conversation back exactly.

Everything is column expressions: one shuffle by conversation, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,ref:string,units:bigint>>"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
TURN_END = "</turn>\n"


def escaped(text: Column) -> Column:
    """Text in which no markup can begin."""
    for plain, code in (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in (('"', "&quot;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def visit(parts: Column, on_text: Callable[[Column], Column], on_attachment: Callable[[Column, Column], Column]) -> Column:
    """Apply one of two functions to each part, in order, by its kind.

    Attachments also get their position in the turn.  A part of an unknown kind
    counts as text.
    """
    known = F.lit(list(TOKENS_PER_UNIT))
    return F.transform(
        parts,
        lambda part, i: F.when(F.array_contains(known, F.coalesce(part["kind"], F.lit("text"))), on_attachment(part, i)).otherwise(on_text(part)),
    )


def _written_out(parts: Column) -> Column:
    return F.array_join(
        visit(
            parts,
            on_text=lambda part: escaped(F.coalesce(part["text"], F.lit(""))),
            on_attachment=lambda part, i: F.concat(F.lit("<"), part["kind"], F.lit(" "), (i + 1).cast("string"), F.lit(">")),
        ),
        "",
    )


def _attachments(parts: Column) -> Column:
    cost = F.create_map(*[F.lit(x) for item in TOKENS_PER_UNIT.items() for x in item])
    found = visit(
        parts,
        on_text=lambda part: F.lit(None),
        on_attachment=lambda part, i: F.struct(
            part["kind"].alias("kind"),
            part["ref"].alias("ref"),
            (i + 1).cast("bigint").alias("place"),
            (cost[part["kind"]] * F.coalesce(part["units"], F.lit(1))).cast("bigint").alias("tokens"),
        ),
    )
    return F.filter(found, lambda x: x.isNotNull())


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its text, the spans to train on and its attachments.

    Needs ``conv_id``, ``turn``, ``role`` and ``text`` or ``parts`` (see
    ``PARTS``; where it is NULL or missing, the text is the only part).  Other
    columns are ignored.  Turns are ordered by ``turn``, then role and text, and
    repeated rows are all kept.  NULL texts and roles are empty; turns without
    a ``conv_id`` form one conversation.

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss_spans`` (code point
    ranges of ``formatted``, end exclusive, one per turn of ``trained_role``),
    ``attachments`` and ``attachment_tokens``.
    """
    text = F.array(
        F.struct(
            F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("units")
        )
    ).cast(PARTS)
    parts = F.coalesce(F.col("parts").cast(PARTS), text) if "parts" in turns.columns else text
    role = F.coalesce(F.col("role"), F.lit(""))
    pieces = (
        turns.select("conv_id", "turn", role.alias("role"), parts.alias("parts"))
        .withColumn("head", F.concat(F.lit('<turn role="'), escaped(F.col("role")), F.lit('">')))
        .withColumn("body", _written_out(F.col("parts")))
        .select(
            "conv_id", "turn", "role", "body",
            F.concat("head", "body", F.lit(TURN_END)).alias("piece"),
            F.length("head").alias("start"),
            _attachments(F.col("parts")).alias("attachments"),
        )
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = F.coalesce(F.sum(F.length("piece")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.when(
        F.col("role") == trained_role,
        F.struct((before + F.col("start")).alias("start"), (before + F.col("start") + F.length("body")).alias("end")),
    )
    placed = pieces.select("conv_id", F.struct(F.row_number().over(in_order).alias("n"), "piece", span.alias("span"), "attachments").alias("t"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    attachments = F.flatten(F.col("t.attachments"))
    return whole.select(
        "conv_id",
        F.size("t").cast("bigint").alias("n_turns"),
        F.array_join("t.piece", "").alias("formatted"),
        F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    pieces = F.split(formatted, TURN_END)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda piece: F.struct(
            unescaped(F.regexp_extract(piece, '^<turn role="([^"]*)">', 1)).alias("role"),
            unescaped(F.regexp_replace(piece, '^<turn role="[^"]*">', "")).alias("text"),
        ),
    )


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return unescaped(F.array_join(F.transform(loss_spans, lambda s: F.substring(formatted, s["start"] + 1, s["end"] - s["start"])), ""))
