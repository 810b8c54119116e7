"""Chat formatting with column expressions only.

A message is a list of typed content parts. A visitor turns text parts into
escaped text and image, audio and document parts into placeholders, and records
what each placeholder stands for and how many tokens it will expand to. Turns are
then joined into one string per conversation, with the spans that count for the
training loss.

Control strings inside a text are escaped, so the markers of the template occur
only where the template put them, and ``unescape`` restores the text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Strings that a text may not contain as they are. ``<|`` covers all markers above.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
_ESCAPE = "␛"
#: Stands between two text parts, so that they never form a marker together. It reads back as nothing.
_SEAM = f"{_ESCAPE}{len(CONTROL_STRINGS) + 1}"

PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"


@dataclass(frozen=True)
class TokenCosts:
    """How many tokens an attachment takes once it is expanded."""

    image_patch: int = 28
    audio_per_second: float = 25.0
    document_page: int = 800


def escape(text: Column) -> Column:
    """``text`` without control strings; null counts as empty."""
    # Afterwards a digit follows every escape character, so codes can't be confused.
    escaped = F.replace(F.coalesce(text, F.lit("")), F.lit(_ESCAPE), F.lit(f"{_ESCAPE}0"))
    for code, control in enumerate(CONTROL_STRINGS, 1):
        escaped = F.replace(escaped, F.lit(control), F.lit(f"{_ESCAPE}{code}"))
    return escaped


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    for code, control in enumerate(CONTROL_STRINGS, 1):
        text = F.replace(text, F.lit(f"{_ESCAPE}{code}"), F.lit(control))
    return F.replace(F.replace(text, F.lit(_SEAM), F.lit("")), F.lit(f"{_ESCAPE}0"), F.lit(_ESCAPE))


def text_part(text: Column) -> Column:
    """A message of one text part."""
    empty = F.lit(None)
    fields = [F.lit("text"), text, empty, empty, empty, empty, empty]
    return F.array(F.struct(*fields).cast(PART))


def _rendered(part: Column) -> Column:
    placeholder = F.lit(PLACEHOLDERS["document"])
    for kind in ("image", "audio"):
        placeholder = F.when(part["kind"] == kind, F.lit(PLACEHOLDERS[kind])).otherwise(placeholder)
    return F.when(_is_text(part), escape(part["text"])).otherwise(placeholder)


def _body(parts: Column) -> Column:
    """All parts of a message in one string."""

    def rendered(part: Column, at: Column) -> Column:
        before = F.get(parts, at - 1)
        follows_text = (at > 0) & _is_text(part) & _is_text(before)
        return F.concat(F.when(follows_text, F.lit(_SEAM)).otherwise(F.lit("")), _rendered(part))

    return F.array_join(F.transform(parts, rendered), "")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _attachment(part: Column, costs: TokenCosts) -> Column:
    patches = lambda side: F.greatest(F.ceil(F.coalesce(part[side], F.lit(0)) / costs.image_patch), F.lit(1))
    tokens = (
        F.when(part["kind"] == "image", patches("width") * patches("height"))
        .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * costs.audio_per_second))
        .otherwise(F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)) * costs.document_page)
    )
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.cast("long").alias("n_tokens"))


def format_conversations(
    messages: DataFrame,
    costs: TokenCosts = TokenCosts(),
    loss_role: str = "assistant",
) -> DataFrame:
    """One row per conversation of ``messages`` (``conv_id, turn, role, parts``).

    ``parts`` is an array of ``PART``. Returns ``conv_id``, ``formatted``, ``n_turns``,
    ``loss_spans`` (start from 0 and length in characters of ``formatted``: the content
    of each ``loss_role`` turn), ``attachments`` (in the order of their placeholders) and
    ``n_attachment_tokens``.

    Turns are ordered by ``turn`` (null first), then role, then content; repeated
    rows stay as turns of their own. A null role is an empty one, null or missing
    parts are an empty message, a part without a kind is text, and an unknown kind is a
    document. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    header = F.concat(F.lit(START), F.translate(escape(F.col("role")), "\n", " "), F.lit("\n"))
    turns = messages.select(
        "conv_id",
        "turn",
        header.alias("header"),
        F.coalesce(F.col("role") == loss_role, F.lit(False)).alias("in_loss"),
        _body(parts).alias("body"),
        F.transform(F.filter(parts, lambda p: ~_is_text(p)), lambda p: _attachment(p, costs)).alias("attachments"),
    )
    # Offsets come from a running sum, so a long conversation costs one pass.
    earlier = (
        Window.partitionBy("conv_id")
        .orderBy("turn", "header", "body")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    length = F.length("header") + F.length("body") + len(END)
    placed = turns.withColumn("stop", F.sum(length).over(earlier))
    start = F.col("stop") - len(END) - F.length("body")
    turn = F.struct(
        "stop",
        F.concat("header", "body", F.lit(END)).alias("piece"),
        "in_loss",
        F.struct(start.alias("start"), F.length("body").cast("long").alias("length")).alias("span"),
        "attachments",
    )
    joined = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return joined.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.size("turns").cast("long").alias("n_turns"),
        F.transform(F.filter("turns", lambda t: t["in_loss"]), lambda t: t["span"]).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["n_tokens"]).alias("n_attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``.

    Exact for text-only messages whose role has no line break.
    """
    pieces = F.slice(F.split(formatted, r"<\|start\|>"), 2, 1 << 30)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        length = F.length(piece) - F.length(role) - 1 - len(END)
        body = F.substring(piece, F.length(role) + 2, length)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )
