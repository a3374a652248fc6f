r"""Chat formatting with typed content parts, implemented entirely in Spark SQL expressions.

A turn is rendered as ``<|turn|>role<|content|>parts<|end|>`` plus a newline. An attachment becomes a placeholder such
as ``<|image|>``, which the trainer expands to the recorded number of tokens. Every control token starts with ``<|``.
Roles and texts are escaped by inserting a backslash after each ``<`` that ends the string or precedes ``|`` or ``\``.
This prevents control token injection, even across two parts, and removing those backslashes restores the input.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from siteseer.functions.clock import floor_div
from siteseer.operators.series import ROW_NO, SeriesSpec

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>\n"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_ATTACHMENTS_SCHEMA = "array<struct<type string, uri string, start long, tokens long>>"


def escape(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a part struct of type ``text``, ``image``, ``audio`` or ``document``. Omitted fields are null."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """Builds a column expression that dispatches on a part's type. Null or unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """Handle a text part, which has ``text``."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """Handle an image part, which has ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """Handle an audio part, which has ``uri`` and ``seconds``."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """Handle a document part, which has ``uri`` and ``pages``."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part into ``struct(text, type, uri, tokens)``: the rendered text and any attachment metadata.

    Token counts are per square patch for images, per second for audio and per page for documents. A missing,
    non-positive or non-finite size defaults to one patch, token or page.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        null_string = lit(None).cast("string")
        return self._flat(escape(part["text"]), null_string, null_string, lit(0))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            self._units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self._placeholder(part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self._placeholder(
            part, self._units(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self._placeholder(
            part, self._units(part["pages"]) * self.tokens_per_page
        )

    def _placeholder(self, part: Column, tokens: Column) -> Column:
        return self._flat(
            concat(lit("<|"), part["type"], lit("|>")),
            part["type"],
            part["uri"],
            tokens,
        )

    @staticmethod
    def _units(size: Column) -> Column:
        return when((size > 0) & (size < float("inf")), ceil(size)).otherwise(1)

    @staticmethod
    def _flat(text: Column, kind: Column, uri: Column, tokens: Column) -> Column:
        return struct(
            text.alias("text"),
            kind.alias("type"),
            uri.alias("uri"),
            tokens.cast("long").alias("tokens"),
        )


def _extract_attachments(flat_parts: Column, start: Column) -> Column:
    """Return the attachments and their offsets, given flattened parts whose text begins at offset ``start``."""

    def merge(acc: Column, part: Column) -> Column:
        attachment = struct(part["type"], part["uri"], acc["at"], part["tokens"])
        appended = concat(acc["found"], array(attachment).cast(_ATTACHMENTS_SCHEMA))
        attachments = when(part["type"].isNull(), acc["found"]).otherwise(appended)
        return struct(
            (acc["at"] + length(part["text"])).alias("at"), attachments.alias("found")
        )

    initial = struct(
        start.alias("at"), array().cast(_ATTACHMENTS_SCHEMA).alias("found")
    )
    return aggregate(flat_parts, initial, merge, lambda acc: acc["found"])


def _assign_chunks(turns_df: DataFrame, turns_per_chunk: int) -> DataFrame:
    """Add ``row_no`` within each segment, and a ``chunk`` index that increments every ``turns_per_chunk`` rows."""
    spec = SeriesSpec.of(turns_df, ["conv_id", "segment"], ["turn", "role", "flat"])
    if spec.long_keys is None:
        # A plain window avoids a shuffle when the input is already partitioned by conversation.
        numbered_df = turns_df.withColumn(ROW_NO, row_number().over(spec.window) - 1)
    else:
        numbered_df = spec.number(turns_df)
    return numbered_df.withColumn("chunk", floor_div(col(ROW_NO), turns_per_chunk))


def format_conversations(
    turns_df: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartFlattener(),
    loss_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Format ``turns_df(conv_id, turn, role)``, taking content from the ``parts`` array (default: the ``text`` column).

    Returns one row per conversation and ``segment``, a range of ``segment_turns`` turn numbers. Most conversations
    fit in one segment; a very long one is split across rows and tasks, and concatenating their ``formatted`` values
    gives the full text. ``loss_spans`` holds the code point ranges of the ``loss_role`` content. ``attachments`` lists
    each placeholder's type, URI, offset and expanded token count in order, and ``attachment_tokens`` sums the counts.

    A null role, text or parts array is treated as empty. Rows with a null turn number come last, in a null segment.
    Ties are all kept and ordered by role and content. Rows with a null conversation id form one conversation. If such
    rows push a segment past ``segment_turns``, it overflows into additional output rows, indexed from 0 by ``chunk``.
    """
    parts = array(content_part("text", text=col("text"))) if parts is None else parts
    flattened_df = turns_df.select(
        "conv_id",
        floor(col("turn") / segment_turns).alias("segment"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        transform(coalesce(parts, array()), lambda part: visitor.visit(part)).alias(
            "flat"
        ),
    )
    content = array_join("flat.text", "")
    rendered_df = _assign_chunks(flattened_df, segment_turns).withColumns(
        {
            "content_chars": length(content),
            "written": concat(
                lit(TURN), escape(col("role")), lit(CONTENT), content, lit(END)
            ),
        }
    )
    chunk_window = Window.partitionBy("conv_id", "segment", "chunk").orderBy(ROW_NO)
    end = F.sum(length("written")).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(END)
    start = col("end") - col("content_chars")
    turn_struct = struct(
        start.alias("start"),
        "end",
        (col("role") == loss_role).alias("learned"),
        "written",
        _extract_attachments(col("flat"), start).alias("attachments"),
    )
    grouped = rendered_df.withColumn("end", end).groupBy("conv_id", "segment", "chunk")
    loss_turns = F.filter("turns", lambda turn: turn["learned"])
    attachments = flatten("turns.attachments")
    return grouped.agg(sort_array(collect_list(turn_struct)).alias("turns")).select(
        "conv_id",
        "segment",
        "chunk",
        array_join("turns.written", "").alias("formatted"),
        transform(
            loss_turns,
            lambda turn: turn.dropFields("learned", "written", "attachments"),
        ).alias("loss_spans"),
        attachments.alias("attachments"),
        aggregate(
            attachments["tokens"], lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into ``array<struct<role, text>>``. Placeholders are left as is."""

    def parse_turn(rendered_turn: Column) -> Column:
        fields = split(substr(rendered_turn, lit(len(TURN) + 1)), re.escape(CONTENT), 2)
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return transform(array_remove(split(formatted, re.escape(END)), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substr(
                formatted,
                (span["start"] + 1).cast("int"),
                (span["end"] - span["start"]).cast("int"),
            )
        )

    return array_join(transform(loss_spans, extract_span), "")
