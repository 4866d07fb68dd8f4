"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role form a block: ``<|role|>user<|text|>Hi<|more|>Anyone?<|end|>``
followed by a newline. Control strings in roles and texts are escaped, so the output can always be
parsed back into turns.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.llm.columns import (
    bind,
    extract_span_texts,
    index_range,
    prefix_scan,
    span,
)

ROLE = "<|role|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>\n"

# The prefix of this template's markers, plus control strings from other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_ESCAPE_PATTERN = "|".join(
    f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    """Double each backslash and insert a backslash after the first character of each control string."""
    return F.regexp_replace(text, rf"\\|{_ESCAPE_PATTERN}", r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (``role``, ``texts``) blocks."""
    indices = index_range(F.size(turns))
    first_indices = F.filter(
        indices, lambda i: ~turns[i]["role"].eqNullSafe(F.get(turns, i - 1)["role"])
    )
    last_indices = F.filter(
        indices, lambda i: ~turns[i]["role"].eqNullSafe(F.get(turns, i + 1)["role"])
    )

    def build_block(first: Column, last: Column) -> Column:
        texts = F.transform(F.sequence(first, last), lambda i: turns[i]["text"])
        return F.struct(turns[first]["role"].alias("role"), texts.alias("texts"))

    return F.zip_with(first_indices, last_indices, build_block)


def _render_segments(block: Column, learned_role: str) -> Column:
    """Render a block as text segments, flagging those included in the loss mask as ``learned``."""
    texts = block["texts"]
    is_learned_role = block["role"] == learned_role

    def build_segment(text: Column, in_loss_mask: Column = F.lit(False)) -> Column:
        return F.struct(text.alias("text"), in_loss_mask.alias("learned"))

    def render_turn(text: Column, i: Column) -> Column:
        delimiter = F.when(i + 1 < F.size(texts), MORE).otherwise(END)
        return F.array(
            build_segment(escape(text), is_learned_role), build_segment(delimiter)
        )

    header = build_segment(F.concat(F.lit(ROLE), escape(block["role"]), F.lit(TEXT)))
    return F.concat(F.array(header), F.flatten(F.transform(texts, render_turn)))


def _compute_loss_spans(segments: Column) -> Column:
    end_offsets = prefix_scan(
        F.transform(segments, lambda segment: F.length(segment["text"]))
    )
    spans = F.zip_with(
        segments,
        end_offsets,
        lambda x, end: F.when(x["learned"], span(end - F.length(x["text"]), end)),
    )
    return F.filter(spans, lambda x: x.isNotNull())


def format_chats(
    turns: DataFrame,
    *,
    learned_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as one row per conversation.

    Returns ``conv_id``, ``part``, ``n_blocks``, the ``formatted`` text and ``loss_spans``, the code
    point offsets of each ``learned_role`` text within it. Each output row must fit in one task.
    For very long conversations, set ``turns_per_part`` to emit one row per range of that many turn
    numbers; otherwise ``part`` is 0.

    Null roles and texts are treated as empty strings. Turns are sorted by turn number (nulls last),
    then by role and text, and duplicate rows are retained. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    entry = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    entries_df = turns.select("conv_id", part.alias("part"), entry.alias("entry"))
    blocks = bind(F.sort_array(F.collect_list("entry")), _merge_consecutive_turns)
    segments = F.flatten(
        F.transform("blocks", lambda block: _render_segments(block, learned_role))
    )
    return (
        entries_df.groupBy("conv_id", "part")
        .agg(blocks.alias("blocks"))
        .withColumn("segments", segments)
        .select(
            "conv_id",
            "part",
            F.size("blocks").alias("n_blocks"),
            F.array_join("segments.text", "").alias("formatted"),
            _compute_loss_spans(F.col("segments")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of (``role``, ``text``) turns."""

    def parse_block(parts: Column) -> Column:
        role = unescape(F.substr(parts[0], F.lit(len(ROLE) + 1)))
        texts = F.split(parts[1], re.escape(MORE))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    blocks = F.array_remove(F.split(formatted, re.escape(END)), "")
    return F.flatten(
        F.transform(
            F.transform(blocks, lambda block: F.split(block, re.escape(TEXT))),
            parse_block,
        )
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(extract_span_texts(formatted, loss_spans), unescape)
