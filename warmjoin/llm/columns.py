"""Column expressions for text, arrays and spans. A span has a ``start`` and an exclusive ``end``."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    # Java's split has a fast path that skips the regex engine for single-character delimiters.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def drop_first(values: Column, n: int) -> Column:
    """Drop the first ``n`` elements of an array."""
    return F.slice(values, n + 1, F.size(values))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan with an associative ``combine`` (cumulative sum by default).

    The stride doubles on each pass. This avoids appending to an accumulator array, which would
    copy the array once per element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            index_range(F.length(F.bin(F.size(array)))), array, scan_step
        )

    return bind(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a span struct from start and end offsets."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast("array<struct<start: int, end: int>>")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def build_merged_spans(starts: Column, max_ends: Column) -> Column:
        run_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(start > F.get(max_ends, i - 1), F.lit(True)),
        )
        run_ends = F.filter(
            max_ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(run_starts, run_ends, span)

    def merge_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            sorted_spans["end"], lambda left, right: F.greatest(left, right)
        )
        bounds = F.struct(
            sorted_spans["start"].alias("starts"), max_ends.alias("reach")
        )
        return bind(bounds, lambda x: build_merged_spans(x["starts"], x["reach"]))

    return bind(F.sort_array(spans), merge_sorted)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in [0, ``length``) around sorted, disjoint spans: one before each and one at the end."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], length), span
    )


def sum_span_lengths(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, with offsets measured in code points.

    Slices a fixed-width encoding, because ``substring`` would otherwise rescan the text for each span.
    """

    def slice_span(encoded: Column, bounds: Column) -> Column:
        span_bytes = F.substring(
            encoded, 4 * bounds["start"] + 1, 4 * (bounds["end"] - bounds["start"])
        )
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return bind(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(spans, lambda x: slice_span(encoded, x)),
    )
