"""Remove passages that occur in an earlier document, doubling the window length on each pass.

A long window can be a duplicate only if all of its sub-windows are. Each pass therefore scans only
the duplicate segments from the previous pass, and the first pass prunes most of the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.llm.columns import (
    bind,
    sum_span_lengths,
    complement_spans,
    merge_spans,
    empty_spans,
    text_or_empty,
    split_words,
)
from warmjoin.llm.repeats import find_repeated_runs
from warmjoin.llm.rows import annotate, row_key, checkpoint_and_release, expand_struct

_BYTES_PER_WORD = 6
_MAX_RANK = 2**63 - 1


def _hash_words() -> Column:
    return F.transform(split_words(text_or_empty()), lambda word: F.xxhash64(word))


def _explode_run_segments(candidates: DataFrame) -> DataFrame:
    """Explode ``runs`` into one row per run, with its start offset and word hashes."""
    hashed = candidates.select("key", "rank", "runs", _hash_words().alias("hashes"))
    units = F.slice("hashes", F.col("start") + 1, F.col("end") - F.col("start"))
    exploded = hashed.select("*", F.inline("runs"))
    return exploded.select(
        "key", "rank", F.col("start").alias("offset"), units.alias("units")
    )


def _find_duplicate_runs(docs: DataFrame, window: int, first_window: int) -> DataFrame:
    """Return, per ``key``, the ``runs`` of windows that also occur in a document with a lower id."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK))
    candidates = docs.select(row_key().alias("key"), rank.alias("rank"), "text")
    segments = candidates.select(
        "key", "rank", F.lit(0).alias("offset"), _hash_words().alias("units")
    )
    estimated_words = (
        candidates.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD

    length = first_window
    while length < window:
        runs = checkpoint_and_release(
            find_repeated_runs(
                segments, length, estimated_words, min_run=window, lenient=True
            )
        )
        estimated_words = runs.agg(F.sum(sum_span_lengths(F.col("runs")))).first()[0]
        if not estimated_words:
            return runs
        candidates = checkpoint_and_release(candidates.drop("runs").join(runs, "key"))
        segments = _explode_run_segments(candidates)
        length = 2 * length
    return find_repeated_runs(segments, window, estimated_words, by_rank=True)


def _remove_word_spans(words: Column, removed_spans: Column) -> Column:
    """Remove the given spans from ``words`` and return a struct of word counts and the remaining text."""

    def build_keep_mask(kept_span: Column, removed_span: Column) -> Column:
        num_removed = F.coalesce(removed_span["end"] - removed_span["start"], F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(True), kept_span["end"] - kept_span["start"]),
            F.array_repeat(F.lit(False), num_removed),
        )

    keep_mask = F.flatten(
        F.zip_with(
            complement_spans(removed_spans, F.size(words)),
            removed_spans,
            build_keep_mask,
        )
    )
    kept_words = bind(keep_mask, lambda mask: F.filter(words, lambda _, i: mask[i]))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        sum_span_lengths(removed_spans).alias("n_removed"),
        F.array_join(
            F.when(F.size(removed_spans) > 0, kept_words).otherwise(words), " "
        ).alias("kept_text"),
    )


def remove_repeated_words(
    docs: DataFrame, *, window: int = 13, first_window: int = 4
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Adds ``removed`` (the removed word spans), ``n_words``, ``n_removed`` and ``kept_text`` (the remaining
    words joined by single spaces). Words are split on ASCII whitespace and compared exactly. Windows
    are matched against the original input, before any removal. ``first_window`` is the initial window
    length for doubling and does not affect the result.

    Null texts have no words, and no words are removed from texts shorter than a window. Rows with equal
    ids are not deduplicated against each other, and null ids rank last. Duplicate rows are preserved,
    long texts are never truncated, and empty input produces empty output.
    """
    if min(window, first_window) < 1:
        raise ValueError("a window needs at least one word")
    duplicate_spans = _find_duplicate_runs(docs, window, first_window).select(
        "key", merge_spans(F.col("runs")).alias("removed")
    )
    annotated = annotate(
        docs,
        checkpoint_and_release(duplicate_spans),
        lambda annotation: {
            "removed": F.coalesce(annotation["removed"], empty_spans())
        },
    )
    return expand_struct(
        annotated,
        bind(
            split_words(text_or_empty()),
            lambda words: _remove_word_spans(words, F.col("removed")),
        ),
    )
