"""Exact substring deduplication using a suffix array of the corpus.

One row per byte would be many times the size of the corpus, so texts are chunked into phrases at
minimizers, positions that depend only on nearby bytes. Two occurrences of a long substring then get
the same boundaries except near their ends, so only suffixes starting at a boundary need sorting.
Adjacent suffixes locate repeats at phrase granularity; checking their ends refines them to exact bytes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_digest

from warmjoin.llm.columns import (
    bind,
    sum_span_lengths,
    complement_spans,
    merge_spans,
    empty_spans,
    span,
    text_or_empty,
)
from warmjoin.llm.repeats import find_repeated_runs
from warmjoin.llm.rows import annotate, row_key, checkpoint_and_release
from warmjoin.llm.suffix_array import compute_max_lcp, rank_suffixes

# The odd multiplier used in Fibonacci hashing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_PASSAGES_SCHEMA = pa.schema(
    [("key", pa.string()), ("names", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.int32())) for name in ("cuts", "shifts")]
)


def _rolling_reduce(reduce_fn: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over windows of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class _PhraseChunker:
    """Content-defined chunker, sized so that no repeat of ``min_length`` bytes is missed."""

    min_length: int

    @property
    def width(self) -> int:
        """Minimizer window size. The positions with the lowest hash in a window are phrase boundaries."""
        return self.min_length // 4

    @property
    def gram(self) -> int:
        """Number of bytes hashed at each position."""
        return min(8, self.width)

    @property
    def core(self) -> int:
        """Minimum length in bytes of a repeat's core: the whole phrases its occurrences share."""
        return self.min_length - self.gram - 2 * (self.width - 1)

    def cut(self, text: bytes) -> tuple[bytes, bytes]:
        """Return the text's phrase boundaries as packed ints and its phrase hashes as packed longs."""
        ngrams = np.ndarray(
            len(text) - self.gram + 1, "<u8", text + bytes(8), strides=1
        )
        hashes = (
            (ngrams << 64 - 8 * self.gram) * np.uint64(_GOLDEN_RATIO_64) >> 32
        ).astype(np.uint32)
        padding = np.zeros(self.width - 1, np.uint32)
        window_minima = np.concatenate(
            [padding, _rolling_reduce(np.minimum, hashes, self.width), padding]
        )
        is_boundary = hashes == _rolling_reduce(np.maximum, window_minima, self.width)
        is_boundary[0] = True
        offsets = [*np.flatnonzero(is_boundary).tolist(), len(text)]
        digests = b"".join(
            [xxh3_64_digest(text[start:end]) for start, end in pairwise(offsets)]
        )
        return (
            np.array(offsets, np.int32).tobytes(),
            (np.frombuffer(digests, ">u8") >> 1).tobytes(),
        )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _deduplicate_texts(docs: DataFrame, chunker: _PhraseChunker) -> DataFrame:
    """Deduplicate and chunk the texts of at least ``min_length`` bytes.

    Each row has the ``digest``, the number of ``copies``, the ``key`` of one copy, the phrase
    boundaries (``cuts``), the phrase hashes (``names``) and the ``size`` in bytes.
    """
    result_type = pa.struct([("cuts", pa.binary()), ("names", pa.binary())])

    @F.arrow_udf("cuts binary, names binary")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        return pa.array([chunker.cut(text.as_py()) for text in texts], result_type)

    phrases = chunk_texts(F.col("text").cast("binary")).alias("phrases")
    eligible_docs = docs.where(F.octet_length("text") >= chunker.min_length)
    size = F.octet_length("text").alias("size")
    chunked_docs = eligible_docs.select(
        _text_digest().alias("digest"), size, row_key().alias("key"), phrases
    )
    distinct_texts = chunked_docs.groupBy("digest", "size").agg(
        F.count("*").alias("copies"),
        F.min("key").alias("key"),
        F.first("phrases").alias("phrases"),
    )
    return distinct_texts.select("digest", "copies", "key", "phrases.*", "size")


def _truncate_phrase_runs(
    hashes: np.ndarray, offsets: np.ndarray, depth: int
) -> dict[str, np.ndarray]:
    """Truncate each run of identical phrases in a passage to its last ``depth + 1`` phrases.

    In padding or a repeated word, nearly all suffixes are equal up to the sort depth. The truncated run
    still contains that suffix twice, and its first phrase represents the dropped ones. In the result, phrase
    ``i`` starts at text offset ``cuts[i] + shifts[i + 1]``, and those it represents at ``cuts[i] + shifts[i]``.
    """
    run_ids = np.zeros(len(hashes), np.int32)
    run_ids[1:] = (hashes[1:] != hashes[:-1]).cumsum()
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[: -depth - 1] = run_ids[: -depth - 1] != run_ids[depth + 1 :]
    ends = offsets[1:][keep_mask]
    new_offsets, shifts = np.zeros((2, len(ends) + 1), np.int32)
    new_offsets[1:] = (ends - offsets[:-1][keep_mask]).cumsum()
    shifts[0], shifts[1:] = offsets[0], ends - new_offsets[1:]
    return {"names": hashes[keep_mask], "cuts": new_offsets, "shifts": shifts}


def _find_candidate_passages(
    texts: DataFrame, chunker: _PhraseChunker, depth: int
) -> DataFrame:
    """Find the phrase runs that could contain a repeat. No match can span a phrase that occurs only once."""

    def extract_passages(row: dict) -> Iterator[dict]:
        hashes = np.frombuffer(row["names"], np.int64)
        offsets = np.frombuffer(row["cuts"], np.int32)
        for start, end in zip(row["start"], row["end"]):
            if offsets[end] - offsets[start] >= chunker.core:
                yield {
                    "key": row["key"],
                    **_truncate_phrase_runs(
                        hashes[start:end], offsets[start : end + 1], depth
                    ),
                }

    def extract_passage_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [
                passage
                for row in batch.to_pylist()
                for passage in extract_passages(row)
            ]
            yield pa.RecordBatch.from_pylist(passages, _PASSAGES_SCHEMA)

    # No phrase within a core is longer than the minimizer window.
    runs = find_repeated_runs(
        texts.select("key", F.lit(0).alias("offset"), F.col("names").alias("units")),
        1,
        (texts.agg(F.sum(F.length("names"))).first()[0] or 0) // 8,
        min_run=math.ceil(chunker.core / chunker.width),
        unit_type=np.int64,
    )
    texts_with_runs = texts.join(runs, "key").select(
        "key", "names", "cuts", "runs.start", "runs.end"
    )
    return texts_with_runs.mapInArrow(
        extract_passage_batches, from_arrow_schema(_PASSAGES_SCHEMA)
    )


def _find_phrase_matches(
    passages: DataFrame, chunker: _PhraseChunker, depth: int
) -> DataFrame:
    """Find the phrase boundaries, from ``start`` to ``last``, where a repeat's core may begin.

    Each row also has the ``key``, the hash of the ``phrase`` starting at those boundaries, and the
    ``end`` of the match. Identical passages are deduplicated before sorting.
    """
    distinct_passages = passages.groupBy("names", "cuts").agg(
        F.count("*").alias("copies")
    )
    sequences = checkpoint_and_release(
        distinct_passages.withColumn("sequence", F.monotonically_increasing_id())
    )
    ranks = rank_suffixes(
        sequences.select("sequence", F.posexplode("names").alias("position", "symbol")),
        depth,
    )
    position = F.col("position")
    offsets = F.col("cuts")
    shifts = F.col("shifts")
    prefix_length = F.least(F.size("names") - position, F.lit(depth))

    def may_contain_core(n_phrases: Column) -> Column:
        return (n_phrases == depth) | (
            offsets[position + n_phrases] - offsets[position] >= chunker.core
        )

    suffixes = ranks.join(sequences, "sequence").where(may_contain_core(prefix_length))
    prefix = F.slice("names", position + 1, depth).alias("prefix")
    lcp_df = compute_max_lcp(suffixes.select(*ranks.columns, prefix))
    lcp_length = F.when(F.col("copies") > 1, prefix_length).otherwise(F.col("shared"))
    passage_suffixes = passages.join(sequences, ["names", "cuts"]).join(
        lcp_df, "sequence"
    )
    return passage_suffixes.where(may_contain_core(lcp_length)).select(
        "key",
        (offsets[position] + shifts[position]).alias("start"),
        (offsets[position] + shifts[position + 1]).alias("last"),
        (offsets[position + lcp_length] + shifts[position + 1]).alias("end"),
        F.col("names")[position].alias("phrase"),
    )


def _add_confirmed_spans(
    texts: DataFrame, matches: DataFrame, min_length: int
) -> DataFrame:
    """Add the confirmed duplicate spans as ``certain``: long matches, or the whole text if it is duplicated."""
    match_span = span(F.col("start"), F.col("end"))
    long_matches = matches.where(F.col("end") - F.col("start") >= min_length)
    spans = long_matches.groupBy("key").agg(
        merge_spans(F.collect_list(match_span)).alias("spans")
    )
    full_text_span = F.when(F.col("copies") > 1, F.array(span(F.lit(0), F.col("size"))))
    confirmed_spans = F.coalesce(full_text_span, "spans", empty_spans()).alias(
        "certain"
    )
    return texts.join(spans, "key", "left").select(
        "key", "digest", "size", confirmed_spans
    )


def _extract_match_boundaries(
    docs: DataFrame,
    matches: DataFrame,
    confirmed_df: DataFrame,
    chunker: _PhraseChunker,
) -> DataFrame:
    """Extract the bytes around each match with unconfirmed boundaries, and around its candidate duplicates."""
    start = F.col("start")
    last = F.col("last")
    min_length = chunker.min_length
    min_start = F.greatest(start - chunker.width + 1, F.lit(0))
    max_end = F.least(last + min_length, "size")
    is_confirmed = F.exists(
        "certain",
        lambda interval: (interval["start"] <= min_start)
        & (max_end <= interval["end"]),
    )
    unconfirmed_phrases = checkpoint_and_release(
        matches.join(confirmed_df, "key")
        .where(~is_confirmed)
        .select("phrase")
        .distinct()
    )
    candidates = matches.join(unconfirmed_phrases, "phrase", "left_semi")
    start_ranges = checkpoint_and_release(
        candidates.groupBy("key").agg(
            merge_spans(F.collect_list(span(min_start, last + 1))).alias("starts")
        )
    )
    texts = docs.select(
        row_key().alias("key"), F.col("text").cast("binary").alias("bytes")
    )
    boundary_bytes = F.substring(
        "bytes", start + 1, F.col("end") - start + min_length - 1
    )
    exploded_df = texts.join(start_ranges, "key").select(
        "key", "bytes", F.inline("starts")
    )
    return exploded_df.select(
        "key", start.alias("offset"), boundary_bytes.alias("units")
    )


def remove_repeated_bytes(
    docs: DataFrame, *, min_length: int = 400, depth: int = 9
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and repeats within a single text. Matches
    never span texts, and are detected on the input only, not on the remaining bytes. Adds ``removed``
    (the maximal UTF-8 byte spans), ``n_removed``, and ``kept_bytes``, which is binary because a span
    may split a character. ``depth`` is the number of phrases each suffix is sorted by. It trades
    sorting work against boundary checking and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_length`` are unchanged. IDs are
    ignored, so repeated rows count as duplicates of each other. Texts are read in full regardless
    of length, and empty input returns an empty DataFrame.
    """
    if min_length < 4:
        raise ValueError("min_length must be at least 4 bytes")
    chunker = _PhraseChunker(min_length)
    texts = checkpoint_and_release(_deduplicate_texts(docs, chunker))
    matches = checkpoint_and_release(
        _find_phrase_matches(
            checkpoint_and_release(_find_candidate_passages(texts, chunker, depth)),
            chunker,
            depth,
        )
    )
    confirmed_df = checkpoint_and_release(
        _add_confirmed_spans(texts, matches, min_length)
    )
    boundaries = checkpoint_and_release(
        _extract_match_boundaries(docs, matches, confirmed_df, chunker)
    )
    boundary_runs = find_repeated_runs(
        boundaries, min_length, boundaries.agg(F.sum(F.length("units"))).first()[0] or 0
    )
    spans = merge_spans(F.concat("certain", F.coalesce("runs", empty_spans())))
    spans_by_digest = confirmed_df.join(boundary_runs, "key", "left").select(
        F.col("digest").alias("key"), spans.alias("removed")
    )
    annotated_docs = annotate(
        docs,
        checkpoint_and_release(spans_by_digest),
        lambda annotation: {
            "removed": F.coalesce(annotation["removed"], empty_spans())
        },
        _text_digest(),
    )

    # array_join only accepts strings, and casts between string and binary preserve every byte.
    text_bytes = text_or_empty().cast("binary")
    removed_spans = F.col("removed")
    retained_segments = bind(
        text_bytes,
        lambda content: F.transform(
            complement_spans(removed_spans, F.length(content)),
            lambda gap: F.substring(
                content, gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string"),
        ),
    )
    return annotated_docs.withColumns(
        {
            "n_removed": sum_span_lengths(removed_spans),
            "kept_bytes": F.array_join(retained_segments, "").cast("binary"),
        }
    )
