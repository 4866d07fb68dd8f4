"""Exact nearest-spelling search within a small edit distance, without a cross join.

If a known string is split into k + 1 segments, any string within k edits must contain one of them
unchanged (Li et al., "Pass-Join", 2011). Only strings that share a segment are compared.

A segment can still be very frequent on both sides, such as the name of a large town. Those strings
are matched on wildcard patterns instead, which avoids pairwise comparison. In both cases the work
per string is at most quadratic in its length, regardless of table size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.operators.skew import join_by_key
from warmjoin.session import shuffle_partitions
from warmjoin.sources.scratch import materialize

MAX_DISTANCE = 2
_NUM_SEGMENTS = MAX_DISTANCE + 1


def find_nearest_spelling(
    unknown: DataFrame, known: DataFrame, hot_segment_factor: float = 1.0
) -> DataFrame:
    """Find the nearest known string in each unknown string's block, breaking ties by smallest string.

    Both inputs contain distinct rows of ``block`` and ``text``. Returns ``block``, ``text``,
    ``suggestion`` and ``distance`` for strings with a match within ``MAX_DISTANCE``. A segment is
    hot if its count on both sides exceeds ``hot_segment_factor`` times the squared string length.
    This affects only performance, never the result.
    """
    segments = materialize(
        _index_segments(known).unionByName(_generate_probe_segments(unknown))
    )
    is_known = F.col("is_known")
    segment_stats = segments.groupBy("piece").agg(
        F.count_if(is_known).alias("known"),
        F.count_if(~is_known).alias("unknown"),
        F.max(F.length("text")).alias("length"),
    )
    min_count = F.least("known", "unknown")
    shared_segments = segment_stats.filter(min_count > 0).select(
        "piece",
        (min_count > hot_segment_factor * F.pow("length", 2)).alias("crowded"),
        (F.col("known") > F.col("unknown")).alias("mostly_known"),
    )
    segments = materialize(join_by_key(segments, shared_segments, "piece", "inner"))

    matches = _match_by_segments(segments.filter(~F.col("crowded")))
    hot_segment_texts = segments.filter("crowded").select("block", "text", "is_known")
    if not hot_segment_texts.isEmpty():
        matches = matches.unionByName(_match_by_wildcards(hot_segment_texts.distinct()))
    best_match = F.min(F.struct("distance", "suggestion")).alias("best")
    nearest = matches.groupBy("block", "text").agg(best_match)
    return nearest.select("block", "text", "best.suggestion", "best.distance")


def _segment_hash(length: Column, index: Column, shift: Column) -> Column:
    """Hash the part of ``text`` at segment ``index`` of a known string of ``length``, offset by ``shift``."""
    start = F.floor(length * index / _NUM_SEGMENTS).cast("int")
    end = F.floor(length * (index + 1) / _NUM_SEGMENTS).cast("int")
    return F.xxhash64(
        "block", length, index, F.col("text").substr(start + shift + 1, end - start)
    )


def _index_segments(known: DataFrame) -> DataFrame:
    indexed = known.withColumn("index", F.explode(F.lit(list(range(_NUM_SEGMENTS)))))
    segment = _segment_hash(F.length("text"), F.col("index"), F.lit(0))
    return indexed.select(
        "block", "text", segment.alias("piece"), F.lit(True).alias("is_known")
    )


def _generate_probe_segments(unknown: DataFrame) -> DataFrame:
    """Generate the segments that each unknown string could share with a similar known string.

    Some unchanged segment i has at most i edits before it and the rest after it, which bounds its
    shift for a given length difference.
    """
    alignments = [
        F.struct(
            F.lit(length_diff).alias("growth"),
            F.lit(index).alias("index"),
            F.lit(shift).alias("shift"),
        )
        for length_diff in range(-MAX_DISTANCE, MAX_DISTANCE + 1)
        for index in range(_NUM_SEGMENTS)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= MAX_DISTANCE - index
    ]
    probes = unknown.select("block", "text", F.inline(F.array(*alignments)))
    segment = _segment_hash(
        F.length("text") - F.col("growth"), F.col("index"), F.col("shift")
    )
    return probes.select(
        "block", "text", segment.alias("piece"), F.lit(False).alias("is_known")
    )


def _match_by_segments(segments: DataFrame) -> DataFrame:
    """Compare candidate pairs by joining each segment's salted larger side to its bounded smaller side."""
    on_larger_side = F.col("is_known") == F.col("mostly_known")
    smaller_side = segments.filter(~on_larger_side).select(
        "piece", F.col("block").alias("other_block"), F.col("text").alias("other")
    )
    candidate_pairs = join_by_key(
        segments.filter(on_larger_side), smaller_side, "piece", "inner"
    )
    is_known = F.col("is_known")
    text = F.col("text")
    other_text = F.col("other")
    scored_pairs = candidate_pairs.filter(
        F.col("block") == F.col("other_block")
    ).select(
        "block",
        F.when(is_known, other_text).otherwise(text).alias("text"),
        F.when(is_known, text).otherwise(other_text).alias("suggestion"),
        F.levenshtein(text, other_text, MAX_DISTANCE).alias("distance"),
    )
    return scored_pairs.filter(F.col("distance") >= 0)


def _match_by_wildcards(texts: DataFrame) -> DataFrame:
    """Match strings on patterns in which each wildcard represents zero or one character.

    Two strings are within distance d if and only if they share a pattern with d wildcards, so only
    the smallest known string per pattern needs to be kept.
    """
    texts = texts.repartition(shuffle_partitions(texts.sparkSession), "text")
    variants = texts.withColumns(
        {"rest": F.col("text"), "holes": F.array().cast("array<int>")}
    )
    variants_by_distance = [variants]
    for _ in range(MAX_DISTANCE):
        start = F.coalesce(F.array_max("holes"), F.lit(0))
        length = F.length("rest")
        variants = (
            variants.withColumn("at", F.explode(F.sequence(start, length)))
            .withColumn("width", F.explode(F.lit([0, 1])))
            .filter(F.col("at") + F.col("width") <= length)
            .withColumn(
                "rest", F.overlay("rest", F.lit(""), F.col("at") + 1, F.col("width"))
            )
            .withColumn("holes", F.array_append("holes", F.col("at")))
            .drop("at", "width")
        )
        variants_by_distance.append(variants)
    pattern = F.struct("block", "rest", "holes").alias("pattern")
    patterns = materialize(
        reduce(DataFrame.union, variants_by_distance).select(
            pattern, "text", "is_known"
        )
    )
    suggestions = (
        patterns.filter("is_known")
        .groupBy("pattern")
        .agg(F.min("text").alias("suggestion"))
    )
    matched = join_by_key(
        patterns.filter(~F.col("is_known")), suggestions, "pattern", "inner"
    )
    return matched.select(
        "pattern.block", "text", "suggestion", F.size("pattern.holes").alias("distance")
    )
