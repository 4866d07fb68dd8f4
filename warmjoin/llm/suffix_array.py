"""Distributed suffix array construction over multiple sequences, using the difference-cover (DC3) algorithm.

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (2006). Every sort
breaks ties by position, which avoids partition skew even when a third of all suffixes are equal.
"""

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warmjoin.llm.rows import checkpoint_and_release
from warmjoin.operators.sizes import task_count

# Marks the end of a sequence and sorts before every symbol.
_END_SENTINEL = -(2**63)
_TRIPLE_COLUMNS = ["first", "second", "third"]
_SUFFIX_KEY_COLUMNS = ["sequence", "position"]


def _lead_in_sequence(column: str, offset: int, default: int | None = None) -> Column:
    return F.lead(column, offset, default).over(
        Window.partitionBy("sequence").orderBy("position")
    )


def _range_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort by ``sort_cols``, adding an increasing ID ``place`` and the range partition ID ``part``.

    Range boundaries are resampled on every evaluation, so checkpoint whatever is needed downstream.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return sorted_df.withColumns(
        {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )


def _repartition_by_range_id(sorted_df: DataFrame) -> DataFrame:
    """Repartition by ``part`` to co-locate the rows of each range partition again."""
    return sorted_df.repartitionById(task_count(sorted_df), "part")


def _join_partition_boundaries(
    sorted_df: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Broadcast join ``boundaries``, which holds one row of cross-partition state per range partition."""
    return sorted_df.join(F.broadcast(boundaries), "part")


def _rank_sample_suffixes(triples: DataFrame, depth: int) -> DataFrame:
    """Rank the suffixes at positions 1 and 2 modulo 3 by sorting their triples and recursing on the ranks."""
    sequence = F.col("sequence")
    position = F.col("position")
    sample = triples.filter(position % 3 != 0)
    triple_ranks = checkpoint_and_release(
        _range_sort(sample.select(_TRIPLE_COLUMNS).distinct(), *_TRIPLE_COLUMNS)
    )
    reduced_symbols = sample.join(triple_ranks, _TRIPLE_COLUMNS).select(
        (2 * sequence + position % 3 - 1).alias("sequence"),
        (position / 3).cast("int").alias("position"),
        F.col("place").alias("symbol"),
    )
    return rank_suffixes(reduced_symbols, math.ceil(depth / 3)).select(
        F.shiftright(sequence, 1).alias("sequence"),
        (3 * position + sequence % 2 + 1).cast("int").alias("position"),
        "rank",
    )


def _merge_suffix_ranks(triples: DataFrame, sample_ranks: DataFrame) -> DataFrame:
    """Rank each non-sample suffix directly after the highest-ranked sample suffix that precedes it.

    Comparing with a suffix at 1 modulo 3 takes one symbol and a rank; at 2 modulo 3, two symbols
    and a rank. Each non-sample suffix therefore takes part in two sorts, one per sample residue.
    """
    residue = F.col("position") % 3
    sample_residue = F.col("rival")
    keyed_df = (
        triples.join(sample_ranks, _SUFFIX_KEY_COLUMNS, "left")
        .withColumns(
            {
                "one_on": _lead_in_sequence("rank", 1),
                "two_on": _lead_in_sequence("rank", 2),
            }
        )
        .withColumn(
            "rival",
            F.explode(F.when(residue == 0, F.lit([1, 2])).otherwise(F.array(residue))),
        )
        .withColumn("second", F.when(sample_residue == 2, F.col("second")))
        .withColumn(
            "rest",
            F.when(sample_residue == 2, F.col("two_on")).otherwise(F.col("one_on")),
        )
    )
    sort_cols = ["rival", "first", "second", "rest", *_SUFFIX_KEY_COLUMNS]
    sorted_df = checkpoint_and_release(
        _range_sort(keyed_df.select(*sort_cols, "rank"), *sort_cols).drop(
            "first", "second", "rest"
        )
    )

    preceding_window = (
        Window.partitionBy("rival")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_max = sorted_df.groupBy("rival", "part").agg(
        F.max("rank").alias("highest")
    )
    preceding_max = partition_max.select(
        "part", "rival", F.max("highest").over(preceding_window).alias("carried")
    )
    boundaries = preceding_max.groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("rival", "carried"))).alias(
            "carried"
        )
    )
    running_window = (
        Window.partitionBy("part", "rival")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_max = (
        _repartition_by_range_id(sorted_df)
        .withColumn("passed", F.max("rank").over(running_window))
        .filter(residue == 0)
    )
    predecessor_rank = F.max(
        F.greatest("passed", F.col("carried")[sample_residue])
    ).alias("sample")
    non_sample = (
        _join_partition_boundaries(running_max, boundaries)
        .groupBy(_SUFFIX_KEY_COLUMNS)
        .agg(predecessor_rank, F.min("place").alias("behind"))
    )
    sample = sorted_df.filter(residue != 0).select(
        *_SUFFIX_KEY_COLUMNS, F.col("rank").alias("sample")
    )
    merged = non_sample.unionByName(sample, allowMissingColumns=True)
    return merged.select(
        *_SUFFIX_KEY_COLUMNS, F.struct("sample", "behind").alias("rank")
    )


def rank_suffixes(symbols: DataFrame, depth: int) -> DataFrame:
    """Assign each suffix a ``rank`` that orders it by at least its first ``depth`` symbols.

    ``symbols`` has a non-negative long ``sequence``, a contiguous zero-based int ``position``, and a
    long ``symbol``. Suffixes do not cross sequence boundaries. Ranks are opaque sort keys, not numbers.
    Recursion stops once each reduced symbol covers ``depth`` input symbols, regardless of repeat length.
    """
    if depth <= 1:
        return symbols.select(*_SUFFIX_KEY_COLUMNS, F.col("symbol").alias("rank"))
    triple_cols = (
        _lead_in_sequence("symbol", offset, _END_SENTINEL).alias(name)
        for offset, name in enumerate(_TRIPLE_COLUMNS)
    )
    triples = checkpoint_and_release(symbols.select(*_SUFFIX_KEY_COLUMNS, *triple_cols))
    return _merge_suffix_ranks(triples, _rank_sample_suffixes(triples, depth))


def _compute_lcp_lengths(prefixes: pa.Array) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair of prefixes."""
    lengths = prefixes.value_lengths().to_numpy()
    valid_mask = np.arange(lengths.max() + 1) < lengths[:, None]
    symbols = np.zeros(valid_mask.shape, np.int64)
    symbols[valid_mask] = prefixes.flatten().to_numpy()
    match_mask = (symbols[:-1] == symbols[1:]) & valid_mask[:-1] & valid_mask[1:]
    return match_mask.argmin(axis=1).astype(np.int32)


def _compare_within_partitions(sorted_df: DataFrame) -> DataFrame:
    """Add ``shared``, the maximum LCP with an adjacent row. Only partition boundary rows keep ``prefix``."""

    def compare_adjacent_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_batch = None
        for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
            prefixes = batch["prefix"]
            empty_prefix = pa.array([[]], prefixes.type)
            prev_prefix = (
                empty_prefix if prev_batch is None else prev_batch["prefix"][-1:]
            )
            next_prefix = (
                empty_prefix if next_batch is None else next_batch["prefix"][:1]
            )
            lcp_lengths = _compute_lcp_lengths(
                pa.concat_arrays([prev_prefix, prefixes, next_prefix])
            )
            is_interior = np.ones(len(batch), bool)
            is_interior[0] &= prev_batch is not None
            is_interior[-1] &= next_batch is not None
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["shared"] = np.maximum(lcp_lengths[:-1], lcp_lengths[1:])
            columns["prefix"] = prefixes.take(
                pa.array(np.arange(len(batch)), mask=is_interior)
            )
            yield pa.RecordBatch.from_pydict(columns)
            prev_batch = batch

    return sorted_df.mapInArrow(
        compare_adjacent_rows, sorted_df.schema.toNullable().add("shared", "integer")
    )


def compute_max_lcp(suffixes: DataFrame) -> DataFrame:
    """Replace ``rank`` and ``prefix`` with ``shared``, the maximum LCP length with any other prefix.

    ``prefix`` is the array of leading symbols that the suffix was ranked by. In rank order, its longest
    match is always an adjacent row. Each range partition is sorted and compared in the same task,
    and only its first and last rows are shuffled for the cross-partition comparison.
    """
    sorted_df = _range_sort(
        suffixes, F.col("prefix")[0], "rank", *_SUFFIX_KEY_COLUMNS
    ).drop("rank", "part")
    local_lcp = checkpoint_and_release(_compare_within_partitions(sorted_df))
    boundary_rows = local_lcp.filter(F.col("prefix").isNotNull()).select(
        "place", "prefix"
    )
    boundary_lcp = _compare_within_partitions(
        boundary_rows.repartition(1).sortWithinPartitions("place")
    )
    boundaries = boundary_lcp.select("place", F.col("shared").alias("across"))
    # explode() stops Spark from inlining the comparison into every downstream reference.
    max_lcp = F.explode(F.array(F.greatest("shared", "across")))
    lcp_df = local_lcp.join(F.broadcast(boundaries), "place", "left").withColumn(
        "shared", max_lcp
    )
    return lcp_df.drop("place", "prefix", "across")
