"""Find renewals: the rows that start a new TTL (``lifetime``) period for their key.

A key's first row starts a period. The next period starts with the first row at or after expiry; rows
in between do not extend the TTL. Cache expiry and request throttling both follow this rule.
Each renewal depends on the previous one, so this cannot be expressed as a window function.

Regular keys are sorted by Spark and scanned batch by batch. Hot keys too large for one task are
pruned to their candidate renewal timestamps, and any that remain too large are processed with
pointer doubling. All three strategies are exact.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmjoin.functions.times import seconds_between
from warmjoin.operators.ordered import join_as_of
from warmjoin.operators.skew import hot_key_threshold, detect_hot_keys, join_by_key
from warmjoin.sources.scratch import materialize

LIFETIME = "lifetime"

# A scan shuffles only three narrow columns, so it handles keys up to this multiple of the hot key threshold.
_SCAN_FACTOR = 10
_MICROSECOND = timedelta(microseconds=1)


def find_renewals(
    df: DataFrame, key: str, row_id: str, lifetimes: Sequence[timedelta]
) -> DataFrame:
    """Return the ``key``, ``ts`` and ``row_id`` of the renewal rows for each ``lifetime``.

    Rows are ordered by ``ts`` and then ``row_id``, which must be unique. Keys must not be null.
    """
    lifetimes = sorted(set(lifetimes))
    if lifetimes[0] <= timedelta(0):
        raise ValueError("lifetimes must be positive")
    df = df.select(key, "ts", F.col(row_id).alias("seq"))
    scan_limit = _SCAN_FACTOR * hot_key_threshold(df.sparkSession)

    regular_rows, hot_rows = _split_hot(df, key, scan_limit)
    renewal_dfs = [_scan_renewals(regular_rows, key, lifetimes)]
    if hot_rows is not None:
        candidates = _find_renewal_candidates(
            hot_rows, key, lifetimes, cells=scan_limit
        )
        for lifetime in lifetimes:
            instants = candidates.filter(F.col(LIFETIME) == F.lit(lifetime)).drop(
                LIFETIME
            )
            regular_candidates, hot_candidates = _split_hot(instants, key, scan_limit)
            renewal_dfs.append(_scan_renewals(regular_candidates, key, [lifetime]))
            if hot_candidates is not None:
                renewal_dfs.append(_double_pointers(hot_candidates, key, lifetime))
    return reduce(DataFrame.unionByName, renewal_dfs).withColumnRenamed("seq", row_id)


def _split_hot(
    df: DataFrame, key: str, min_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    is_hot = detect_hot_keys(df, key, min_rows)
    return (df, None) if is_hot is None else (df.filter(~is_hot), df.filter(is_hot))


def _scan_renewals(
    df: DataFrame, key: str, lifetimes: Sequence[timedelta]
) -> DataFrame:
    """Scan sorted partitions for renewals, keeping only the current key's expiry times between batches."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, expiries = None, {}
        for batch in filter(len, batches):
            keys = batch[key]
            timestamps = _to_micros(batch["ts"])
            if keys[0].as_py() != current_key:
                expiries = {}
            current_key = keys[-1].as_py()
            is_new_key = pc.not_equal(keys[1:], keys[:-1]).to_numpy(
                zero_copy_only=False
            )
            find_indices = _make_renewal_finder(
                np.concatenate([[0], np.cumsum(is_new_key)]), timestamps
            )
            for lifetime in lifetimes:
                lifetime_micros = lifetime // _MICROSECOND
                if indices := find_indices(
                    lifetime_micros, expiries.get(lifetime, timestamps[0])
                ):
                    expiries[lifetime] = timestamps[indices[-1]] + lifetime_micros
                    renewals = batch.take(np.array(indices))
                    yield renewals.append_column(
                        LIFETIME, pa.repeat(lifetime, len(indices))
                    )

    schema = df.withColumn(LIFETIME, F.lit(lifetimes[0])).schema
    return (
        df.repartition(key)
        .sortWithinPartitions(key, "ts", "seq")
        .mapInArrow(scan_partition, schema)
    )


def _to_micros(timestamps: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return timestamps.cast(pa.int64()).to_numpy()


def _make_renewal_finder(
    group_ids: np.ndarray, timestamps: np.ndarray
) -> Callable[[int, int], list[int]]:
    """Return a function that finds renewal indices in rows sorted by group and timestamp.

    Group and timestamp are encoded as one ascending sort key. A search past the end of a group
    then returns the first row of the next group, which is also a renewal.
    """
    unique_ts, ts_ranks = np.unique(timestamps, return_inverse=True)
    offsets = group_ids * (len(unique_ts) + 1)
    sort_keys = offsets + ts_ranks

    def find_indices(lifetime_micros: int, initial_expiry: int) -> list[int]:
        expiry_ranks = np.searchsorted(unique_ts, unique_ts + lifetime_micros)[ts_ranks]
        successors = np.searchsorted(sort_keys, offsets + expiry_ranks).tolist()
        indices = []
        idx = int(
            np.searchsorted(sort_keys, np.searchsorted(unique_ts, initial_expiry))
        )
        while idx < len(successors):
            indices.append(idx)
            idx = successors[idx]
        return indices

    return find_indices


def _find_renewal_candidates(
    df: DataFrame, key: str, lifetimes: Sequence[timedelta], cells: int
) -> DataFrame:
    """Return distinct candidate timestamps per key and ``lifetime``, guaranteed to include all renewals.

    Each key's time range is split into a fixed number of buckets (``cells``). Only the minimum and
    maximum timestamp of each cell are aggregated, which is enough to prune most cells.
    """

    def select_candidate_cells(bounds: pa.Table) -> pa.Table:
        bounds = bounds.sort_by("first")
        min_ts = _to_micros(bounds["first"])
        max_ts = _to_micros(bounds["last"])
        tables = []
        for lifetime in lifetimes:
            candidates = bounds.select(["cell"]).filter(
                _flag_candidate_cells(min_ts, max_ts, lifetime // _MICROSECOND)
            )
            tables.append(
                candidates.append_column(LIFETIME, pa.repeat(lifetime, len(candidates)))
            )
        return pa.concat_tables(tables)

    time_ranges = materialize(
        df.groupBy(key).agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    )
    elapsed, duration = (
        seconds_between(F.col("start"), F.col(c)).cast("double") for c in ("ts", "end")
    )
    cell = F.struct(
        key,
        F.floor(F.when(duration > 0, elapsed / duration).otherwise(0) * cells).alias(
            "n"
        ),
    )
    df = join_by_key(df, time_ranges, key).withColumn("cell", cell)

    cell_bounds = df.groupBy(key, "cell").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    schema = cell_bounds.select("cell", F.lit(lifetimes[0]).alias(LIFETIME)).schema
    candidate_cells = materialize(
        cell_bounds.groupBy(key).applyInArrow(select_candidate_cells, schema)
    )
    candidate_rows = join_by_key(df, candidate_cells, "cell", "inner")
    return materialize(
        candidate_rows.groupBy(key, "ts", LIFETIME).agg(F.min("seq").alias("seq"))
    )


def _flag_candidate_cells(
    min_ts: np.ndarray, max_ts: np.ndarray, lifetime_micros: int
) -> np.ndarray:
    """Flag the cells that may contain a renewal by tracking lower and upper bounds on each expiry."""
    is_candidate = np.zeros(len(min_ts), bool)
    min_expiry = max_expiry = min_ts[0]
    while min_expiry <= max_ts[-1]:
        low, high = np.searchsorted(max_ts, [min_expiry, max_expiry])
        is_candidate[low : high + 1] = True
        if high == len(max_ts):
            break
        min_expiry = max(min_expiry, min_ts[low]) + lifetime_micros
        max_expiry = (
            min_ts[high] if max_expiry <= min_ts[high] else max_ts[high]
        ) + lifetime_micros
    return is_candidate


def _double_pointers(instants: DataFrame, key: str, lifetime: timedelta) -> DataFrame:
    """Find n renewals in log n passes using pointer doubling, for keys of any size.

    Each candidate points to the first candidate at or after its expiry. Each pass follows the
    pointers from the known renewals and then doubles the pointer distance. Paths converge quickly,
    and candidates that are no longer referenced are pruned on each pass.
    """
    expiries = instants.withColumn("ts", F.col("ts") + F.lit(lifetime))
    successors = join_as_of(expiries, instants, key, "seq", "next", forward=True)
    pointers = successors.select("seq", F.col("next.seq").alias("target")).dropna()
    renewal_ids = materialize(
        instants.groupBy(key).agg(F.min_by("seq", "ts").alias("seq")).select("seq")
    )
    target_seq = F.col("target").alias("seq")

    while True:
        pointers = materialize(pointers)
        new_renewal_ids = materialize(
            pointers.join(renewal_ids, "seq", "left_semi").select(target_seq)
        )
        if new_renewal_ids.isEmpty():
            return instants.join(renewal_ids, "seq", "left_semi").withColumn(
                LIFETIME, F.lit(lifetime)
            )
        renewal_ids = renewal_ids.union(new_renewal_ids)
        active_ids = pointers.select(target_seq).union(renewal_ids).distinct()
        first_hops = materialize(
            pointers.join(active_ids, "seq", "left_semi").toDF("start", "seq")
        )
        pointers = join_by_key(first_hops, pointers, "seq", "inner").select(
            F.col("start").alias("seq"), "target"
        )
