"""Find duplicate fixed-length windows without creating a Spark row per window.

The search runs on packed arrays, in three stages separated by two shuffles:

1. Each block of rows fingerprints its windows and marks duplicates within the block. Each distinct
   fingerprint is then hash-partitioned to a bucket. This limits skew: even a passage shared by a
   third of all documents reaches its bucket only once per block.
2. Each bucket reports to the blocks which of their fingerprints also occur in other blocks.
3. Each block merges its responses into runs of consecutive duplicate windows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from warmjoin.llm.columns import span
from warmjoin.session import shuffle_partitions

UNITS_SETTING = "spark.warmjoin.llm.unitsPerBlock"
_DEFAULT_UNITS_PER_BLOCK = 1_000_000
# Small enough for a chunk of hashes to stay in the CPU cache through all doubling rounds.
_HASH_CHUNK_SIZE = 16_000

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

# A slot is a window's start position among all units of its block. The layout is the state a block
# needs to process its responses: its rows, its local duplicates ("settled"), and the mapping from
# follower slots to the leader slots whose results they share.
_LAYOUT_TYPE = pa.struct(
    [("keys", pa.list_(pa.string()))]
    + [
        (name, pa.binary())
        for name in ("offsets", "bounds", "settled", "followers", "leaders")
    ]
)
_RESPONSE_SCHEMA = pa.schema(
    [("block", pa.int64()), ("slots", pa.binary()), ("layout", _LAYOUT_TYPE)]
)
_REQUEST_SCHEMA = pa.schema(
    [
        *_RESPONSE_SCHEMA,
        ("bucket", pa.int32()),
        ("prints", pa.binary()),
        ("ranks", pa.binary()),
    ]
)
_RUNS_SCHEMA = pa.schema(
    [("key", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


def _mix_hashes(
    left: np.ndarray, right: np.ndarray, multiplier: int = _GOLDEN
) -> np.ndarray:
    mixed = left * np.uint64(multiplier)
    mixed += right
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(_FIRST_MIX)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _hash_window_halves(
    units: np.ndarray, slots: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the two, possibly overlapping, halves of the window at each slot."""
    half_length = 1 << max((length - 1).bit_length() - 1, 0)
    hashes = np.empty(len(units) - half_length + 1, np.uint64)
    chunk_size = max(_HASH_CHUNK_SIZE, half_length)
    for start in range(0, len(hashes), chunk_size):
        chunk = units[start : start + chunk_size + half_length - 1].astype(np.uint64)
        width = 1
        while width < half_length:
            chunk = _mix_hashes(chunk[:-width], chunk[width:])
            width = 2 * width
        hashes[start : start + chunk_size] = chunk
    return hashes[slots], hashes[slots + (length - half_length)]


def _mark_group_starts(values: np.ndarray) -> np.ndarray:
    is_group_start = np.ones(len(values), bool)
    is_group_start[1:] = values[1:] != values[:-1]
    return is_group_start


def _mark_duplicates(
    is_group_start: np.ndarray, ranks: np.ndarray | None
) -> np.ndarray:
    """Flag grouped windows that have a duplicate, or a lower-ranked duplicate if ``ranks`` is given."""
    if ranks is None:
        return ~(is_group_start & np.roll(is_group_start, -1))
    return (
        ranks
        > np.minimum.reduceat(ranks, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive bounds into one binary value."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row bounds of a binary or list column."""
    if pa.types.is_list(packed.type):
        values = packed.flatten().to_numpy()
        lengths = pc.list_value_length(packed).to_numpy()
    else:
        values = np.frombuffer(b"".join(packed.to_pylist()), dtype)
        lengths = pc.binary_length(packed).to_numpy() // values.itemsize
    return values, np.append(0, np.cumsum(lengths))


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side implementation of the three stages."""

    length: int
    min_run: int
    unit_type: type
    print_type: type
    by_rank: bool
    buckets: int
    block_units: int

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            units, bounds = _unpack(batch["units"], self.unit_type)
            block_starts = np.flatnonzero(
                _mark_group_starts(bounds[:-1] // self.block_units)
            )
            for start, end in pairwise([*block_starts, len(batch)]):
                row_bounds = bounds[start : end + 1]
                yield from self._questions(
                    block_id,
                    batch[start:end],
                    units[row_bounds[0] : row_bounds[-1]],
                    row_bounds - row_bounds[0],
                )
                block_id += 1

    def _questions(
        self,
        block_id: int,
        batch: pa.RecordBatch,
        units: np.ndarray,
        bounds: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        row_lengths = np.diff(bounds)
        slots = np.flatnonzero(
            np.arange(len(units)) + self.length <= np.repeat(bounds[1:], row_lengths)
        )
        if not len(slots):
            return
        half_hashes = _hash_window_halves(units, slots, self.length)
        fingerprints = _mix_hashes(*half_hashes).astype(self.print_type)
        buckets = (_mix_hashes(*half_hashes, _SECOND_MIX) % self.buckets).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(fingerprints)
        order = order[np.argsort(buckets[order], kind="stable")]
        slots = slots[order].astype(np.int32)
        fingerprints = fingerprints[order]
        buckets = buckets[order]
        ranks = (
            np.repeat(batch["rank"].to_numpy(), row_lengths)[slots]
            if self.by_rank
            else None
        )

        is_group_start = _mark_group_starts(fingerprints) | _mark_group_starts(buckets)
        group_ids = np.cumsum(is_group_start) - 1
        is_local_duplicate = _mark_duplicates(is_group_start, ranks)
        # Send one leader per group, preferring an unresolved window. Other unresolved windows share its result.
        leaders = np.flatnonzero(is_group_start)
        unresolved = np.flatnonzero(~is_local_duplicate)
        is_leader = _mark_group_starts(group_ids[unresolved])
        leaders[group_ids[unresolved[is_leader]]] = unresolved[is_leader]
        followers = unresolved[~is_leader]

        duplicate_mask = np.zeros(len(units), bool)
        duplicate_mask[slots[is_local_duplicate]] = True
        layout = {
            "keys": batch["key"].to_pylist(),
            "offsets": batch["offset"].to_numpy().astype(np.int32).tobytes(),
            "bounds": bounds.astype(np.int32).tobytes(),
            "settled": np.packbits(duplicate_mask).tobytes(),
            "followers": slots[followers].tobytes(),
            "leaders": slots[leaders[group_ids[followers]]].tobytes(),
        }
        layout_row = {
            "block": block_id,
            "bucket": ((block_id >> 32) + block_id) % self.buckets,
            "layout": layout,
        }
        yield pa.RecordBatch.from_pylist(
            [{**layout_row, "slots": b"", "prints": b"", "ranks": b""}], _REQUEST_SCHEMA
        )

        bucket_starts = np.flatnonzero(_mark_group_starts(buckets[leaders]))
        request_bounds = np.append(bucket_starts, len(leaders))
        columns = {
            "block": np.full(len(bucket_starts), block_id),
            "slots": _pack(slots[leaders], request_bounds),
            "layout": pa.nulls(len(bucket_starts), _LAYOUT_TYPE),
            "bucket": buckets[leaders[bucket_starts]].astype(np.int32),
            "prints": _pack(fingerprints[leaders], request_bounds),
            "ranks": (
                _pack(ranks[leaders], request_bounds)
                if self.by_rank
                else pa.repeat(b"", len(bucket_starts))
            ),
        }
        yield pa.RecordBatch.from_pydict(columns, _REQUEST_SCHEMA)

    def answer(self, requests: pa.Table) -> pa.Table:
        fingerprints, request_bounds = _unpack(requests["prints"], self.print_type)
        order = np.argsort(fingerprints)
        ranks = _unpack(requests["ranks"], np.int64)[0][order] if self.by_rank else None
        duplicates = np.sort(
            order[_mark_duplicates(_mark_group_starts(fingerprints[order]), ranks)]
        )
        slots = _pack(
            _unpack(requests["slots"], np.int32)[0][duplicates],
            np.searchsorted(duplicates, request_bounds),
        )
        responses = pa.table(
            [requests["block"], slots, requests["layout"]], schema=_RESPONSE_SCHEMA
        )
        return responses.filter(
            pc.or_(pc.not_equal(slots, b""), pc.is_valid(responses["layout"]))
        )

    def gather(self, responses: pa.Table) -> pa.Table:
        layout = responses["layout"].drop_null()[0].as_py()
        offsets, bounds, followers, leaders = (
            np.frombuffer(layout[name], np.int32)
            for name in ("offsets", "bounds", "followers", "leaders")
        )
        duplicate_mask = np.unpackbits(np.frombuffer(layout["settled"], np.uint8))
        duplicate_mask[_unpack(responses["slots"], np.int32)[0]] = 1
        duplicate_mask[followers] = duplicate_mask[leaders]

        slots = np.flatnonzero(duplicate_mask)
        row_indices = np.searchsorted(bounds, slots, side="right") - 1
        run_starts = np.flatnonzero(
            _mark_group_starts(slots - np.arange(len(slots)))
            | _mark_group_starts(row_indices)
        )
        run_lengths = np.diff(np.append(run_starts, len(slots))) + self.length - 1
        run_starts = run_starts[run_lengths >= self.min_run]
        run_lengths = run_lengths[run_lengths >= self.min_run]
        row_indices = row_indices[run_starts]
        starts = slots[run_starts] - bounds[row_indices] + offsets[row_indices]
        return pa.table(
            [pa.array(layout["keys"]).take(row_indices), starts, starts + run_lengths],
            schema=_RUNS_SCHEMA,
        )


def find_repeated_runs(
    segments: DataFrame,
    length: int,
    expected_units: int,
    *,
    min_run: int = 1,
    by_rank: bool = False,
    lenient: bool = False,
    unit_type: type = np.uint8,
) -> DataFrame:
    """Return ``runs`` per ``key``: the sorted spans of consecutive duplicate windows of ``length`` units.

    Each row of ``segments`` holds the ``units`` (bytes, or an array of longs) of the text ``key``,
    starting at ``offset``. Runs shorter than ``min_run`` units are dropped. With ``by_rank``, a window
    is a duplicate only if it also occurs in a row with a lower ``rank``. ``expected_units`` determines
    the number of buckets. Binary ``units`` are read as packed values of ``unit_type``.

    A bucket holds about a million windows at any scale and is chosen independently of the 64-bit
    fingerprint, so the false positive rate is about one window in 10^13. ``lenient`` uses 32-bit
    fingerprints, raising the rate to one in a few thousand. There are no false negatives.
    """
    spark = segments.sparkSession
    block_units = int(spark.conf.get(UNITS_SETTING, str(_DEFAULT_UNITS_PER_BLOCK)))
    min_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(expected_units / block_units)
    )
    num_partitions = min(min_buckets, shuffle_partitions(spark))
    num_buckets = num_partitions * math.ceil(min_buckets / num_partitions)
    fingerprint_type = np.uint32 if lenient else np.uint64
    finder = _RepeatFinder(
        length, min_run, unit_type, fingerprint_type, by_rank, num_buckets, block_units
    )

    def find_bucket_duplicates(requests: pa.Table) -> pa.Table:
        return finder.answer(requests)

    def build_runs(responses: pa.Table) -> pa.Table:
        return finder.gather(responses)

    # Sort deterministically so that a retried task produces identical blocks.
    sorted_segments = segments.sortWithinPartitions("key", "offset")
    requests = sorted_segments.mapInArrow(
        finder.ask, from_arrow_schema(_REQUEST_SCHEMA)
    ).repartitionById(num_partitions, "bucket")
    responses = requests.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    runs = responses.groupBy("block").applyInArrow(
        build_runs, from_arrow_schema(_RUNS_SCHEMA)
    )
    return runs.groupBy("key").agg(
        F.sort_array(F.collect_set(span(F.col("start"), F.col("end")))).alias("runs")
    )
