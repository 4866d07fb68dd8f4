"""Group near duplicates by SimHash, using an inverted index of positional bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` bytes. A plain index on
(position, byte) has only 2,048 posting lists, each covering 1/256 of the corpus. The index is
therefore sharded by a few bytes that a near-duplicate pair must share, and pairs are compared
within each shard.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from warmjoin.llm.columns import text_or_empty
from warmjoin.llm.rows import annotate, row_key, checkpoint_and_release
from warmjoin.operators.components import connected_components
from warmjoin.operators.skew import join_by_key

_SEED = 42
_SHINGLES_PER_CHUNK = 2**15
_ENTRIES_PER_BATCH = 200_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _get_shard_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Return sets of byte positions such that every near-duplicate pair matches on at least one set.

    By the pigeonhole principle, one half of the fingerprint contains at least half of the matching bytes.
    """
    num_positions = (8 - max_distance + 1) // 2
    return [
        positions
        for half in (range(4), range(4, 8))
        for positions in combinations(half, num_positions)
    ]


def _build_index_entries(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    def build_shard_key(layout_id: int, positions: tuple[int, ...]) -> Column:
        byte_values = (
            F.shiftright("fingerprint", 8 * position).bitwiseAND(255)
            for position in positions
        )
        return F.xxhash64(F.lit(layout_id), *byte_values)

    shard_keys = [
        build_shard_key(layout_id, positions)
        for layout_id, positions in enumerate(_get_shard_positions(max_distance))
    ]
    return fingerprints.select(
        "fingerprint", F.posexplode(F.array(*shard_keys)).alias("layout", "shard")
    )


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of a long round-robin across ``num_masks`` bitmasks."""
    set_positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda position: F.bit_get(bits, position) == 1
    )

    def build_mask(mask_index: Column) -> Column:
        mask_positions = F.filter(
            set_positions, lambda _, i: i % num_masks == mask_index
        )
        one = F.lit(1).cast("long")
        return F.aggregate(
            mask_positions,
            one - 1,
            lambda acc, position: acc.bitwiseOR(
                F.call_function("shiftleft", one, position)
            ),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _split_oversized_shards(
    entries: DataFrame, max_distance: int, shard_size: int
) -> Iterator[DataFrame]:
    """Split shards skewed by large near-duplicate groups until none exceeds ``shard_size``.

    The varying bits of an oversized shard are distributed across ``max_distance + 1`` masks. A
    near-duplicate pair matches under at least one mask, so it shares a sub-shard and no edge is lost.
    """
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        shard_stats = entries.groupBy("shard").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        masks = _split_bits_round_robin(F.col("varying"), max_distance + 1)
        oversized = checkpoint_and_release(
            shard_stats.filter(F.col("size") > shard_size).select(
                "shard", masks.alias("masks")
            )
        )
        if oversized.isEmpty():
            yield entries
            return
        with_masks = join_by_key(entries, oversized, "shard")
        yield with_masks.filter(F.col("masks").isNull()).select(entries.columns)
        exploded = with_masks.select("*", F.posexplode("masks").alias("hand", "mask"))
        subshard_key = F.xxhash64(
            "shard", "hand", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        entries = checkpoint_and_release(
            exploded.select("fingerprint", "layout", subshard_key.alias("shard"))
        )


def _iter_candidate_pairs(
    shards: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs that share a posting list for one byte position, batched by offset within the list."""
    order = np.lexsort((values, shards))
    shards, values = shards[order], values[order]
    has_next = np.append(
        (shards[1:] == shards[:-1]) & (values[1:] == values[:-1]), False
    )
    left_indices, offset = np.flatnonzero(has_next), 1
    while len(left_indices):
        yield order[left_indices], order[left_indices + offset]
        left_indices = left_indices[has_next[left_indices + offset]]
        offset += 1


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of connected nodes in place, pointing each node at its component's lowest node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _find_spanning_edges(batch: pa.Table, max_distance: int) -> pa.Table:
    """Filter and verify candidate pairs in a batch of complete shards, returning at most one edge per entry."""
    fingerprints = batch["fingerprint"].to_numpy()
    shards = batch["shard"].to_numpy()
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    shard_positions = _get_shard_positions(max_distance)[batch["layout"][0].as_py()]
    # A near-duplicate pair must match in at least one of these positions, so probing more is redundant.
    probe_positions = [
        position for position in range(8) if position not in shard_positions
    ][: max_distance + 1]
    for position in probe_positions:
        for left, right in _iter_candidate_pairs(
            shards, (fingerprints >> 8 * position).astype(np.uint8)
        ):
            diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            shared_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
            verified = candidates[
                np.bitwise_count(diff_bits[candidates]) <= max_distance
            ]
            _union_components(roots, nodes[left[verified]], nodes[right[verified]])
    is_non_root = unique_fingerprints[roots] != unique_fingerprints
    return pa.table(
        {
            "node": unique_fingerprints[is_non_root],
            "root": unique_fingerprints[roots[is_non_root]],
        }
    )


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 4096
) -> DataFrame:
    """Map each ``fingerprint`` to ``root``, the lowest fingerprint in its connected component.

    Fingerprints that are their own root are omitted. ``shard_size`` bounds the work per task and
    does not affect the result.
    """
    if not 0 <= max_distance <= 6 or shard_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 6, and shard_size at least 2 to that power"
        )
    unique_fingerprints = checkpoint_and_release(
        fingerprints.select("fingerprint").distinct()
    )
    shards = _split_oversized_shards(
        _build_index_entries(unique_fingerprints, max_distance),
        max_distance,
        shard_size,
    )
    num_batches = (
        unique_fingerprints.sparkSession.sparkContext.defaultParallelism
        + unique_fingerprints.count() // _ENTRIES_PER_BATCH
    )

    def find_edges(batch: pa.Table) -> pa.Table:
        return _find_spanning_edges(batch, max_distance)

    entries = reduce(DataFrame.union, shards).withColumn(
        "lot", F.pmod("shard", F.lit(num_batches))
    )
    edges = entries.groupBy("layout", "lot").applyInArrow(
        find_edges, "node long, root long"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the ``key``, ``doc_id``, ``fingerprint`` and component ``root`` of each distinct row."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = checkpoint_and_release(
        docs.select(row_key().alias("key"), "doc_id", fingerprint).distinct()
    )
    with_roots = join_by_key(
        fingerprints,
        find_fingerprint_components(fingerprints, max_distance),
        "fingerprint",
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Add the :func:`simhash` ``fingerprint`` and ``component_id``, the lowest ``doc_id`` in the group.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    group is a connected component. Fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint 0 and are matched normally. Null ids are ignored when taking
    the minimum, so ``component_id`` is null only if every id in the group is null. Duplicate rows are
    preserved, long texts are never truncated, and empty input produces empty output.
    """
    members = checkpoint_and_release(
        _assign_components(docs, shingle_words, max_distance)
    )
    component_ids = checkpoint_and_release(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    grouped = checkpoint_and_release(join_by_key(members, component_ids, "root"))
    return annotate(
        docs,
        grouped,
        lambda annotation: {
            name: annotation[name] for name in ("fingerprint", "component_id")
        },
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the lowest id in each :func:`group_near_duplicates` group.

    Ties between equal or null ids are broken by a hash of the text. Duplicate rows are reduced to one.
    """
    precedence = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    members = _assign_components(docs, shingle_words, max_distance)
    canonical_keys = checkpoint_and_release(
        members.groupBy("root").agg(F.min(precedence)["key"].alias("key")).select("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("doc"))
    deduplicated = keyed.withColumn("repeat", row_number).filter("repeat = 1")
    return deduplicated.join(canonical_keys, "key", "left_semi").select("doc.*")
