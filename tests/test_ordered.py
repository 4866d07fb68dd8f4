"""Tests for running aggregates, ranks and as-of joins against brute-force implementations."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import ts_at, to_multiset, get_max_task_share, create_parquet_df
from warmjoin.operators.ordered import (
    fill_forward_and_backward,
    join_as_of,
    with_running_aggregate,
    with_rank,
)

SCHEMA = "key STRING, ts TIMESTAMP_NTZ, seq BIGINT"


def generate_timestamped_rows(seed: int, count: int) -> list[tuple]:
    """Generate skewed rows with two hot keys, many rare keys, null keys and many duplicate timestamps."""
    rng = random.Random(seed)
    keys = (
        rng.choice(["hot", "hot", "", None, f"k{rng.randrange(20)}"])
        for _ in range(count)
    )
    return [(key, ts_at(rng.randrange(25)), seq) for seq, key in enumerate(keys)]


ROWS = generate_timestamped_rows(seed=1, count=400)
CHANGES = generate_timestamped_rows(seed=2, count=90)


@pytest.fixture
def rows(spark, tmp_path):
    return create_parquet_df(spark, tmp_path / "rows", ROWS, SCHEMA)


@pytest.fixture
def changes(spark, tmp_path):
    return create_parquet_df(spark, tmp_path / "changes", CHANGES, SCHEMA)


@pytest.mark.parametrize("descending", [False, True])
def test_running_sum_includes_only_preceding_rows(rows, both_plans, descending):
    def sum_preceding(row):
        same_key_rows = (other for other in ROWS if other[0] == row[0] and other != row)
        preceding_values = [
            other[2] for other in same_key_rows if (other[1:] > row[1:]) == descending
        ]
        return sum(preceding_values) if preceding_values else None

    result_df = with_running_aggregate(
        rows, "key", ["ts", "seq"], "total", F.sum, F.col("seq"), descending
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, sum_preceding(row)) for row in ROWS
    )


def test_fill_forward_and_backward_uses_nearest_non_null_values(rows, both_plans):
    def get_expected_row(key, *sort_key):
        markers = [
            other[1:] for other in ROWS if other[0] == key and other[2] % 23 == 0
        ]
        before = max(
            (marker for marker in markers if marker < sort_key), default=(None, None)
        )
        after = min(
            (marker for marker in markers if marker > sort_key), default=(None, None)
        )
        return sort_key[1], before[1], after[1]

    marker_col = F.when(F.col("seq") % 23 == 0, F.struct("ts", "seq"))
    sparse_df = rows.withColumns({"before": marker_col, "after": marker_col})
    filled_df = fill_forward_and_backward(
        sparse_df, "key", ["ts", "seq"], "before", "after"
    )
    assert to_multiset(
        filled_df.select("seq", "before.seq", "after.seq")
    ) == to_multiset(get_expected_row(*row) for row in ROWS)


def test_ranks_have_no_gaps(rows, both_plans):
    ranked_df = with_rank(rows, ["ts", "seq"], "rank")
    sorted_rows = sorted(ROWS, key=lambda row: row[1:])
    assert to_multiset(ranked_df) == to_multiset(
        (*row, rank) for rank, row in enumerate(sorted_rows)
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_nearest_change(rows, changes, both_plans, forward, strict):
    def find_nearest_change(key, ts):
        key_changes = [
            change[1:] for change in CHANGES if key is not None and change[0] == key
        ]
        candidates = [
            (change_ts, seq)
            for change_ts, seq in key_changes
            if (not strict if change_ts == ts else (change_ts > ts) == forward)
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    result_df = join_as_of(rows, changes, "key", "seq", "change", forward, strict)
    assert to_multiset(result_df.select("seq", "change.seq")) == to_multiset(
        (seq, find_nearest_change(key, ts)) for key, ts, seq in ROWS
    )


def test_as_of_join_distributes_hot_key_with_identical_timestamps(
    spark, tmp_path, changes, large_input_plans
):
    skewed_df = create_parquet_df(
        spark,
        tmp_path / "burst",
        [("hot", ts_at(9), seq) for seq in range(2000)],
        SCHEMA,
    )
    assert (
        get_max_task_share(join_as_of(skewed_df, changes, "key", "seq", "change")) < 0.3
    )


def test_ranking_is_distributed_across_tasks(spark):
    assert get_max_task_share(with_rank(spark.range(30_000), ["id"], "rank")) < 0.3
