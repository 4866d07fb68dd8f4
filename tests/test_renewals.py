"""Tests for all three TTL renewal strategies against a sequential reference implementation."""

import random
from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.support import ts_at, to_multiset, frame, settings, create_parquet_df
from warmjoin import Log, schemas
from warmjoin.operators import renewals
from warmjoin.operators.skew import HOT_KEY_ROWS_SETTING
from warmjoin.streaming.throttle import Throttle

SCHEMA = "key STRING, ts TIMESTAMP_NTZ, id BIGINT"
TTLS = [timedelta(minutes=minutes) for minutes in (1, 7, 90, 100_000)]

_rng = random.Random(3)
ROWS = [
    (_rng.choice(["hot", f"k{_rng.randrange(9)}"]), ts_at(_rng.randrange(400)), n)
    for n in range(900)
]
ROWS += [("burst", ts_at(5), n) for n in range(900, 1100)]


def compute_expected_renewals(ttls) -> list[tuple]:
    expected = []
    for ttl in ttls:
        expiry_by_key = {}
        for key, ts, row_id in sorted(ROWS):
            if ts >= expiry_by_key.get(key, ts):
                expiry_by_key[key] = ts + ttl
                expected.append((key, ts, row_id, ttl))
    return expected


@pytest.fixture
def rows(spark, tmp_path):
    return create_parquet_df(spark, tmp_path, ROWS, SCHEMA)


def test_scan_preserves_key_state_across_arrow_batches(spark, rows):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert to_multiset(
            renewals.find_renewals(rows, "key", "id", TTLS)
        ) == to_multiset(compute_expected_renewals(TTLS))


def test_hot_key_pruning_preserves_all_renewals(rows, large_input_plans):
    assert to_multiset(
        renewals.find_renewals(rows, "key", "id", TTLS[2:])
    ) == to_multiset(compute_expected_renewals(TTLS[2:]))


def test_pointer_doubling_handles_key_still_too_large_after_pruning(
    spark, rows, large_input_plans
):
    ttls = [timedelta(minutes=30)]
    patcher = patch.object(
        renewals, "_double_pointers", wraps=renewals._double_pointers
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: "2"}), patcher as double_pointers_spy:
        assert to_multiset(
            renewals.find_renewals(rows, "key", "id", ttls)
        ) == to_multiset(compute_expected_renewals(ttls))
    assert double_pointers_spy.called


def test_find_renewals_rejects_non_positive_ttl(rows):
    with pytest.raises(ValueError, match="positive"):
        renewals.find_renewals(rows, "key", "id", [timedelta(0)])


def test_throttle_preserves_state_across_empty_batch(spark, tmp_path):
    source, sink = (
        Log(spark, str(tmp_path / name), schemas.REQUESTS) for name in ("in", "out")
    )
    throttle = Throttle(
        source.read_stream(), timedelta(minutes=10), sink, str(tmp_path)
    )
    for batch_id, rows in enumerate(
        [[(1, ts_at(0), "a", b"")], [], [(2, ts_at(1), "a", b"")]]
    ):
        throttle.process(frame(spark, rows, schemas.REQUESTS), batch_id)
    assert [row.seq for row in sink.read().collect()] == [1]
