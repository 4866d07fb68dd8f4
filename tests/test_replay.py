"""Tests that replaying tables into logs delivers each row exactly once and in order."""

import pytest

from tests.support import (
    ts_at,
    to_multiset,
    crashes_before,
    frame,
    raises_injected_crash,
)
from warmjoin import Log
from warmjoin.streaming.replay import replay

SCHEMA = "seq BIGINT, ts TIMESTAMP_NTZ"
# Timestamps are out of order relative to seq, with duplicates and one outlier years earlier.
ROWS = [(0, ts_at(-9_000_000)), *((seq, ts_at(seq * 7 % 30)) for seq in range(1, 90))]


@pytest.fixture
def log(spark, tmp_path):
    return Log(spark, str(tmp_path / "log"), SCHEMA)


def test_batches_are_balanced_and_ordered(spark, log):
    list(replay({log: frame(spark, ROWS, SCHEMA)}, "ts", 3))
    first, second, third = (
        [row.ts for row in log.read_batches([batch_id]).collect()]
        for batch_id in log.numbers()
    )
    assert max(first) < min(second) and max(second) < min(third)
    assert [len(first), len(second), len(third)] == pytest.approx([30, 30, 30], abs=3)
    assert to_multiset(log.read()) == to_multiset(ROWS)


def test_large_table_is_split_into_more_batches(spark, log, monkeypatch):
    monkeypatch.setattr(
        "warmjoin.streaming.replay.micro_batch_bytes", lambda spark: 600
    )
    assert len(list(replay({log: frame(spark, ROWS, SCHEMA)}, "seq", 1))) > 2
    assert to_multiset(log.read()) == to_multiset(ROWS)


def test_incremental_replay_appends_only_new_rows_including_late_arrivals(spark, log):
    extended_rows = [*ROWS, (100, ts_at(40)), (101, ts_at(2)), (102, ts_at(50))]
    for rows in (ROWS, extended_rows, extended_rows):
        list(replay({log: frame(spark, rows, SCHEMA)}, "ts", 2))
    assert to_multiset(log.read()) == to_multiset(extended_rows)


def test_logs_are_in_sync_at_each_yield_after_crash_recovery(spark, tmp_path, log):
    lagging_log = Log(spark, str(tmp_path / "behind"), SCHEMA)
    sources_by_log = {
        log: frame(spark, ROWS, SCHEMA),
        lagging_log: frame(spark, ROWS, SCHEMA),
    }
    with crashes_before("behind/batch_id=0"), raises_injected_crash():
        next(replay(sources_by_log, "ts", 2))
    for _ in replay(sources_by_log, "ts", 5):
        assert to_multiset(lagging_log.read()) == to_multiset(log.read())
    assert to_multiset(log.read()) == to_multiset(ROWS)
