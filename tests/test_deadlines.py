"""Tests for deadline tracking when the response stream lags behind the event stream."""

from datetime import timedelta

import pytest

from tests.support import ts_at, frame
from warmjoin import Log, schemas
from warmjoin.streaming.deadlines import DeadlineTracker, TimeoutPolicy

TIMEOUT = timedelta(minutes=10)
PENDING_EVENTS = [
    (1, ts_at(0), "a", "fire"),
    (2, ts_at(1), "b", "fire"),
    (3, ts_at(500), "c", "fire"),
]


@pytest.fixture
def logs(spark, tmp_path):
    pending_log = Log(spark, str(tmp_path / "waiting"), schemas.PENDING)
    pending_log.append(frame(spark, PENDING_EVENTS, schemas.PENDING), 0)
    return pending_log, Log(spark, str(tmp_path / "responses"), schemas.RESPONSES)


def read_sequence_numbers(store) -> list[int]:
    return sorted(row.seq for row in store.read().collect())


def test_lagging_response_stream_does_not_expire_events_early(spark, tmp_path, logs):
    pending_log, response_log = logs
    tracker = DeadlineTracker(
        pending_log.read_stream(),
        response_log.read_stream(),
        TimeoutPolicy(TIMEOUT),
        str(tmp_path),
    )
    tracker.run()
    assert read_sequence_numbers(tracker.expired) == []

    responses = [(1, ts_at(5), "a", 1.0, 1.0), (2, ts_at(400), "other", 1.0, 1.0)]
    response_log.append(frame(spark, responses, schemas.RESPONSES), 0)
    tracker.run()
    assert read_sequence_numbers(tracker.released) == [1]
    assert read_sequence_numbers(tracker.expired) == [2]
    assert read_sequence_numbers(tracker.unsettled) == [3]
    assert read_sequence_numbers(tracker.recent_responses) == [2]


def test_idle_response_stream_delays_watermark_by_at_most_max_lag(tmp_path, logs):
    policy = TimeoutPolicy(TIMEOUT, max_lag=timedelta(hours=1))
    tracker = DeadlineTracker(
        *(log.read_stream() for log in logs), policy, str(tmp_path)
    )
    tracker.run()
    assert read_sequence_numbers(tracker.expired) == [1, 2]
