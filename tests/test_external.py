"""Tests for external provider lookups. The providers, responses and API key are all fake."""

import io
import json
import time
from itertools import pairwise
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from tests.support import (
    ts_at,
    to_multiset,
    crashes_before,
    frame,
    raises_injected_crash,
    write_tables,
)
from warmjoin import CallPolicy, Throttled, lookup_external
from warmjoin.operators.external import RateLimitedClient
from warmjoin.plans import lookups
from warmjoin.schemas import COORDINATES_SCHEMA
from warmjoin.sources.geocoder import HttpGeocoder

URL = "https://geocoder.invalid/?address={query}&key={key}"


class FakeClock:
    def __init__(self):
        self.now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def make_rate_limited_client(
    policy: CallPolicy, throttle_errors: list[Throttled]
) -> tuple[RateLimitedClient, list[float]]:
    """Return a client whose provider raises `throttle_errors` before succeeding, and its call times."""
    clock, call_times = FakeClock(), []

    def provider(query):
        call_times.append(clock.now)
        if throttle_errors:
            raise throttle_errors.pop(0)
        return [(1.0, 2.0)]

    return RateLimitedClient(provider, policy, clock), call_times


def test_client_respects_per_caller_rate_limit():
    client, call_times = make_rate_limited_client(
        CallPolicy(callers=4, calls_per_second=8), []
    )
    for query in "abc":
        client(query)
    assert call_times == [0.5, 1.0, 1.5]


def test_backoff_is_exponential_unless_retry_after_is_longer():
    client, call_times = make_rate_limited_client(
        CallPolicy(backoff_s=1), [Throttled(), Throttled(), Throttled(30)]
    )
    assert client("a") == [(1.0, 2.0)]
    assert [later - earlier for earlier, later in pairwise(call_times)] == [1, 2, 30]


def test_backoff_applies_to_next_query_after_retries_are_exhausted():
    client, call_times = make_rate_limited_client(
        CallPolicy(retries=1, backoff_s=1), [Throttled(), Throttled(30)]
    )
    with pytest.raises(Throttled):
        client("a")
    client("b")
    assert call_times == [0, 1, 31]


@pytest.mark.parametrize(
    "options", [{"callers": 0}, {"calls_per_second": 0}, {"retries": -1}]
)
def test_call_policy_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        CallPolicy(**options)


def test_lookup_failures_are_isolated_per_request(spark):
    responses = {
        "two": [(1.0, 2.0), (3.0, 4.0)],
        "none": [],
        "half": [(1.0, None)],
        "text": [("north", 2.0)],
    }
    requests_df = frame(
        spark, [(query,) for query in [*responses, "raises"]], "query STRING"
    )
    results_df = lookup_external(
        requests_df,
        F.col("query"),
        lambda: responses.__getitem__,
        COORDINATES_SCHEMA,
        CallPolicy(callers=1),
    )
    assert to_multiset(results_df.drop("error")) == to_multiset(
        [
            ("two", 1.0, 2.0, "ok"),
            ("none", None, None, "not_found"),
            ("half", None, None, "incomplete"),
            ("text", None, None, "error"),
            ("raises", None, None, "error"),
        ]
    )


def test_concurrent_callers_respect_global_rate_limit(spark):
    def get_call_time(query):
        return [(time.time(),)]

    policy = CallPolicy(callers=4, calls_per_second=40)
    calls_df = lookup_external(
        spark.range(100), F.col("id"), lambda: get_call_time, "called DOUBLE", policy
    )
    call_times = [row.called for row in calls_df.collect()]
    peak_calls_per_second = max(
        sum(start <= ts < start + 0.99 for ts in call_times) for start in call_times
    )
    assert peak_calls_per_second <= policy.calls_per_second


def test_rerun_reuses_persisted_lookup_results(spark, tmp_path):
    events = [
        (n, ts_at(n), address, "fire")
        for n, address in enumerate(["a", "a", "b", "cached", None])
    ]
    cache = [("cached", ts_at(0), "old", 1.0, 2.0)]
    tables = write_tables(tmp_path / "in", address_events=events, cache_snapshot=cache)
    calls = spark.sparkContext.accumulator(0)

    def provider(query):
        calls.add(1)
        return [(5.0, 6.0)] if query == "a,Germany" else []

    for _ in range(2):
        results_df = lookups.lookup_external(
            spark, tables, str(tmp_path / "out"), client=lambda: provider
        )
        assert to_multiset(results_df) == to_multiset(
            [("a", "ok", 5.0, 6.0), ("b", "not_found", None, None)]
        )
    assert calls.value == 2


def test_crash_recovery_repeats_only_calls_from_failed_batch(spark, tmp_path):
    tables = write_tables(
        tmp_path / "in",
        address_events=[(n, ts_at(n), str(n), "fire") for n in range(90)],
    )
    calls = spark.sparkContext.accumulator(0)
    options = {
        "client": lambda: lambda query: calls.add(1),
        "callers": 2,
        "calls_per_task": 15,
    }

    with crashes_before("answers/batch_id=2"), raises_injected_crash():
        lookups.lookup_external(spark, tables, str(tmp_path), **options)
    uncommitted_count = 90 - spark.read.parquet(str(tmp_path / "answers")).count()
    results_df = lookups.lookup_external(spark, tables, str(tmp_path), **options)
    assert to_multiset(results_df.select("address")) == to_multiset(
        (str(n),) for n in range(90)
    )
    assert calls.value == 90 + uncommitted_count < 135


def stub_http_response(body: dict, requested_urls: list[str] | None = None):
    def open_url(url, timeout):
        if requested_urls is not None:
            requested_urls.append(url)
        return io.StringIO(json.dumps(body))

    return open_url


def stub_http_error(status_code: int, headers: dict[str, str]):
    def open_url(url, timeout):
        raise HTTPError(url, status_code, "refused", headers, None)

    return open_url


def test_http_client_url_encodes_query_and_preserves_candidate_order(monkeypatch):
    monkeypatch.setenv("GEOCODER_KEY", "made up")
    requested_urls = []
    body = {
        "results": [
            {"geometry": None},
            {"geometry": {"location": {"lat": 1.5, "lng": 2.5}}},
        ]
    }
    client = HttpGeocoder(
        URL, "GEOCODER_KEY", open_url=stub_http_response(body, requested_urls)
    )
    assert client("A&B ü") == [(None, None), (1.5, 2.5)]
    assert requested_urls == [
        "https://geocoder.invalid/?address=A%26B%20%C3%BC&key=made%20up"
    ]


def test_http_client_distinguishes_throttling_from_other_errors():
    with pytest.raises(Throttled) as exc_info:
        HttpGeocoder(URL, open_url=stub_http_error(429, {"Retry-After": "7"}))("a")
    assert exc_info.value.retry_after_s == 7
    with pytest.raises(Throttled):
        HttpGeocoder(
            URL,
            throttled_status="SLOW",
            open_url=stub_http_response({"status": "SLOW"}),
        )("a")
    with pytest.raises(HTTPError):
        HttpGeocoder(URL, open_url=stub_http_error(403, {}))("a")


def test_error_status_in_response_body_is_not_treated_as_not_found():
    error_body = {"status": "DENIED", "results": []}
    client = HttpGeocoder(
        URL, error_statuses=["DENIED"], open_url=stub_http_response(error_body)
    )
    with pytest.raises(OSError, match="DENIED"):
        client("a")
