"""Tests for the enrichment service using small, hand-checkable scenarios, each with its own address.

In a scenario script, a letter is an event with that payload, a digit is a response with that
latitude, and "?" is a response with a null latitude. In the expected output, "x1" is event x
enriched with response 1. Addresses starting with "seeded" are pre-cached with latitude 7.
"""

from dataclasses import fields
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from tests.support import (
    ts_at,
    to_multiset,
    crashes_before,
    frame,
    raises_injected_crash,
)
from warmjoin import Shape, schemas
from warmjoin.functions.times import timestamp_ntz_lit
from warmjoin.operators.records import decode_requests
from warmjoin.sources.store import Log
from warmjoin.streaming.config import Config, create_config
from warmjoin.streaming.rules import KEEP_ALL, KEEP_LATEST
from warmjoin.streaming.service import EnrichmentService, ServiceLogs


class ExpectedOutcome(NamedTuple):
    emitted: str
    requests: int
    parked: str


class Scenario(NamedTuple):
    script: str
    keeping_latest: ExpectedOutcome
    keeping_all: ExpectedOutcome
    cached: int | None


SCENARIOS = {
    "seeded, equal events": Scenario(
        "xx", ExpectedOutcome("x7 x7", 0, ""), ExpectedOutcome("x7 x7", 0, ""), 7
    ),
    "seeded, then answered": Scenario(
        "2x", ExpectedOutcome("x7", 0, ""), ExpectedOutcome("x7", 0, ""), 7
    ),
    "miss, answer, hit": Scenario(
        "x1y", ExpectedOutcome("x1 y1", 1, "x"), ExpectedOutcome("x1 y1", 1, ""), 1
    ),
    "two misses, two answers": Scenario(
        "xy11", ExpectedOutcome("y1 y1", 2, "y"), ExpectedOutcome("x1 y1", 1, ""), 1
    ),
    "two misses, one answer": Scenario(
        "xy1", ExpectedOutcome("y1", 2, "y"), ExpectedOutcome("x1 y1", 1, ""), 1
    ),
    "revised answer": Scenario(
        "x12y", ExpectedOutcome("x1 x2 y2", 1, "x"), ExpectedOutcome("x1 y2", 1, ""), 2
    ),
    "answer nobody asked for": Scenario(
        "1x", ExpectedOutcome("", 1, "x"), ExpectedOutcome("", 1, "x"), None
    ),
    "no usable answer": Scenario(
        "x?y", ExpectedOutcome("", 2, "y"), ExpectedOutcome("", 1, "xy"), None
    ),
}


def build_scenario_records(steps: range) -> tuple[list[tuple], list[tuple]]:
    """Return the event and response rows for the given steps of every scenario script."""
    events, responses = [], []
    for scenario_index, (address, scenario) in enumerate(SCENARIOS.items()):
        for step, token in list(enumerate(scenario.script))[steps.start : steps.stop]:
            common_fields = (100 * step + scenario_index, ts_at(step), address)
            if token.isalpha():
                events.append((*common_fields, token))
            else:
                responses.append(
                    (*common_fields, float(token) if token.isdigit() else None, 0.0)
                )
    return events, responses


@pytest.mark.parametrize("rule", [KEEP_LATEST, KEEP_ALL])
@pytest.mark.parametrize("steps_per_batch", [1, 4])
def test_scenarios_produce_expected_outcomes(spark, tmp_path, rule, steps_per_batch):
    config = Config(spark, create_config(spark, str(tmp_path), service={"rule": rule}))
    service = EnrichmentService.from_config(config)
    seed_rows = [
        (address, 7.0, 0.0) for address in SCENARIOS if address.startswith("seeded")
    ]
    service.load_cache(
        frame(spark, seed_rows, f"address STRING, {schemas.COORDINATES_SCHEMA}")
    )
    for first_step in range(0, 4, steps_per_batch):
        events, responses = build_scenario_records(
            range(first_step, first_step + steps_per_batch)
        )
        config.log("events").append(frame(spark, events, schemas.EVENTS), first_step)
        config.log("responses").append(
            frame(spark, responses, schemas.RESPONSES), first_step
        )
        service.run(config.read_stream("events"), config.read_stream("responses"))

    expected = {
        a: s.keeping_all if rule == KEEP_ALL else s.keeping_latest
        for a, s in SCENARIOS.items()
    }
    lat_col = F.col("lat").cast("int")
    enriched_df = (
        config.log("enriched").read().select("address", F.concat("eventtype", lat_col))
    )
    assert to_multiset(enriched_df) == to_multiset(
        (a, row) for a, outcome in expected.items() for row in outcome.emitted.split()
    )
    requests_df = decode_requests(config.log("requests").read()).select(
        "record_key", "address"
    )
    assert to_multiset(requests_df) == to_multiset(
        (a, a) for a, outcome in expected.items() for _ in range(outcome.requests)
    )
    pending_df = service.parked().select("address", "eventtype")
    assert to_multiset(pending_df) == to_multiset(
        (a, event) for a, outcome in expected.items() for event in outcome.parked
    )
    cache_df = service.cache().select("address", lat_col)
    assert to_multiset(cache_df) == to_multiset(
        (a, scenario.cached) for a, scenario in SCENARIOS.items() if scenario.cached
    )
    assert config.log("pending").read().count() == sum(
        s.keeping_latest.requests for s in SCENARIOS.values()
    )
    assert to_multiset(
        config.log("cache_changes").read().select(lat_col)
    ) == to_multiset([(1,)] * 5 + [(2,)])


def test_service_supports_custom_key_payload_and_value_columns(spark, tmp_path):
    click_schema = "click BIGINT, ts TIMESTAMP_NTZ, device STRING, page INT"
    logs = ServiceLogs(
        *(Log(spark, str(tmp_path / field.name)) for field in fields(ServiceLogs))
    )
    shape = Shape(key="device", values=["maker"], event_id="click")
    service = EnrichmentService(
        spark, str(tmp_path), logs, KEEP_ALL, shape, click_schema, "maker STRING"
    )
    service.backfill(
        frame(spark, [(1, ts_at(0), "d", 10), (2, ts_at(1), "d", 20)], click_schema),
        frame(
            spark,
            [(1, ts_at(1), "d", "m")],
            "seq BIGINT, ts TIMESTAMP_NTZ, device STRING, maker STRING",
        ),
    )
    enriched_df = logs.enriched.read().drop("ts")
    assert to_multiset(enriched_df) == to_multiset(
        [(1, "d", 10, "m", "lookup"), (2, "d", 20, "m", "cache")]
    )


@pytest.mark.parametrize("rule", [KEEP_LATEST, KEEP_ALL])
def test_retention_evicts_stale_entries_and_expires_pending_events(
    spark, tmp_path, rule
):
    retention = {"cache_lifetime": "2h", "max_wait": "1h", "sweep_every": 1}
    config = Config(
        spark,
        create_config(
            spark, str(tmp_path), service={"rule": rule}, retention=retention
        ),
    )
    service = EnrichmentService.from_config(config)

    cache_misses = [(0, "aged"), (0, "fresh"), (70, "abandoned"), (71, "awaited")]
    service.backfill(
        frame(
            spark,
            [
                (n, ts_at(minute), key, "early")
                for n, (minute, key) in enumerate(cache_misses)
            ],
            schemas.EVENTS,
        ),
        frame(
            spark,
            [(0, ts_at(10), "aged", 1.0, 1.0), (1, ts_at(11), "fresh", 1.0, 1.0)],
            schemas.RESPONSES,
        ),
    )
    later_events_df = frame(
        spark,
        [(n, ts_at(130), key, "late") for n, (_, key) in enumerate(cache_misses, 4)],
        schemas.EVENTS,
    )
    empty_responses_df = frame(spark, [], schemas.RESPONSES)
    with crashes_before("keys/snapshot/version=0"), raises_injected_crash():
        service.process(later_events_df, empty_responses_df, 0)
    service.process(later_events_df, empty_responses_df, 0)

    assert to_multiset(
        config.log("expired").read().select("address", "eventtype")
    ) == to_multiset([("abandoned", "early")])
    assert to_multiset(service.cache().select("address")) == to_multiset([("fresh",)])
    pending_df = service.parked().filter(F.col("address").isin("aged", "abandoned"))
    assert to_multiset(pending_df.select("eventtype")) == to_multiset([("late",)] * 2)
    requested_keys = {
        row.record_key for row in config.log("requests").read_batches([0]).collect()
    }
    assert requested_keys == {"aged", "abandoned"} | (
        {"awaited"} if rule == KEEP_LATEST else set()
    )


@pytest.mark.parametrize("forget_idle_keys", [False, True])
def test_sweep_evicts_idle_keys_only_when_enabled(spark, tmp_path, forget_idle_keys):
    retention = {"max_wait": "1h", "forget_idle_keys": forget_idle_keys}
    config = Config(spark, create_config(spark, str(tmp_path), retention=retention))
    service = EnrichmentService.from_config(config)
    waiting_since = {"abandoned": ts_at(0), "awaited": ts_at(1), "answered late": None}
    key_states = [
        (address, None, None, None, True, since)
        for address, since in waiting_since.items()
    ]
    pending_events = [
        (n, since or ts_at(0), address, "fire")
        for n, (address, since) in enumerate(waiting_since.items())
    ]
    service.keys.seed(spark.createDataFrame(key_states, service.keys.read().schema))
    service.rule.parked.seed(frame(spark, pending_events, schemas.EVENTS))

    service.retention.sweep(
        service.keys,
        service.rule,
        service.logs.expired,
        timestamp_ntz_lit(ts_at(60)),
        0,
    )

    assert to_multiset(service.logs.expired.read().select("address")) == to_multiset(
        [("abandoned",), ("answered late",)]
    )
    expected_idle_keys = (
        {} if forget_idle_keys else {"abandoned": None, "answered late": None}
    )
    assert (
        dict(service.keys.read().select("address", "waiting_since").collect())
        == {"awaited": ts_at(1)} | expected_idle_keys
    )


def test_cache_entry_expires_exactly_at_ttl_without_sweep(spark, tmp_path):
    config = Config(
        spark, create_config(spark, str(tmp_path), retention={"cache_lifetime": "1h"})
    )
    service = EnrichmentService.from_config(config)
    service.load_cache(
        frame(spark, [("a", ts_at(0), "old", 1.0, 1.0)], schemas.CACHE_SNAPSHOT)
    )
    events_df = frame(
        spark,
        [(1, ts_at(59.999), "a", "in time"), (2, ts_at(60), "a", "too late")],
        schemas.EVENTS,
    )
    service.process(events_df, frame(spark, [], schemas.RESPONSES), 1)
    assert to_multiset(
        config.log("enriched").read().select("eventtype")
    ) == to_multiset([("in time",)])
    assert to_multiset(service.parked().select("eventtype")) == to_multiset(
        [("too late",)]
    )


def test_completed_backfill_does_not_reread_history(spark, tmp_path):
    config = Config(spark, create_config(spark, str(tmp_path)))
    events_df = frame(spark, [(1, ts_at(0), "a", "fire")], schemas.EVENTS)
    empty_responses_df = frame(spark, [], schemas.RESPONSES)
    EnrichmentService.from_config(config).backfill(events_df, empty_responses_df)
    fail_on_read_df = events_df.withColumn(
        "address", F.raise_error("history was read").cast("string")
    )
    EnrichmentService.from_config(config).backfill(fail_on_read_df, empty_responses_df)
    assert config.log("pending").read().count() == 1


def test_service_rejects_unknown_rule(spark, tmp_path):
    config = Config(
        spark, create_config(spark, str(tmp_path), service={"rule": "some"})
    )
    with pytest.raises(ValueError, match="rule must be"):
        EnrichmentService.from_config(config)
