"""Tests for batch and closed-loop streaming enrichment. All addresses are synthetic."""

from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    REFERENCE_SQL,
    ts_at,
    to_multiset,
    crashes_before,
    frame,
    get_physical_plan,
    raises_injected_crash,
    fetch_sql_rows,
)
from warmjoin import client_resolver, enrich, schemas, table_resolver
from warmjoin.schemas import ADDRESS, COORDINATES
from warmjoin.sources.store import Log
from warmjoin.streaming.closed_loop import ClosedLoopEnricher, enrich_stream
from warmjoin.streaming.deployments import enrich_with_worker

CACHE_SCHEMA = f"address STRING, {schemas.COORDINATES_SCHEMA}"


def create_events_df(spark, *addresses, first_id=0):
    rows = [
        (event_id, ts_at(event_id), address, "fire")
        for event_id, address in enumerate(addresses, first_id)
    ]
    return frame(spark, rows, schemas.EVENTS)


@pytest.fixture
def provider(spark):
    """Return a stub resolver that resolves every address except "nowhere", with its call counter."""
    calls = spark.sparkContext.accumulator(0)

    def client(query):
        calls.add(1)
        return [] if query == "nowhere,Germany" else [(53.5, 10.0)]

    return SimpleNamespace(calls=calls, resolver=client_resolver(lambda: client))


def test_warm_cache_retries_only_failed_lookups(spark, provider):
    events_df = create_events_df(
        spark, "Markt 1", "Markt 4", "Markt 1", "nowhere", None
    )

    cold_run = enrich(events_df, None, provider.resolver, ADDRESS, COORDINATES)
    assert to_multiset(cold_run.enriched.select("event_id", "via")) == to_multiset(
        (n, "lookup") for n in range(3)
    )
    assert to_multiset(cold_run.unresolved.select("event_id")) == to_multiset([(3,)])
    assert to_multiset(cold_run.cache_updates) == to_multiset(
        [("Markt 1", 53.5, 10.0), ("Markt 4", 53.5, 10.0)]
    )
    assert provider.calls.value == 3

    warm_run = enrich(
        events_df, cold_run.cache_updates, provider.resolver, ADDRESS, COORDINATES
    )
    assert to_multiset(warm_run.enriched.select("event_id", "via")) == to_multiset(
        (n, "cache") for n in range(3)
    )
    assert warm_run.cache_updates.isEmpty()
    assert provider.calls.value == 4


def test_events_plan_has_single_join_and_no_arrow_udf(spark, provider):
    plan = get_physical_plan(
        enrich(
            create_events_df(spark, "Markt 1"),
            None,
            provider.resolver,
            ADDRESS,
            COORDINATES,
        ).events
    )
    assert plan.count("Join") == 1
    assert "Arrow" not in plan


_entries = st.dictionaries(st.integers(0, 6), st.none() | st.text("xy", max_size=2))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    keys=st.lists(st.none() | st.integers(0, 6), max_size=30),
    cached=_entries,
    known=_entries,
)
def test_each_event_has_exactly_one_outcome_for_any_join_key(
    spark, keys, cached, known
):
    def get_expected_row(key):
        if key in cached:
            return key, cached[key], "cache"
        if key in known:
            return key, known[key], "lookup"
        return key, None, "quarantined" if key is None else "pending"

    cache_df, lookup_df = (
        frame(spark, entries.items(), "key INT, name STRING")
        for entries in (cached, known)
    )
    events_df = frame(spark, [(key,) for key in keys], "key INT")
    result = enrich(
        events_df, cache_df, table_resolver(lookup_df, "key"), "key", ["name"]
    )
    assert to_multiset(result.events) == to_multiset(map(get_expected_row, keys))


def test_closed_loop_emits_pending_events_after_successful_lookup(
    spark, tmp_path, both_plans
):
    source = Log(spark, str(tmp_path / "events"), schemas.EVENTS)

    def create_enricher(*lookup_rows):
        cache_df = frame(spark, [("old", 1.0, 1.0)], CACHE_SCHEMA)
        resolver = table_resolver(frame(spark, lookup_rows, CACHE_SCHEMA), ADDRESS)
        return ClosedLoopEnricher(
            source.read_stream(), cache_df, resolver, str(tmp_path)
        )

    source.append(create_events_df(spark, "old", "new", "nowhere", None), 0)
    create_enricher().run()
    source.append(create_events_df(spark, "new", first_id=4), 1)
    with crashes_before("enriched/batch_id=1"), raises_injected_crash():
        create_enricher(("new", 2.0, 2.0)).run()

    # The retried batch must reuse the persisted lookup result instead of repeating the lookup.
    enricher = create_enricher(("new", 9.0, 9.0))
    enricher.run()
    enriched_df = enricher.enriched.read().select("event_id", "lat", "via")
    assert to_multiset(enriched_df) == to_multiset(
        [(0, 1.0, "cache"), (1, 2.0, "lookup"), (4, 2.0, "lookup")]
    )
    assert to_multiset(enricher.cache.read()) == to_multiset(
        [("old", 1.0, 1.0), ("new", 2.0, 2.0)]
    )
    assert to_multiset(enricher.pending.read().select("event_id")) == to_multiset(
        [(2,)]
    )
    assert to_multiset(enricher.quarantine.read().select("event_id")) == to_multiset(
        [(3,)]
    )


def test_streaming_matches_batch_and_looks_up_each_address_once(
    spark, awkward_tables, tmp_path
):
    batch_rows = fetch_sql_rows(awkward_tables, REFERENCE_SQL["enrich"])
    streamed_df = enrich_stream(spark, awkward_tables, str(tmp_path))
    assert to_multiset(streamed_df.drop("via")) == to_multiset(
        row[:-1] for row in batch_rows
    )

    logged_rows = spark.read.parquet(str(tmp_path / "enriched")).collect()
    uncached_addresses = {
        address for _, address, *_, via in batch_rows if via == "lookup"
    }
    for row in logged_rows:
        first_batch_id = min(
            other.batch_id for other in logged_rows if other.address == row.address
        )
        assert (row.via == "lookup") == (
            row.address in uncached_addresses and row.batch_id == first_batch_id
        )


def test_service_with_worker_enriches_each_resolvable_event_once(spark, awkward_tables):
    resolvable_events_sql = """
        SELECT event_id, address, eventtype, lat, lng
        FROM address_events
        JOIN (SELECT DISTINCT ON (query_text) * FROM gazetteer ORDER BY query_text, pos)
          ON query_text = address || ',Germany'
        WHERE lat IS NOT NULL AND lng IS NOT NULL
    """
    enriched_rows = enrich_with_worker(spark, awkward_tables).collect()
    assert to_multiset(row[:-1] for row in enriched_rows) == to_multiset(
        fetch_sql_rows(awkward_tables, resolvable_events_sql)
    )
    assert {row.address for row in enriched_rows if row.via == "lookup"} == {
        row.address for row in enriched_rows
    }
    assert any(row.via == "cache" for row in enriched_rows)
