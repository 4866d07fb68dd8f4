"""Address table readers and helpers shared by the geocoding jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmjoin.functions.coordinates import is_complete
from warmjoin.functions.times import truncate_to_day
from warmjoin.operators.changelog import filter_valid_changes
from warmjoin.operators.enrichment import (
    Enrichment,
    resolve_requests,
    enrich,
    to_requests,
)
from warmjoin.operators.lookup import Resolver, gazetteer_resolver
from warmjoin.operators.skew import fetch
from warmjoin.schemas import ADDRESS, COORDINATES
from warmjoin.sources.workspace import Workspace


def read_cache_entries(ws: Workspace, *extra_cols: str) -> DataFrame:
    """Read addresses and coordinates from the cache snapshot, skipping rows with a null coordinate."""
    return (
        ws.read("cache_snapshot")
        .filter(is_complete())
        .select(ADDRESS, *extra_cols, *COORDINATES)
    )


def cache_changes(ws: Workspace) -> DataFrame:
    """Read the valid cache changelog records, dropping the leftover ``eventtype`` column."""
    return filter_valid_changes(ws.read("cache_log"), COORDINATES).drop("eventtype")


def read_events_with_address(ws: Workspace) -> DataFrame:
    """Read the events with a non-null address."""
    return ws.read("address_events").filter(F.col(ADDRESS).isNotNull())


def count_daily_events(ws: Workspace) -> DataFrame:
    """Return the event ``count`` per address and ``event_day``."""
    return (
        read_events_with_address(ws)
        .groupBy(ADDRESS, truncate_to_day("ts").alias("event_day"))
        .count()
    )


def read_complete_responses(ws: Workspace) -> DataFrame:
    """Read the lookup responses that have both coordinates."""
    return ws.read("lookup_responses").filter(is_complete())


def find_uncached_addresses(ws: Workspace, **aggregations) -> DataFrame:
    """Return one row per uncached event address, with ``event_count`` and any extra ``aggregations``."""
    requests_df = to_requests(ws.read("address_events"), ADDRESS, aggregations)
    return fetch(
        requests_df, read_cache_entries(ws).select(ADDRESS), ADDRESS, "left_anti"
    )


def resolver(ws: Workspace) -> Resolver:
    """Return a resolver that looks up addresses in the gazetteer."""
    return gazetteer_resolver(ws.read("gazetteer"))


def answer(ws: Workspace, addresses_df: DataFrame) -> DataFrame:
    """Resolve distinct addresses to coordinates and an ``outcome``, trying the cache, then the gazetteer."""
    return resolve_requests(
        addresses_df, read_cache_entries(ws), resolver(ws), ADDRESS, COORDINATES
    )


def locate(
    ws: Workspace, events_df: DataFrame, previous_run_dirs: Sequence[str] = ()
) -> Enrichment:
    """Geocode events in one enrichment round, using the cache and falling back to the gazetteer.

    The cache is the snapshot plus the updates written to ``previous_run_dirs``, listed oldest first.
    """
    cache_df = read_cache_entries(ws)
    for run_dir in previous_run_dirs:
        cache_df = upsert_cache_entries(
            cache_df,
            Workspace(ws.spark, ws.data_dir, run_dir).table("cache_updates").read(),
        )
    return enrich(events_df, cache_df, resolver(ws), ADDRESS, COORDINATES)


def upsert_cache_entries(cache_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the cache with ``updates_df`` upserted by address."""
    return cache_df.join(updates_df, ADDRESS, "left_anti").unionByName(
        updates_df.select(cache_df.columns)
    )
