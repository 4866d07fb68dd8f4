"""On-demand enrichment of one batch: probe the cache, look up the misses, produce cache updates.

Cache probes and lookups run on distinct keys. The full events, including their payload, are joined
only once, at the end.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.operators.lookup import OK, STATUS, Resolver
from warmjoin.operators.sizes import split_for_reuse
from warmjoin.operators.skew import fetch, join_by_key
from warmjoin.sources.scratch import materialize

OUTCOME = "outcome"
CACHE = "cache"
LOOKUP = "lookup"
PENDING = "pending"
QUARANTINED = "quarantined"

EVENT_COUNT = "event_count"
FIRST_PERIOD = "first_period"


@dataclass(frozen=True)
class Enrichment:
    """The result of enriching a batch.

    ``events`` contains every input row exactly once, with the values and an ``outcome``: ``cache``,
    ``lookup``, ``pending`` if the lookup failed, or ``quarantined`` if the key is null.
    ``answers`` contains the same for each distinct key. It is materialized, so downstream actions
    never repeat a lookup.
    """

    events: DataFrame
    answers: DataFrame

    @property
    def enriched(self) -> DataFrame:
        """The successfully enriched events, with the source of their values in ``via``."""
        return filter_enriched(self.events)

    @property
    def unresolved(self) -> DataFrame:
        """The events whose lookup failed."""
        return self.events.filter(F.col(OUTCOME) == PENDING).drop(OUTCOME)

    @property
    def cache_updates(self) -> DataFrame:
        """One new cache entry per successful lookup. Failures are never cached."""
        return self.answers.filter(F.col(OUTCOME) == LOOKUP).drop(OUTCOME, EVENT_COUNT)


def filter_enriched(events: DataFrame) -> DataFrame:
    """Keep successfully enriched events and rename ``outcome`` to ``via``."""
    return events.filter(F.col(OUTCOME).isin(CACHE, LOOKUP)).withColumnRenamed(
        OUTCOME, "via"
    )


def output_route(outcome_col: str = OUTCOME) -> Column:
    """Map an event's outcome to its output: ``enriched``, ``pending`` or ``quarantine``."""
    outcome = F.col(outcome_col)
    route = F.when(outcome == PENDING, "pending").when(
        outcome == QUARANTINED, "quarantine"
    )
    return route.otherwise("enriched")


def to_requests(
    events: DataFrame, key: str, extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate events to one row per non-null key, with its ``event_count`` and any ``extra_aggs``."""
    aggs = {EVENT_COUNT: F.count("*"), **(extra_aggs or {})}
    keyed_events = events.filter(F.col(key).isNotNull())
    return keyed_events.groupBy(key).agg(
        *[column.alias(name) for name, column in aggs.items()]
    )


def merge_outputs(hits: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Union cache hits and lookup results, each tagged with its ``outcome``. Duplicates are preserved."""
    outcome = F.when(F.col(STATUS) == OK, LOOKUP).otherwise(PENDING).alias(OUTCOME)
    tagged_hits = hits.withColumn(OUTCOME, F.lit(CACHE))
    return tagged_hits.unionByName(lookup_results.select(*hits.columns, outcome))


def resolve_requests(
    requests: DataFrame,
    cache: DataFrame | None,
    resolver: Resolver,
    key: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add values and ``outcome`` to distinct keys. Only cache misses are sent to the resolver."""
    if cache is None:
        lookup_results = resolver(requests)
        return merge_outputs(
            lookup_results.select(*requests.columns, *value_cols).limit(0),
            lookup_results,
        )
    probed = fetch(
        requests, cache.select(key, F.struct(*value_cols).alias("_entry")), key
    )
    # Materializing the misses gives the resolver their actual size, so it can fetch only matching rows.
    route = F.when(F.col("_entry").isNull(), LOOKUP).otherwise(CACHE)
    splits = split_for_reuse(probed, route, (CACHE, LOOKUP))
    hits = splits[CACHE].select(*requests.columns, "_entry.*")
    return merge_outputs(hits, resolver(splits[LOOKUP].select(requests.columns)))


def project_enriched(
    events: DataFrame, results: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Join the per-key values and ``outcome`` onto every event, preserving its payload."""
    entries = results.select(key, *value_cols, OUTCOME, EVENT_COUNT)
    joined = join_by_key(events, entries, key, row_count=EVENT_COUNT)
    outcome = F.coalesce(OUTCOME, F.lit(QUARANTINED)).alias(OUTCOME)
    return joined.select(*events.columns, *value_cols, outcome)


def enrich(
    events: DataFrame,
    cache: DataFrame | None,
    resolver: Resolver,
    key: str,
    value_cols: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
) -> Enrichment:
    """Add ``value_cols`` to events, looking up each distinct uncached key exactly once.

    All columns of ``events`` besides ``key`` are payload. ``cache`` has one row per key, or is
    None for a cold start. ``extra_aggs`` are per-key event aggregates that the resolver needs.
    """
    requests = to_requests(events, key, extra_aggs)
    results = materialize(resolve_requests(requests, cache, resolver, key, value_cols))
    return Enrichment(project_enriched(events, results, key, value_cols), results)


def enrich_by_period(
    events: DataFrame,
    cache: DataFrame | None,
    resolver: Resolver,
    key: str,
    value_cols: Sequence[str],
    period_col: str,
) -> Enrichment:
    """Enrich as if each value of ``period_col`` were a separate batch, oldest first, nulls last.

    A key is looked up in the first batch that contains it and is cached for all later ones, so any
    number of batches takes a single pass. Cache updates record that batch as ``first_period``.
    """
    requests = to_requests(events, key, {FIRST_PERIOD: F.min(period_col)})
    results = materialize(resolve_requests(requests, cache, resolver, key, value_cols))
    joined = project_enriched(events, results, key, [*value_cols, FIRST_PERIOD])
    is_after_lookup = (F.col(OUTCOME) == LOOKUP) & ~F.col(period_col).eqNullSafe(
        F.col(FIRST_PERIOD)
    )
    outcome = F.when(is_after_lookup, CACHE).otherwise(F.col(OUTCOME))
    return Enrichment(joined.withColumn(OUTCOME, outcome).drop(FIRST_PERIOD), results)


def stage_counts(results: DataFrame) -> DataFrame:
    """Compute the row count of each enrichment stage from a batch's per-key results."""
    outcome = F.col(OUTCOME)
    event_count = F.col(EVENT_COUNT)
    stages = {
        "probes": event_count,
        "hits": F.when(outcome == CACHE, event_count),
        "misses": F.when(outcome != CACHE, event_count),
        "requests": F.when(outcome != CACHE, 1),
        "pending": F.when(outcome != CACHE, event_count),
        "resolved": F.when(outcome == LOOKUP, event_count),
    }
    totals = [
        F.coalesce(F.sum(row_count), F.lit(0)).alias(stage)
        for stage, row_count in stages.items()
    ]
    return results.agg(*totals).unpivot([], list(stages), "stage", "row_count")
