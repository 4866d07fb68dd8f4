"""On-demand enrichment from a cache with a TTL."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmjoin.operators.changelog import latest_by_key
from warmjoin.operators.enrichment import CACHE, LOOKUP
from warmjoin.operators.lookup import OK, STATUS, Resolver
from warmjoin.operators.ordered import join_as_of
from warmjoin.operators.renewals import find_renewals
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.operators.skew import join_by_key
from warmjoin.schemas import Shape
from warmjoin.sources.scratch import materialize

FAILED = "failed"


def enrich_expiring(
    events: DataFrame,
    cache: DataFrame,
    resolver: Resolver,
    ttl: timedelta,
    shape: Shape = Shape(),
) -> tuple[DataFrame, DataFrame]:
    """Enrich events in ``ts`` order. The first event after a cache entry expires renews it.

    Events must have a non-null key, and ``cache`` must have the ``ts`` of each entry. Returns the
    events with their values, ``via`` (cache, lookup or failed) and the ``entry_ts`` of the entry they
    used or created, along with the final cache state.
    """
    key, value_cols = shape.key, shape.values
    # Initial entries sort before all events, regardless of their own timestamps.
    initial_entries = cache.select(key, F.col("ts").alias("entry_ts"), *value_cols)
    timeline = _resolve_renewals(
        events, initial_entries, resolver, ttl, shape
    ).unionByName(initial_entries, allowMissingColumns=True)

    is_renewal = F.col("_entry.seq") == F.col(shape.event_id)
    via = (
        F.when(F.col("_entry.entry_ts").isNull(), FAILED)
        .when(is_renewal, LOOKUP)
        .otherwise(CACHE)
    )
    enriched = join_as_of(events, timeline, key, shape.event_id, "_entry").select(
        *events.columns,
        *[f"_entry.{name}" for name in value_cols],
        via.alias("via"),
        "_entry.entry_ts",
    )
    entries = timeline.select(key, F.col("entry_ts").alias("ts"), *value_cols).filter(
        F.col("ts").isNotNull()
    )
    return enriched, latest_by_key(entries, [key], ["ts"])


def _resolve_renewals(
    events: DataFrame,
    initial_entries: DataFrame,
    resolver: Resolver,
    ttl: timedelta,
    shape: Shape,
) -> DataFrame:
    """Return the renewal events with their lookup results. ``entry_ts`` is null if the lookup failed."""
    key = shape.key
    joined = join_by_key(
        events.select(key, "ts", shape.event_id),
        initial_entries.select(key, "entry_ts"),
        key,
    )
    is_initial_hit = F.coalesce(
        F.col("ts") < F.col("entry_ts") + F.lit(ttl), F.lit(False)
    )
    initial_misses = materialize_if_needed(
        joined.filter(~is_initial_hit).drop("entry_ts")
    )
    renewals = materialize(find_renewals(initial_misses, key, shape.event_id, [ttl]))

    results = join_by_key(
        renewals, materialize(resolver(renewals.select(key).distinct())), key
    )
    entry_ts = F.when(F.col(STATUS) == OK, F.col("ts")).alias("entry_ts")
    return materialize_if_needed(
        results.select(
            key, "ts", F.col(shape.event_id).alias("seq"), *shape.values, entry_ts
        )
    )
