"""Jobs that join events to the current cache, its point-in-time state, or a Bloom filter of its keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin import geocoding
from warmjoin.operators import membership, probe
from warmjoin.operators.changelog import DELETED, apply_changes, latest_by_key
from warmjoin.operators.enrichment import EVENT_COUNT, to_requests
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.operators.skew import join_by_key
from warmjoin.schemas import ADDRESS, COORDINATES
from warmjoin.sources.workspace import Workspace


def cache_probe_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each event as a hit or miss against the cache snapshot with all later changes applied.

    Handles large caches and skewed events: above the broadcast threshold, both sides are
    partitioned by address and hot keys are salted.
    """
    ws = Workspace(spark, data_dir)
    cache = apply_changes(
        geocoding.read_cache_entries(ws),
        geocoding.cache_changes(ws).drop("ts"),
        ADDRESS,
    )
    return probe.cache_probe(ws.read("address_events").drop("ts"), cache, ADDRESS)


def probe_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the cache as of its event time, starting from an empty cache."""
    ws = Workspace(spark, data_dir)
    events = ws.read("address_events")
    changes = geocoding.cache_changes(ws)
    return probe.probe_as_of(events, changes, ADDRESS, COORDINATES, "event_id").select(
        "event_id",
        ADDRESS,
        "eventtype",
        F.col("entry.seq").alias("cache_seq"),
        "entry.lat",
        "entry.lng",
    )


def restate_enriched(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit a correction for each event enriched with cached coordinates that have since changed.

    Writes and returns the ``corrections`` table, which has one row per ``event_id``.
    """
    ws = Workspace(spark, data_dir, out_dir)
    changes = geocoding.cache_changes(ws)
    latest_entries = latest_by_key(changes, [ADDRESS], ["ts", "seq"])
    latest_entries = latest_entries.filter(~F.col(DELETED)).select(
        ADDRESS, *COORDINATES
    )
    rename_map = {name: f"old_{name}" for name in COORDINATES}
    with_latest = join_by_key(
        changes.withColumnsRenamed(rename_map), latest_entries, ADDRESS, "inner"
    )

    # Versions that match the latest value need no correction, so treat them as deletes.
    is_unchanged = (F.col("old_lat") == F.col("lat")) & (
        F.col("old_lng") == F.col("lng")
    )
    timeline = materialize_if_needed(
        with_latest.withColumn(DELETED, F.col(DELETED) | is_unchanged)
    )

    value_cols = [*rename_map.values(), *COORDINATES]
    probed = probe.probe_as_of(
        ws.read("address_events"), timeline, ADDRESS, value_cols, "event_id"
    )
    stale_events = probed.filter(F.col("entry").isNotNull())
    corrections = stale_events.select(
        "event_id", ADDRESS, "eventtype", *[f"entry.{name}" for name in value_cols]
    )
    return ws.table("corrections").write(corrections)


def cache_membership_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the cached addresses and test the event addresses against it.

    The filter takes under three bytes per address. Where ``maybe_cached`` is false, the address
    is a guaranteed miss and the cache probe can be skipped.
    """
    ws = Workspace(spark, data_dir, out_dir)
    bloom_filter = membership.build_filter(geocoding.read_cache_entries(ws), ADDRESS)
    stored_filter = ws.table("membership_filter").write(bloom_filter.hint("rebalance"))
    addresses = to_requests(ws.read("address_events"), ADDRESS).withColumnRenamed(
        EVENT_COUNT, "events"
    )
    return membership.might_contain(addresses, stored_filter, ADDRESS, "maybe_cached")
