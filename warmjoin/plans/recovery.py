"""Batch jobs that rebuild and audit the service's output and state from its retained logs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin import geocoding
from warmjoin.operators.enrichment import EVENT_COUNT
from warmjoin.operators.parking import MISSED, Exchange
from warmjoin.operators.skew import join_by_key
from warmjoin.plans.rounds import store_outcomes
from warmjoin.schemas import ADDRESS, COORDINATES
from warmjoin.sources.scratch import materialize
from warmjoin.sources.store import run_concurrently
from warmjoin.sources.workspace import Workspace


def _replay_full_history(ws: Workspace) -> Exchange:
    initial_state = geocoding.read_cache_entries(ws).withColumn(MISSED, F.lit(False))
    return Exchange(
        ws.read("address_events"),
        ws.read("lookup_responses"),
        lambda keys: initial_state,
    )


def _build_final_cache(ws: Workspace, history: Exchange) -> DataFrame:
    # An address in the initial cache never misses, so no response overwrites its entry.
    return geocoding.read_cache_entries(ws, "ts").unionByName(
        history.cache_updates().drop("seq")
    )


def _get_latest_misses(misses: DataFrame) -> DataFrame:
    """Return the latest cache miss for each address, with the address's miss count in ``requests``."""
    latest_miss = F.max(F.struct("ts", "event_id", "eventtype")).alias("last")
    per_address = misses.groupBy(ADDRESS).agg(
        latest_miss, F.count("*").alias("requests")
    )
    return per_address.select(ADDRESS, "last.*", "requests")


def backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the enriched output from the event and response logs without dropping any events.

    Overwrites the ``enriched``, ``pending``, ``quarantine``, ``requests`` and ``cache`` tables.
    Returns every event with its ``outcome`` and the time at which it would have been emitted.
    """
    ws = Workspace(spark, data_dir, out_dir)
    history = _replay_full_history(ws)
    outputs, *_ = run_concurrently(
        spark,
        partial(store_outcomes, ws, history.outcomes()),
        partial(ws.table("requests").write, history.newly_missed()),
        partial(ws.table("cache").write, _build_final_cache(ws, history)),
    )
    return reduce(DataFrame.unionByName, outputs.values()).drop("ts")


def rebuild_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``cache`` and ``pending`` tables of a service that keeps one pending event per address.

    Returns each address with its cache entry, its pending event, and its request and release
    counts.
    """
    ws = Workspace(spark, data_dir, out_dir)
    history = _replay_full_history(ws)
    pending, _ = run_concurrently(
        spark,
        partial(ws.table("pending").write, _get_latest_misses(history.misses())),
        partial(ws.table("cache").write, _build_final_cache(ws, history)),
    )
    missed_addresses = pending.join(history.keys, ADDRESS).select(
        ADDRESS,
        *[f"last_answer.{name}" for name in COORDINATES],
        F.col("event_id").alias("parked_event_id"),
        F.col("eventtype").alias("parked_eventtype"),
        "requests",
        "releases",
    )
    all_addresses = missed_addresses.unionByName(
        geocoding.read_cache_entries(ws), allowMissingColumns=True
    )
    return all_addresses.fillna(0, ["requests", "releases"])


def lost_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events not emitted exactly once when only one pending event is kept per address.

    An event is ``lost`` if a later miss overwrote it, ``stuck`` if no response released it, and
    ``repeated`` if several did.
    """
    history = _replay_full_history(Workspace(spark, data_dir))
    misses = materialize(history.misses())
    latest_misses = _get_latest_misses(misses).join(
        history.keys.select(ADDRESS, "releases"), ADDRESS
    )
    latest_misses = latest_misses.select(
        ADDRESS,
        F.col("event_id").alias("survivor"),
        "releases",
        F.col("requests").alias(EVENT_COUNT),
    )
    is_lost = F.col("event_id") != F.col("survivor")
    release_count = F.col("releases")
    finding = (
        F.when(is_lost, "lost").when(release_count == 0, "stuck").otherwise("repeated")
    )
    return (
        join_by_key(misses, materialize(latest_misses), ADDRESS, "inner", EVENT_COUNT)
        .filter(is_lost | (release_count != 1))
        .select(
            "event_id",
            ADDRESS,
            "eventtype",
            F.when(is_lost, 0).otherwise(release_count).alias("emissions"),
            finding.alias("finding"),
        )
    )
