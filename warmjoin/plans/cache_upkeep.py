"""Cache maintenance jobs: compaction, expiry, refresh, eviction, warming and re-keying."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warmjoin import geocoding
from warmjoin.functions.coordinates import is_complete, is_valid_coordinate
from warmjoin.functions.keys import normalize_key
from warmjoin.functions.times import EPOCH, timestamp_ntz_lit
from warmjoin.operators import changelog, records
from warmjoin.operators.changelog import DELETED
from warmjoin.operators.enrichment import EVENT_COUNT, to_requests
from warmjoin.operators.ordered import with_rank
from warmjoin.operators.skew import fetch
from warmjoin.schemas import ADDRESS, COORDINATES
from warmjoin.sources.scratch import materialize
from warmjoin.sources.store import run_concurrently, write_split
from warmjoin.sources.workspace import Workspace

SNAPSHOT_TIME = datetime(2024, 4, 1)
LIFETIME = timedelta(days=30)


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cache changelog record for each address, excluding deleted addresses."""
    latest = changelog.latest_by_key(
        Workspace(spark, data_dir).read("cache_log"), [ADDRESS], ["seq"]
    )
    return latest.filter(~F.col(DELETED)).drop(DELETED)


def expire_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lifetime: timedelta = LIFETIME,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Write live entries to ``cache`` and expired entries to ``expired``, and return both."""
    ws = Workspace(spark, data_dir, out_dir)
    entries = changelog.with_expiry(
        geocoding.read_cache_entries(ws, "ts"), lifetime, as_of
    )
    stored = write_split(
        entries,
        F.col("state"),
        {"expired": ws.table("expired"), "live": ws.table("cache")},
    )
    return stored["live"].union(stored["expired"]).drop("ts")


def refresh_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_age: timedelta = LIFETIME,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Look up stale or incomplete entries again and merge the results into the ``cache`` table.

    Returns each entry with its ``action``: kept if it was still fresh, otherwise confirmed,
    updated, or removed if the lookup failed.
    """
    ws = Workspace(spark, data_dir, out_dir)
    snapshot = ws.read("cache_snapshot").drop("eventtype")
    table = ws.keyed_table("cache", snapshot.schema, [ADDRESS])
    table.seed(snapshot)
    entries = table.read()

    is_fresh = is_complete() & (F.col("ts") > timestamp_ntz_lit(as_of - max_age))
    stale = (
        entries.filter(~is_fresh)
        .select(ADDRESS, *COORDINATES)
        .toDF(ADDRESS, "old_lat", "old_lng")
    )
    is_unchanged = (F.col("lat") == F.col("old_lat")) & (
        F.col("lng") == F.col("old_lng")
    )
    action = (
        F.when(~is_complete(), "removed")
        .when(is_unchanged, "confirmed")
        .otherwise("updated")
    )
    refresh_ts = F.when(is_complete(), timestamp_ntz_lit(as_of))
    changes = materialize(
        geocoding.resolver(ws)(stale).select(
            ADDRESS, action.alias("action"), refresh_ts.alias("ts"), *COORDINATES
        )
    )
    table.merge(changes.withColumn(DELETED, F.col("action") == "removed"))
    return changes.unionByName(
        entries.filter(is_fresh).withColumn("action", F.lit("kept"))
    )


def evict_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keep_share: float = 0.5,
) -> DataFrame:
    """Apply LRU eviction, retaining ``keep_share`` of the entries (rounded up) as the new ``cache``."""
    ws = Workspace(spark, data_dir, out_dir)
    usage = to_requests(ws.read("address_events"), ADDRESS, {"last_event": F.max("ts")})
    entries = materialize(
        fetch(geocoding.read_cache_entries(ws, "ts"), usage, ADDRESS).select(
            ADDRESS,
            *COORDINATES,
            F.greatest("ts", "last_event").alias("last_used"),
            F.coalesce(EVENT_COUNT, F.lit(0)).alias("uses"),
        )
    )
    with_idle_time = entries.withColumn(
        "idle", timestamp_ntz_lit(EPOCH) - F.col("last_used")
    )
    retained = with_rank(with_idle_time, ["idle", ADDRESS], "rank").filter(
        F.col("rank") < entries.count() * keep_share
    )
    return ws.table("cache").write(retained.select(entries.columns))


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast imported address lists from strings to typed records, flagging failed casts."""
    return records.coerce_fields(
        Workspace(spark, data_dir).read("cache_imports").distinct(), COORDINATES
    )


def warm_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert valid rows from imported address lists into the ``cache`` table, and return the table.

    Imports never overwrite existing entries and are deduplicated to the latest row per address.
    Invalid rows are written to ``quarantine`` with their raw values and a reason.
    """
    ws = Workspace(spark, data_dir, out_dir)
    provenance_cols = {"origin": F.lit("cache"), "row_id": F.lit(None).cast("long")}
    initial_cache = geocoding.read_cache_entries(ws).withColumns(provenance_cols)
    table = ws.keyed_table("cache", initial_cache.schema, [ADDRESS])
    table.seed(initial_cache)

    raw = ws.read("cache_imports").withColumn("raw", F.struct(*COORDINATES))
    error = (
        F.when(F.col(ADDRESS).isNull(), "no_address")
        .when(F.col("failed"), "not_a_number")
        .when(~is_complete(), "missing_coordinate")
        .when(~is_valid_coordinate(), "out_of_range")
    )
    validated = records.coerce_fields(raw, COORDINATES).withColumn(records.ERROR, error)
    valid, invalid = records.quarantine(validated)
    raw_invalid = invalid.select("row_id", ADDRESS, "raw.*", "reason").distinct()
    latest = changelog.latest_by_key(
        valid.select(ADDRESS, *COORDINATES, "row_id"), [ADDRESS], ["row_id"]
    )
    new_entries = fetch(latest, table.read().select(ADDRESS), ADDRESS, "left_anti")
    run_concurrently(
        spark,
        partial(table.merge, new_entries.withColumn("origin", F.lit("import"))),
        partial(ws.table("quarantine").write, raw_invalid),
    )
    return table.read()


def prewarm_top_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, budget: int = 500
) -> DataFrame:
    """Look up the top ``budget`` uncached addresses by event count.

    Returns the selected addresses in order, with the cumulative share of cache misses they cover.
    Successful lookups are written to ``cache_updates``.
    """
    ws = Workspace(spark, data_dir, out_dir)
    uncached = geocoding.find_uncached_addresses(ws).withColumnRenamed(
        EVENT_COUNT, "events"
    )
    sort_order = [F.desc("events"), F.asc(ADDRESS)]
    # This unpartitioned window processes at most `budget` rows.
    running_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    top_addresses = (
        uncached.orderBy(*sort_order)
        .limit(budget)
        .select(
            ADDRESS,
            F.row_number().over(running_window).alias("priority"),
            "events",
            (
                F.sum("events").over(running_window)
                / uncached.agg(F.sum("events")).scalar()
            ).alias("covered_share"),
        )
    )
    resolved = materialize(
        geocoding.resolver(ws)(materialize(top_addresses)).select(
            *top_addresses.columns, *COORDINATES
        )
    )
    ws.table("cache_updates").write(
        resolved.filter(is_complete()).select(ADDRESS, *COORDINATES)
    )
    return resolved


def deduplicate_spellings(entries: DataFrame) -> DataFrame:
    """Return the latest entry per ``norm_key``, breaking ties by smallest address."""
    age = (timestamp_ntz_lit(EPOCH) - F.col("ts")).alias("age")
    has_conflict = (F.min("lat") != F.max("lat")) | (F.min("lng") != F.max("lng"))
    deduplicated = entries.groupBy(normalize_key(ADDRESS).alias("norm_key")).agg(
        F.min(F.struct(age, ADDRESS, "ts", *COORDINATES)).alias("winner"),
        F.count("*").alias("entries"),
        has_conflict.alias("conflicting"),
    )
    return deduplicated.select("norm_key", "winner.*", "entries", "conflicting").drop(
        "age"
    )


def rekey_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the cache with normalized keys, flagging keys with conflicting coordinates."""
    ws = Workspace(spark, data_dir, out_dir)
    return ws.table("cache").write(
        deduplicate_spellings(geocoding.read_cache_entries(ws, "ts"))
    )
