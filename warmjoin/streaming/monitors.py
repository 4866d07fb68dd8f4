"""Running statistics on the event stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warmjoin import geocoding
from warmjoin.functions.times import truncate_to_hour
from warmjoin.operators.skew import fetch
from warmjoin.schemas import ADDRESS
from warmjoin.sources.store import Table
from warmjoin.sources.workspace import Workspace
from warmjoin.streaming.runner import force_state_commit, run_batches

HOURLY_HITS_SCHEMA = "hour_start TIMESTAMP_NTZ, hits BIGINT, misses BIGINT, invalid BIGINT, hit_ratio DOUBLE"
HOT_ADDRESSES_SCHEMA = "address STRING, approx_events BIGINT"

# This many counters keeps a sketch's estimation error below 0.03% of the total row count.
_MAX_TRACKED_ADDRESSES = 10_000
# Distribute input partitions across this many sketches so that no single task merges them all.
_NUM_SKETCHES = 64


def count_hits(
    events: DataFrame,
    cache: DataFrame,
    hourly_stats: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count cache hits, misses and null-address events per hour. Late events are never dropped."""
    cached = cache.select(ADDRESS, F.lit("hits").alias("kind"))
    kinds = ("hits", "misses", "invalid")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to avoid join skew: a hot address contributes only one row per hour.
        counts = fetch(
            batch_df.groupBy(
                ADDRESS, truncate_to_hour("ts").alias("hour_start")
            ).count(),
            cached,
            ADDRESS,
        )
        kind = F.when(F.col(ADDRESS).isNull(), "invalid").otherwise(
            F.coalesce("kind", F.lit("misses"))
        )
        count_cols = [
            F.when(kind == name, F.col("count")).otherwise(0).alias(name)
            for name in kinds
        ]
        batch_counts = counts.select("hour_start", *count_cols)
        previous_totals = hourly_stats.read(batch_id - 1).select(batch_counts.columns)
        totals = (
            batch_counts.union(previous_totals)
            .groupBy("hour_start")
            .agg(*[F.sum(name).alias(name) for name in kinds])
        )
        hit_ratio = F.try_divide("hits", F.col("hits") + F.col("misses"))
        hourly_stats.write(totals.withColumn("hit_ratio", hit_ratio), batch_id)
        hourly_stats.retire(below=batch_id - 1)

    return run_batches(
        events.select(ADDRESS, "ts"), process_batch, checkpoint, interval
    )


def track_hot_addresses(
    events: DataFrame,
    min_share: float,
    report: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a report of addresses whose estimated share of events is at least ``min_share``.

    State is a fixed number of frequent-items sketches, regardless of address cardinality.
    """
    valid_events = events.filter(F.col(ADDRESS).isNotNull())
    max_tracked = F.lit(_MAX_TRACKED_ADDRESSES)
    sketches = valid_events.groupBy(
        (F.spark_partition_id() % _NUM_SKETCHES).alias("lane")
    ).agg(
        F.call_function("approx_top_k_accumulate", F.col(ADDRESS), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("events"),
    )

    def process_batch(partial_sketches: DataFrame, batch_id: int) -> None:
        if report.has(batch_id):
            force_state_commit(partial_sketches)
        combined = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
        # Group by a constant so that empty input yields no rows rather than an empty sketch.
        merged = partial_sketches.groupBy(F.lit("all")).agg(
            combined.alias("sketch"), F.sum("events").alias("events")
        )
        top_k = F.call_function(
            "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
        )
        hot_addresses = merged.select("events", F.inline(top_k)).filter(
            F.col("count") >= F.col("events") * min_share
        )
        report.write(
            hot_addresses.select("item", "count").toDF(ADDRESS, "approx_events"),
            batch_id,
        )
        report.retire(below=batch_id - 1)

    return run_batches(sketches, process_batch, checkpoint, interval, "complete")


def stream_hit_ratio(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the event stream to a static cache and return the stored table of hourly hit ratios.

    Files are processed as they arrive, and late events are counted in their event-time hour.
    """
    ws = Workspace(spark, data_dir, out_dir)
    hourly_stats = ws.table("hours", HOURLY_HITS_SCHEMA)
    count_hits(
        ws.read_stream("address_events"),
        geocoding.read_cache_entries(ws),
        hourly_stats,
        ws.path("checkpoint"),
    )
    return hourly_stats.read()


def approx_hot_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_share: float = 0.0045,
) -> DataFrame:
    """Estimate the most frequent addresses (heavy hitters) in the event stream using bounded memory.

    With the default threshold, all addresses with at least 0.5% of events are reported, and none
    with less than 0.4%.
    """
    ws = Workspace(spark, data_dir, out_dir)
    report = ws.table("hot_addresses", HOT_ADDRESSES_SCHEMA)
    track_hot_addresses(
        ws.read_stream("address_events"), min_share, report, ws.path("checkpoint")
    )
    return report.read()
