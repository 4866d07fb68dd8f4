"""Capacity planning jobs that estimate cache size and lookup cost from the event history."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warmjoin import geocoding
from warmjoin.functions.times import truncate_to_day
from warmjoin.operators.renewals import LIFETIME, find_renewals
from warmjoin.schemas import ADDRESS
from warmjoin.sources.workspace import Workspace

# 2**14 registers: a standard error under 1%, in at most 16 kB per sketch.
_SKETCH_BITS = 14


def cache_warmup_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily growth and best possible hit ratio of an initially empty cache."""
    daily_counts = geocoding.count_daily_events(Workspace(spark, data_dir))
    # In both windows, each partition has only one row per day.
    is_new = F.col("event_day") == F.min("event_day").over(Window.partitionBy(ADDRESS))
    daily_stats = (
        daily_counts.withColumn("is_new", is_new)
        .groupBy("event_day")
        .agg(
            F.sum("count").alias("events"),
            F.count("*").alias("addresses"),
            F.count_if("is_new").alias("new_addresses"),
        )
    )
    return daily_stats.withColumns(
        {
            "cache_entries": F.sum("new_addresses").over(Window.orderBy("event_day")),
            "best_hit_ratio": 1 - F.col("new_addresses") / F.col("events"),
        }
    )


def ttl_tradeoff(
    spark: SparkSession, data_dir: str, *, ttl_hours: Sequence[int] = (1, 24, 168, 720)
) -> DataFrame:
    """Compute the exact number of lookups each candidate cache TTL would have required."""
    events = geocoding.read_events_with_address(Workspace(spark, data_dir))
    lookups = find_renewals(
        events, ADDRESS, "event_id", [timedelta(hours=hours) for hours in ttl_hours]
    )
    count_exprs = [
        F.struct(
            F.lit(hours).alias("ttl_hours"),
            F.count_if(F.col(LIFETIME) == F.lit(timedelta(hours=hours))).alias(
                "lookups"
            ),
        )
        for hours in ttl_hours
    ]
    total_events = events.agg(F.count("*")).scalar()
    lookups_by_ttl = lookups.agg(F.array(*count_exprs).alias("counts")).select(
        F.inline("counts")
    )
    hits = total_events - F.col("lookups")
    return lookups_by_ttl.withColumns(
        {"hits": hits, "hit_ratio": F.try_divide(hits, total_events)}
    )


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct address counts.

    One HyperLogLog sketch per day is stored in ``day_sketches``. Applying ``hll_union_agg`` to any
    date range gives an estimate for that range without rereading the events.
    """
    ws = Workspace(spark, data_dir, out_dir)
    # Hash the addresses first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(ADDRESS), _SKETCH_BITS).alias("sketch")
    events_by_day = geocoding.read_events_with_address(ws).groupBy(
        truncate_to_day("ts").alias("event_day")
    )
    daily_sketches = ws.table("day_sketches").write(
        events_by_day.agg(F.count("*").alias("events"), sketch)
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("event_day"))
    return daily_sketches.select(
        "event_day",
        "events",
        F.hll_sketch_estimate("sketch").alias("day_addresses"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_addresses"),
    )
