"""Forecasting the number of lookup requests per hour."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warmjoin.functions.times import (
    truncate_to_day,
    truncate_to_hour,
    timestamp_ntz_lit,
)
from warmjoin.sources.scratch import materialize
from warmjoin.sources.workspace import Workspace

# Demand falls as the cache warms up, so daily volume is estimated from the last week only.
_LOOKBACK_PERIOD = timedelta(days=7)


def forecast_lookup_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    train_from: date = date(2024, 4, 1),
    forecast_from: date = date(2024, 4, 24),
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast hourly requests starting at ``forecast_from``, using only earlier data.

    Returns one row per hour with the actual ``requests`` and the ``forecast``.
    """
    requests = Workspace(spark, data_dir).read("lookup_requests")
    hourly_counts = materialize(
        count_hourly_requests(
            requests, train_from, forecast_from + timedelta(days=horizon_days)
        )
    )
    return forecast_hours(hourly_counts, forecast_from)


def count_hourly_requests(requests: DataFrame, start: date, end: date) -> DataFrame:
    """Count ``requests`` per hour from ``start`` to ``end`` (exclusive), filling missing hours with zero."""
    counts = requests.groupBy(truncate_to_hour("ts").alias("hour_start")).agg(
        F.count("*").alias("requests")
    )
    hour_start = timestamp_ntz_lit(datetime.combine(start, time.min)) + F.lit(
        timedelta(hours=1)
    ) * F.col("id")
    calendar = requests.sparkSession.range(24 * (end - start).days, numPartitions=1)
    return (
        calendar.select(hour_start.alias("hour_start"))
        .join(counts, "hour_start", "left")
        .fillna(0)
    )


def forecast_hours(hourly_counts: DataFrame, forecast_from: date) -> DataFrame:
    """Forecast the hours on or after ``forecast_from`` from the earlier rows of ``hourly_counts``.

    Each forecast is the daily volume times the hour's average share of a day. Daily volume is the
    median over recent weekdays or weekend days, which makes it robust to a single traffic spike.
    """
    is_weekend = F.weekday("hour_start") >= 5
    hourly_counts = hourly_counts.withColumns(
        {
            "day": truncate_to_day("hour_start"),
            "hour": F.hour("hour_start"),
            "is_weekend": is_weekend,
        }
    )
    history_df = hourly_counts.filter(F.col("day") < forecast_from)
    history_df = history_df.withColumn(
        "volume", F.sum("requests").over(Window.partitionBy("day"))
    )

    recent_df = history_df.filter(F.col("day") >= forecast_from - _LOOKBACK_PERIOD)
    daily_volumes = recent_df.groupBy("is_weekend").agg(
        F.median("volume").alias("volume")
    )
    # Each hour also counts towards its two neighbours, which smooths the profile.
    smoothing_hours = F.explode(
        F.array(*[(F.col("hour") + offset) % 24 for offset in (23, 0, 1)])
    ).alias("hour")
    shares = history_df.select(
        smoothing_hours, F.try_divide("requests", "volume").alias("share")
    )
    hourly_profile = shares.groupBy("hour").agg(F.avg("share").alias("share"))

    future_df = hourly_counts.filter(F.col("day") >= forecast_from)
    future_df = future_df.join(daily_volumes, "is_weekend", "left").join(
        hourly_profile, "hour", "left"
    )
    forecast = F.coalesce(F.col("volume") * F.col("share"), F.lit(0.0))
    return future_df.select("hour_start", "requests", forecast.alias("forecast"))
