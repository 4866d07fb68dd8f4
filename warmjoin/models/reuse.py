"""Predict which addresses will be reused."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin import geocoding
from warmjoin.functions.times import truncate_to_day
from warmjoin.models.logistic import Logistic
from warmjoin.schemas import ADDRESS
from warmjoin.sources.scratch import materialize
from warmjoin.sources.workspace import Workspace

_FEATURES = ("log_events", "log_days", "recent_days", "log_idle_days", "is_tidy")

# Matches only the format "Street 12, 54300 Town". Nonstandard variants of an address rarely recur.
_WELL_FORMED_ADDRESS_PATTERN = (
    r"\A\p{Lu}\p{Ll}[\p{L} -]*\p{L} [0-9]+[a-z]?, [0-9]{5} \p{Lu}\p{Ll}+\z"
)


def predict_address_reuse(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = date(2024, 4, 24),
    horizon_days: int = 7
) -> DataFrame:
    """Predict whether each address seen before ``as_of`` recurs within ``horizon_days``.

    The model trains on historical data only, with the cutoff shifted back by one horizon. Returns
    each address with ``past_events``, the ``reused`` label and the predicted ``probability``.
    """
    events = geocoding.read_events_with_address(Workspace(spark, data_dir))
    day_offset = F.datediff(truncate_to_day("ts"), F.lit(as_of)).alias("day")
    daily_counts = materialize(events.groupBy(ADDRESS, day_offset).count())

    train_df = materialize(
        _build_address_profiles(
            daily_counts.filter(F.col("day") < 0), -horizon_days, horizon_days
        )
    )
    probability = (
        Logistic.fit(train_df, _FEATURES, "reused").probability().alias("probability")
    )
    return _build_address_profiles(daily_counts, 0, horizon_days).select(
        ADDRESS, "past_events", "reused", probability
    )


def _build_address_profiles(
    daily_counts: DataFrame, cutoff_day: int, horizon_days: int
) -> DataFrame:
    """Build pre-cutoff features and the reuse label for each address seen before ``cutoff_day``."""
    age_days = cutoff_day - F.col("day")
    is_past = age_days > 0
    profiles = daily_counts.groupBy(ADDRESS).agg(
        F.sum(F.when(is_past, F.col("count"))).alias("past_events"),
        F.log(F.count_if(is_past)).alias("log_days"),
        F.log1p(F.count_if(is_past & (age_days <= horizon_days))).alias("recent_days"),
        F.log(F.min(F.when(is_past, age_days))).alias("log_idle_days"),
        F.bool_or(~is_past & (age_days > -horizon_days)).alias("reused"),
    )
    return profiles.filter(F.col("past_events").isNotNull()).withColumns(
        {
            "log_events": F.log("past_events"),
            "is_tidy": F.col(ADDRESS)
            .rlike(_WELL_FORMED_ADDRESS_PATTERN)
            .cast("double"),
        }
    )
