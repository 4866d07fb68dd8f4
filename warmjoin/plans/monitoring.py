"""Monitoring reports for lookup requests, responses and provider health."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warmjoin import geocoding
from warmjoin.functions.coordinates import is_complete
from warmjoin.functions.times import truncate_to_day, truncate_to_hour, seconds_between
from warmjoin.operators.lookup import QUERY
from warmjoin.operators.ordered import with_running_aggregate
from warmjoin.operators.parking import with_next_response
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.operators.skew import fetch, join_by_key
from warmjoin.schemas import ADDRESS, COORDINATES
from warmjoin.sources.scratch import materialize
from warmjoin.sources.workspace import Workspace

_HOUR = timedelta(hours=1)
_LATENCY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def _requests(ws: Workspace) -> DataFrame:
    return ws.read("lookup_requests").select(
        "seq", "ts", F.col("record_key").alias(ADDRESS)
    )


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response by its effect, in a ``verdict`` column.

    A response is ``incomplete`` if a coordinate is missing and ``unrequested`` if no event was parked
    for its address before it. Otherwise it is the address's ``first`` accepted response, a ``repeat``
    of the previous one, or ``changed``.
    """
    ws = Workspace(spark, data_dir)
    first_parked = (
        ws.read("pending_log").groupBy(ADDRESS).agg(F.min("ts").alias("asked_ts"))
    )
    responses = materialize_if_needed(
        join_by_key(ws.read("lookup_responses"), first_parked, ADDRESS)
    )
    was_requested = F.coalesce(F.col("ts") > F.col("asked_ts"), F.lit(False))
    accepted_response = F.when(
        is_complete() & was_requested, F.struct("ts", "seq", *COORDINATES)
    )
    previous = F.col("previous")
    verdict = (
        F.when(~is_complete(), "incomplete")
        .when(~was_requested, "unrequested")
        .when(previous.isNull(), "first")
        .when(
            (previous["lat"] == F.col("lat")) & (previous["lng"] == F.col("lng")),
            "repeat",
        )
        .otherwise("changed")
    )
    with_previous = with_running_aggregate(
        responses, ADDRESS, ["ts", "seq"], "previous", F.max, accepted_response
    )
    return with_previous.select("seq", ADDRESS, verdict.alias("verdict"))


def redundant_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redundant lookup requests per day.

    Each request is classified as ``no_key``, ``after_answer``, ``asked_again`` or ``first_time``.
    """
    ws = Workspace(spark, data_dir)
    first_responses = (
        geocoding.read_complete_responses(ws)
        .groupBy(ADDRESS)
        .agg(F.min("ts").alias("answer_ts"))
    )
    daily_key_counts = (
        join_by_key(_requests(ws), first_responses, ADDRESS)
        .groupBy(ADDRESS, truncate_to_day("ts").alias("request_day"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col(ADDRESS).isNull()).alias("no_key"),
            F.count_if(F.col("answer_ts") <= F.col("ts")).alias("after_answer"),
        )
    )
    # There is one row per key and day. If any request on a key's first day is unanswered, so is its first.
    unanswered_count = F.col("requests") - F.col("no_key") - F.col("after_answer")
    is_first_day = F.col("request_day") == F.min("request_day").over(
        Window.partitionBy(ADDRESS)
    )
    classified = daily_key_counts.withColumn(
        "first_time", (is_first_day & (unanswered_count > 0)).cast("long")
    )
    classified = classified.withColumn(
        "asked_again", unanswered_count - F.col("first_time")
    )
    count_cols = ("requests", "no_key", "after_answer", "asked_again", "first_time")
    return classified.groupBy("request_day").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def approx_lookup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles, in seconds from a request to its address's next complete response."""
    ws = Workspace(spark, data_dir)
    keyed_requests = _requests(ws).filter(F.col(ADDRESS).isNotNull())
    matched = with_next_response(
        keyed_requests,
        geocoding.read_complete_responses(ws).drop(*COORDINATES),
        ADDRESS,
    )
    latency_seconds = seconds_between(F.col("ts"), F.col("answer.ts")).cast("double")
    daily_stats = matched.groupBy(truncate_to_day("ts").alias("request_day")).agg(
        F.count("*").alias("requests"),
        F.count("answer").alias("answered"),
        F.percentile_approx(latency_seconds, list(_LATENCY_QUANTILES.values())).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: F.get("quantiles", index) for index, name in enumerate(_LATENCY_QUANTILES)
    }
    return daily_stats.withColumns(quantile_cols).drop("quantiles")


def provider_outages(
    spark: SparkSession, data_dir: str, *, min_failures: int = 2
) -> DataFrame:
    """Find outages: consecutive hours, each with a failure rate above 50% and at least ``min_failures`` failures.

    ``unrecovered`` counts the queries that never succeeded after their last failure in the outage.
    """
    calls = (
        Workspace(spark, data_dir)
        .read("provider_calls")
        .withColumn("hour", truncate_to_hour("ts"))
    )
    outage_hours = materialize(_find_outage_hours(calls, min_failures))
    outages = outage_hours.groupBy("run").agg(
        F.min("hour").alias("start_ts"),
        (F.max("hour") + F.lit(_HOUR)).alias("end_ts"),
        F.sum("calls").alias("calls"),
        F.sum("failed").alias("failed_calls"),
    )
    return outages.join(_count_unrecovered_queries(calls, outage_hours), "run").drop(
        "run"
    )


def _find_outage_hours(calls: DataFrame, min_failures: int) -> DataFrame:
    """Return the hours that meet the outage thresholds. Consecutive hours share a ``run`` id."""
    hourly_counts = calls.groupBy("hour").agg(
        F.count("*").alias("calls"), F.count("error").alias("failed")
    )
    outage_hours = hourly_counts.filter(
        (F.col("failed") >= min_failures) & (F.col("failed") * 2 > F.col("calls"))
    )
    # Gaps and islands: hour minus row number is constant within a run. The window sees one row per hour.
    run_id = F.col("hour") - F.lit(_HOUR) * F.row_number().over(Window.orderBy("hour"))
    return outage_hours.withColumn("run", run_id)


def _count_unrecovered_queries(calls: DataFrame, outage_hours: DataFrame) -> DataFrame:
    """Count, per outage, the queries that never succeeded after their last failure in it."""
    has_failed = F.col("error").isNotNull()
    last_failures = (
        join_by_key(
            calls.filter(has_failed),
            outage_hours.select("hour", "run"),
            "hour",
            "inner",
        )
        .groupBy("run", QUERY)
        .agg(F.max("ts").alias("failed_ts"))
    )
    last_successes = (
        calls.filter(~has_failed).groupBy(QUERY).agg(F.max("ts").alias("success_ts"))
    )
    has_recovered = F.coalesce(F.col("success_ts") > F.col("failed_ts"), F.lit(False))
    failed_queries = fetch(last_failures, last_successes, QUERY)
    return failed_queries.groupBy("run").agg(
        F.count_if(~has_recovered).alias("unrecovered")
    )


def event_lateness(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed_seconds: Sequence[int] = (0, 60, 3600, 86400, 604800)
) -> DataFrame:
    """Count the events that each candidate watermark delay would drop as late.

    An event's lateness is the maximum ``ts`` of all earlier arrivals minus its own ``ts``.
    """
    events = Workspace(spark, data_dir).read("address_events").select("event_id", "ts")
    arrivals = with_running_aggregate(
        events, None, ["event_id"], "latest_before", F.max, F.col("ts")
    )
    lateness = F.col("latest_before") - F.col("ts")
    late_counts = [
        F.struct(
            F.lit(seconds).alias("allowed_seconds"),
            F.count_if(lateness > F.lit(timedelta(seconds=seconds))).alias(
                "late_events"
            ),
        )
        for seconds in allowed_seconds
    ]
    totals = arrivals.agg(
        F.array(*late_counts).alias("counts"), F.count("*").alias("events")
    )
    counts_by_delay = totals.select(F.inline("counts"), "events")
    return counts_by_delay.withColumn(
        "late_share", F.try_divide("late_events", "events")
    ).drop("events")
