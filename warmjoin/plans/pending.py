"""Jobs that manage pending events, which are parked until their coordinates arrive."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warmjoin import geocoding
from warmjoin.functions.coordinates import is_complete
from warmjoin.functions.times import truncate_to_hour, seconds_between
from warmjoin.operators import enrichment, parking
from warmjoin.operators.changelog import DELETED
from warmjoin.schemas import ADDRESS, COORDINATES, COORDINATES_SCHEMA, PENDING
from warmjoin.sources.scratch import materialize
from warmjoin.sources.store import write_split
from warmjoin.sources.workspace import Workspace


def resolve_pending(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each complete response to the latest preceding pending event for its address, and release it.

    Appends the releases to the ``enriched`` and ``cache_changes`` logs, skipping responses that are
    already logged. Returns all releases so far.
    """
    ws = Workspace(spark, data_dir, out_dir)
    matched = parking.resolve_pending(
        geocoding.read_complete_responses(ws), ws.read("pending_log"), ADDRESS
    )
    releases = matched.select(
        F.col("seq").alias("response_seq"),
        F.col("parked.seq").alias("pending_seq"),
        "ts",
        ADDRESS,
        "parked.eventtype",
        *COORDINATES,
    )
    enriched_log = ws.log("enriched", releases.schema)
    enriched_log.append_missing(releases, "response_seq")
    changes = enriched_log.read().select(
        F.col("response_seq").alias("seq"), "ts", ADDRESS, *COORDINATES
    )
    ws.log("cache_changes").append_missing(
        changes.withColumn(DELETED, F.lit(False)), "seq"
    )
    return enriched_log.read().drop("ts")


def clear_resolved(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove resolved events from the ``pending`` table and return the remaining rows.

    The table is initialized from the pending log.
    """
    ws = Workspace(spark, data_dir, out_dir)
    table = ws.table("pending")
    table.write(ws.read("pending_log"), version=0)
    return table.write(
        parking.clear_resolved(
            table.read(), geocoding.read_complete_responses(ws), ADDRESS
        )
    )


def expire_pending(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    timeout: timedelta = timedelta(days=7),
    as_of: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Write timed-out pending events to the ``expired`` table and the rest to ``pending``.

    Returns their union. ``request_again`` flags addresses that have no pending events left.
    """
    ws = Workspace(spark, data_dir, out_dir)
    classified = parking.expire_pending(ws.read("pending_log"), ADDRESS, timeout, as_of)
    outputs = write_split(
        classified,
        F.col("state"),
        {"expired": ws.table("expired"), "live": ws.table("pending")},
    )
    return outputs["live"].union(outputs["expired"])


def redrive_pending(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retry the lookups for pending events that no response resolved.

    Events that now resolve are appended to the ``enriched`` log and their addresses to
    ``cache_updates``; the rest stay in the ``pending`` table. A later run retries those, along
    with any new ones. Returns each stuck event as ``released`` or ``failed``.
    """
    ws = Workspace(spark, data_dir, out_dir)
    enriched_log = ws.log(
        "enriched", f"{PENDING}, {COORDINATES_SCHEMA}, outcome STRING"
    )
    cache_log = ws.log("cache_updates", f"{ADDRESS} STRING, {COORDINATES_SCHEMA}")
    unresolved = parking.clear_resolved(
        ws.read("pending_log"), geocoding.read_complete_responses(ws), ADDRESS
    )
    events_to_retry = materialize(
        unresolved.join(enriched_log.read(), "seq", "left_anti")
    )
    result = enrichment.enrich(
        events_to_retry, cache_log.read(), geocoding.resolver(ws), ADDRESS, COORDINATES
    )
    # Write the cache entries first, because released events are never reprocessed.
    cache_log.append_missing(result.cache_updates, ADDRESS)
    events = result.events.withColumn(
        "outcome", F.when(is_complete(), "released").otherwise("failed")
    )
    outputs = write_split(
        events,
        F.col("outcome"),
        {"released": enriched_log, "failed": ws.table("pending")},
    )
    return enriched_log.read().union(outputs["failed"]).drop("ts")


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events parked, released and still pending in each hour."""
    ws = Workspace(spark, data_dir)
    timing_cols = ["seq", "ts", ADDRESS]
    intervals = parking.with_next_response(
        ws.read("pending_log").select(timing_cols),
        geocoding.read_complete_responses(ws).select(timing_cols),
        ADDRESS,
    )
    return hourly_backlog(intervals, parked_ts="ts", released_ts="answer.ts")


def hourly_backlog(intervals: DataFrame, parked_ts: str, released_ts: str) -> DataFrame:
    """Count the wait intervals started, ended and still open per hour. An interval with a null end stays open."""
    transitions = intervals.select(
        truncate_to_hour(parked_ts).alias("parked"),
        truncate_to_hour(released_ts).alias("released"),
    )
    hourly_counts = (
        transitions.unpivot([], transitions.columns, "move", "hour")
        .filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            *[
                F.count_if(F.col("move") == name).alias(name)
                for name in transitions.columns
            ]
        )
    )
    # With one row per hour, an unpartitioned window is enough. Each row also gap-fills the empty hours after it.
    hour_window = Window.orderBy("hour")
    one_hour = F.lit(timedelta(hours=1))
    hours_covered = F.coalesce(
        seconds_between(F.col("hour"), F.lead("hour").over(hour_window)) / 3600,
        F.lit(1),
    )
    spans = hourly_counts.withColumns(
        {
            "backlog": F.sum(F.col("parked") - F.col("released")).over(hour_window),
            "offsets": F.sequence(F.lit(0), hours_covered.cast("int") - 1),
        }
    )
    return spans.withColumn("offset", F.explode("offsets")).select(
        (F.col("hour") + one_hour * F.col("offset")).alias("hour_start"),
        *[
            F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
            for name in transitions.columns
        ],
        "backlog",
    )
