"""Incremental enrichment of historical events in scheduled daily runs."""

import math
from datetime import date
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin import geocoding, schemas
from warmjoin.functions.times import truncate_to_day
from warmjoin.operators import enrichment
from warmjoin.operators.changelog import latest_by_key
from warmjoin.schemas import ADDRESS, COORDINATES, COORDINATES_SCHEMA
from warmjoin.sources.daily_table import DAY, DailyTable
from warmjoin.sources.workspace import Workspace


class _DayStatus(NamedTuple):
    date: date
    first_id: int
    last_id: int
    is_current: bool


class _DayOffsetIndex:
    """Tracks each day's offset range in the event log and the high-water mark of its output.

    Parquet scans can skip data by ``event_id``, which follows the file order, but not by ``ts``.
    """

    def __init__(self, ws: Workspace):
        self.spans = ws.log("day_spans", f"{DAY} DATE, first_id BIGINT, last_id BIGINT")
        self.finished = ws.log("finished_days", f"{DAY} DATE, covered_id BIGINT")

    def update(self, events: DataFrame) -> list[_DayStatus]:
        """Index new events and return the status of every day in date order."""
        new_events = events.filter(self.spans.is_newer(F.col("event_id"), "last_id"))
        bounds = F.min("event_id").alias("first_id"), F.max("event_id").alias("last_id")
        self.spans.append(
            new_events.groupBy(DAY).agg(*bounds), self.spans.next_number()
        )

        index_records = self.spans.read().unionByName(
            self.finished.read(), allowMissingColumns=True
        )
        summary = index_records.groupBy(DAY).agg(
            F.min("first_id"), F.max("last_id"), F.max("covered_id")
        )
        days, required_id = [], -math.inf
        for day, first_id, last_id, covered_id in sorted(summary.collect()):
            # A late event also changes the initial cache of every later day.
            required_id = max(required_id, last_id)
            days.append(
                _DayStatus(
                    day,
                    first_id,
                    last_id,
                    covered_id is not None and covered_id >= required_id,
                )
            )
        return days

    def mark_finished(self, first_day: date, last_day: date) -> None:
        """Mark the output for this date range as up to date with all indexed events."""
        offset_ranges = self.spans.read()
        days = (
            offset_ranges.filter(F.col(DAY).between(first_day, last_day))
            .select(DAY)
            .distinct()
        )
        high_water_marks = days.withColumn(
            "covered_id", offset_ranges.agg(F.max("last_id")).scalar()
        )
        self.finished.append(high_water_marks, self.finished.next_number())


def enrich_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Enrich a date range, carrying the cache forward from each day to the next.

    Passing ``first_day`` reprocesses from that day onward and overwrites those partitions. Otherwise
    the job resumes at the first day that is unfinished or has received late events. All days are
    processed in one pass, with the same result as running them sequentially. A run reads only new
    events and the offset range covering its days. Returns the enriched events for the date range.
    """
    ws = Workspace(spark, data_dir, out_dir)
    enriched = DailyTable(spark, ws.path("enriched"), schemas.ENRICHED)
    update_log = ws.log(
        "cache_updates", f"{ADDRESS} STRING, {COORDINATES_SCHEMA}, {DAY} DATE"
    )
    events = ws.read("address_events").withColumn(DAY, truncate_to_day("ts"))
    day_index = _DayOffsetIndex(ws)

    days = [
        day
        for day in day_index.update(events)
        if (first_day or date.min) <= day.date <= (last_day or date.max)
    ]
    if pending := (
        days if first_day else list(dropwhile(lambda day: day.is_current, days))
    ):
        prior_updates = latest_by_key(
            update_log.read().filter(F.col(DAY) < pending[0].date), [ADDRESS], [DAY]
        )
        cache = geocoding.upsert_cache_entries(
            geocoding.read_cache_entries(ws), prior_updates
        )
        in_offset_range = F.col("event_id").between(
            min(day.first_id for day in pending), max(day.last_id for day in pending)
        )
        events = events.filter(
            in_offset_range & F.col(DAY).between(pending[0].date, pending[-1].date)
        )
        result = enrichment.enrich_by_period(
            events, cache, geocoding.resolver(ws), ADDRESS, COORDINATES, DAY
        )
        entries = result.cache_updates.withColumnRenamed(enrichment.FIRST_PERIOD, DAY)
        update_log.append(entries, update_log.next_number())
        enriched.write(result.enriched, [day.date for day in pending])
        day_index.mark_finished(pending[0].date, pending[-1].date)
    stored = enriched.read([day.date for day in days])
    return stored.select("event_id", DAY, ADDRESS, "eventtype", *COORDINATES, "via")
