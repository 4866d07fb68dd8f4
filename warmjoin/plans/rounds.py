"""Jobs that enrich events with coordinates in a single batch run."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin import geocoding
from warmjoin.functions.coordinates import is_valid_coordinate
from warmjoin.functions.keys import normalize_key
from warmjoin.operators import enrichment, records
from warmjoin.operators.enrichment import Enrichment
from warmjoin.operators.expiring import enrich_expiring
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.operators.skew import fetch
from warmjoin.plans.cache_upkeep import deduplicate_spellings
from warmjoin.schemas import ADDRESS, COORDINATES, EVENT_FIELDS
from warmjoin.sources.scratch import materialize
from warmjoin.sources.store import run_concurrently, write_split
from warmjoin.sources.workspace import Workspace


def store_outcomes(ws: Workspace, events: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the ``enriched``, ``pending`` and ``quarantine`` tables in one pass over the events."""
    tables = {name: ws.table(name) for name in ("quarantine", "pending", "enriched")}
    return write_split(events, enrichment.output_route(), tables)


def _store_round(ws: Workspace, result: Enrichment) -> dict[str, DataFrame]:
    outputs, _ = run_concurrently(
        ws.spark,
        partial(store_outcomes, ws, result.events),
        partial(ws.table("cache_updates").write, result.cache_updates),
    )
    return outputs


def enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    earlier_runs: Sequence[str] = (),
) -> DataFrame:
    """Enrich events with coordinates, looking up only uncached addresses.

    Each event is written exactly once: to ``enriched``, to ``pending`` if its lookup failed, or to
    ``quarantine`` if it has no address. New cache entries go to ``cache_updates``; a later run can
    reuse them by listing this output directory in ``earlier_runs``. Returns the enriched events.
    """
    ws = Workspace(spark, data_dir, out_dir)
    result = geocoding.locate(ws, ws.read("address_events"), earlier_runs)
    return enrichment.filter_enriched(_store_round(ws, result)["enriched"]).drop("ts")


def enrich_from_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON lines and enrich the valid records. Returns the ``outcome`` of every line.

    Writes the same tables as :func:`enrich`; quarantined lines keep their raw text and rejection reason.
    """
    ws = Workspace(spark, data_dir, out_dir)
    decoded = records.decode_records(ws.read("event_lines"), "line", EVENT_FIELDS)
    invalid_line = F.when(F.col(records.ERROR).isNotNull(), F.col("line"))
    events = materialize(
        decoded.withColumn("line", invalid_line).withColumnRenamed(
            records.ERROR, "reason"
        )
    )
    outcomes = reduce(
        DataFrame.unionByName, _store_round(ws, geocoding.locate(ws, events)).values()
    )
    return outcomes.select("line_id", *EVENT_FIELDS, *COORDINATES, enrichment.OUTCOME)


def enrich_normalized(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich on normalized keys, so addresses that differ only in case or whitespace share a lookup.

    The provider is queried with the spelling that arrived first. Returns the enriched events.
    """
    ws = Workspace(spark, data_dir, out_dir)
    events = ws.read("address_events")
    cache = deduplicate_spellings(geocoding.read_cache_entries(ws, "ts"))

    # Enrich the distinct spellings, so each is normalized only once.
    spellings = enrichment.to_requests(events, ADDRESS, {"event_id": F.min("event_id")})
    spellings = materialize(
        records.key_by(spellings, normalize_key(ADDRESS), "norm_key")
    )
    first_spelling = {ADDRESS: F.min_by(ADDRESS, "event_id")}
    result = enrichment.enrich(
        spellings,
        cache,
        geocoding.resolver(ws),
        "norm_key",
        COORDINATES,
        first_spelling,
    )

    value_cols = ["norm_key", *COORDINATES]
    outcomes = enrichment.project_enriched(
        events, materialize_if_needed(result.events), ADDRESS, value_cols
    )
    enriched = enrichment.filter_enriched(
        _store_round(ws, Enrichment(outcomes, result.answers))["enriched"]
    )
    return enriched.select(
        "event_id", ADDRESS, "norm_key", "eventtype", *COORDINATES, "via"
    )


def enrich_with_ttl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lifetime: timedelta = timedelta(days=7),
) -> DataFrame:
    """Enrich events from a TTL cache. The first event after an entry expires refreshes it.

    Returns each event that has an address, with ``via`` (cache, lookup or failed) and the timestamp
    of the entry it used or created. The final entries are written to the ``cache`` table.
    """
    ws = Workspace(spark, data_dir, out_dir)
    events = geocoding.read_events_with_address(ws)
    initial_cache = geocoding.read_cache_entries(ws, "ts")
    enriched, final_cache = enrich_expiring(
        events, initial_cache, geocoding.resolver(ws), lifetime
    )
    ws.table("cache").write(final_cache)
    return enriched.drop("ts")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each of the six enrichment stages, for monitoring."""
    ws = Workspace(spark, data_dir)
    requests = enrichment.to_requests(ws.read("address_events"), ADDRESS)
    return enrichment.stage_counts(geocoding.answer(ws, requests))


def enriched_grid_counts(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 8
) -> DataFrame:
    """Count enriched events and distinct addresses by day and grid cell.

    Events are pre-aggregated by address and day to avoid an event-level join.
    """
    ws = Workspace(spark, data_dir)
    daily_counts = materialize(geocoding.count_daily_events(ws))
    geocoded_addresses = geocoding.answer(
        ws, daily_counts.select(ADDRESS).distinct()
    ).filter(is_valid_coordinate())
    cell_cols = [
        F.floor(F.col(c) * cells_per_degree).cast("int").alias(f"cell_{c}")
        for c in COORDINATES
    ]
    return (
        fetch(daily_counts, geocoded_addresses, ADDRESS, "inner")
        .groupBy("event_day", *cell_cols)
        .agg(F.sum("count").alias("events"), F.count("*").alias("addresses"))
    )
