"""Jobs that expose the output of each pipeline stage, for tracing events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin import geocoding, schemas
from warmjoin.functions import keys
from warmjoin.operators import enrichment, lookup, probe, records
from warmjoin.operators.enrichment import EVENT_COUNT
from warmjoin.operators.skew import join_by_key
from warmjoin.schemas import ADDRESS, COORDINATES, EVENT_FIELDS
from warmjoin.sources.workspace import Workspace


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each input line into a typed record, setting ``error`` on invalid lines."""
    lines = Workspace(spark, data_dir).read("event_lines")
    return records.decode_records(lines, "line", EVENT_FIELDS).drop("line")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected from the three raw inputs, with their log position and ``reason``."""
    ws = Workspace(spark, data_dir)
    _, invalid_lines = records.quarantine(
        records.decode_records(ws.read("event_lines"), "line", EVENT_FIELDS)
    )
    _, invalid_requests = records.quarantine(
        records.decode_requests(ws.read("lookup_requests"))
    )
    invalid_events = ws.read("address_events").filter(F.col(ADDRESS).isNull())
    return (
        invalid_requests.select(
            F.lit("lookup_requests").alias("log_name"), "seq", "ts", "reason"
        )
        .union(invalid_lines.select(F.lit("event_lines"), "line_id", "ts", "reason"))
        .union(
            invalid_events.select(
                F.lit("address_events"), "event_id", "ts", F.lit("no_address")
            )
        )
    )


def key_by(
    spark: SparkSession, data_dir: str, *, normalized: bool = False
) -> DataFrame:
    """Return each event that has an address, with its cache join key in ``record_key``."""
    key = keys.normalize_key(ADDRESS) if normalized else F.col(ADDRESS)
    return records.key_by(
        geocoding.read_events_with_address(Workspace(spark, data_dir)), key
    )


def cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose address is cached."""
    ws = Workspace(spark, data_dir)
    return probe.cache_hits(
        ws.read("address_events"), geocoding.read_cache_entries(ws), ADDRESS
    )


def filter_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose address is not cached."""
    ws = Workspace(spark, data_dir)
    return probe.filter_misses(
        ws.read("address_events"), geocoding.read_cache_entries(ws), ADDRESS
    )


def to_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cache misses to pending records with null coordinates."""
    return probe.to_pending(filter_misses(spark, data_dir), schemas.COORDINATES_SCHEMA)


def to_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lookup request per uncached address, with its pending event count."""
    return geocoding.find_uncached_addresses(Workspace(spark, data_dir))


def qualify_query(
    spark: SparkSession, data_dir: str, *, suffix: str = keys.COUNTRY_SUFFIX
) -> DataFrame:
    """Return the exact query text sent to the provider for each uncached address."""
    query = keys.qualify_query(ADDRESS, suffix)
    return to_requests(spark, data_dir).select(ADDRESS, query.alias(lookup.QUERY))


def to_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response for each logged request that the gazetteer resolves, keeping the request's key."""
    ws = Workspace(spark, data_dir)
    valid_requests, _ = records.quarantine(
        records.decode_requests(ws.read("lookup_requests"))
    )
    resolved, _ = lookup.split_failures(
        geocoding.resolver(ws)(valid_requests.select(ADDRESS).distinct())
    )
    return lookup.to_responses(
        join_by_key(valid_requests, resolved, ADDRESS, "inner"), "seq"
    )


def merge_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine cache hits and lookup results, returning each address with its ``outcome`` and event count."""
    ws = Workspace(spark, data_dir)
    results = geocoding.answer(
        ws, enrichment.to_requests(ws.read("address_events"), ADDRESS)
    )
    return results.select(ADDRESS, EVENT_COUNT, *COORDINATES, enrichment.OUTCOME)


def project_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run enrichment: return every event with its coordinates and ``outcome`` without writing tables."""
    ws = Workspace(spark, data_dir)
    return geocoding.locate(ws, ws.read("address_events")).events


def append_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append cache hits to the ``enriched`` log before any lookup, and return the log."""
    log = Workspace(spark, data_dir, out_dir).log("enriched")
    log.append_missing(
        cache_hits(spark, data_dir).withColumn("via", F.lit(enrichment.CACHE)),
        "event_id",
    )
    return log.read()
