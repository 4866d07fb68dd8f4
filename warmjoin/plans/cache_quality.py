"""Cache data quality reports: history, incorrect entries and duplicate spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin import geocoding
from warmjoin.functions import keys
from warmjoin.functions.coordinates import distance_m, is_valid_coordinate
from warmjoin.operators.changelog import build_validity_periods
from warmjoin.operators.components import connected_components
from warmjoin.operators.enrichment import EVENT_COUNT, to_requests
from warmjoin.operators.lookup import QUERY
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.operators.skew import fetch, join_by_key
from warmjoin.operators.spelling import find_nearest_spelling
from warmjoin.schemas import ADDRESS, COORDINATES
from warmjoin.sources.scratch import materialize
from warmjoin.sources.workspace import Workspace


def cache_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity periods of each address's coordinates from the changelog."""
    return build_validity_periods(
        geocoding.cache_changes(Workspace(spark, data_dir)), ADDRESS, COORDINATES
    )


def cache_drift(
    spark: SparkSession, data_dir: str, *, tolerance_m: float = 100.0
) -> DataFrame:
    """Find entries that are ``impossible``, now ``unknown`` to the provider, or have ``moved``."""
    ws = Workspace(spark, data_dir)
    cached_cols = ("cached_lat", "cached_lng")
    resolved = geocoding.resolver(ws)(
        geocoding.read_cache_entries(ws).toDF(ADDRESS, *cached_cols)
    )
    distance = F.when(
        is_valid_coordinate(*cached_cols) & is_valid_coordinate(),
        distance_m(*cached_cols, *COORDINATES),
    )
    finding = (
        F.when(~is_valid_coordinate(*cached_cols), "impossible")
        .when(~is_valid_coordinate(), "unknown")
        .when(distance > tolerance_m, "moved")
    )
    findings = resolved.select(ADDRESS, *cached_cols, finding, distance)
    return findings.toDF(ADDRESS, *COORDINATES, "finding", "distance_m").filter(
        F.col("finding").isNotNull()
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling in the events to its normalized key, and count the spellings per key."""
    addresses = to_requests(Workspace(spark, data_dir).read("address_events"), ADDRESS)
    norm_key = keys.normalize_key(ADDRESS).alias("norm_key")
    spellings = materialize_if_needed(
        addresses.select(ADDRESS, norm_key, F.col(EVENT_COUNT).alias("events"))
    )
    spelling_counts = spellings.groupBy("norm_key").agg(F.count("*").alias("spellings"))
    return join_by_key(spellings, spelling_counts, "norm_key").select(
        *spellings.columns, "spellings"
    )


def group_same_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entries that are transitively connected by normalized spelling or coordinates.

    The placeholder (0, 0) never counts as a match. Returns each entry with the smallest address in
    its group and the group size.
    """
    return group_places(geocoding.read_cache_entries(Workspace(spark, data_dir)))


def group_places(cache: DataFrame) -> DataFrame:
    """Return the ``canonical_address`` and ``group_size`` of each cache entry."""
    is_placeholder = (F.col("lat") == 0) & (F.col("lng") == 0)
    spelling = keys.normalize_key(ADDRESS).alias("spelling")
    point = F.when(~is_placeholder, F.struct(*COORDINATES)).alias("point")
    entries = materialize_if_needed(cache.select(ADDRESS, spelling, point))
    edges = _build_edges_to_min(entries, "spelling").union(
        _build_edges_to_min(entries, "point")
    )
    roots = connected_components(edges).toDF(ADDRESS, "canonical_address")

    members = fetch(entries.select(ADDRESS), roots, ADDRESS)
    members = members.withColumn(
        "canonical_address", F.coalesce("canonical_address", ADDRESS)
    )
    group_sizes = roots.groupBy("canonical_address").agg(
        (F.count("*") + 1).alias("group_size")
    )
    group_sizes = materialize_if_needed(group_sizes).withColumn(
        "rows", F.col("group_size")
    )
    joined = join_by_key(members, group_sizes, "canonical_address", row_count="rows")
    return joined.select(
        ADDRESS,
        "canonical_address",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_edges_to_min(entries: DataFrame, group_col: str) -> DataFrame:
    """Link each entry to its group's smallest address; one edge per entry connects the whole group."""
    non_null = entries.filter(F.col(group_col).isNotNull()).select(ADDRESS, group_col)
    groups = non_null.groupBy(group_col).agg(
        F.min(ADDRESS).alias("smallest"), F.count("*").alias("members")
    )
    duplicate_groups = groups.filter(F.col("members") > 1).drop("members")
    return join_by_key(non_null, duplicate_groups, group_col, "inner").select(
        ADDRESS, "smallest"
    )


def suggest_cached_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest cached spelling for each address that is unknown to the provider.

    A suggestion must be within two edits and have the same digits, since a different house number
    or postcode is a different place. The search is exact: no address with such a match is missed.
    """
    ws = Workspace(spark, data_dir)
    cache = geocoding.read_cache_entries(ws)
    queries = geocoding.find_uncached_addresses(ws).withColumn(
        QUERY, keys.qualify_query(ADDRESS)
    )
    unmatched = fetch(
        queries, ws.read("gazetteer").select(QUERY).distinct(), QUERY, "left_anti"
    )
    unknown = _block_by_digits(materialize(unmatched.select(ADDRESS)))
    known = join_by_key(
        _block_by_digits(cache),
        unknown.select("block").distinct(),
        "block",
        "left_semi",
    )
    nearest = materialize_if_needed(find_nearest_spelling(unknown, known))
    geocoded = join_by_key(
        nearest, cache.withColumnRenamed(ADDRESS, "suggestion"), "suggestion", "inner"
    )
    return geocoded.select(
        F.col("text").alias(ADDRESS), "suggestion", "distance", *COORDINATES
    )


def _block_by_digits(addresses: DataFrame) -> DataFrame:
    digits = F.regexp_replace(ADDRESS, "[^0-9]+", "").alias("block")
    return addresses.select(digits, F.col(ADDRESS).alias("text")).filter(
        F.col("block") != ""
    )
