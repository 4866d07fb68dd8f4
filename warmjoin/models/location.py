"""Estimate coordinates for addresses that have not been geocoded yet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin import geocoding
from warmjoin.functions import addresses
from warmjoin.functions.coordinates import is_valid_coordinate
from warmjoin.operators.skew import join_by_key
from warmjoin.schemas import ADDRESS, COORDINATES
from warmjoin.sources.scratch import materialize
from warmjoin.sources.workspace import Workspace

# Approximate centre of Germany, used as the fallback when the cache is empty.
_COUNTRY_CENTRE = {"lat": 51.16, "lng": 10.45}
_MEDIAN_ACCURACY = 1000


def _extract_areas(address_col: str) -> Column:
    """Return a normalized address's area keys, most specific first, with null where a component is missing."""
    street = addresses.extract_street(address_col)
    postcode = addresses.extract_postcode(address_col)
    town = addresses.extract_town(address_col)
    street_keys = [
        F.concat(street, F.lit("|"), district) for district in (postcode, town)
    ]
    return F.array(*street_keys, postcode, town, F.lit("*"))


def _explode_areas(df: DataFrame) -> DataFrame:
    areas_df = df.withColumn("plain", addresses.simplify_address(ADDRESS))
    areas_df = areas_df.select(
        *df.columns, F.posexplode(_extract_areas("plain")).alias("level", "area")
    )
    return areas_df.filter(F.col("area").isNotNull())


def estimate(addresses_df: DataFrame, cache: DataFrame) -> DataFrame:
    """Assign each distinct address the centre of the most specific area it shares with cached addresses.

    The centre is the median of the cached coordinates, which makes it robust to outliers.
    """
    valid_entries = cache.filter(
        is_valid_coordinate() & ((F.col("lat") != 0) | (F.col("lng") != 0))
    )
    medians = [
        F.percentile_approx(name, 0.5, _MEDIAN_ACCURACY).alias(name)
        for name in COORDINATES
    ]
    centres = materialize(_explode_areas(valid_entries).groupBy("area").agg(*medians))

    matched_level = F.when(F.col("lat").isNotNull(), F.col("level"))
    estimate_cols = [
        F.coalesce(F.min_by(name, matched_level), F.lit(_COUNTRY_CENTRE[name])).alias(
            f"est_{name}"
        )
        for name in COORDINATES
    ]
    return (
        join_by_key(_explode_areas(addresses_df.select(ADDRESS)), centres, "area")
        .groupBy(ADDRESS)
        .agg(*estimate_cols)
    )


def estimate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coordinates for every uncached address from its text and the cached addresses.

    The gazetteer's coordinates are included as ``true_lat`` and ``true_lng`` for evaluation
    only. Nothing is written, so estimates never end up in the cache.
    """
    ws = Workspace(spark, data_dir)
    estimates = estimate(
        geocoding.find_uncached_addresses(ws), geocoding.read_cache_entries(ws)
    )
    resolved_df = geocoding.resolver(ws)(estimates)
    return resolved_df.select(
        *estimates.columns, *[F.col(name).alias(f"true_{name}") for name in COORDINATES]
    )
