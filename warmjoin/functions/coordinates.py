"""Validation and distance functions for latitudes and longitudes in degrees."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from warmjoin.schemas import COORDINATES

EARTH_RADIUS_M = 6_371_000


def is_complete(value_cols: Sequence[str] = COORDINATES) -> Column:
    """Return true where all value columns are non-null. Only such rows may be cached."""
    return reduce(and_, (F.col(name).isNotNull() for name in value_cols))


def is_valid_coordinate(lat: str = "lat", lng: str = "lng") -> Column:
    """Return true if latitude and longitude are in range, otherwise false (never null)."""
    in_range = F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180)
    return F.coalesce(in_range, F.lit(False))


def distance_m(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.sin(F.radians(F.col(lat2) - F.col(lat1)) / 2)
    lng_term = F.sin(F.radians(F.col(lng2) - F.col(lng1)) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lng_term * lng_term
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
