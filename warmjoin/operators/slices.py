"""Range partitioning of rows into consecutive slices by timestamp or offset."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.functions.times import timestamp_ntz_lit

SLICE = "slice"

Point = int | datetime


def point_literal(point: Point) -> Column:
    """Convert a timestamp or offset to a literal column."""
    return timestamp_ntz_lit(point) if isinstance(point, datetime) else F.lit(point)


def compute_slice_boundaries(
    df: DataFrame, order_col: Column, num_slices: int
) -> list[Point]:
    """Return the inclusive upper bounds of roughly equal-sized slices, or an empty list for empty input."""
    quantiles = [(i + 1) / num_slices for i in range(num_slices)]
    return df.agg(F.percentile_approx(order_col, quantiles)).first()[0] or []


def slice_number(
    order_col: Column, boundaries: Sequence[Point], start_index: int = 0
) -> Column:
    """Count the sorted ``boundaries`` strictly below each row's value, using binary search."""
    if not boundaries:
        return F.lit(start_index)
    mid = len(boundaries) // 2
    lower_half = F.when(
        order_col <= point_literal(boundaries[mid]),
        slice_number(order_col, boundaries[:mid], start_index),
    )
    return lower_half.otherwise(
        slice_number(order_col, boundaries[mid + 1 :], start_index + mid + 1)
    )
