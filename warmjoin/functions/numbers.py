"""Strict parsing of numeric strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts 'NaN', '1d', '.5' and hexadecimal floats.
_DECIMAL_NUMBER = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null if invalid or not finite."""
    number = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < math.inf, number)
