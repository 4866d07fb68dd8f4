"""Look up keys in reference tables and parse recorded provider responses.

A *resolver* is the lookup interface used by the rest of the library. It takes a DataFrame with one
row per key and returns the same rows with the value columns and a ``status``. Values are null unless
the status is ``ok``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.functions.coordinates import is_complete
from warmjoin.functions.keys import COUNTRY_SUFFIX, qualify_query, unqualify_query
from warmjoin.operators.skew import fetch
from warmjoin.schemas import ADDRESS, COORDINATES

Resolver = Callable[[DataFrame], DataFrame]

STATUS = "status"
OK = "ok"
NOT_FOUND = "not_found"
INCOMPLETE = "incomplete"
ERROR = "error"

QUERY = "query_text"


def table_resolver(table: DataFrame, key: str) -> Resolver:
    """Create a resolver from a table with one row per key. A match is ``ok`` even if its values are null."""

    def resolve(requests: DataFrame) -> DataFrame:
        joined = fetch(requests, table.withColumn(STATUS, F.lit(OK)), key)
        return joined.withColumn(STATUS, F.coalesce(STATUS, F.lit(NOT_FOUND)))

    return resolve


def gazetteer_resolver(gazetteer: DataFrame, suffix: str = COUNTRY_SUFFIX) -> Resolver:
    """Create a resolver that maps each ``address`` to its first candidate.

    There is no fallback to later candidates if the first is incomplete.
    """

    def resolve(requests: DataFrame) -> DataFrame:
        joined = lookup_join(requests, first_candidate(gazetteer), suffix)
        status = (
            F.when(F.col("pos").isNull(), NOT_FOUND)
            .when(is_complete(), OK)
            .otherwise(INCOMPLETE)
        )
        value_exprs = [
            F.when(is_complete(), F.col(name)).alias(name) for name in COORDINATES
        ]
        return joined.select(*requests.columns, *value_exprs, status.alias(STATUS))

    return resolve


def first_candidate(gazetteer: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each query's candidate with the lowest ``pos``, plus ``extra_aggs`` over all its candidates."""
    coordinate_aggs = [F.min_by(name, "pos").alias(name) for name in COORDINATES]
    return gazetteer.groupBy(QUERY).agg(
        F.min("pos").alias("pos"), *coordinate_aggs, *extra_aggs
    )


def lookup_join(
    requests: DataFrame, lookup_table: DataFrame, suffix: str = COUNTRY_SUFFIX
) -> DataFrame:
    """Left join distinct addresses to a table with one row per ``query_text``."""
    return fetch(
        requests.withColumn(QUERY, qualify_query(ADDRESS, suffix)), lookup_table, QUERY
    )


def parse_replies(calls: DataFrame) -> DataFrame:
    """Flatten nested provider responses to ``address``, ``candidates``, coordinates and ``status``.

    The first candidate's coordinates are passed through unchanged, regardless of status.
    """
    location = F.get("results", 0)["geometry"]["location"]
    flattened = calls.withColumns(
        {
            ADDRESS: unqualify_query(F.col(QUERY)),
            "candidates": F.coalesce(F.array_size("results"), F.lit(0)),
            **{name: location[name] for name in COORDINATES},
        }
    )
    status = (
        F.when(F.col("error").isNotNull(), ERROR)
        .when(F.col("candidates") == 0, NOT_FOUND)
        .when(is_complete(), OK)
        .otherwise(INCOMPLETE)
    )
    return flattened.withColumn(STATUS, status).drop("results")


def split_failures(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lookup results into successes and failures."""
    is_success = F.col(STATUS) == OK
    return results.filter(is_success), results.filter(~is_success)


def to_responses(successes: DataFrame, seq_col: str) -> DataFrame:
    """Convert successful lookups to response log records, keyed by each request's ``record_key``."""
    return successes.select(
        F.col(seq_col).alias("seq"), "ts", "record_key", ADDRESS, *COORDINATES
    )
