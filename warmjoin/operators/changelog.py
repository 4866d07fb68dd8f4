"""Build tables from changelogs and compute TTL expiry for their rows."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmjoin.functions.coordinates import is_complete
from warmjoin.functions.times import timestamp_ntz_lit
from warmjoin.operators.ordered import with_neighbour
from warmjoin.operators.sizes import materialize_if_needed

DELETED = "deleted"


def latest_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols``, using map-side aggregation."""
    non_key_cols = [column for column in df.columns if column not in key_cols]
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    latest = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*non_key_cols), sort_key).alias("_latest")
    )
    return latest.select(*key_cols, "_latest.*")


def filter_valid_changes(changelog: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Keep deletes and complete upserts. An upsert with a missing value must not modify the cache."""
    return changelog.filter(F.col(DELETED) | is_complete(value_cols))


def apply_changes(table: DataFrame, changelog: DataFrame, key: str) -> DataFrame:
    """Apply upserts and deletes to the table in ``seq`` order. Only the changelog is aggregated."""
    latest = latest_by_key(changelog, [key], ["seq"])
    unchanged = table.join(latest, key, "left_anti")
    return unchanged.unionByName(latest.filter(~F.col(DELETED)).select(table.columns))


def compact(changelog: DataFrame, key: str, tombstone_cutoff: datetime) -> DataFrame:
    """Keep the latest record per key. Tombstones after the cutoff are retained for lagging consumers."""
    latest = latest_by_key(changelog, [key], ["seq"])
    return latest.filter(
        ~F.col(DELETED) | (F.col("ts") > timestamp_ntz_lit(tombstone_cutoff))
    )


def build_validity_periods(
    changelog: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 periods ``[valid_from, valid_to)`` per key, merging consecutive equal values.

    For changes with the same timestamp, only the last applies. An open period has a null ``valid_to``.
    """
    value = F.when(~F.col(DELETED), F.struct(*value_cols)).alias("value")
    states = latest_by_key(
        changelog.select(key, "ts", "seq", value), [key, "ts"], ["seq"]
    )
    with_previous = with_neighbour(
        materialize_if_needed(states), key, ["ts"], ["value"], "previous"
    )
    transitions = with_previous.filter(
        ~F.col("value").eqNullSafe(F.col("previous.value"))
    )
    with_next = with_neighbour(
        materialize_if_needed(transitions.drop("previous")),
        key,
        ["ts"],
        [],
        "next",
        following=True,
    )
    return with_next.filter(F.col("value").isNotNull()).select(
        key,
        F.col("ts").alias("valid_from"),
        F.col("next.ts").alias("valid_to"),
        "value.*",
    )


def with_expiry(df: DataFrame, ttl: timedelta, as_of: datetime) -> DataFrame:
    """Add ``expires_ts`` and ``state``. A row is live strictly before ``ts`` plus ``ttl``."""
    expires_ts = F.col("ts") + F.lit(ttl)
    state = F.when(timestamp_ntz_lit(as_of) < expires_ts, "live").otherwise("expired")
    return df.withColumns({"expires_ts": expires_ts, "state": state})
