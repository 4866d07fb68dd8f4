"""Cache lookups. A cache has one row per key, and all non-key columns are values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warmjoin.operators.changelog import DELETED
from warmjoin.operators.ordered import join_as_of
from warmjoin.operators.skew import join_by_key
from warmjoin.schemas import as_struct

HIT = "hit"


def cache_probe(events: DataFrame, cache: DataFrame, key: str) -> DataFrame:
    """Left join events to the cache, adding the cached values and a ``hit`` flag.

    The cache is broadcast only if it is small; otherwise the join is partitioned and salted.
    """
    joined = join_by_key(events, cache.withColumn(HIT, F.lit(True)), key)
    value_cols = [column for column in cache.columns if column != key]
    return joined.select(
        *events.columns, *value_cols, F.col(HIT).isNotNull().alias(HIT)
    )


def cache_hits(events: DataFrame, cache: DataFrame, key: str) -> DataFrame:
    """Return events whose key is cached, enriched with the cached values."""
    value_cols = [column for column in cache.columns if column != key]
    return join_by_key(events, cache, key, "inner").select(*events.columns, *value_cols)


def filter_misses(events: DataFrame, cache: DataFrame, key: str) -> DataFrame:
    """Return events with a non-null key that is not in the cache."""
    keyed_events = events.filter(F.col(key).isNotNull())
    return join_by_key(keyed_events, cache.select(key), key, "left_anti").select(
        events.columns
    )


def to_pending(misses: DataFrame, value_schema: StructType | str) -> DataFrame:
    """Add null value columns so that misses match the enriched event schema."""
    return misses.withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in as_struct(value_schema)}
    )


def probe_as_of(
    events: DataFrame,
    changelog: DataFrame,
    key: str,
    value_cols: Sequence[str],
    event_id: str,
) -> DataFrame:
    """Add ``entry``: the ``ts``, ``seq`` and values cached as of the event time, or null."""
    changes = changelog.select(key, "ts", "seq", DELETED, *value_cols)
    joined = join_as_of(events, changes, key, event_id, "entry")
    entry = F.col("entry")
    return joined.withColumn(
        "entry", F.when(~entry[DELETED], entry.dropFields(DELETED))
    )
