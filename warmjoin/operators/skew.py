"""Joins that handle heavily skewed join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin.functions.keys import compute_shard_id
from warmjoin.operators.sizes import (
    fits_in_memory,
    has_small_input,
    task_count,
    should_broadcast,
)
from warmjoin.session import current_stream_id, shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.warmjoin.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Maximum number of hot keys to salt, per shuffle partition. Any key beyond this limit has less than
# half the rows of an average partition, so it is shuffled like a regular key.
_HOT_KEYS_PER_PARTITION = 2

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_HITS = 200
SALT = "_salt"
_WANTED = "_wanted"


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is salted across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def sample_fraction(min_rows: int) -> float:
    """Return the sampling fraction needed to estimate group sizes of at least ``min_rows``."""
    return min(1.0, _SAMPLE_HITS / min_rows)


def detect_hot_keys(
    rows: DataFrame, key: str, min_rows: int | None = None
) -> Column | None:
    """Return a predicate for keys with roughly ``min_rows`` rows or more, or None if there are none.

    Key counts are estimated from a sample. This affects only partitioning, never the results.
    """
    if has_small_input(rows):
        return None
    min_rows = min_rows or hot_key_threshold(rows.sparkSession)
    fraction = sample_fraction(min_rows)
    counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    return _top_keys_predicate(counts, key, "count", min_rows * fraction)


def _top_keys_predicate(
    counts: DataFrame, key: str, count_col: str, threshold: float
) -> Column | None:
    hot_keys = counts.filter(F.col(count_col) >= threshold).select(
        F.xxhash64(key).alias("hash"), count_col
    )
    max_keys = _HOT_KEYS_PER_PARTITION * shuffle_partitions(counts.sparkSession)
    top_keys = hot_keys.orderBy(F.desc(count_col)).limit(max_keys).collect()
    return F.xxhash64(key).isin([row["hash"] for row in top_keys]) if top_keys else None


def _is_small_key_set(keys: DataFrame, key: str) -> bool:
    return has_small_input(keys) or fits_in_memory(keys.select(key))


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter out nearly all unmatched ``rows`` at scan time if ``keys`` is small.

    Only a four-byte hash is broadcast per key. Rows with equal keys are kept or dropped together.
    """
    if not _is_small_key_set(keys, key):
        return rows
    key_hash = F.hash(_widen_key(rows, keys, key))
    return rows.join(
        F.broadcast(keys.select(key_hash.alias(_WANTED))),
        key_hash == F.col(_WANTED),
        "semi",
    )


def keep_matching(
    rows: DataFrame, keys: DataFrame, key: str, skewed: bool = True
) -> DataFrame:
    """Semi-join ``rows`` to the distinct ``keys``; may also keep all rows of a few false-positive keys."""
    if _is_small_key_set(keys, key):
        return prefilter_by_keys(rows, keys, key)
    return (join_by_key if skewed else fetch)(rows, keys.select(key), key, "left_semi")


def disable_streaming_broadcast(table: DataFrame) -> DataFrame:
    """Prevent Spark from rebroadcasting this side of a join in every micro-batch."""
    return table.hint("merge") if current_stream_id(table.sparkSession) else table


def fetch(keys: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join rows without hot keys, such as distinct requests, to a table with one row per key.

    A small table is broadcast. For a small key set, :func:`prefilter_by_keys` filters a large table at
    scan time, which Spark cannot do itself for the outer side of a join. Otherwise both are shuffled.
    """
    if should_broadcast(table, keys):
        return keys.join(F.broadcast(table), key, how)
    if not has_small_input(table):
        table = prefilter_by_keys(table, keys, key)
    return keys.join(disable_streaming_broadcast(table), key, how)


def join_by_key(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    row_count: str | None = None,
) -> DataFrame:
    """Join arbitrarily skewed ``rows`` to a table with one or a few rows per key.

    When neither side is small, rows with hot or null keys are salted across all tasks, and the
    matching table rows are replicated to each task. Detecting hot keys takes an extra pass over
    ``rows``, unless ``row_count`` names a table column with the row count of every frequent key.
    In that case, filter the table after the join, not before. ``how`` is inner, left, left_semi
    or left_anti.
    """
    return join_salted(rows, table, key, how, row_count).drop(SALT)


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    row_count: str | None = None,
    together: str | None = None,
) -> DataFrame:
    """Join like :func:`join_by_key`, but keep the :data:`SALT` column.

    Rows with the same ``key`` and ``together`` values get the same salt, so grouping the result
    by these three columns needs no additional shuffle.
    """
    rows, table = _align_key_types(rows, table, key)
    lookup = table.drop(row_count) if row_count else table
    if has_small_input(rows) or should_broadcast(lookup, rows):
        return fetch(rows, lookup, key, how).withColumn(SALT, F.lit(0))

    spark = rows.sparkSession
    is_hot = (
        _top_keys_predicate(table, key, row_count, hot_key_threshold(spark))
        if row_count
        else detect_hot_keys(rows, key)
    )
    needs_salting = (
        F.col(key).isNull() if is_hot is None else F.col(key).isNull() | is_hot
    )
    num_tasks = task_count(rows.select(key).union(lookup.select(key)))
    default_salt = compute_shard_id(key, num_tasks)
    skew_salt = (
        compute_shard_id(together, num_tasks)
        if together
        else _deterministic_salt(rows, num_tasks)
    )
    salted = rows.withColumn(
        SALT, F.when(needs_salting, skew_salt).otherwise(default_salt)
    )
    salts = F.when(needs_salting, F.sequence(F.lit(0), F.lit(num_tasks - 1))).otherwise(
        F.array(default_salt)
    )
    replicated = lookup.withColumn(SALT, F.explode(salts))
    if is_hot is not None:
        # Hash partitioning would give some tasks several salts of a hot key and others none.
        salted = salted.repartitionById(num_tasks, SALT)
        replicated = replicated.repartitionById(num_tasks, SALT)
    if fits_in_memory(lookup, parts=num_tasks):
        # A shuffle hash join avoids sorting the rows.
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, [key, SALT], how)


def _widen_key(rows: DataFrame, table: DataFrame, key: str) -> Column:
    """Cast the join key to the wider type, since equal values of different types hash differently."""
    return F.col(key).cast(
        rows.select(key).union(table.select(key)).schema[key].dataType
    )


def _align_key_types(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    if rows.schema[key].dataType == table.schema[key].dataType:
        return rows, table
    widened_key = _widen_key(rows, table, key)
    return rows.withColumn(key, widened_key), table.withColumn(key, widened_key)


def _deterministic_salt(rows: DataFrame, num_tasks: int) -> Column:
    """Compute a salt from the ID columns, adding the input partition ID to distribute duplicates.

    Unlike a random salt, this is stable across task retries.
    """
    id_cols = [name for name, data_type in rows.dtypes if data_type == "bigint"]
    return (
        compute_shard_id(F.struct(*id_cols), num_tasks) + F.spark_partition_id()
    ) % num_tasks
