"""Size checks for choosing a query plan. They read Spark's statistics without triggering a job.

All are relative to ``spark.sql.autoBroadcastJoinThreshold``, so setting it to -1 forces every
operator to use its large-input plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from warmjoin.session import current_stream_id, shuffle_partitions
from warmjoin.sources.scratch import materialize, materialize_split

_INPUT_BYTES_PER_TASK = 16 * 2**20
# Spark reports an unknown size as Long.MaxValue, then scales it down by row width.
_UNKNOWN_SIZE = 2**56
# In a stream, a broadcast table must be this many times smaller than the probe side of the join.
_STREAM_BROADCAST_RATIO = 64


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_in_memory(df: DataFrame, parts: int = 1) -> bool:
    """Return whether ``df``, or one of ``parts`` equal partitions of it, fits in a task's memory.

    Without table statistics Spark assumes filters and aggregations remove no rows, so the size
    tends to be overestimated.
    """
    return _estimated_bytes(df) <= parts * _broadcast_threshold(df.sparkSession)


def should_broadcast(build_df: DataFrame, probe_df: DataFrame) -> bool:
    """Return whether to broadcast ``build_df`` when joining it to ``probe_df``.

    A broadcast passes through the driver, and a stream repeats it in each micro-batch. Batch-sized
    tables would add up to the whole stream, so in streaming only much smaller tables qualify.
    """
    threshold = _broadcast_threshold(build_df.sparkSession)
    if current_stream_id(build_df.sparkSession):
        threshold = min(
            threshold, max(threshold, input_bytes(probe_df)) // _STREAM_BROADCAST_RATIO
        )
    return _estimated_bytes(build_df) <= threshold


def _input_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())]


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``."""
    return sum(_input_sizes(df))


def has_small_input(df: DataFrame) -> bool:
    """Return whether every input of ``df`` is small enough that no key can overload a task."""
    return max(_input_sizes(df)) <= _broadcast_threshold(df.sparkSession)


def ensure_known_size(df: DataFrame) -> DataFrame:
    """Return ``df``, materializing it if its source (e.g. a message broker) reports no size."""
    return df if input_bytes(df) < _UNKNOWN_SIZE else materialize(df)


def task_count(df: DataFrame) -> int:
    """Return the number of tasks for a shuffle of ``df`` that Spark cannot resize adaptively."""
    spark = df.sparkSession
    target_tasks = max(
        spark.sparkContext.defaultParallelism, input_bytes(df) // _INPUT_BYTES_PER_TASK
    )
    return min(target_tasks, shuffle_partitions(spark))


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its input is small enough that recomputing is cheaper."""
    return df if has_small_input(df) else materialize(df)


def split_for_reuse(
    df: DataFrame, split_by: Column, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Like :func:`materialize_if_needed`, but return one DataFrame per ``split_by`` value in ``names``."""
    if has_small_input(df):
        return {name: df.filter(split_by == name) for name in names}
    return materialize_split(df, split_by, names)
