"""Skew-tolerant ordered operations: running aggregates, ranks and as-of joins.

A plain window sends all rows of a key to a single task. Here the rows of a hot key are split into
consecutive range buckets. Each bucket is pre-aggregated map-side, a prefix scan combines those
aggregates, and each bucket then runs as its own window, seeded with the aggregate of earlier buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warmjoin.functions.keys import compute_shard_id
from warmjoin.operators import skew
from warmjoin.operators.sizes import task_count
from warmjoin.sources.scratch import materialize

_EARLIER_ROWS = (Window.unboundedPreceding, -1)

_KEY_HASH = "_key_hash"
_RANGE = "_range"
_CARRIED = "_carried"
_POSITION = "_position"
_IS_CHANGE = "_is_change"
_TIE = "_tie"
_SIDE = "_side"


def with_running_aggregate(
    df: DataFrame,
    key: str | None,
    order_by: Sequence[str],
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    descending: bool = False,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over strictly preceding rows with the same key.

    ``agg_func`` is ``sum``, ``min`` or ``max``; nulls are ignored. ``order_by`` must be unique
    within a key. Without a key, the aggregate is global. A large ``df`` is read more than once,
    so pass a scan or the result of ``materialize_if_needed``.
    """
    # Sort by hash first: Spark compares 8-byte sort key prefixes fastest, and strings often share them.
    group_cols = [_KEY_HASH, key] if key else [_KEY_HASH]
    df = df.withColumns(
        {output_col: value, _KEY_HASH: F.xxhash64(key) if key else F.lit(0)}
    )
    sort_exprs = [
        F.desc(column) if descending else F.asc(column) for column in order_by
    ]

    is_hot = skew.detect_hot_keys(df, key) if key else F.lit(True)
    if is_hot is None:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*sort_exprs)
            .rowsBetween(*_EARLIER_ROWS)
        )
        return df.withColumn(output_col, agg_func(output_col).over(window)).drop(
            _KEY_HASH
        )

    num_tasks = task_count(df)
    bucketed = _assign_range_buckets(df, [_KEY_HASH, *order_by], is_hot, num_tasks)
    bucket_id = num_tasks - 1 - F.col(_RANGE) if descending else F.col(_RANGE)
    bucketed = bucketed.withColumn(
        _RANGE,
        F.when(is_hot, bucket_id).otherwise(F.pmod(_KEY_HASH, num_tasks).cast("int")),
    )
    prefixes = _build_range_prefixes(
        bucketed.filter(is_hot), group_cols, output_col, agg_func, num_tasks
    )

    window = Window.partitionBy(*group_cols, _RANGE).orderBy(
        F.desc_nulls_last(_CARRIED), *sort_exprs
    )
    return (
        bucketed.unionByName(prefixes, allowMissingColumns=True)
        .repartitionById(num_tasks, _RANGE)
        .withColumn(
            output_col, agg_func(output_col).over(window.rowsBetween(*_EARLIER_ROWS))
        )
        .filter(F.col(_CARRIED).isNull())
        .drop(_KEY_HASH, _RANGE, _CARRIED)
    )


def fill_forward_and_backward(
    df: DataFrame, key: str, order_by: Sequence[str], prev_col: str, next_col: str
) -> DataFrame:
    """Set ``prev_col`` to its previous non-null value and ``next_col`` to its next, within each key.

    The non-null values of both columns must increase along ``order_by``. Equivalent to two calls to
    :func:`with_running_aggregate`, but needs only one sort. A large ``df`` is read more than once.
    """
    group_cols = [_KEY_HASH, key]
    df = df.withColumns(
        {_KEY_HASH: F.xxhash64(key), _RANGE: F.lit(0), _CARRIED: F.lit(0)}
    )
    if (is_hot := skew.detect_hot_keys(df, key)) is not None:
        num_tasks = task_count(df)
        df = _assign_range_buckets(df, [_KEY_HASH, *order_by], is_hot, num_tasks)
        reversed_buckets = {_RANGE: num_tasks - 1 - F.col(_RANGE)}
        prefixes = _build_range_prefixes(
            df.filter(is_hot), group_cols, prev_col, F.max, num_tasks
        )
        suffixes = _build_range_prefixes(
            df.filter(is_hot).withColumns(reversed_buckets),
            group_cols,
            next_col,
            F.min,
            num_tasks,
        )
        df = (
            df.withColumn(
                _RANGE,
                F.when(is_hot, F.col(_RANGE)).otherwise(
                    compute_shard_id(key, num_tasks)
                ),
            )
            .unionByName(
                prefixes.withColumn(_CARRIED, F.lit(-1)), allowMissingColumns=True
            )
            .unionByName(
                suffixes.withColumns({**reversed_buckets, _CARRIED: F.lit(1)}),
                allowMissingColumns=True,
            )
            .repartitionById(num_tasks, _RANGE)
        )
    window = Window.partitionBy(*group_cols, _RANGE).orderBy(_CARRIED, *order_by)
    fill_exprs = {
        prev_col: F.max(prev_col).over(window.rowsBetween(*_EARLIER_ROWS)),
        next_col: F.expr(f"lead(`{next_col}`) IGNORE NULLS").over(window),
    }
    return (
        df.withColumns(fill_exprs)
        .filter(F.col(_CARRIED) == 0)
        .drop(_KEY_HASH, _RANGE, _CARRIED)
    )


def _assign_range_buckets(
    df: DataFrame, order_by: Sequence[str], is_hot: Column, num_buckets: int
) -> DataFrame:
    """Assign hot-key rows to roughly equal-sized range buckets, numbered from 0. Other rows get 0.

    The boundaries are materialized, so a row's bucket depends only on that row and is
    deterministic across plan branches and task retries.
    """
    df = df.withColumn(_POSITION, F.when(is_hot, F.struct(*order_by)))
    fraction = skew.sample_fraction(skew.hot_key_threshold(df.sparkSession))
    lower_bounds = (
        df.filter(is_hot)
        .select(_POSITION)
        .sample(fraction, seed=0)
        .distinct()
        .repartitionByRange(num_buckets, _POSITION)
        .groupBy(F.spark_partition_id())
        .agg(F.min(_POSITION).alias("start"))
    )
    boundaries = materialize(
        lower_bounds.agg(
            F.slice(F.sort_array(F.collect_list("start")), 2, num_buckets).alias("cuts")
        )
    )

    # Binary search over the boundaries, one step per bit of the bucket ID.
    df = df.withColumn(_RANGE, F.lit(0))
    for bit in reversed(range((num_buckets - 1).bit_length())):
        candidate_bucket = F.col(_RANGE) + 2**bit
        meets_lower_bound = F.col(_POSITION) >= F.try_element_at(
            boundaries.scalar(), candidate_bucket
        )
        df = df.withColumn(
            _RANGE, F.when(meets_lower_bound, candidate_bucket).otherwise(F.col(_RANGE))
        )
    return df.drop(_POSITION)


def _build_range_prefixes(
    bucketed: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    agg_func: Callable[[str], Column],
    num_buckets: int,
) -> DataFrame:
    """Build one seed row per group and bucket, holding the aggregate of the group's earlier buckets."""
    bucket_aggs = (
        bucketed.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, _RANGE)
        .agg(agg_func(value_col).alias(value_col))
    )
    window = Window.partitionBy(*group_cols).orderBy(_RANGE)
    target_buckets = F.sequence(
        F.col(_RANGE) + 1, F.lead(_RANGE, 1, num_buckets).over(window)
    )
    prefixes = bucket_aggs.select(
        *group_cols,
        agg_func(value_col).over(window).alias(value_col),
        target_buckets.alias(_RANGE),
    )
    return prefixes.select(
        *group_cols,
        value_col,
        F.explode(_RANGE).alias(_RANGE),
        F.lit(True).alias(_CARRIED),
    )


def with_rank(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a zero-based global rank, ascending by ``order_by``, which must have no ties."""
    ranked = with_running_aggregate(
        df, None, order_by, output_col, F.sum, F.lit(1).cast("long")
    )
    return ranked.withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def with_neighbour(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add the ``order_by`` and ``columns`` values of the key's previous or following row as a struct."""
    agg_func = F.min if following else F.max
    return with_running_aggregate(
        df,
        key,
        order_by,
        output_col,
        agg_func,
        F.struct(*order_by, *columns),
        following,
    )


def join_as_of(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    row_id: str,
    output_col: str,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """As-of join ``df`` to ``changes`` on ``key``, adding the match as the struct ``output_col``.

    The match is the last change at or before the row's ``ts``, or with ``forward`` the first at or
    after it; ``strict`` excludes equal timestamps. Changes are ordered by ``ts`` and then ``seq``,
    and a null ``ts`` sorts first. Unmatched rows are kept, with a null struct.

    Both sides are merged in one shuffle, and each row matches at most one change.
    """
    value_cols = [
        column for column in changes.columns if column not in (key, "ts", "seq")
    ]
    changes_first = forward == strict
    merged = (
        df.withColumns({_TIE: F.col(row_id), _IS_CHANGE: F.lit(False)})
        .unionByName(
            changes.filter(F.col(key).isNotNull()).select(
                key,
                "ts",
                F.col("seq").alias(_TIE),
                F.lit(True).alias(_IS_CHANGE),
                F.struct("ts", "seq", *value_cols).alias(output_col),
            ),
            allowMissingColumns=True,
        )
        .withColumn(_SIDE, ~F.col(_IS_CHANGE) if changes_first else F.col(_IS_CHANGE))
    )
    agg_func = F.min if forward else F.max
    matched = with_running_aggregate(
        merged,
        key,
        ["ts", _SIDE, _TIE],
        output_col,
        agg_func,
        F.col(output_col),
        forward,
    )
    return matched.filter(~F.col(_IS_CHANGE)).drop(_IS_CHANGE, _SIDE, _TIE)
