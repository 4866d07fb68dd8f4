"""Helpers for materializing operator results and joining them back to the input rows."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key() -> Column:
    """Build a non-null join key from a document's id and text hash. Only duplicate rows share a key."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def group_key(*columns: str) -> Column:
    """Build a composite key from ``columns``, treating null as a distinct value."""
    return F.to_json(F.struct(*columns))


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left join ``annotations`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching annotation row as a struct, or null if there is no match.

    ``annotations`` must be unique on its ``key`` column, which defaults to matching :func:`row_key`.
    Materialize it first: Spark then broadcasts it only if it is actually small, and can otherwise
    split the skewed join partitions that a large group of duplicates would cause.
    """
    # Project the join key first so that the text is shuffled only if it is used downstream.
    keyed = docs.withColumn(
        key_column := get_unused_column_name(docs), row_key() if key is None else key
    )
    annotation = F.col(struct_column := get_unused_column_name(keyed))
    joined = keyed.join(
        annotations.select(F.struct("*").alias(struct_column)),
        F.col(key_column) == annotation["key"],
        "left",
    )
    return joined.withColumns(dict(build_columns(annotation))).drop(
        key_column, struct_column
    )


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    struct_column = get_unused_column_name(df)
    with_struct = df.withColumn(struct_column, struct_expr)
    field_names = with_struct.schema[struct_column].dataType.names
    return with_struct.withColumns(
        {field: F.col(struct_column)[field] for field in field_names}
    ).drop(struct_column)


def pack_input_row(docs: DataFrame, *required_columns: str) -> tuple[DataFrame, str]:
    """Select an operator's input columns and pack the full row into a struct to avoid name collisions.

    Returns the DataFrame and the name of the struct column.
    """
    row_column = get_unused_column_name(docs)
    return (
        docs.select(
            *dict.fromkeys(("doc_id", "text", *required_columns)),
            F.struct("*").alias(row_column),
        ),
        row_column,
    )
