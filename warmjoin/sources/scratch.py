"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from warmjoin.schemas import empty_df
from warmjoin.sources.files import OwnFolder, partition_values

_PART = "stored_part"
_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="warmjoin-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory. The enclosing scope, if any, deletes it on exit."""
    scratch_dir = OwnFolder(spark, get_checkpoint_dir(spark), "warmjoin")
    if (scope := _scope.get()) is not None:
        scope.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block."""
    scratch_dirs: list[OwnFolder] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics for choosing between
    broadcast and shuffle joins, and enables column pruning downstream.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_split(
    rows: DataFrame, route: Column, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Like :func:`materialize`, but partition by ``route`` and return one DataFrame per name."""
    path = scratch_folder(rows.sparkSession)
    rows.withColumn(_PART, route).write.partitionBy(_PART).parquet(path)
    return read_subfolders(rows, path, _PART, names)


def read_subfolders(
    template: DataFrame, path: str, column: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read each ``<column>=<name>`` partition with the schema of ``template``. Missing ones are empty."""
    spark = template.sparkSession
    schema = template.schema
    existing = partition_values(spark, path, column)
    partitions = {
        name: spark.read.schema(schema).parquet(f"{path}/{column}={name}")
        for name in existing
    }
    return {
        name: partitions[name] if name in partitions else empty_df(spark, schema)
        for name in names
    }
