"""Persistent tables and logs that tolerate reruns, retries and interruptions.

Both are plain directories of numbered partitions. Each partition is written to a hidden staging
directory and committed by renaming it, so readers never see a partial write. Nothing is overwritten:
writing an existing partition is a no-op, which makes micro-batch replays idempotent.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warmjoin.schemas import empty_df
from warmjoin.session import set_active_session, current_stream_id
from warmjoin.sources import files
from warmjoin.sources.files import OwnFolder
from warmjoin.sources.scratch import materialize

logger = logging.getLogger(__name__)

STAGING = "_staged"
_ROUTE = "route_to"


class NumberedFolders:
    """Base class for tables and logs stored as write-once ``<label>=<number>`` partitions."""

    label: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self.options = dict(options or {})
        self.partition_by = list(partition_by)
        self._written: dict[int, OwnFolder] = {}

    def folder(self, number: int) -> str:
        """Return the path of partition ``number``, whether or not it exists."""
        return f"{self.path}/{self.label}={number}"

    def has(self, number: int) -> bool:
        """Return whether partition ``number`` has been committed."""
        return files.exists(self.spark, self.folder(number))

    def accepts(self, number: int) -> bool:
        """Return whether partition ``number`` still needs to be written."""
        self._admit_only_one_stream()
        if is_committed := self.has(number):
            logger.warning(
                "%s is already there and stays as it is", self.folder(number)
            )
        return not is_committed

    def numbers(self) -> list[int]:
        """Return the committed partition numbers in ascending order."""
        return sorted(
            map(int, files.partition_values(self.spark, self.path, self.label))
        )

    def next_number(self) -> int:
        """Return the highest committed partition number plus one, or 0 if there is none."""
        return max(self.numbers(), default=-1) + 1

    def publish(self, staging_dir: OwnFolder, number: int) -> None:
        """Commit a fully written staging directory as partition ``number``."""
        staging_dir.publish(self.folder(number))
        self._written[number] = staging_dir
        if self.schema and logger.isEnabledFor(logging.INFO):
            logger.info(
                "stored %d rows in %s", self.get(number).count(), staging_dir.path
            )

    def put(self, df: DataFrame, number: int) -> DataFrame:
        """Store ``rows`` unless ``number`` is already there, and return what it holds."""
        self.schema = self.schema or df.schema
        if self.accepts(number):
            staging_dir = OwnFolder(self.spark, self.path, STAGING)
            writer = df.write.format(self.file_format).options(**self.options)
            writer.save(staging_dir.path, partitionBy=self.partition_by or None)
            self.publish(staging_dir, number)
        return self.get(number)

    def get(self, number: int) -> DataFrame:
        """Read partition ``number``."""
        return self._load([number]).drop(self.label)

    def retire(self, below: int) -> None:
        """Delete partitions numbered less than ``below``, but only those written by this instance."""
        for number in [number for number in self._written if number < below]:
            self._written.pop(number).remove()

    def hand_over(self) -> None:
        """Fence off the current streaming writer so that a new stream can take over."""
        for stream_id in files.partition_values(
            self.spark, f"{self.path}/_writer", "stream"
        ):
            files.make_folder(self.spark, f"{self.path}/_writer/former={stream_id}")

    def _admit_only_one_stream(self) -> None:
        """Reject other streams, whose batch IDs would restart at 0 and be mistaken for replays."""
        if stream_id := current_stream_id(self.spark):
            list_markers = partial(
                files.partition_values, self.spark, f"{self.path}/_writer"
            )
            writer_ids = set(list_markers("stream"))
            fenced_ids = set(list_markers("former"))
            if stream_id in fenced_ids or writer_ids - fenced_ids - {stream_id}:
                raise RuntimeError(
                    f"{self.path} is written by a stream with another checkpoint"
                )
            if stream_id not in writer_ids:
                files.make_folder(self.spark, f"{self.path}/_writer/stream={stream_id}")

    def _load(self, numbers: Sequence[int]) -> DataFrame:
        if not numbers:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return empty_df(self.spark, self.schema).withColumn(self.label, F.lit(0))
        reader = self.spark.read.format(self.file_format).options(**self.options)
        paths = [self.folder(number) for number in numbers]
        return reader.load(paths, schema=self.schema, basePath=self.path)


class Table(NumberedFolders):
    """A versioned table where each write is a full snapshot. The highest ``version=N`` is current."""

    label = "version"

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (the next one by default), and return the stored rows."""
        return self.put(df, self.next_number() if version is None else version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest version, or the table as of ``version``."""
        versions = [
            number for number in self.numbers() if version is None or number <= version
        ]
        return self._load(versions[-1:]).drop(self.label)


class Log(NumberedFolders):
    """An append-only log with one ``batch_id=N`` partition per append. Any Spark reader can read it."""

    label = "batch_id"

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append ``rows`` unless this batch is already there, and return the stored batch."""
        return self.put(df, batch_id)

    def read(self) -> DataFrame:
        """Read all records in the log."""
        return self.read_batches(self.numbers()).drop(self.label)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        return self._load(batch_ids)

    def read_stream(self, from_batch: int | None = None, **options: str) -> DataFrame:
        """Stream the log from its earliest record, or from ``from_batch``. The log need not exist yet."""
        reader = self.spark.readStream.format(self.file_format).options(
            **self.options, **options
        )
        if self.partition_by:
            reader = reader.option("basePath", self.path)
        records = reader.schema(self.schema).load(f"{self.path}/{self.label}=*")
        if from_batch is not None:
            # Filtering on the file path prunes whole files without opening them.
            batch_id = F.regexp_extract(
                "_metadata.file_path", f".*/{self.label}=(-?[0-9]+)/", 1
            )
            records = records.filter(batch_id.cast("int") >= from_batch)
        return records.drop(self.label)

    def append_missing(self, df: DataFrame, id_col: str) -> None:
        """Append the rows whose ``id_col`` value is not yet in the log as the next batch."""
        if self.numbers():
            df = df.join(self.read(), id_col, "left_anti").select(df.columns)
        self._append_any(df)

    def append_newer(
        self, df: DataFrame, position_col: str, among: Column | None = None
    ) -> None:
        """Append the rows above the log's high-water mark for ``position_col``. See :meth:`is_newer`."""
        self._append_any(
            df.filter(self.is_newer(F.col(position_col), position_col, among))
        )

    def is_newer(
        self, candidate: Column, position_col: str, among: Column | None = None
    ) -> Column:
        """Return a predicate for whether ``candidate`` exceeds the high-water mark of ``position_col``.

        ``among`` filters the records used to compute the mark. The mark is inlined as a literal so
        that predicate pushdown can skip older rows.
        """
        position = (
            F.col(position_col) if among is None else F.when(among, F.col(position_col))
        )
        high_water_mark = (
            self.read().agg(F.max(position)).first()[0] if self.numbers() else None
        )
        return F.lit(True) if high_water_mark is None else candidate > high_water_mark

    def compact(self, compact_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Write ``compact_fn(records)`` as a snapshot that supersedes all existing batches.

        The batches are not deleted, so compaction is safe for in-flight readers and safe to interrupt.
        """
        next_batch_id = self.next_number()
        if not self._compacted.has(next_batch_id):
            self._compacted.write(
                compact_fn(self.read_compacted(next_batch_id)), next_batch_id
            )

    def compactions(self) -> list[int]:
        """Return the exclusive end batch ID of each compaction."""
        return self._compacted.numbers()

    def read_compacted(self, before: int | None = None) -> DataFrame:
        """Read the latest compacted snapshot and all later records, including the ``batch_id`` column."""
        versions = [
            number
            for number in self.compactions()
            if before is None or number <= before
        ]
        batch_ids = [
            number for number in self.numbers() if before is None or number < before
        ]
        if not versions:
            return self.read_batches(batch_ids)
        uncompacted = self.read_batches(
            [number for number in batch_ids if number >= versions[-1]]
        )
        return uncompacted.unionByName(self._compacted.get(versions[-1]))

    def next_number(self) -> int:
        """Return the next batch ID, accounting for batches deleted after a compaction."""
        return max([super().next_number(), *self.compactions()])

    @property
    def _compacted(self) -> Table:
        return Table(self.spark, f"{self.path}/_compacted")

    def _append_any(self, df: DataFrame) -> None:
        """Append ``df`` if it has rows. The first batch is always written so that the log has a schema."""
        if not self.numbers() or not (df := materialize(df)).isEmpty():
            self.append(df, self.next_number())


def write_split(
    df: DataFrame,
    route: Column,
    targets: Mapping[str, NumberedFolders],
    number: int | None = None,
) -> dict[str, DataFrame]:
    """Write each row to the target named by ``route``, computing ``df`` only once.

    The targets must be Parquet stores on the same file system, and ``route`` must always name one.
    Targets are committed in the order given, with ``number`` as the batch ID or version (by default
    each target's next one). Returns the rows stored under that number in each target.
    """
    numbers = {
        name: target.next_number() if number is None else number
        for name, target in targets.items()
    }
    for target in targets.values():
        target.schema = target.schema or df.schema
    if pending_targets := [
        name for name, target in targets.items() if target.accepts(numbers[name])
    ]:
        spark = df.sparkSession
        staging_dir = OwnFolder(spark, targets[pending_targets[0]].path, STAGING)
        df.withColumn(_ROUTE, route).write.partitionBy(_ROUTE).parquet(staging_dir.path)
        staged_targets = set(files.partition_values(spark, staging_dir.path, _ROUTE))
        if unknown_targets := staged_targets - targets.keys():
            raise ValueError(
                f"rows were routed to unknown targets: {sorted(unknown_targets)}"
            )
        for name in pending_targets:
            if name in staged_targets:
                targets[name].publish(
                    staging_dir.child(f"{_ROUTE}={name}"), numbers[name]
                )
            else:
                targets[name].put(empty_df(spark, df.schema), numbers[name])
        staging_dir.remove()
    return {name: target.get(numbers[name]) for name, target in targets.items()}


def run_concurrently(spark: SparkSession, *write_fns: Callable[[], Any]) -> list[Any]:
    """Run independent writes as concurrent Spark jobs and return their results in order."""

    def run_write(write_fn: Callable[[], Any]) -> Any:
        set_active_session(spark)
        return write_fn()

    # Each thread needs its own copy of the local properties, since Spark mutates them during a job.
    tasks = [
        partial(inheritable_thread_target(spark)(run_write), write_fn)
        for write_fn in write_fns
    ]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [pool.submit(copy_context().run, task) for task in tasks]
        return [future.result() for future in futures]
