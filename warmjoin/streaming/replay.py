"""Ordered replay of historical data into a streaming job.

Spark's file source tracks files, whose rows may be in any order. Jobs that need records ordered
by timestamp or offset read them from a log that is populated one slice at a time.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.operators.sizes import input_bytes
from warmjoin.operators.slices import (
    SLICE,
    Point,
    point_literal,
    compute_slice_boundaries,
    slice_number,
)
from warmjoin.schemas import empty_df
from warmjoin.session import micro_batch_bytes
from warmjoin.sources import files
from warmjoin.sources.files import OwnFolder
from warmjoin.sources.scratch import get_checkpoint_dir
from warmjoin.sources.store import STAGING, Log, run_concurrently
from warmjoin.sources.topics import Topic


class _StagedSlices:
    """Stages rows for a target log in a single write, partitioned by slice."""

    def __init__(self, log: Log | Topic, df: DataFrame):
        self.log = log
        self.rows = df
        spark = df.sparkSession
        self.folder = OwnFolder(
            spark,
            log.path if isinstance(log, Log) else get_checkpoint_dir(spark),
            STAGING,
        )

    def write(self, slice_col: Column) -> None:
        writer = self.rows.withColumn(SLICE, slice_col).write
        if isinstance(self.log, Topic):
            writer.parquet(self.folder.path, partitionBy=SLICE)
        else:
            writer = writer.format(self.log.file_format).options(**self.log.options)
            writer.save(self.folder.path, partitionBy=[SLICE, *self.log.partition_by])

    def release(self, slice_id: int) -> None:
        """Append one slice to the log. For a file-based log, this is just a rename."""
        spark = self.rows.sparkSession
        staged = self.folder.child(f"{SLICE}={slice_id}")
        if not files.exists(spark, staged.path):
            self.log.append(empty_df(spark, self.rows.schema), self.log.next_number())
        elif isinstance(self.log, Topic):
            self.log.append(
                spark.read.schema(self.rows.schema).parquet(staged.path),
                self.log.next_number(),
            )
        else:
            self.log.publish(staged, self.log.next_number())


def replay(
    sources: Mapping[Log | Topic, DataFrame], order_by: str, min_batches: int
) -> Iterator[None]:
    """Append each table's missing rows to its log in ``order_by`` slices, yielding after each slice.

    The caller lets its stream catch up at every yield. All logs share slice boundaries, so they
    stay aligned and tied rows land in the same slice. Large tables get more than ``min_batches``
    slices. A table's first column is its offset, which increases in arrival order.

    When rerun after a crash or after the tables have grown, it resumes from the end of each log.
    """
    backlogs, log_ends = zip(
        *(_backlog(log, df, order_by) for log, df in sources.items())
    )
    order_values = reduce(DataFrame.union, (df.select(order_by) for df in backlogs))
    spark = order_values.sparkSession
    num_slices = max(
        min_batches, math.ceil(input_bytes(order_values) / micro_batch_bytes(spark))
    )
    slice_ends = compute_slice_boundaries(order_values, F.col(order_by), num_slices)
    if not slice_ends:
        # The stream may still have a batch to finish.
        yield
        return

    # A crash can leave one log ahead, so the first slice must catch the others up to it.
    bounds = sorted(
        {
            bound
            for bound in slice_ends[:-1]
            if all(end is None or bound >= end for end in log_ends)
        }
    )
    with ExitStack() as cleanup:
        staged_logs = [_StagedSlices(log, df) for log, df in zip(sources, backlogs)]
        for staged in staged_logs:
            cleanup.callback(staged.folder.remove)
        run_concurrently(
            spark,
            *(
                partial(s.write, slice_number(F.col(order_by), bounds))
                for s in staged_logs
            ),
        )
        for slice_id in range(len(bounds) + 1):
            for staged in staged_logs:
                staged.release(slice_id)
            yield


def _backlog(
    log: Log | Topic, df: DataFrame, order_by: str
) -> tuple[DataFrame, Point | None]:
    """Return the rows missing from the log and the log's ``order_by`` high-water mark.

    A topic assigns new offsets and timestamps to its records, so all rows are treated as missing.
    """
    if isinstance(log, Topic) or not log.numbers():
        return df, None
    offset_col = df.columns[0]
    log_end, max_offset = log.read().agg(F.max(order_by), F.max(offset_col)).first()
    if log_end is None:
        return df, None
    return (
        df.filter(
            (F.col(order_by) > point_literal(log_end))
            | (F.col(offset_col) > max_offset)
        ),
        log_end,
    )
