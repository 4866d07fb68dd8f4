"""Helpers for running ``foreachBatch`` over one or more streams."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warmjoin.operators.sizes import split_for_reuse
from warmjoin.sources.scratch import scratch_scope

Step = Callable[[DataFrame, int], object]


def run_batches(
    stream: DataFrame,
    step: Step,
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``step`` on each micro-batch, resuming from the checkpoint.

    With an ``interval`` such as ``"10 seconds"``, the query keeps running in the background.
    Without one, this function blocks until all available data is processed. After a crash,
    the last batch is retried with the same batch ID, so ``step`` must be idempotent.
    """

    def scoped_step(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            step(batch, batch_id)

    writer = stream.writeStream.foreachBatch(scoped_step).outputMode(output_mode)
    writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def force_state_commit(batch: DataFrame) -> None:
    """Evaluate a stateful batch whose output is already stored, since state is only committed on evaluation."""
    batch.write.format("noop").mode("append").save()


def merge_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams, wrapping each in a struct column named after it."""
    wrapped = [
        df.select(F.struct(*df.columns).alias(name)) for name, df in streams.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), wrapped
    )


def stream_name(batch: DataFrame) -> Column:
    """Return the source stream name for each row of a :func:`merge_streams` batch."""
    return F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in batch.columns)
    )


def unwrap_streams(stream_batches: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Flatten each stream's struct column back into its original columns."""
    return {name: df.select(f"{name}.*") for name, df in stream_batches.items()}


def split_by_stream(batch: DataFrame) -> dict[str, DataFrame]:
    """Split a :func:`merge_streams` batch into one DataFrame per stream.

    Every use of a micro-batch rescans all of its sources, so a large batch is split in a single pass.
    """
    return unwrap_streams(split_for_reuse(batch, stream_name(batch), batch.columns))
