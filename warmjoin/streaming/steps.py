"""Split large micro-batches into steps to emit results early and limit reprocessing after a crash."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin.operators.sizes import input_bytes, ensure_known_size
from warmjoin.operators.slices import SLICE, compute_slice_boundaries, slice_number
from warmjoin.session import micro_batch_bytes
from warmjoin.sources import files
from warmjoin.sources.files import OwnFolder
from warmjoin.sources.scratch import read_subfolders, scratch_scope
from warmjoin.sources.store import STAGING, Log
from warmjoin.streaming.runner import split_by_stream, stream_name, unwrap_streams

_STREAM = "stream"


class StepTracker:
    """Assigns sequential step IDs across a stream's batches and tracks which steps have completed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.plans = Log(spark, folder)

    def start_at(self, step_id: int) -> None:
        """Set a new stream's first step ID so that it can append to a previous stream's logs."""
        self._plan(-1, range(step_id, step_id))

    def count(self, batch_id: int, default: int) -> int:
        """Return the step count from the batch's first attempt, or ``default`` for a new batch."""
        return len(self._numbers(batch_id)) if self.plans.has(batch_id) else default

    def run(
        self, batch_id: int, num_steps: int, step: Callable[[range, int], object]
    ) -> None:
        """Plan ``num_steps`` steps for a batch and call ``step(step_ids, step_id)`` for each unfinished one.

        A retried batch reuses the plan from its first attempt.
        """
        first_id = (
            self._numbers(batch_id - 1).stop
            if self.plans.has(batch_id - 1)
            else batch_id
        )
        step_ids = self._plan(batch_id, range(first_id, first_id + num_steps))
        for step_id in self._unfinished(batch_id, step_ids):
            with scratch_scope():
                step(step_ids, step_id)
            files.make_folder(
                self.spark, f"{self.plans.folder(batch_id)}/done={step_id}"
            )
        self.plans.retire(below=batch_id)

    def _plan(self, batch_id: int, step_ids: range) -> range:
        if self.plans.accepts(batch_id):
            staged = OwnFolder(self.spark, self.plans.path, STAGING)
            files.make_folder(
                self.spark, f"{staged.path}/steps={step_ids.start}_{step_ids.stop}"
            )
            self.plans.publish(staged, batch_id)
        return self._numbers(batch_id)

    def _numbers(self, batch_id: int) -> range:
        (bounds,) = files.partition_values(
            self.spark, self.plans.folder(batch_id), "steps"
        )
        return range(*map(int, bounds.split("_")))

    def _unfinished(self, batch_id: int, step_ids: range) -> Iterator[int]:
        completed = set(
            map(
                int,
                files.partition_values(self.spark, self.plans.folder(batch_id), "done"),
            )
        )
        return (step_id for step_id in step_ids if step_id not in completed)


class BacklogProcessor:
    """Processes batches of merged streams in ``ts`` order, about ``step_bytes`` at a time.

    Per-source rate limits would let the smaller source run ahead in event time. Instead, each batch
    reads all available data and is then sliced at timestamp boundaries shared by all streams.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        step_bytes: int | None = None,
        min_steps: int = 1,
    ):
        self.steps = StepTracker(spark, f"{folder}/steps")
        self.stored = Log(spark, f"{folder}/backlog", partition_by=[SLICE, _STREAM])
        self.step_bytes = step_bytes or micro_batch_bytes(spark)
        self.min_steps = min_steps

    def run(
        self,
        batch: DataFrame,
        batch_id: int,
        step: Callable[[dict[str, DataFrame], int], object],
    ) -> None:
        """Call ``step`` for each slice in order, passing one DataFrame per stream and the step ID."""
        batch = ensure_known_size(batch)
        num_steps = max(self.min_steps, math.ceil(input_bytes(batch) / self.step_bytes))

        def process_slice(step_ids: range, step_id: int) -> None:
            single_step = len(step_ids) == 1
            step(
                (
                    split_by_stream(batch)
                    if single_step
                    else self._slice(batch, batch_id, step_ids, step_id)
                ),
                step_id,
            )

        self.steps.run(batch_id, num_steps, process_slice)
        self.stored.retire(below=batch_id + 1)

    def _slice(
        self, batch: DataFrame, batch_id: int, step_ids: range, step_id: int
    ) -> dict[str, DataFrame]:
        if not self.stored.has(batch_id):
            ts = F.coalesce(*(f"{name}.ts" for name in batch.columns))
            bounds = compute_slice_boundaries(batch, ts, len(step_ids))[:-1]
            self.stored.append(
                batch.withColumns(
                    {SLICE: slice_number(ts, bounds), _STREAM: stream_name(batch)}
                ),
                batch_id,
            )
        folder = f"{self.stored.folder(batch_id)}/{SLICE}={step_ids.index(step_id)}"
        return unwrap_streams(read_subfolders(batch, folder, _STREAM, batch.columns))
