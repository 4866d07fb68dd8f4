"""Match pending records to responses in a stream, with event-time timeouts."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warmjoin import schemas
from warmjoin.functions.coordinates import is_complete
from warmjoin.operators.ordered import with_running_aggregate
from warmjoin.operators.parking import with_next_response
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.schemas import ADDRESS, COORDINATES
from warmjoin.sources.store import Log, Table, run_concurrently, write_split
from warmjoin.sources.workspace import Workspace
from warmjoin.streaming.replay import replay
from warmjoin.streaming.runner import merge_streams, split_by_stream, run_batches

# Sentinel batch ID for the final flush, in which all deadlines pass. Higher than any real batch ID.
END_OF_STREAM = 2**31 - 1

_RESOLUTION_SCHEMA = (
    f"{schemas.COORDINATES_SCHEMA}, done_ts TIMESTAMP_NTZ, requested BOOLEAN"
)
_PROGRESS_SCHEMA = "waiting TIMESTAMP_NTZ, responses TIMESTAMP_NTZ"


@dataclass(frozen=True)
class TimeoutPolicy:
    """Timeout settings for pending records.

    With ``inclusive``, a response exactly at the deadline counts as on time. The watermark follows
    the slower of the two streams, so no response is missed. ``max_lag`` caps how far the watermark
    can trail the faster stream, for example when the worker is down and emits no responses.
    """

    timeout: timedelta
    inclusive: bool = False
    max_lag: timedelta | None = None


class DeadlineTracker:
    """Resolves each pending record as ``released`` by its address's next response or as ``expired``.

    Each stream must be ordered by ``ts``. Resolved records include the response's coordinates,
    ``done_ts``, and ``requested``, which is true if no other record was pending for that address.
    State holds only unresolved records and responses that can still match. Unlike a stream-stream
    join, this avoids a per-address cross product of records and responses.
    """

    def __init__(
        self,
        waiting: DataFrame,
        responses: DataFrame,
        timeout_policy: TimeoutPolicy,
        folder: str,
    ):
        spark = waiting.sparkSession
        self.stream = merge_streams(waiting=waiting, responses=responses)
        self.columns = waiting.columns
        self.patience = timeout_policy
        self.checkpoint = f"{folder}/checkpoint"
        output_schema = f"{waiting.schema.toDDL()}, {_RESOLUTION_SCHEMA}"
        self.released = Log(spark, f"{folder}/released", output_schema)
        self.expired = Log(spark, f"{folder}/expired", output_schema)
        self.unsettled = Table(spark, f"{folder}/state/unsettled", output_schema)
        self.recent_responses = Table(
            spark, f"{folder}/state/responses", responses.schema
        )
        self.progress = Table(spark, f"{folder}/state/progress", _PROGRESS_SCHEMA)

    def run(self, interval: str | None = None) -> StreamingQuery:
        """Run the streaming query over both input streams."""
        return run_batches(self.stream, self.process, self.checkpoint, interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Emit the records resolved by this micro-batch and keep the rest in state."""
        if self.unsettled.has(END_OF_STREAM):
            raise RuntimeError(
                "records arrived after the streams were declared finished"
            )
        watermark = self._advance_time(batch_df, batch_id)
        new_pending, new_responses = split_by_stream(batch_df).values()
        responses = self.recent_responses.read(batch_id - 1).unionByName(
            new_responses.filter(is_complete())
        )
        previous_pending = self.unsettled.read(batch_id - 1).select(
            *self.columns, "requested"
        )
        pending = previous_pending.unionByName(new_pending, allowMissingColumns=True)
        retained_responses = responses.filter(
            F.coalesce(F.col("ts") >= watermark, F.lit(True))
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(
                self._settle,
                self._match(pending, responses),
                F.col("done_ts") < watermark,
                batch_id,
            ),
            partial(self.recent_responses.write, retained_responses, batch_id),
        )
        for table in (self.unsettled, self.recent_responses, self.progress):
            table.retire(below=batch_id - 1)

    def finish(self) -> None:
        """Mark the end of input and flush the remaining records as if all deadlines had passed."""
        self._settle(self.unsettled.read(END_OF_STREAM - 1), F.lit(True), END_OF_STREAM)
        self.unsettled.retire(below=END_OF_STREAM)

    def _advance_time(self, batch_df: DataFrame, batch_id: int) -> Column:
        """Store each stream's maximum event time and return the watermark."""
        sides = ("waiting", "responses")
        timestamps = self.progress.read(batch_id - 1).union(
            batch_df.select([f"{side}.ts" for side in sides])
        )
        progress = self.progress.write(
            timestamps.agg(*[F.max(side).alias(side) for side in sides]), batch_id
        )
        watermark = F.when(is_complete(sides), F.least(*sides))
        if self.patience.max_lag is not None:
            watermark = F.greatest(
                watermark, F.greatest(*sides) - F.lit(self.patience.max_lag)
            )
        return progress.select(watermark).scalar()

    def _match(self, waiting: DataFrame, responses: DataFrame) -> DataFrame:
        """Compute each record's provisional outcome, assuming no further responses arrive."""
        deadline = F.col("ts") + F.lit(self.patience.timeout)
        response = F.col("answer")
        is_on_time = (
            response["ts"] <= deadline
            if self.patience.inclusive
            else response["ts"] < deadline
        )
        matched = with_next_response(waiting, responses, ADDRESS).select(
            *self.columns,
            *[F.when(is_on_time, response[name]).alias(name) for name in COORDINATES],
            F.least(response["ts"], deadline).alias("done_ts"),
            "requested",
        )
        with_busy_until = with_running_aggregate(
            materialize_if_needed(matched),
            ADDRESS,
            ["ts", "seq"],
            "busy_until",
            F.max,
            F.col("done_ts"),
        )
        needs_request = F.coalesce(
            F.col("requested"), F.col("busy_until") <= F.col("ts"), F.lit(True)
        )
        return with_busy_until.withColumn("requested", needs_request).drop("busy_until")

    def _settle(self, matched: DataFrame, is_final: Column, batch_id: int) -> None:
        """Write finalized records to the released or expired log, and the rest to state."""
        outcome = F.when(is_complete(), "released").otherwise("expired")
        sinks = {
            "released": self.released,
            "expired": self.expired,
            "unsettled": self.unsettled,
        }
        write_split(
            matched, F.when(is_final, outcome).otherwise("unsettled"), sinks, batch_id
        )


def stream_pending_timeout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    timeout: timedelta = timedelta(hours=1),
    max_lag: timedelta | None = None,
    min_batches: int = 2,
) -> DataFrame:
    """Stream pending events and responses, releasing each event on response or expiring it on timeout.

    Returns every pending event with its ``outcome``, resolution time, and whether it triggered a
    request because no other event was pending for its address. With ``max_lag``, events still
    expire when the response stream lags by more than that duration.
    """
    ws = Workspace(spark, data_dir, out_dir)
    pending = ws.log("pending", schemas.PENDING)
    responses = ws.log("responses", schemas.RESPONSES)
    timeout_policy = TimeoutPolicy(timeout, max_lag=max_lag)
    tracker = DeadlineTracker(
        pending.read_stream(), responses.read_stream(), timeout_policy, ws.out_dir
    )
    records_by_log = {
        pending: ws.read("pending_log"),
        responses: ws.read("lookup_responses"),
    }
    for _ in replay(records_by_log, "ts", min_batches):
        tracker.run()
    tracker.finish()
    released = tracker.released.read().withColumn("outcome", F.lit("released"))
    resolved = released.union(
        tracker.expired.read().withColumn("outcome", F.lit("expired"))
    )
    return resolved.select(
        "seq", ADDRESS, "eventtype", "outcome", "done_ts", *COORDINATES, "requested"
    )


def stream_unanswered_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    timeout: timedelta = timedelta(minutes=15),
    max_lag: timedelta | None = None,
    min_batches: int = 2,
) -> DataFrame:
    """Stream requests and responses, and return an alert for each request that times out.

    Failed lookups produce no response, so they can only be detected by timeout. Without ``max_lag``,
    alerts are delayed until a later response shows that the log has caught up. With it, alerts fire
    even while the worker is down, once the request stream is ``max_lag`` ahead.
    """
    ws = Workspace(spark, data_dir, out_dir)
    requests = ws.log("requests", schemas.REQUESTS)
    responses = ws.log("responses", schemas.RESPONSES)
    keyed_requests = (
        requests.read_stream()
        .select("seq", "ts", F.col("record_key").alias(ADDRESS))
        .dropna()
    )
    timeout_policy = TimeoutPolicy(timeout, inclusive=True, max_lag=max_lag)
    tracker = DeadlineTracker(
        keyed_requests, responses.read_stream(), timeout_policy, ws.out_dir
    )
    records_by_log = {
        requests: ws.read("lookup_requests"),
        responses: ws.read("lookup_responses"),
    }
    for _ in replay(records_by_log, "ts", min_batches):
        tracker.run()
    tracker.finish()
    alerts = tracker.expired.read()
    return alerts.select(
        "seq",
        "ts",
        F.col(ADDRESS).alias("record_key"),
        F.col("done_ts").alias("due_ts"),
    )
