"""Per-key rate limiting of requests before they reach the provider."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warmjoin import schemas
from warmjoin.operators.renewals import find_renewals
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.operators.skew import join_by_key
from warmjoin.sources.store import Log, Table
from warmjoin.sources.workspace import Workspace
from warmjoin.streaming.replay import replay
from warmjoin.streaming.runner import run_batches

KEY = "record_key"
THROTTLE_STATE_SCHEMA = f"{KEY} STRING, blocked_until TIMESTAMP_NTZ"


class Throttle:
    """Allows a request only if ``gap`` has elapsed since the last allowed request for its key.

    Requests must arrive in ``ts`` order. Requests with a null key are always allowed. The state
    holds only the keys that are still blocked.
    """

    def __init__(
        self, requests: DataFrame, gap: timedelta, output: Log, state_folder: str
    ):
        self.requests = requests
        self.gap = gap
        self.output = output
        self.checkpoint = f"{state_folder}/checkpoint"
        self.waits = Table(
            requests.sparkSession, f"{state_folder}/waits", THROTTLE_STATE_SCHEMA
        )

    def run(self, interval: str | None = None) -> StreamingQuery:
        """Run the streaming query that throttles the requests."""
        return run_batches(self.requests, self.process, self.checkpoint, interval)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Emit allowed requests and evict expired state. An empty batch does not advance event time."""
        previous_state = self.waits.read(batch_id - 1)
        blocked_until = F.col("blocked_until")
        joined = join_by_key(batch.filter(F.col(KEY).isNotNull()), previous_state, KEY)
        eligible = materialize_if_needed(
            joined.filter(blocked_until.isNull() | (F.col("ts") >= blocked_until)).drop(
                "frame"
            )
        )
        allowed_keyed = batch.join(
            find_renewals(eligible, KEY, "seq", [self.gap]).select("seq"),
            "seq",
            "left_semi",
        )
        allowed = self.output.append(
            batch.filter(F.col(KEY).isNull()).unionByName(allowed_keyed), batch_id
        )

        updated_state = previous_state.union(
            allowed.select(KEY, F.col("ts") + F.lit(self.gap)).dropna()
        )
        is_still_blocked = F.coalesce(
            blocked_until > batch.agg(F.max("ts")).scalar(), F.lit(True)
        )
        self.waits.write(updated_state.filter(is_still_blocked), batch_id)
        self.waits.retire(below=batch_id - 1)


def stream_throttle_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap: timedelta = timedelta(minutes=10),
    min_batches: int = 2,
) -> DataFrame:
    """Throttle the stream to at most one request per key every ``gap`` and return the allowed requests."""
    ws = Workspace(spark, data_dir, out_dir)
    source = ws.log("requests", schemas.REQUESTS)
    output = ws.log("passed", schemas.REQUESTS)
    throttle = Throttle(source.read_stream(), gap, output, ws.path("state"))
    for _ in replay({source: ws.read("lookup_requests")}, "ts", min_batches):
        throttle.run()
    return output.read().drop("frame")
