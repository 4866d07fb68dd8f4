"""Rules for handling repeated cache misses on a key whose lookup is still in flight."""

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warmjoin.functions.times import EPOCH, has_expired, timestamp_ntz_lit
from warmjoin.operators.changelog import latest_by_key
from warmjoin.operators.changing_cache import MutableCacheExchange
from warmjoin.operators.enrichment import CACHE, LOOKUP, PENDING, filter_enriched
from warmjoin.operators.parking import (
    EMITTED,
    Exchange,
    get_latest_pending,
    resolve_pending,
)
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.operators.skew import disable_streaming_broadcast
from warmjoin.schemas import Shape
from warmjoin.sources.keyed_table import KeyedTable
from warmjoin.sources.store import Log
from warmjoin.streaming.parked import PendingEventStore

KEEP_ALL = "all"
KEEP_LATEST = "latest"

# A batch's events, keyed by routing outcome.
RoutedEvents = Mapping[str, DataFrame]


class RuleResult(NamedTuple):
    """The result of applying a rule to one batch."""

    emitted: DataFrame
    parked_changes: DataFrame
    requesting: DataFrame


def get_misses(routed: RoutedEvents) -> DataFrame:
    """Return all cache misses, including those resolved by a response in the same batch."""
    return routed[LOOKUP].union(routed[PENDING])


class KeepAll:
    """Buffers every miss and deduplicates in-flight requests by key. No event is lost or enriched twice.

    After ``max_wait`` an event times out: it is not emitted and no longer suppresses new requests.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        event_schema: str,
        shape: Shape,
        max_wait: timedelta | None,
    ):
        self.shape = shape
        self.max_wait = max_wait
        self.parked = PendingEventStore(spark, path, event_schema, shape)

    def decide(
        self,
        exchange: Exchange | MutableCacheExchange,
        routed: RoutedEvents,
        batch_id: int,
    ) -> RuleResult:
        """Emit all pending events whose key received a response, and buffer the remaining misses."""
        released = self.parked.released_by(
            exchange.first_answers(), batch_id, self.max_wait
        )
        is_expired = has_expired(F.col("ts"), self.max_wait, F.col(EMITTED))
        resolved = routed[CACHE].union(routed[LOOKUP].filter(~is_expired))
        unresolved = routed[PENDING].union(routed[LOOKUP].filter(is_expired))
        first_misses = self._openers(
            get_misses(routed), exchange.earlier_waits(), batch_id
        )
        return RuleResult(
            emitted=filter_enriched(resolved).drop(EMITTED).unionByName(released),
            parked_changes=self.parked.turnover(unresolved, released),
            requesting=first_misses.select(f"wait.{self.shape.key}", "miss.*"),
        )

    def _openers(
        self, misses: DataFrame, prior_waits: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return each ``miss`` that triggers a request because its key has no pending event."""
        key, ts = self.shape.key, F.col("ts")
        # A wait groups a key's misses that are resolved by the same response, or are still unresolved.
        wait = F.struct(key, EMITTED).alias("wait")
        first_miss = F.min(F.struct(ts, self.shape.event_id)).alias("miss")
        last_ts = F.max(ts).alias("last")
        if self.max_wait is None:
            # Spark sorts by plain columns much faster than by a struct.
            in_flight = disable_streaming_broadcast(
                prior_waits.select(key, EMITTED).toDF("_key", "_end")
            )
            join_cond = (F.col(key) == F.col("_key")) & F.col(EMITTED).eqNullSafe(
                F.col("_end")
            )
            return (
                misses.groupBy(key, EMITTED)
                .agg(first_miss)
                .join(in_flight, join_cond, "anti")
                .select(wait, "miss")
            )

        # Only the first miss in a max_wait bucket can trigger a request, so a hot key needs one row per bucket.
        bucket = F.call_function(
            "div", ts - timestamp_ntz_lit(EPOCH), F.lit(self.max_wait)
        ).alias("period")
        pending = self.parked.read_matching(prior_waits.select(key), before=batch_id)
        prior = (
            pending.groupBy(key)
            .agg(last_ts)
            .join(prior_waits, key)
            .select(wait, "last")
        )
        buckets = (
            misses.groupBy(wait, bucket)
            .agg(first_miss, last_ts)
            .unionByName(prior, allowMissingColumns=True)
        )
        window = (
            Window.partitionBy("wait")
            .orderBy("period")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        previous_ts = F.col("previous")
        return buckets.withColumn("previous", F.max("last").over(window)).filter(
            F.col("miss").isNotNull()
            & (
                previous_ts.isNull()
                | has_expired(previous_ts, self.max_wait, F.col("miss.ts"))
            )
        )

    def abandoned(
        self, expired_events: DataFrame, unresolved_keys: DataFrame
    ) -> DataFrame:
        """Return all expired events, including those with a late response, since none were emitted."""
        return expired_events

    def still_parked(self, pending: DataFrame, enriched: DataFrame) -> DataFrame:
        """Return the pending log records that were never emitted."""
        return pending.join(enriched, self.shape.event_id, "left_anti")

    def waiting_since(self, pending_ts: Column, response_ts: Column) -> Column:
        """Return ``pending_ts``, since a key is waiting as long as it has pending events."""
        return pending_ts


class KeepLatest:
    """Buffers the latest miss per key. Every miss sends a request, and every response emits the buffered event.

    State is bounded to one event per key, but events can be lost or duplicated. After
    ``max_wait``, responses no longer emit the event.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        event_schema: str,
        shape: Shape,
        max_wait: timedelta | None,
    ):
        self.shape = shape
        self.max_wait = max_wait
        self.parked = KeyedTable(spark, path, event_schema, [shape.key])

    def decide(
        self,
        exchange: Exchange | MutableCacheExchange,
        routed: RoutedEvents,
        batch_id: int,
    ) -> RuleResult:
        """Emit the latest miss preceding each response, without removing it from state."""
        key = self.shape.key
        event_id = self.shape.event_id
        columns = self.parked.columns
        event = F.struct(*columns).alias("event")
        latest_misses = materialize_if_needed(
            latest_by_key(
                get_misses(routed).select(*columns, EMITTED),
                [key, EMITTED],
                ["ts", event_id],
            )
        )
        pending = self.parked.read_matching(
            exchange.first_answers().select(key), before=batch_id
        )
        timeline = latest_misses.select(
            key, "ts", F.col(event_id).alias("seq"), event
        ).unionByName(pending.select(key, event), allowMissingColumns=True)
        matched = resolve_pending(
            exchange.accepted, materialize_if_needed(timeline), key
        )
        unexpired = matched.filter(
            ~has_expired(F.col("parked.event.ts"), self.max_wait, F.col("ts"))
        )
        released = unexpired.select(
            "parked.event.*", *self.shape.values, F.lit(LOOKUP).alias("via")
        )
        return RuleResult(
            emitted=filter_enriched(routed[CACHE]).drop(EMITTED).unionByName(released),
            parked_changes=get_latest_pending(latest_misses, self.shape),
            requesting=get_misses(routed),
        )

    def abandoned(
        self, expired_events: DataFrame, unresolved_keys: DataFrame
    ) -> DataFrame:
        """Return the expired events for ``unresolved_keys``. The others may already have been emitted."""
        return expired_events.join(unresolved_keys, self.shape.key, "left_semi").select(
            expired_events.columns
        )

    def still_parked(self, pending: DataFrame, enriched: DataFrame) -> DataFrame:
        """Return the latest pending log record for each key, whether or not it was emitted."""
        return latest_by_key(
            pending, [self.shape.key], [Log.label, "ts", self.shape.event_id]
        )

    def waiting_since(self, pending_ts: Column, response_ts: Column) -> Column:
        """Return ``pending_ts``, or null if a later response exists, since resolved events stay in state."""
        return F.when(response_ts.isNull() | (pending_ts >= response_ts), pending_ts)


Rule = KeepAll | KeepLatest
RULES = {KEEP_ALL: KeepAll, KEEP_LATEST: KeepLatest}
