"""Buffering and resolution of cache misses that wait for an asynchronous lookup response.

Records are applied in ``ts`` order, with responses first on ties. An event whose key is cached
is a hit; any other is a miss and becomes pending. A response is *accepted* only if it is complete
and its key has missed before. It then upserts the cache entry and releases the pending events.

Entries are never evicted, so a key's history always has the same form: misses, the first
accepted response, then hits. A few aggregates per key therefore determine the outcome of all its
events, without processing its records sequentially.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.functions.coordinates import is_complete
from warmjoin.operators.changelog import latest_by_key, with_expiry
from warmjoin.operators.enrichment import (
    CACHE,
    EVENT_COUNT,
    LOOKUP,
    OUTCOME,
    PENDING,
    QUARANTINED,
)
from warmjoin.operators.ordered import join_as_of
from warmjoin.operators.sizes import has_small_input, materialize_if_needed
from warmjoin.operators.skew import fetch, join_by_key, disable_streaming_broadcast
from warmjoin.schemas import Shape
from warmjoin.sources.scratch import materialize, materialize_split

MISSED = "missed"
WAITING_SINCE = "waiting_since"
EMITTED = "emitted_ts"
OUTCOMES = (CACHE, LOOKUP, PENDING, QUARANTINED)
_AMBIGUOUS = "unclear"
_RESPONSE_COUNT = "response_count"


class Exchange:
    """Computes cache updates and event outcomes for a batch of events and responses.

    ``load_state`` receives the batch's distinct keys and returns prior state for at least those:
    one row per known key with its values (null unless cached) and its ``missed`` flag.
    ``keys`` is the materialized summary, with one row per key in the batch.
    """

    def __init__(
        self,
        events: DataFrame,
        responses: DataFrame,
        load_state: Callable[[DataFrame], DataFrame],
        shape: Shape = Shape(),
    ):
        key, value_cols = shape.key, shape.values
        self.shape = shape
        self.events = events
        self.responses = responses.filter(is_complete([key, *value_cols])).select(
            key, "ts", "seq", *value_cols
        )
        self.keys = materialize(self._with_answers(self._traffic(load_state)))

    def _traffic(self, load_state: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return each key's record counts, first event time, and prior ``entry`` and ``missed`` flag."""
        key = self.shape.key
        value_cols = self.shape.values
        key_stats = materialize_if_needed(
            self.events.filter(F.col(key).isNotNull())
            .select(key, "ts")
            .unionByName(self.responses.select(key), allowMissingColumns=True)
            .groupBy(key)
            .agg(
                F.min("ts").alias("first_ts"),
                F.count("ts").alias(EVENT_COUNT),
                F.count_if(F.col("ts").isNull()).alias(_RESPONSE_COUNT),
            )
        )
        entry = F.when(is_complete(value_cols), F.struct(*value_cols)).alias("entry")
        prior_state = load_state(key_stats.select(key)).select(key, entry, MISSED)
        return materialize_if_needed(
            fetch(key_stats, prior_state, key).fillna({MISSED: False})
        )

    def _with_answers(self, key_stats: DataFrame) -> DataFrame:
        """Add each key's first and last accepted response, the accepted count, and whether any values differ."""
        key = self.shape.key
        value_cols = self.shape.values
        first_miss = F.when(F.col("entry").isNull(), F.col("first_ts")).alias(
            "first_miss"
        )
        response_keys = key_stats.filter(F.col(_RESPONSE_COUNT) > 0).select(
            key, MISSED, first_miss, _RESPONSE_COUNT
        )
        response = F.struct("ts", "seq", *value_cols)
        payload = F.struct(*value_cols)
        response_stats = (
            join_by_key(self.responses, response_keys, key, "inner", _RESPONSE_COUNT)
            .filter(F.col(MISSED) | (F.col("ts") > F.col("first_miss")))
            .groupBy(key)
            .agg(
                F.min(response).alias("first_answer"),
                F.max(response).alias("last_answer"),
                F.count("*").alias("releases"),
                (F.min(payload) != F.max(payload)).alias("revised"),
            )
        )
        return key_stats.join(
            disable_streaming_broadcast(response_stats), key, "left"
        ).fillna({"releases": 0, "revised": False})

    @cached_property
    def accepted(self) -> DataFrame:
        """The complete responses whose key had already missed the cache."""
        key = self.shape.key
        first_accepted = self.keys.select(
            key, F.col("first_answer.ts").alias("_from"), _RESPONSE_COUNT
        )
        joined = join_by_key(
            self.responses, first_accepted, key, "inner", _RESPONSE_COUNT
        )
        return materialize(joined.filter(F.col("ts") >= F.col("_from")).drop("_from"))

    def cache_updates(self) -> DataFrame:
        """Return the final cache entry for each key with an accepted response."""
        return self.keys.filter(F.col("releases") > 0).select(
            self.shape.key, "last_answer.*"
        )

    def first_answers(self) -> DataFrame:
        """Return each key's first accepted response, which releases any pending events."""
        return self.keys.filter(F.col("releases") > 0).select(
            self.shape.key, "first_answer.*"
        )

    def earlier_waits(self) -> DataFrame:
        """Return keys that already had pending events, with their release time as ``emitted_ts``."""
        pending_keys = self.keys.filter(F.col("entry").isNull() & F.col(MISSED))
        return pending_keys.select(
            self.shape.key, F.col("first_answer.ts").alias(EMITTED)
        )

    def newly_missed(self) -> DataFrame:
        """Return keys that miss for the first time, with the ``ts`` of that miss."""
        first_misses = self.keys.filter(_is_first_miss())
        return first_misses.select(self.shape.key, F.col("first_ts").alias("ts"))

    def changed_keys(self) -> DataFrame:
        """Return the updated state of each key with a first miss or an accepted response."""
        changed = self.keys.filter(_is_first_miss() | (F.col("releases") > 0))
        entry_cols = [f"last_answer.{name}" for name in ("ts", *self.shape.values)]
        waiting_since = F.when(F.col("releases") == 0, F.col("first_ts")).alias(
            WAITING_SINCE
        )
        return changed.select(
            self.shape.key, *entry_cols, F.lit(True).alias(MISSED), waiting_since
        )

    def misses(self) -> DataFrame:
        """Return events whose key was not cached at event time."""
        key = self.shape.key
        is_uncached = F.col("entry").isNull().alias("_uncached")
        miss_cutoffs = self.keys.select(
            key, is_uncached, F.col("first_answer.ts").alias("_until"), EVENT_COUNT
        )
        joined = join_by_key(self.events, miss_cutoffs, key, "inner", EVENT_COUNT)
        is_before_response = F.col("_until").isNull() | (F.col("ts") < F.col("_until"))
        return joined.filter(F.col("_uncached") & is_before_response).select(
            self.events.columns
        )

    def outcomes(self) -> DataFrame:
        """Return every event with its values, ``outcome`` and ``emitted_ts``, assuming no miss is dropped.

        A hit (``cache``) uses the entry as of its event time. A miss uses the first accepted
        response (``lookup``) or stays ``pending``. An event with a null key is ``quarantined``.
        """
        revised_keys = materialize_if_needed(
            self._summaries().filter("_key.revised").drop(EVENT_COUNT)
        )
        ambiguous = join_by_key(
            self.events, revised_keys, self.shape.key, "inner"
        ).filter(_is_ambiguous())
        unambiguous = self._by_summary().filter(F.col(OUTCOME) != _AMBIGUOUS)
        return unambiguous.union(
            self._sorted_in(materialize_if_needed(ambiguous.drop("_key")))
        )

    def by_outcome(self) -> dict[str, DataFrame]:
        """Materialize :meth:`outcomes`, split by outcome, in a single pass over the events."""
        splits = materialize_split(
            self._by_summary(), F.col(OUTCOME), (*OUTCOMES, _AMBIGUOUS)
        )
        if not (ambiguous := splits.pop(_AMBIGUOUS)).isEmpty():
            splits[CACHE] = splits[CACHE].union(self._sorted_in(ambiguous))
        return splits

    def _summaries(self) -> DataFrame:
        summary = F.struct("entry", "first_answer", "last_answer", "revised").alias(
            "_key"
        )
        event_keys = self.keys.filter(F.col(EVENT_COUNT) > 0)
        has_values = F.col("entry").isNotNull() | (F.col("releases") > 0)
        if not has_small_input(self.events) and event_keys.filter(has_values).isEmpty():
            # On a cold cache every event stays pending, so empty this side of the join to avoid a shuffle.
            event_keys = event_keys.limit(0)
        return event_keys.select(self.shape.key, summary, EVENT_COUNT)

    def _by_summary(self) -> DataFrame:
        """Derive outcomes from each key's first and last response, flagging ambiguous events."""
        joined = join_by_key(
            self.events, self._summaries(), self.shape.key, row_count=EVENT_COUNT
        )
        ts, entry, first, last = map(
            F.col, ("ts", "_key.entry", "_key.first_answer", "_key.last_answer")
        )
        outcome = (
            F.when(F.col(self.shape.key).isNull(), QUARANTINED)
            .when(_is_ambiguous(), _AMBIGUOUS)
            .when(entry.isNotNull() | (ts >= first["ts"]), CACHE)
            .when(first.isNotNull(), LOOKUP)
            .otherwise(PENDING)
        )

        def resolve_value(name: str) -> Column:
            response_value = F.when(ts >= last["ts"], last[name]).when(
                ts >= first["ts"], first[name]
            )
            return F.coalesce(response_value, entry[name], first[name]).alias(name)

        emitted_ts = F.when(outcome == CACHE, ts).otherwise(first["ts"]).alias(EMITTED)
        value_exprs = map(resolve_value, self.shape.values)
        return joined.select(
            *self.events.columns, *value_exprs, outcome.alias(OUTCOME), emitted_ts
        )

    def _sorted_in(self, hits: DataFrame) -> DataFrame:
        """Resolve the outcomes of ``hits`` with an as-of join to the accepted responses."""
        columns, shape = self.events.columns, self.shape
        joined = join_as_of(
            hits.select(columns), self.accepted, shape.key, shape.event_id, "_seen"
        )
        return joined.select(
            *columns, *(f"_seen.{name}" for name in shape.values), F.lit(CACHE), "ts"
        )


def _is_ambiguous() -> Column:
    """Flag events that fall between responses with differing values. Only these need an as-of join."""
    is_between = (F.col("ts") >= F.col("_key.first_answer.ts")) & (
        F.col("ts") < F.col("_key.last_answer.ts")
    )
    return F.col("_key.revised") & is_between


def _is_first_miss() -> Column:
    return F.col("entry").isNull() & ~F.col(MISSED) & (F.col(EVENT_COUNT) > 0)


def get_latest_pending(misses: DataFrame, shape: Shape = Shape()) -> DataFrame:
    """Return the latest miss per key, which is the one left pending under last-write-wins."""
    return latest_by_key(misses, [shape.key], ["ts", shape.event_id])


def resolve_pending(responses: DataFrame, pending: DataFrame, key: str) -> DataFrame:
    """Join each response to the latest strictly earlier pending event (``parked``); drop unmatched ones."""
    joined = join_as_of(responses, pending, key, "seq", "parked", strict=True)
    return joined.filter(F.col("parked").isNotNull())


def with_next_response(
    pending: DataFrame, responses: DataFrame, key: str, row_id: str = "seq"
) -> DataFrame:
    """Add ``answer``: the first strictly later response for the row's key, or null."""
    return join_as_of(
        pending, responses, key, row_id, "answer", forward=True, strict=True
    )


def with_resolved(pending: DataFrame, responses: DataFrame, key: str) -> DataFrame:
    """Add ``resolved``: whether any response for the key comes strictly after the pending event."""
    latest_responses = responses.groupBy(key).agg(F.max("ts").alias("_answered"))
    is_resolved = F.coalesce(F.col("_answered") > F.col("ts"), F.lit(False))
    return join_by_key(pending, latest_responses, key).select(
        *pending.columns, is_resolved.alias("resolved")
    )


def clear_resolved(pending: DataFrame, responses: DataFrame, key: str) -> DataFrame:
    """Return the pending events that no response has resolved."""
    return (
        with_resolved(pending, responses, key)
        .filter(~F.col("resolved"))
        .drop("resolved")
    )


def expire_pending(
    pending: DataFrame, key: str, timeout: timedelta, as_of: datetime
) -> DataFrame:
    """Add ``state`` (live or expired) and ``request_again``, true once a key has no live event."""
    with_state = with_expiry(pending, timeout, as_of).drop("expires_ts")
    live_keys = (
        with_state.filter(F.col("state") == "live")
        .select(key, F.lit(True).alias("_awaited"))
        .distinct()
    )
    should_retry = F.col("_awaited").isNull().alias("request_again")
    return join_by_key(with_state, live_keys, key).select(
        *with_state.columns, should_retry
    )
