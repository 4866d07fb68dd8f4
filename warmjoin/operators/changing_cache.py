"""Enrich events from lookup responses and a cache that supports expiry and external changes.

Entries can expire or be upserted or deleted externally, so a key can miss any number of times. Its
first miss is still independent of the responses, since none is accepted before it. The first miss
therefore determines which responses are accepted. Each event then needs only the latest preceding
cache entry and the next response.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.functions.coordinates import is_complete
from warmjoin.functions.times import has_expired
from warmjoin.operators.changelog import DELETED, filter_valid_changes
from warmjoin.operators.enrichment import CACHE, LOOKUP, OUTCOME, PENDING, QUARANTINED
from warmjoin.operators.ordered import fill_forward_and_backward, join_as_of
from warmjoin.operators.parking import EMITTED, MISSED, OUTCOMES, WAITING_SINCE
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.operators.skew import (
    fetch,
    join_by_key,
    keep_matching,
    disable_streaming_broadcast,
)
from warmjoin.schemas import Shape
from warmjoin.sources.scratch import materialize, materialize_split

_ENTRY = "_entry"
_ANSWER = "_answer"
_FIRST_EVENT = "_first_event"
_FIRST_CHANGE = "_first_change"
_LAST_RESPONSE = "_last_response"

# Record types, in processing order for equal timestamps.
_KIND = "_kind"
_CHANGE, _RESPONSE, _EVENT = range(3)


class MutableCacheExchange:
    """An :class:`~warmjoin.operators.parking.Exchange` with external ``changes`` and a TTL (``lifetime``).

    For equal timestamps, changes apply first, then responses, then events. Changes never release
    pending events. An entry is valid strictly before its write time plus ``lifetime``. ``get_state``
    must also return that write time as ``ts``, and ``waiting_since`` for keys with pending events.
    """

    def __init__(
        self,
        events: DataFrame,
        responses: DataFrame,
        changes: DataFrame | None,
        get_state: Callable[[DataFrame], DataFrame],
        lifetime: timedelta | None,
        shape: Shape = Shape(),
    ):
        key, value_cols = shape.key, shape.values
        self.shape = shape
        self.lifetime = lifetime
        responses = responses.filter(is_complete([key, *value_cols])).select(
            key, "ts", "seq", *value_cols
        )
        if changes is None:
            changes = responses.limit(0)
        else:
            masked_values = (
                F.when(~F.col(DELETED), F.col(name)).alias(name) for name in value_cols
            )
            changes = filter_valid_changes(changes, value_cols).select(
                key, "ts", "seq", *masked_values
            )
        changes = changes.dropna(subset=key)
        key_stats = materialize_if_needed(self._traffic(events, responses, changes))
        self.known = materialize(
            fetch(key_stats, get_state(key_stats.select(key)), key).fillna(
                {MISSED: False}
            )
        )
        self.accepted = materialize(self._accept(events, responses, changes))
        self.settings = _with_kind(changes, _CHANGE).union(
            _with_kind(self.accepted, _RESPONSE)
        )
        self.routed = materialize_split(
            self._outcomes(events), F.col(OUTCOME), OUTCOMES
        )

    def _traffic(
        self, events: DataFrame, responses: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Return the first event, first change and last response timestamps for each non-null key."""
        key, ts = self.shape.key, F.col("ts")
        timestamps = (
            events.select(key, ts.alias(_FIRST_EVENT))
            .unionByName(
                changes.select(key, ts.alias(_FIRST_CHANGE)), allowMissingColumns=True
            )
            .unionByName(
                responses.select(key, ts.alias(_LAST_RESPONSE)),
                allowMissingColumns=True,
            )
        )
        min_exprs = (F.min(name).alias(name) for name in (_FIRST_EVENT, _FIRST_CHANGE))
        return (
            timestamps.dropna(subset=key)
            .groupBy(key)
            .agg(*min_exprs, F.max(_LAST_RESPONSE).alias(_LAST_RESPONSE))
        )

    def _serves(self, prefix: str, write_ts_col: str, event_ts_col: str) -> Column:
        """Check that the cache entry under ``prefix`` is complete and unexpired at the event time."""
        is_expired = has_expired(
            F.col(prefix + write_ts_col), self.lifetime, F.col(event_ts_col)
        )
        return is_complete([prefix + name for name in self.shape.values]) & ~is_expired

    def _timeline(self, updates: DataFrame, key_state: DataFrame) -> DataFrame:
        """Union ``updates`` with the existing entries that are still valid at their key's first event.

        Existing entries get a null ``ts`` so that they sort first.
        """
        valid_entries = key_state.filter(
            F.col(_FIRST_EVENT).isNotNull() & self._serves("", "ts", _FIRST_EVENT)
        )
        initial_entries = valid_entries.select(
            self.shape.key, F.col("ts").alias("set_ts"), *self.shape.values
        )
        return updates.withColumn("set_ts", F.col("ts")).unionByName(
            initial_entries, allowMissingColumns=True
        )

    def _accept(
        self, events: DataFrame, responses: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Return the responses that arrive after their key's first cache miss.

        Events are scanned for the first miss only for keys whose first event may be a hit.
        """
        key = self.shape.key
        first_event_ts = F.col(_FIRST_EVENT)
        candidates = self.known.filter(
            ~F.col(MISSED) & (first_event_ts < F.col(_LAST_RESPONSE))
        )
        has_prior_change = F.coalesce(
            F.col(_FIRST_CHANGE) <= first_event_ts, F.lit(False)
        )
        may_hit = self._serves("", "ts", _FIRST_EVENT) | has_prior_change
        previously_missed = self.known.filter(
            F.col(MISSED) & F.col(_LAST_RESPONSE).isNotNull()
        )
        missed_keys = (
            materialize_if_needed(
                self._first_misses(
                    events, changes, materialize(candidates.filter(may_hit))
                )
            )
            .union(candidates.filter(~may_hit).select(key, first_event_ts))
            .unionByName(previously_missed.select(key), allowMissingColumns=True)
        )
        is_after_miss = F.col("_first_miss").isNull() | (
            F.col("ts") > F.col("_first_miss")
        )
        return (
            join_by_key(responses, missed_keys, key, "inner")
            .filter(is_after_miss)
            .select(responses.columns)
        )

    def _first_misses(
        self, events: DataFrame, changes: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return the first miss timestamp, if any, for each key in ``candidates``, a subset of ``known``."""
        key = self.shape.key
        event_id = self.shape.event_id
        candidate_events = materialize_if_needed(
            keep_matching(events.select(key, "ts", event_id), candidates, key)
        )
        timeline = self._timeline(
            materialize_if_needed(keep_matching(changes, candidates, key)), candidates
        )
        joined = join_as_of(candidate_events, timeline, key, event_id, _ENTRY)
        misses = joined.filter(~self._serves(f"{_ENTRY}.", "set_ts", "ts"))
        first_misses = misses.groupBy(key).agg(F.min("ts").alias("_first_miss"))
        return first_misses.join(
            disable_streaming_broadcast(candidates), key, "left_semi"
        )

    def _outcomes(self, events: DataFrame) -> DataFrame:
        """Enrich and classify events, using one sort to find the preceding entry and next response."""
        key = self.shape.key
        value_cols = self.shape.values
        ts = F.col("ts")
        cache_records = self._timeline(self.settings, self.known).select(
            key,
            ts,
            _KIND,
            F.col("seq").alias("_tie"),
            F.struct(ts, _KIND, "seq", "set_ts", *value_cols).alias(_ENTRY),
            F.when(F.col(_KIND) == _RESPONSE, F.struct(ts, "seq", *value_cols)).alias(
                _ANSWER
            ),
        )
        event_records = _with_kind(events, _EVENT).withColumn(
            "_tie", F.col(self.shape.event_id)
        )
        merged = event_records.unionByName(cache_records, allowMissingColumns=True)
        filled = fill_forward_and_backward(
            merged, key, ["ts", _KIND, "_tie"], _ENTRY, _ANSWER
        )

        entry = F.col(_ENTRY)
        response = F.col(_ANSWER)
        is_hit = self._serves(f"{_ENTRY}.", "set_ts", "ts")
        outcome = (
            F.when(F.col(key).isNull(), QUARANTINED)
            .when(is_hit, CACHE)
            .when(response.isNotNull(), LOOKUP)
            .otherwise(PENDING)
        )
        return filled.filter(F.col(_KIND) == _EVENT).select(
            *events.columns,
            *(
                F.when(is_hit, entry[name]).otherwise(response[name]).alias(name)
                for name in value_cols
            ),
            outcome.alias(OUTCOME),
            F.when(is_hit, ts).otherwise(response["ts"]).alias(EMITTED),
        )

    def first_answers(self) -> DataFrame:
        """Return each key's first accepted response, which releases any previously pending events."""
        first_response = F.min(F.struct("ts", "seq", *self.shape.values)).alias("first")
        return (
            self.accepted.groupBy(self.shape.key)
            .agg(first_response)
            .select(self.shape.key, "first.*")
        )

    def earlier_waits(self) -> DataFrame:
        """Return keys that already had pending events, with their release time, if any, as ``emitted_ts``."""
        key = self.shape.key
        release_times = disable_streaming_broadcast(
            self.accepted.groupBy(key).agg(F.min("ts").alias(EMITTED))
        )
        return (
            self.known.filter(F.col(WAITING_SINCE).isNotNull())
            .select(key)
            .join(release_times, key, "left")
        )

    def by_outcome(self) -> dict[str, DataFrame]:
        """Return the events with their values, ``outcome`` and ``emitted_ts``, materialized per outcome."""
        return self.routed

    def changed_keys(self) -> DataFrame:
        """Return the updated state of each key that had a cache miss, upsert or delete."""
        key = self.shape.key
        fields = ("ts", *self.shape.values)
        pending_keys = (
            self.routed[PENDING].groupBy(key).agg(F.min("ts").alias("_since"))
        )
        latest_updates = self.settings.groupBy(key).agg(
            F.max_by(F.struct(*fields), F.struct("ts", _KIND, "seq")).alias("_last"),
            F.max(_KIND).alias(_KIND),
        )
        has_update = F.col("_last").isNotNull()
        has_response = F.col(_KIND).eqNullSafe(_RESPONSE)
        # Every miss is either pending or resolved, and a response is only accepted after a miss.
        has_missed = has_response | F.col("_since").isNotNull()
        prior_waiting_since = F.when(~has_response, F.col(WAITING_SINCE))
        joined = self.known.join(
            disable_streaming_broadcast(latest_updates), key, "left"
        )
        joined = joined.join(disable_streaming_broadcast(pending_keys), key, "left")
        return joined.filter(has_update | has_missed).select(
            key,
            *(
                F.when(has_update, F.col("_last")[name])
                .otherwise(F.col(name))
                .alias(name)
                for name in fields
            ),
            (F.col(MISSED) | has_missed).alias(MISSED),
            F.coalesce(prior_waiting_since, "_since").alias(WAITING_SINCE),
        )


def _with_kind(df: DataFrame, kind: int) -> DataFrame:
    return df.withColumn(_KIND, F.lit(kind))
