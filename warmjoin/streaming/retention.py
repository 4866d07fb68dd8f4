"""State retention for the enrichment service."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from warmjoin.functions.coordinates import is_complete
from warmjoin.functions.times import has_expired
from warmjoin.operators.parking import MISSED, WAITING_SINCE
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.sources.keyed_table import COMPACTION_INTERVAL, KeyedTable
from warmjoin.sources.store import Log
from warmjoin.streaming.rules import Rule


@dataclass(frozen=True)
class RetentionPolicy:
    """TTL for cache entries and timeout for pending events. ``None`` means no limit.

    An entry expires exactly ``cache_lifetime`` after it was set, and an event times out exactly
    ``max_wait`` after its event time, because every record is checked against both limits. The sweep
    that runs every ``sweep_every`` batches only reclaims storage and logs the expired events.

    One marker row is retained per key so that its responses are still accepted. With
    ``forget_idle_keys``, sweeps also remove that row, and an unsolicited response is then accepted
    only if it arrives before the sweep or after the key's next cache miss.
    """

    cache_lifetime: timedelta | None = None
    max_wait: timedelta | None = None
    sweep_every: int = COMPACTION_INTERVAL
    forget_idle_keys: bool = False

    @property
    def has_limit(self) -> bool:
        """Whether a cache TTL or a pending event timeout is set."""
        return self.cache_lifetime is not None or self.max_wait is not None

    def is_due(self, batch_id: int) -> bool:
        """Return whether a sweep should run before this batch."""
        return self.has_limit and batch_id >= 0 and batch_id % self.sweep_every == 0

    def sweep(
        self,
        key_table: KeyedTable,
        rule: Rule,
        expired_log: Log,
        now: Column,
        batch_id: int,
    ) -> None:
        """Evict records that have expired as of ``now`` from the state that batch ``batch_id`` will read."""
        key = rule.shape.key
        values = rule.shape.values
        pending = rule.parked
        state = key_table.read(before=batch_id)
        is_waiting = F.col(WAITING_SINCE).isNotNull()
        if self.max_wait is not None:
            state = materialize_if_needed(state)
            events = materialize_if_needed(pending.read(before=batch_id))
            is_expired = has_expired(F.col("ts"), self.max_wait, now)
            # Each write precedes those that overwrite its inputs, so an interrupted sweep is safe to retry.
            expired_log.append(
                rule.abandoned(events.filter(is_expired), state.filter(is_waiting)),
                batch_id,
            )
            pending.replace(events.filter(~is_expired), before=batch_id)
            oldest = (
                pending.read(before=batch_id)
                .groupBy(key)
                .agg(F.min("ts").alias("_oldest"))
            )
            waiting_since = F.when(is_waiting, F.col("_oldest"))
            state = state.join(oldest, key, "left").withColumn(
                WAITING_SINCE, waiting_since
            )

        is_valid = is_complete(values) & ~has_expired(
            F.col("ts"), self.cache_lifetime, now
        )
        retain_key = is_waiting if self.forget_idle_keys else F.col(MISSED)
        valid_values = {name: F.when(is_valid, F.col(name)) for name in values}
        key_table.replace(
            state.filter(is_valid | retain_key).withColumns(valid_values),
            before=batch_id,
        )
