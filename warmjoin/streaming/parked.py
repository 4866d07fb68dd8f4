"""State store for events awaiting a lookup response for their key."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warmjoin.functions.times import has_expired
from warmjoin.operators.changelog import DELETED, latest_by_key
from warmjoin.operators.enrichment import LOOKUP
from warmjoin.operators.sizes import fits_in_memory, materialize_if_needed
from warmjoin.operators.skew import SALT, join_salted, prefilter_by_keys
from warmjoin.schemas import Shape
from warmjoin.sources.keyed_table import KeyedTable
from warmjoin.sources.store import Log


class PendingEventStore(KeyedTable):
    """Stores one row per pending event, so a hot key cannot overload a single array or task."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, shape: Shape
    ):
        # Merging changes requires a sort, which is fastest with the high-cardinality event ID first.
        super().__init__(spark, path, schema, [shape.event_id, shape.key])
        self.shape = shape

    def released_by(
        self, responses: DataFrame, batch_id: int, max_wait: timedelta | None = None
    ) -> DataFrame:
        """Enrich and return pending events from earlier batches that match ``responses`` (one per key).

        With ``max_wait``, responses must have a ``ts``, and events expired by that time are excluded.
        """
        key = self.shape.key
        value_cols = self.shape.values
        event_id = self.shape.event_id
        history = self._history(*self._layers(batch_id))
        if not fits_in_memory(history):
            history = prefilter_by_keys(history, responses, key)
        response_ts_cols = [] if max_wait is None else [F.col("ts").alias("_answered")]
        responses = responses.select(key, *value_cols, *response_ts_cols)
        # A single shuffle co-locates each event with its response and its tombstone, if any.
        joined = join_salted(history, responses, key, "inner", together=event_id)
        pending = latest_by_key(joined, [key, SALT, event_id], [Log.label]).filter(
            ~F.col(DELETED)
        )
        released = pending.filter(
            ~has_expired(F.col("ts"), max_wait, F.col("_answered"))
        )
        return materialize_if_needed(
            released.select(*self.columns, *value_cols, F.lit(LOOKUP).alias("via"))
        )

    def turnover(self, new_pending: DataFrame, released: DataFrame) -> DataFrame:
        """Build a changelog with inserts for newly pending events and tombstones for released ones."""
        inserts = new_pending.select(*self.columns, F.lit(False).alias(DELETED))
        tombstones = released.select(*self.key, F.lit(True).alias(DELETED))
        return inserts.unionByName(tombstones, allowMissingColumns=True)
