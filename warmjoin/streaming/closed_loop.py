"""Stream enrichment that resolves cache misses within each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from warmjoin import geocoding, schemas
from warmjoin.operators import enrichment
from warmjoin.operators.lookup import Resolver
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.schemas import Shape
from warmjoin.sources.keyed_table import KeyedTable
from warmjoin.sources.store import Log, run_concurrently, write_split
from warmjoin.sources.workspace import Workspace
from warmjoin.streaming.parked import PendingEventStore
from warmjoin.streaming.replay import replay
from warmjoin.streaming.runner import run_batches


class ClosedLoopEnricher:
    """Enriches each micro-batch from a persistent cache and upserts new lookup results into it.

    Events whose lookup fails are buffered in ``pending``. The lookup is retried the next time the
    key occurs, and a success releases all pending events for that key. All state and output is
    stored under ``folder``.
    """

    def __init__(
        self,
        events: DataFrame,
        cache: DataFrame,
        resolver: Resolver,
        folder: str,
        shape: Shape = Shape(),
    ):
        spark = events.sparkSession
        cache = cache.select(shape.key, *shape.values)
        self.events = events
        self.resolver = resolver
        self.shape = shape
        self.checkpoint = f"{folder}/checkpoint"
        self.cache = KeyedTable(spark, f"{folder}/cache", cache.schema, [shape.key])
        self.cache.seed(cache)
        self.pending = PendingEventStore(
            spark, f"{folder}/pending", events.schema, shape
        )
        self.answers = Log(spark, f"{folder}/answers")
        self.unresolved = Log(spark, f"{folder}/unresolved", events.schema)
        self.quarantine = Log(spark, f"{folder}/quarantine", events.schema)
        values_ddl = cache.select(*shape.values).schema.toDDL()
        self.enriched = Log(
            spark,
            f"{folder}/enriched",
            f"{events.schema.toDDL()}, {values_ddl}, via STRING",
        )

    def run(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Run the streaming enrichment query."""
        return run_batches(self.events, self.process, self.checkpoint, trigger_interval)

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Enrich one micro-batch. Lookup results are persisted first so a replay does not repeat lookups."""
        key_col = self.shape.key
        value_cols = self.shape.values
        requests = materialize_if_needed(enrichment.to_requests(events, key_col))
        cached = self.cache.read_matching(requests.select(key_col), before=batch_id)
        responses = enrichment.resolve_requests(
            requests, cached, self.resolver, key_col, value_cols
        )
        responses = self.answers.append(responses, batch_id)
        result = enrichment.Enrichment(
            enrichment.project_enriched(events, responses, key_col, value_cols),
            responses,
        )
        run_concurrently(
            events.sparkSession,
            lambda: self._store_events(result, batch_id),
            lambda: self.cache.merge(result.cache_updates, batch_id),
        )
        self.answers.retire(below=batch_id)
        self.unresolved.retire(below=batch_id)

    def _store_events(self, result: enrichment.Enrichment, batch_id: int) -> None:
        """Write the batch's events and any released events exactly once, then update the pending store."""
        released = self.pending.released_by(result.cache_updates, batch_id)
        events = result.events.withColumnRenamed(enrichment.OUTCOME, "via").unionByName(
            released
        )
        logs = {
            "quarantine": self.quarantine,
            "pending": self.unresolved,
            "enriched": self.enriched,
        }
        outputs = write_split(events, enrichment.output_route("via"), logs, batch_id)
        self.pending.merge(
            self.pending.turnover(outputs["pending"], released), batch_id
        )


def enrich_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_batches: int = 3,
) -> DataFrame:
    """Run closed-loop enrichment on the event stream using the gazetteer, and return the enriched log.

    Each address is looked up in the first batch that contains it and served from the cache afterwards.
    """
    ws = Workspace(spark, data_dir, out_dir)
    source = ws.log("events", schemas.EVENTS)
    enricher = ClosedLoopEnricher(
        source.read_stream(),
        geocoding.read_cache_entries(ws),
        geocoding.resolver(ws),
        ws.out_dir,
    )
    for _ in replay({source: ws.read("address_events")}, "event_id", min_batches):
        enricher.run()
    return enricher.enriched.read().drop("ts")
