"""Streaming jobs that probe a cache without performing external lookups."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warmjoin import geocoding, schemas
from warmjoin.functions.keys import compute_shard_id
from warmjoin.operators import probe
from warmjoin.operators.changelog import DELETED, latest_by_key, filter_valid_changes
from warmjoin.schemas import ADDRESS, COORDINATES_SCHEMA, Shape
from warmjoin.sources.keyed_table import KeyedTable
from warmjoin.sources.store import Log, run_concurrently, write_split
from warmjoin.sources.workspace import Workspace
from warmjoin.streaming.replay import replay
from warmjoin.streaming.runner import merge_streams, split_by_stream, run_batches

PROBED_SCHEMA = f"{schemas.EVENTS}, {COORDINATES_SCHEMA}, hit BOOLEAN"


def cache_probe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the event stream to a static cache and write hits and misses to separate logs.

    Returns the union of both logs. The join runs per micro-batch so that it can be salted.
    """
    ws = Workspace(spark, data_dir, out_dir)
    cache = geocoding.read_cache_entries(ws)
    logs = {
        "hits": ws.log("hits", PROBED_SCHEMA),
        "misses": ws.log("misses", PROBED_SCHEMA),
    }

    def process_batch(events: DataFrame, batch_id: int) -> None:
        route = F.when(F.col(probe.HIT), "hits").otherwise("misses")
        write_split(probe.cache_probe(events, cache, ADDRESS), route, logs, batch_id)

    run_batches(ws.read_stream("address_events"), process_batch, ws.path("checkpoint"))
    return logs["hits"].read().union(logs["misses"].read()).drop("ts")


def persist_through(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, shards: int = 16
) -> DataFrame:
    """Write cache misses to a pending log sharded by address, and return its contents.

    Each shard is a partition directory that any task can write to, so a hot address does not skew one task.
    """
    ws = Workspace(spark, data_dir, out_dir)
    cache = geocoding.read_cache_entries(ws)
    schema = f"{schemas.EVENTS}, {COORDINATES_SCHEMA}, shard INT"
    pending_log = Log(spark, ws.path("pending"), schema, partition_by=["shard"])

    def process_batch(events: DataFrame, batch_id: int) -> None:
        pending = probe.to_pending(
            probe.filter_misses(events, cache, ADDRESS), COORDINATES_SCHEMA
        )
        pending_log.append(
            pending.withColumn("shard", compute_shard_id(ADDRESS, shards)), batch_id
        )

    run_batches(ws.read_stream("address_events"), process_batch, ws.path("checkpoint"))
    return pending_log.read()


class ExpiringCacheProbe:
    """Probes a TTL cache that is updated from a changelog stream.

    Records must arrive in ``ts`` order across both streams. Each batch evicts all entries that
    have expired as of its latest timestamp, even if their keys do not appear in the batch.
    """

    def __init__(
        self,
        events: DataFrame,
        changelog: DataFrame,
        lifetime: timedelta,
        output: Log,
        state_folder: str,
        shape: Shape = Shape(),
    ):
        changelog = filter_valid_changes(changelog, shape.values).select(
            shape.key, "ts", "seq", *shape.values, DELETED
        )
        self.stream = merge_streams(events=events, changes=changelog)
        self.lifetime = lifetime
        self.output = output
        self.shape = shape
        self.checkpoint = f"{state_folder}/checkpoint"
        entry_schema = changelog.drop(DELETED).schema
        self.cache = KeyedTable(
            events.sparkSession, f"{state_folder}/cache", entry_schema, [shape.key]
        )

    def run(self, interval: str | None = None) -> StreamingQuery:
        """Run the streaming query over the event and changelog streams."""
        return run_batches(self.stream, self.process, self.checkpoint, interval)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Probe the cache with a micro-batch's events and apply its cache changes."""
        key = self.shape.key
        values = self.shape.values
        ttl = F.lit(self.lifetime)
        cache = self.cache
        events, changes = split_by_stream(batch).values()
        matched_entries = cache.read_matching(
            events.select(key).distinct(), before=batch_id
        )
        history = changes.unionByName(matched_entries.withColumn(DELETED, F.lit(False)))
        is_hit = F.coalesce(F.col("ts") < F.col("entry.ts") + ttl, F.lit(False))
        probed = probe.probe_as_of(
            events, history, key, values, self.shape.event_id
        ).select(
            *events.columns,
            *[F.when(is_hit, F.col("entry")[name]).alias(name) for name in values],
            is_hit.alias(probe.HIT),
        )

        max_ts = (
            events.select("ts").union(changes.select("ts")).agg(F.max("ts")).scalar()
        )
        is_expired = F.col("ts") + ttl <= max_ts
        expired = (
            cache.read(before=batch_id)
            .filter(is_expired)
            .withColumn(DELETED, F.lit(True))
        )
        updates = latest_by_key(changes.unionByName(expired), [key], ["ts", "seq"])
        updates = updates.withColumn(DELETED, F.col(DELETED) | is_expired)
        writes = partial(self.output.append, probed, batch_id), partial(
            cache.merge, updates, batch_id
        )
        run_concurrently(self.output.spark, *writes)


def stream_cache_aging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lifetime: timedelta = timedelta(hours=72),
    min_batches: int = 2,
) -> DataFrame:
    """Join the event stream to a TTL cache that is updated from its changelog.

    Returns every event with a ``hit`` flag and any cached coordinates. Hits do not refresh the TTL.
    """
    ws = Workspace(spark, data_dir, out_dir)
    events = ws.log("events", schemas.EVENTS)
    changes = ws.log("changes", schemas.CACHE_CHANGES)
    output = ws.log("probed", PROBED_SCHEMA)
    job = ExpiringCacheProbe(
        events.read_stream(), changes.read_stream(), lifetime, output, ws.path("state")
    )
    for _ in replay(
        {events: ws.read("address_events"), changes: ws.read("cache_log")},
        "ts",
        min_batches,
    ):
        job.run()
    return output.read().drop("ts")
