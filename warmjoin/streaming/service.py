"""Enrichment service for asynchronous lookups whose results arrive through a response log.

Cache hits are emitted immediately. Misses are buffered, their keys are requested, and they are emitted
when a response arrives. A *rule* handles repeated misses on a key whose lookup is still in flight.
"""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warmjoin import schemas
from warmjoin.functions.coordinates import is_complete
from warmjoin.functions.frames import REQUEST_SCHEMA_ID
from warmjoin.operators.changelog import DELETED, filter_valid_changes
from warmjoin.operators.changing_cache import MutableCacheExchange
from warmjoin.operators.enrichment import CACHE, LOOKUP, QUARANTINED
from warmjoin.operators.parking import (
    MISSED,
    WAITING_SINCE,
    Exchange,
    get_latest_pending,
)
from warmjoin.operators.probe import to_pending
from warmjoin.operators.records import encode_requests
from warmjoin.operators.skew import fetch
from warmjoin.schemas import Shape
from warmjoin.sources import files
from warmjoin.sources.inbox import Inbox
from warmjoin.sources.keyed_table import KeyedTable
from warmjoin.sources.store import Log, run_concurrently
from warmjoin.sources.topics import UNREADABLE, Topic
from warmjoin.streaming.config import Config
from warmjoin.streaming.retention import RetentionPolicy
from warmjoin.streaming.rules import KEEP_ALL, RULES, get_misses
from warmjoin.streaming.runner import merge_streams, run_batches
from warmjoin.streaming.steps import BacklogProcessor

# Batch ID reserved for backfill output. Streaming batch IDs start at 0.
BACKFILL_BATCH = -1

STAGES = ("probes", "hits", "misses", "requests", "pending", "resolved")


@dataclass(frozen=True)
class ServiceLogs:
    """The service's output logs."""

    enriched: Log | Topic
    pending: Log | Topic
    requests: Log | Topic
    cache_changes: Log | Topic
    bad_events: Log
    bad_records: Log
    expired: Log
    stage_counts: Log

    @classmethod
    def from_config(cls, config: Config) -> "ServiceLogs":
        """Look up each log in the configuration by its field name."""
        return cls(**{field.name: config.log(field.name) for field in fields(cls)})

    def folders(self) -> list[Log]:
        """Return the file-based logs, excluding topics."""
        return [log for log in vars(self).values() if isinstance(log, Log)]


@dataclass(frozen=True)
class ServiceOptions:
    """Operational settings that do not affect the outcome of any event.

    A backlog is processed in at least ``min_batches`` batches of about ``batch_bytes`` each.
    """

    batch_bytes: int | None = None
    min_batches: int = 1
    count_stages: bool = False
    request_schema_id: int = REQUEST_SCHEMA_ID


class EnrichmentService:
    """Enriches events, storing its checkpoint, cache and pending events under ``state_folder``.

    Batch N reads only state from earlier batches and writes all output under batch ID N,
    so retrying an interrupted batch is idempotent. Keys must be strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        logs: ServiceLogs,
        rule: str = KEEP_ALL,
        shape: Shape = Shape(),
        event_schema: str = schemas.EVENTS,
        value_schema: str = schemas.COORDINATES_SCHEMA,
        retention: RetentionPolicy = RetentionPolicy(),
        options: ServiceOptions = ServiceOptions(),
    ):
        if rule not in RULES:
            raise ValueError(f"the rule must be one of {sorted(RULES)}, not {rule!r}")
        self.spark = spark
        self.logs = logs
        self.shape = shape
        self.value_schema = value_schema
        self.retention = retention
        self.options = options
        self.state_folder = state_folder
        self.checkpoint = f"{state_folder}/checkpoint"
        self.backlog = BacklogProcessor(
            spark, state_folder, options.batch_bytes, options.min_batches
        )
        self.rule = RULES[rule](
            spark, f"{state_folder}/parked", event_schema, shape, retention.max_wait
        )
        entry_schema = f"{shape.key} STRING, ts TIMESTAMP_NTZ, {value_schema}"
        state_schema = (
            f"{entry_schema}, {MISSED} BOOLEAN, {WAITING_SINCE} TIMESTAMP_NTZ"
        )
        self.keys = KeyedTable(spark, f"{state_folder}/keys", state_schema, [shape.key])

    @classmethod
    def from_config(cls, config: Config) -> "EnrichmentService":
        """Build a service for address events from a configuration."""
        settings = config.section("service")
        overrides = {
            field.name: settings[field.name]
            for field in fields(ServiceOptions)
            if field.name in settings
        }
        defaults = {
            "batch_bytes": config.byte_limit("events"),
            "request_schema_id": config.request_schema_id(),
        }
        return cls(
            config.spark,
            config.state_folder("service"),
            ServiceLogs.from_config(config),
            settings.get("rule", KEEP_ALL),
            retention=config.retention(),
            options=ServiceOptions(**defaults | overrides),
        )

    def cache(self) -> DataFrame:
        """Return the stored cache entries. Some may have expired since the last sweep."""
        return (
            self.keys.read()
            .filter(is_complete(self.shape.values))
            .drop(MISSED, WAITING_SINCE)
        )

    def parked(self) -> DataFrame:
        """Return the current pending events. Some may have timed out since the last sweep."""
        return self.rule.parked.read()

    def load_cache(self, cache: DataFrame) -> None:
        """Seed the cache unless the service already has state. Entries without a ``ts`` never expire."""
        null_ts = F.lit(None).cast("timestamp_ntz")
        self.keys.seed(
            self._entries(cache).withColumns(
                {MISSED: F.lit(False), WAITING_SINCE: null_ts}
            )
        )

    def backfill(self, events: DataFrame, responses: DataFrame) -> None:
        """Run a one-time batch backfill. The stream then starts from the resulting state."""
        if not files.exists(self.spark, marker := f"{self.state_folder}/backfilled"):
            self.process(events, responses, BACKFILL_BATCH)
            files.make_folder(self.spark, marker)

    def run(
        self,
        events: DataFrame,
        responses: DataFrame,
        interval: str | None = None,
        outside_changes: DataFrame | None = None,
    ) -> StreamingQuery:
        """Run the streaming query. Each trigger applies all available records in ``ts`` order."""
        streams = {
            "events": events,
            "responses": responses,
            "outside_changes": outside_changes,
        }
        merged = merge_streams(
            **{name: df for name, df in streams.items() if df is not None}
        )

        def process_batch(
            stream_batches: Mapping[str, DataFrame], batch_id: int
        ) -> None:
            self.process(**self._readable(stream_batches, batch_id), batch_id=batch_id)

        return run_batches(
            merged,
            partial(self.backlog.run, step=process_batch),
            self.checkpoint,
            interval,
        )

    def redrive(self) -> DataFrame:
        """Resend a request for each key with pending events and no response, and return the requests."""
        key = self.shape.key
        request_log = self.logs.requests
        unresolved_keys = (
            self.keys.read().filter(F.col(WAITING_SINCE).isNotNull()).select(key)
        )
        pending = fetch(
            get_latest_pending(self.parked(), self.shape),
            unresolved_keys,
            key,
            "left_semi",
        )
        # Redrive batch IDs count down to avoid colliding with those of the running stream.
        used_ids = request_log.numbers() if isinstance(request_log, Log) else []
        return request_log.append(
            self._requests(pending), min([BACKFILL_BATCH, *used_ids]) - 1
        )

    def process(
        self,
        events: DataFrame,
        responses: DataFrame,
        batch_id: int,
        outside_changes: DataFrame | None = None,
    ) -> None:
        """Process one batch of events, responses and external cache changes."""
        logs, columns = self.logs, events.columns
        if self.retention.is_due(batch_id):
            # Sweep as of the batch's earliest timestamp to avoid evicting state its records still need.
            min_ts = (
                events.select("ts")
                .union(responses.select("ts"))
                .agg(F.min("ts"))
                .scalar()
            )
            self.retention.sweep(self.keys, self.rule, logs.expired, min_ts, batch_id)

        exchange = self._exchange(events, responses, outside_changes, batch_id)
        cache_changes = self._cache_changes(exchange.accepted, outside_changes)
        routed, *_ = run_concurrently(
            self.spark,
            exchange.by_outcome,
            lambda: logs.cache_changes.append(cache_changes, batch_id),
            lambda: self.keys.merge(exchange.changed_keys(), batch_id),
        )
        decision = self.rule.decide(exchange, routed, batch_id)
        misses = get_misses(routed).select(columns)

        def write_pending_then_requests() -> tuple[DataFrame, DataFrame]:
            # A response cannot be processed before its event: requests are sent only after the misses are in
            # the pending log, and responses are read by a later batch, which starts after this one completes.
            written_pending = logs.pending.append(
                to_pending(misses, self.value_schema), batch_id
            )
            return written_pending, logs.requests.append(
                self._requests(decision.requesting), batch_id
            )

        (pending, requests), enriched, *_ = run_concurrently(
            self.spark,
            write_pending_then_requests,
            lambda: logs.enriched.append(decision.emitted, batch_id),
            lambda: logs.bad_events.append(
                routed[QUARANTINED].select(columns), batch_id
            ),
            lambda: self.rule.parked.merge(decision.parked_changes, batch_id),
        )
        if self.options.count_stages:
            probes = events.dropna(subset=self.shape.key)
            resolved = enriched.filter(F.col("via") == LOOKUP)
            counts = _count_stage_rows(
                probes, routed[CACHE], misses, requests, pending, resolved
            )
            logs.stage_counts.append(counts, batch_id)

    def compact_changelogs(self) -> None:
        """Compact the ``cache_changes`` and ``pending`` logs to the records that :meth:`restore` needs."""
        self._changelog("cache_changes").compact(self._last_changes)
        self._changelog("pending").compact(self._still_parked)

    def restore(self, initial_cache: DataFrame | None = None) -> None:
        """Rebuild a stopped service's lost state from its logs. Does nothing if already restored.

        The cache and pending events are recovered from the changelogs, on top of the previous instance's
        ``initial_cache``. This instance then takes over all logs and fences off the previous one.
        """
        if files.exists(self.spark, marker := f"{self.state_folder}/restored"):
            return
        key, values = self.shape.key, self.shape.values
        self.rule.parked.seed(
            self._still_parked(self._changelog("pending").read_compacted())
        )
        entries = self._last_changes(self._changelog("cache_changes").read_compacted())
        entries = entries.select(key, "ts", *values, "answered_ts")
        if initial_cache is not None:
            unchanged = self._entries(initial_cache).join(entries, key, "left_anti")
            entries = entries.unionByName(unchanged, allowMissingColumns=True)
        pending_keys = self.parked().groupBy(key).agg(F.min("ts").alias("parked_ts"))
        state_columns = {
            MISSED: F.coalesce("parked_ts", "answered_ts").isNotNull(),
            WAITING_SINCE: self.rule.waiting_since(
                F.col("parked_ts"), F.col("answered_ts")
            ),
        }
        self.keys.seed(
            entries.join(pending_keys, key, "outer").withColumns(state_columns)
        )
        self.backlog.steps.start_at(
            max(log.next_number() for log in self.logs.folders())
        )
        for log in self.logs.folders():
            log.hand_over()
        files.make_folder(self.spark, marker)

    def _entries(self, cache: DataFrame) -> DataFrame:
        ts = F.col("ts") if "ts" in cache.columns else F.lit(None).cast("timestamp_ntz")
        return cache.filter(is_complete(self.shape.values)).select(
            self.shape.key, ts.alias("ts"), *self.shape.values
        )

    def _readable(
        self, stream_batches: Mapping[str, DataFrame], batch_id: int
    ) -> dict[str, DataFrame]:
        """Quarantine topic records that failed to decode, and return the remaining records."""
        topic_batches = {
            name: df for name, df in stream_batches.items() if UNREADABLE in df.columns
        }
        is_readable = F.col(UNREADABLE).isNull()
        bad_records = [
            df.filter(~is_readable).select(
                df[0].alias("seq"), "ts", F.lit(name).alias("log"), f"{UNREADABLE}.*"
            )
            for name, df in topic_batches.items()
        ]
        if bad_records:
            self.logs.bad_records.append(reduce(DataFrame.union, bad_records), batch_id)
        return {
            **stream_batches,
            **{
                name: df.filter(is_readable).drop(UNREADABLE)
                for name, df in topic_batches.items()
            },
        }

    def _exchange(
        self,
        events: DataFrame,
        responses: DataFrame,
        changes: DataFrame | None,
        batch_id: int,
    ) -> Exchange | MutableCacheExchange:
        read_state = partial(self.keys.read_matching, before=batch_id)
        ttl = self.retention.cache_lifetime
        if changes is None and not self.retention.has_limit:
            return Exchange(events, responses, read_state, self.shape)
        return MutableCacheExchange(
            events, responses, changes, read_state, ttl, self.shape
        )

    def _requests(self, misses: DataFrame) -> DataFrame:
        return encode_requests(
            misses, self.shape.key, self.shape.event_id, self.options.request_schema_id
        )

    def _cache_changes(
        self, accepted: DataFrame, outside_changes: DataFrame | None
    ) -> DataFrame:
        """Combine accepted responses and external changes. Only responses have an ``answered_ts``."""
        upserts = accepted.withColumns(
            {DELETED: F.lit(False), "answered_ts": F.col("ts")}
        )
        if outside_changes is None:
            return upserts
        values = self.shape.values
        null_if_deleted = {
            name: F.when(~F.col(DELETED), F.col(name)) for name in values
        }
        external = (
            filter_valid_changes(outside_changes, values)
            .dropna(subset=self.shape.key)
            .withColumns(null_if_deleted)
        )
        return upserts.unionByName(
            external.select(*accepted.columns, DELETED), allowMissingColumns=True
        )

    def _changelog(self, name: str) -> Log:
        if not isinstance(log := getattr(self.logs, name), Log):
            raise ValueError(
                f"the log {name} must be a folder to be compacted or restored from"
            )
        return log

    def _last_changes(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, along with the key's most recent ``answered_ts``."""
        record = F.struct(*(name for name in changes.columns if name != "answered_ts"))
        sort_key = F.struct(Log.label, "ts", F.col("answered_ts").isNotNull(), "seq")
        aggregations = F.max_by(record, sort_key).alias("last"), F.max(
            "answered_ts"
        ).alias("answered_ts")
        return (
            changes.groupBy(self.shape.key)
            .agg(*aggregations)
            .select("last.*", "answered_ts")
        )

    def _still_parked(self, pending: DataFrame) -> DataFrame:
        remaining = self.rule.still_parked(pending, self.logs.enriched.read())
        if not self.logs.expired.numbers():
            return remaining
        return remaining.join(
            self.logs.expired.read(), self.shape.event_id, "left_anti"
        )


def _count_stage_rows(*stage_dfs: DataFrame) -> DataFrame:
    """Count the rows in each stage, given one DataFrame per stage in ``STAGES`` order."""
    tagged = (
        df.select(F.lit(stage).alias("stage"))
        for stage, df in zip(STAGES, stage_dfs, strict=True)
    )
    return stage_totals(
        reduce(DataFrame.union, tagged).withColumn("row_count", F.lit(1))
    )


def stage_totals(counts: DataFrame) -> DataFrame:
    """Sum ``row_count`` by stage, returning 0 for stages with no rows."""
    totals = (
        F.sum(F.when(F.col("stage") == stage, F.col("row_count"))).alias(stage)
        for stage in STAGES
    )
    return counts.agg(*totals).fillna(0).unpivot([], list(STAGES), "stage", "row_count")


def start_service(
    service: EnrichmentService, config: Config, interval: str | None = None
) -> StreamingQuery:
    """Initialize the service's state from the configuration and run it on the configured logs."""
    settings, cache = config.section("service"), None
    if "starting_cache" in settings:
        cache = Inbox(
            config.spark,
            config.locate(settings["starting_cache"]),
            schemas.CACHE_SNAPSHOT,
        ).read()
    if settings.get("restore"):
        service.restore(cache)
    elif cache is not None:
        service.load_cache(cache)
    changes = (
        config.read_backlog("outside_changes") if settings.get("shared_cache") else None
    )
    return service.run(
        config.read_backlog("events"),
        config.read_backlog("responses"),
        interval,
        changes,
    )


def run_service(
    spark: SparkSession, config_file: str, interval: str | None = None
) -> StreamingQuery:
    """Run the enrichment service on the logs specified in a configuration file."""
    config = Config(spark, config_file)
    return start_service(EnrichmentService.from_config(config), config, interval)


def redrive_service(spark: SparkSession, config_file: str) -> DataFrame:
    """Resend a deployment's outstanding requests, for example after a provider outage."""
    return EnrichmentService.from_config(Config(spark, config_file)).redrive()


def compact_service(spark: SparkSession, config_file: str) -> DataFrame:
    """Compact a deployment's cache and pending changelogs, and return the compacted cache changelog."""
    service = EnrichmentService.from_config(Config(spark, config_file))
    service.compact_changelogs()
    return service.logs.cache_changes.read_compacted()
