"""Single-directory deployments that run the enrichment service and lookup worker on stored tables.

Each job writes a configuration file to its output directory and calls the same entry points as
a long-running deployment. Rerunning a job with the same directory resumes from its checkpoint.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warmjoin import geocoding
from warmjoin.functions.times import timestamp_ntz_lit
from warmjoin.operators.enrichment import OUTCOME, PENDING
from warmjoin.operators.external import CallPolicy, ClientFactory, client_resolver
from warmjoin.operators.lookup import OK, STATUS
from warmjoin.schemas import ADDRESS, COORDINATES, EVENT_FIELDS
from warmjoin.sources import files
from warmjoin.sources.workspace import Workspace
from warmjoin.streaming.config import Config, create_config
from warmjoin.streaming.feed import run_feed
from warmjoin.streaming.replay import replay
from warmjoin.streaming.rules import KEEP_ALL, KEEP_LATEST
from warmjoin.streaming.service import (
    BACKFILL_BATCH,
    EnrichmentService,
    run_service,
    start_service,
    stage_totals,
)
from warmjoin.streaming.worker import (
    CALLS_PER_CHUNK,
    LookupWorker,
    WorkerLogs,
    run_worker,
)

_SUCCESSOR_CONFIG_FILE = "successor.toml"


def _run_service_on_history(
    ws: Workspace,
    settings: Mapping[str, Any],
    retention: Mapping[str, str] | None = None,
) -> EnrichmentService:
    """Run the service directly on the input tables, initializing its cache from the snapshot."""
    tables = {
        "events": "address_events",
        "responses": "lookup_responses",
        "outside_changes": "cache_log",
    }
    config_file = create_config(
        ws.spark,
        ws.out_dir,
        logs={name: {"inbox": ws.input_path(table)} for name, table in tables.items()},
        service={**settings, "starting_cache": ws.input_path("cache_snapshot")},
        retention=retention or {},
    )
    config = Config(ws.spark, config_file)
    service = EnrichmentService.from_config(config)
    start_service(service, config)
    return service


def _replay_period(
    service: EnrichmentService,
    config: Config,
    ws: Workspace,
    time_filter: Column,
    min_batches: int,
) -> None:
    """Replay events and responses matching ``time_filter``, running the service after each batch."""
    tables = {"events": "address_events", "responses": "lookup_responses"}
    records_by_log = {
        config.log(name): ws.read(table).filter(time_filter)
        for name, table in tables.items()
    }
    for _ in replay(records_by_log, "ts", min_batches):
        start_service(service, config)


def enrich_stream_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_batches: int = 2,
) -> DataFrame:
    """Stream events and responses through the service, keeping the latest pending event per address.

    Returns the enriched log. Events overwritten while pending are dropped, and an event that
    receives multiple responses appears once per response.
    """
    settings = {"rule": KEEP_LATEST, "min_batches": min_batches}
    return (
        _run_service_on_history(Workspace(spark, data_dir, out_dir), settings)
        .logs.enriched.read()
        .drop("ts")
    )


def enrich_stream_async(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_batches: int = 2,
) -> DataFrame:
    """Stream events and responses through the service, buffering every cache miss without loss.

    Returns all output records labeled by ``kind``: ``cache`` or ``lookup`` for enriched events,
    and ``request`` for events whose cache miss triggered a lookup request.
    """
    settings = {"rule": KEEP_ALL, "min_batches": min_batches}
    logs = _run_service_on_history(Workspace(spark, data_dir, out_dir), settings).logs
    enriched = logs.enriched.read().withColumnRenamed("via", "kind")
    requests = logs.requests.read().select(F.col("seq").alias("event_id"))
    requesting_events = logs.pending.read().join(requests, "event_id", "left_semi")
    emitted = enriched.unionByName(
        requesting_events.withColumn("kind", F.lit("request"))
    )
    return emitted.select("event_id", "kind", ADDRESS, "eventtype", *COORDINATES)


def enrich_with_shared_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lifetime: timedelta = timedelta(hours=72),
    min_batches: int = 2,
) -> DataFrame:
    """Run the service with external cache updates and deletes, and a cache TTL of ``lifetime``.

    Every cache miss waits for a response; external changes do not release pending events. Returns
    each event with its ``outcome``: ``cache``, ``lookup``, or ``pending`` if still unresolved.
    """
    settings = {"rule": KEEP_ALL, "shared_cache": True, "min_batches": min_batches}
    retention = {"cache_lifetime": f"{lifetime // timedelta(seconds=1)}s"}
    service = _run_service_on_history(
        Workspace(spark, data_dir, out_dir), settings, retention
    )
    pending = service.parked().withColumn("via", F.lit(PENDING))
    events = service.logs.enriched.read().unionByName(pending, allowMissingColumns=True)
    return events.withColumnRenamed("via", OUTCOME).drop("ts")


def monitor_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_batches: int = 2,
) -> DataFrame:
    """Run the service with one pending event per address, recording row counts for each stage.

    Each batch appends six counts to the ``stage_counts`` log. Returns the total for each stage.
    """
    settings = {"rule": KEEP_LATEST, "count_stages": True, "min_batches": min_batches}
    return stage_totals(
        _run_service_on_history(
            Workspace(spark, data_dir, out_dir), settings
        ).logs.stage_counts.read()
    )


def restore_from_changelogs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    handover: datetime = datetime(2024, 4, 21),
    min_batches: int = 1,
) -> DataFrame:
    """Replace the service at ``handover`` with one restored solely from its compacted changelogs.

    Both keep one pending event per address. Returns the compacted ``cache`` and ``pending`` records
    and the records the new service appended to the ``enriched`` log, labeled by ``log_name``.
    """
    ws = Workspace(spark, data_dir, out_dir)
    is_before_handover = F.col("ts") < timestamp_ntz_lit(handover)
    if not files.exists(spark, successor_file := ws.path(_SUCCESSOR_CONFIG_FILE)):
        config = Config(
            spark, create_config(spark, ws.out_dir, service={"rule": KEEP_LATEST})
        )
        original_service = EnrichmentService.from_config(config)
        _replay_period(original_service, config, ws, is_before_handover, min_batches)
        original_service.compact_changelogs()
        reader_options = {
            name: {"from_batch": config.log(name).next_number()}
            for name in ("events", "responses")
        }
        input_logs = {
            name: {"path": name, "options": options}
            for name, options in reader_options.items()
        }
        settings = {"rule": KEEP_LATEST, "state": "successor_state", "restore": True}
        create_config(
            spark, ws.out_dir, _SUCCESSOR_CONFIG_FILE, logs=input_logs, service=settings
        )

    config = Config(spark, successor_file)
    restored_service = EnrichmentService.from_config(config)
    _replay_period(restored_service, config, ws, ~is_before_handover, min_batches)

    logs = restored_service.logs
    handover_batch_id = logs.pending.compactions()[0]
    records_by_log = {
        "enriched": logs.enriched.read_batches(
            [
                batch_id
                for batch_id in logs.enriched.numbers()
                if batch_id >= handover_batch_id
            ]
        ),
        "pending": logs.pending.read_compacted(before=handover_batch_id),
        "cache": logs.cache_changes.read_compacted(before=handover_batch_id),
    }
    labeled_dfs = [
        df.withColumn("log_name", F.lit(name)) for name, df in records_by_log.items()
    ]
    records = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labeled_dfs,
    )
    return records.select("log_name", "event_id", ADDRESS, "eventtype", *COORDINATES)


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cut: datetime = datetime(2024, 4, 21),
    min_batches: int = 2,
) -> DataFrame:
    """Backfill records before ``cut`` in batch mode, then stream the rest from the resulting state.

    Returns the combined enriched log with the ``phase`` that emitted each event. Events pending at
    the cutoff carry over to the stream, so changing ``cut`` only affects the phase.
    """
    ws = Workspace(spark, data_dir, out_dir)
    config = Config(spark, create_config(spark, ws.out_dir, service={"rule": KEEP_ALL}))
    events = ws.read("address_events")
    responses = ws.read("lookup_responses")
    is_backfill = F.col("ts") < timestamp_ntz_lit(cut)

    service = EnrichmentService.from_config(config)
    service.load_cache(geocoding.read_cache_entries(ws))
    service.backfill(events.filter(is_backfill), responses.filter(is_backfill))
    _replay_period(service, config, ws, ~is_backfill, min_batches)

    log = config.log("enriched")
    phase = F.when(F.col(log.label) == BACKFILL_BATCH, "backfill").otherwise("stream")
    return (
        log.read_batches(log.numbers()).withColumn("phase", phase).drop("ts", log.label)
    )


def resolve_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the request log through the worker, resolving addresses against the gazetteer.

    Returns the response log. Malformed requests and failed lookups go to separate dead-letter logs.
    """
    ws = Workspace(spark, data_dir, out_dir)
    config_file = create_config(
        spark,
        ws.out_dir,
        logs={"requests": {"inbox": ws.input_path("lookup_requests")}},
        worker={"gazetteer": ws.input_path("gazetteer")},
    )
    run_worker(spark, config_file)
    responses = Config(spark, config_file).log("responses").read()
    return responses.select(
        F.col("seq").alias("request_seq"), "record_key", ADDRESS, *COORDINATES
    )


def lookup_rate_limited(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    client: ClientFactory,
    calls_per_second: float,
    callers: int = CallPolicy.callers,
    backoff_s: float = CallPolicy.backoff_s,
    calls_per_lot: int = CALLS_PER_CHUNK,
) -> DataFrame:
    """Process the request log using a paid provider, without exceeding its rate limit.

    The limit applies cluster-wide, and throttled callers back off. Responses are written after
    every ``calls_per_lot`` addresses. Returns each well-formed request with its ``status`` and, if
    the status is ``ok``, its coordinates.
    """
    ws = Workspace(spark, data_dir, out_dir)
    config = Config(spark, create_config(spark, ws.out_dir))
    logs = WorkerLogs.from_config(config)
    resolver = client_resolver(
        client, CallPolicy(callers, calls_per_second, backoff_s=backoff_s)
    )
    worker = LookupWorker(
        spark, config.state_folder("worker"), logs, resolver, calls_per_lot
    )
    worker.run(ws.read_stream("lookup_requests"))
    successful_lookups = logs.responses.read().withColumn(STATUS, F.lit(OK))
    results = successful_lookups.unionByName(
        logs.failed_lookups.read(), allowMissingColumns=True
    )
    return results.select(
        F.col("seq").alias("request_seq"), ADDRESS, STATUS, *COORDINATES
    )


def enrich_with_worker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_batches: int = 2,
) -> DataFrame:
    """Run the service and the worker from an empty cache, communicating only through their logs.

    The two run alternately, each resuming from its checkpoint, until all input is consumed.
    Returns the enriched log.
    """
    ws = Workspace(spark, data_dir, out_dir)
    worker_settings = {"gazetteer": ws.input_path("gazetteer")}
    config = Config(
        spark,
        create_config(
            spark, ws.out_dir, service={"rule": KEEP_ALL}, worker=worker_settings
        ),
    )
    _run_service_and_worker(
        config,
        replay(
            {config.log("events"): ws.read("address_events")}, "event_id", min_batches
        ),
    )
    return config.log("enriched").read().drop("ts")


def enrich_from_text_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, lines_dir: str
) -> DataFrame:
    """Process the JSON Lines files in ``lines_dir`` with the feed job, the service and the worker.

    The cache starts empty. Invalid lines are quarantined with their file and reason, and events whose
    lookup fails remain pending. Subsequent runs ingest only new files. Returns the enriched log.
    """
    ws = Workspace(spark, data_dir, out_dir)
    logs = {"lines": {"text": files.qualify_path(spark, lines_dir)}}
    worker_settings = {"gazetteer": ws.input_path("gazetteer")}
    config_file = create_config(
        spark, ws.out_dir, logs=logs, service={"rule": KEEP_ALL}, worker=worker_settings
    )
    config = Config(spark, config_file)
    _run_service_and_worker(config, [run_feed(spark, config_file)])
    return config.log("enriched").read().select(*EVENT_FIELDS, *COORDINATES)


def _run_service_and_worker(config: Config, event_batches: Iterable[object]) -> None:
    """After each batch of events, run the service and then the worker until each has caught up."""
    service = EnrichmentService.from_config(config)
    worker = LookupWorker.from_config(config)
    for _ in event_batches:
        start_service(service, config)
        worker.run(config.read_stream("requests"))
    # Only responses remain. They trigger no new requests, so the worker need not run again.
    start_service(service, config)


@contextmanager
def live_system(
    spark: SparkSession, config_file: str, interval: str
) -> Iterator[tuple[StreamingQuery, StreamingQuery]]:
    """Run the service and the worker concurrently, yielding their streaming queries.

    Both queries are stopped when the ``with`` block exits.
    """
    with ExitStack() as stack:
        service_query = run_service(spark, config_file, interval)
        stack.callback(service_query.stop)
        worker_query = run_worker(spark, config_file, interval)
        stack.callback(worker_query.stop)
        yield service_query, worker_query


def enrich_with_live_service(
    spark: SparkSession,
    data_dir: str,
    *,
    config_file: str,
    interval: str = "100 milliseconds",
    min_batches: int = 2,
) -> DataFrame:
    """Replay events through a continuously running service and worker, and wait for both to drain.

    The configuration determines whether logs are topics or directories, which geocoder is called
    and which rule applies. Returns the enriched log; its content depends on timing.
    """
    config = Config(spark, config_file)
    events = Workspace(spark, data_dir).read("address_events")
    with live_system(spark, config_file, interval) as queries:
        for _ in replay({config.log("events"): events}, "event_id", min_batches):
            _drain(*queries)
    return config.log("enriched").read().drop("ts")


def _drain(*queries: StreamingQuery) -> None:
    """Block until a full pass over interdependent queries leaves their source offsets unchanged."""
    previous_offsets, offsets = None, []
    while offsets != previous_offsets:
        previous_offsets, offsets = offsets, []
        for query in queries:
            query.processAllAvailable()
            progress = query.lastProgress
            offsets.append(
                [source.endOffset for source in progress.sources] if progress else None
            )
