"""Registry of all jobs by name, used by the CLI."""

from importlib.resources import files

from warmjoin.models import demand, location, lookup_failure, reuse
from warmjoin.plans import (
    cache_quality,
    cache_upkeep,
    capacity,
    daily,
    logs,
    lookups,
    monitoring,
    orders,
    pending,
    probes,
    recovery,
    rounds,
    stages,
)
from warmjoin.streaming import (
    closed_loop,
    deadlines,
    deployments,
    feed,
    landing,
    monitors,
    tables,
    throttle,
)
from warmjoin.streaming import probes as stream_probes

_ALL_JOBS = (
    rounds.enrich,
    rounds.enrich_from_lines,
    rounds.enrich_normalized,
    rounds.enrich_with_ttl,
    rounds.enriched_grid_counts,
    rounds.stage_counts,
    daily.enrich_daily,
    orders.enrich_any_key,
    orders.enrich_chained,
    recovery.backfill,
    recovery.rebuild_state,
    recovery.lost_event_audit,
    probes.cache_probe_partitioned,
    probes.probe_as_of,
    probes.restate_enriched,
    probes.cache_membership_filter,
    cache_upkeep.latest_by_key,
    cache_upkeep.expire_cache,
    cache_upkeep.refresh_cache,
    cache_upkeep.evict_cache,
    cache_upkeep.coerce_fields,
    cache_upkeep.warm_cache,
    cache_upkeep.prewarm_top_addresses,
    cache_upkeep.rekey_cache,
    cache_quality.cache_history,
    cache_quality.cache_drift,
    cache_quality.normalize_key,
    cache_quality.group_same_place,
    cache_quality.suggest_cached_spelling,
    pending.resolve_pending,
    pending.clear_resolved,
    pending.expire_pending,
    pending.redrive_pending,
    pending.pending_backlog,
    lookups.lookup_join,
    lookups.lookup_external,
    lookups.first_candidate,
    lookups.split_failures,
    lookups.retry_lookups,
    lookups.lookup_within_budget,
    logs.scan_log,
    logs.quarantine_event_lines,
    logs.decode_requests,
    logs.append_requests,
    logs.avro_round_trip,
    logs.read_avro,
    logs.compact_table,
    monitoring.response_audit,
    monitoring.redundant_requests,
    monitoring.approx_lookup_latency,
    monitoring.provider_outages,
    monitoring.event_lateness,
    capacity.cache_warmup_curve,
    capacity.ttl_tradeoff,
    capacity.approx_distinct_addresses,
    stages.decode_records,
    stages.quarantine,
    stages.key_by,
    stages.cache_hits,
    stages.filter_misses,
    stages.to_pending,
    stages.to_requests,
    stages.qualify_query,
    stages.to_responses,
    stages.merge_outputs,
    stages.project_enriched,
    stages.append_log,
    feed.ingest_events,
    closed_loop.enrich_stream,
    deployments.enrich_stream_latest,
    deployments.enrich_stream_async,
    deployments.backfill_then_stream,
    deployments.enrich_with_shared_cache,
    deployments.restore_from_changelogs,
    deployments.monitor_service,
    deployments.enrich_from_text_files,
    landing.ingest_topics,
    deployments.resolve_stream,
    deployments.lookup_rate_limited,
    deployments.enrich_with_worker,
    deployments.enrich_with_live_service,
    stream_probes.cache_probe,
    stream_probes.persist_through,
    stream_probes.stream_cache_aging,
    tables.read_stream,
    tables.stream_to_table,
    tables.upsert_table,
    tables.stream_drop_resent_events,
    deadlines.stream_pending_timeout,
    deadlines.stream_unanswered_requests,
    throttle.stream_throttle_requests,
    monitors.stream_hit_ratio,
    monitors.approx_hot_addresses,
    lookup_failure.predict_lookup_failure,
    reuse.predict_address_reuse,
    demand.forecast_lookup_demand,
    location.estimate_coordinates,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference queries for the jobs' default results, keyed by job name."""
    sql_dirs = (
        files("warmjoin") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sorted(sql_dir.iterdir(), key=str)
    }
