"""Tests for incremental job runs and non-default job options. All addresses are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    ts_at,
    to_multiset,
    write_parquet_file,
    get_physical_plan,
    fetch_sql_rows,
    write_tables,
)
from warmjoin import schemas
from warmjoin.plans.cache_upkeep import refresh_cache, warm_cache
from warmjoin.plans.daily import enrich_daily
from warmjoin.plans.logs import scan_log
from warmjoin.plans.orders import enrich_any_key
from warmjoin.plans.rounds import enrich
from warmjoin.sources.keyed_table import KeyedTable
from warmjoin.streaming.deployments import backfill_then_stream
from warmjoin.streaming.monitors import approx_hot_addresses, stream_hit_ratio
from warmjoin.streaming.probes import persist_through, stream_cache_aging


def test_enrich_uses_earlier_run_lookups_as_cache(spark, awkward_tables, tmp_path):
    first_run_df = enrich(spark, awkward_tables, str(tmp_path))
    second_run_df = enrich(spark, awkward_tables, earlier_runs=[str(tmp_path)])
    assert to_multiset(second_run_df) == to_multiset(
        first_run_df.withColumn("via", F.lit("cache"))
    )


def test_order_enrichment_supports_custom_payload_and_value_columns(
    spark, sample_tables
):
    enriched_df = enrich_any_key(
        spark, sample_tables, payload=["o_orderstatus"], values=["c_acctbal"]
    )
    reference_sql = """
        SELECT o_orderkey, o_custkey, o_orderstatus, c_acctbal
        FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    """
    assert to_multiset(enriched_df.drop("via")) == to_multiset(
        fetch_sql_rows(sample_tables, reference_sql)
    )


def test_second_refresh_finds_no_stale_entries(spark, awkward_tables, tmp_path):
    first_run_df = refresh_cache(spark, awkward_tables, str(tmp_path))
    expected_df = first_run_df.filter(F.col("action") != "removed").withColumn(
        "action", F.lit("kept")
    )
    assert to_multiset(
        refresh_cache(spark, awkward_tables, str(tmp_path))
    ) == to_multiset(expected_df)


def test_warm_cache_is_idempotent(spark, awkward_tables, tmp_path):
    warm_cache(spark, awkward_tables, str(tmp_path))
    assert_matches_sql(
        warm_cache(spark, awkward_tables, str(tmp_path)), awkward_tables, "warm_cache"
    )


def test_scan_log_pushes_down_position_filter_and_prunes_columns(spark, awkward_tables):
    start = 2**33 + 2500
    scanned_df = scan_log(
        spark, awkward_tables, logs=["pending_log"], from_position=start
    ).select("seq")
    assert to_multiset(scanned_df) == to_multiset(
        fetch_sql_rows(
            awkward_tables, f"SELECT seq FROM pending_log WHERE seq >= {start}"
        )
    )
    assert f"GreaterThanOrEqual(seq,{start})" in get_physical_plan(scanned_df)
    assert "ReadSchema: struct<seq:bigint>" in get_physical_plan(scanned_df)


def test_cache_aging_evicts_inactive_addresses(spark, tmp_path):
    changes = [
        (1, ts_at(0), "once", "old", 1.0, 1.0, False),
        (2, ts_at(9000), "recent", "old", 2.0, 2.0, False),
    ]
    stream_cache_aging(
        spark,
        write_tables(tmp_path / "in", cache_log=changes),
        str(tmp_path),
        min_batches=2,
    )
    state = KeyedTable(
        spark, str(tmp_path / "state/cache"), "address STRING, lat DOUBLE", ["address"]
    )
    assert to_multiset(state.read()) == to_multiset([("recent", 2.0)])


def run_two_increments(spark, base_dir, job):
    """Write two event files, run the job after each one, and return the final result."""
    events_dir = base_dir / "address_events.parquet"
    events_dir.mkdir()
    write_parquet_file(
        base_dir / "cache_snapshot.parquet",
        [("cached", ts_at(0), "old", 1.0, 1.0)],
        schemas.CACHE_SNAPSHOT,
    )
    increments = [
        [(1, ts_at(5), "cached", "fire"), (2, ts_at(90_000), "new", "fire")],
        [(3, ts_at(6), "new", "late"), (4, ts_at(7), None, None)],
    ]
    for index, events in enumerate(increments):
        write_parquet_file(events_dir / f"{index}.parquet", events, schemas.EVENTS)
        result_df = job(spark, str(base_dir), str(base_dir / "out"))
    return result_df


def test_late_event_is_counted_in_its_event_time_hour(spark, tmp_path):
    hourly_df = run_two_increments(spark, tmp_path, stream_hit_ratio)
    assert to_multiset(hourly_df) == to_multiset(
        [(ts_at(0), 1, 1, 1, 0.5), (ts_at(90_000), 0, 1, 0, 0.0)]
    )


def test_shard_assignment_is_stable_across_restarts(spark, tmp_path):
    pending_df = run_two_increments(spark, tmp_path, persist_through)
    shard = pending_df.first().shard
    assert to_multiset(pending_df.select("event_id", "lat", "shard")) == to_multiset(
        [(2, None, shard), (3, None, shard)]
    )


def test_hot_address_counts_persist_across_restarts(spark, tmp_path):
    hot_addresses_df = run_two_increments(spark, tmp_path, approx_hot_addresses)
    assert to_multiset(hot_addresses_df) == to_multiset([("new", 2), ("cached", 1)])
