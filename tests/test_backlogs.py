"""Compare the service with a record-by-record reference model across batch sizes, restarts and failovers."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    ts_at,
    to_multiset,
    crashes_before,
    write_parquet_file,
    frame,
    raises_injected_crash,
    running_ahead,
)
from warmjoin import schemas
from warmjoin.streaming.config import Config, create_config
from warmjoin.streaming.rules import KEEP_ALL, KEEP_LATEST
from warmjoin.streaming.service import EnrichmentService, compact_service, run_service

ROWS = generate_edge_case_rows(seed=2)
TABLES = {
    "outside_changes": "cache_log",
    "responses": "lookup_responses",
    "events": "address_events",
}
CACHE_TTL = timedelta(hours=72)
EVENT_TIMES = {event_id: ts for event_id, ts, *_ in ROWS["address_events"]}


def run_reference_model(
    rule: str, is_shared: bool, max_wait: timedelta = timedelta.max
) -> tuple[list, list]:
    """Return the expected enriched events and request sequence numbers."""
    logs = [
        ROWS[table] if is_shared or table != "cache_log" else []
        for table in TABLES.values()
    ]
    records = sorted(
        (row[1], log_index, *row)
        for log_index, log in enumerate(logs)
        for row in log
        if row[2] is not None
    )
    cache = {}
    pending = defaultdict(list)
    enriched = []
    requests = []
    for ts, log_index, seq, _, address, *payload in records:
        if address in pending:
            pending[address] = [
                event_id
                for event_id in pending[address]
                if ts - EVENT_TIMES[event_id] < max_wait
            ]
        if log_index == 0 and payload[3]:
            cache.pop(address, None)
        elif log_index == 0 and None not in payload[1:]:
            cache[address] = ts, payload[1:3]
        elif log_index == 1 and None not in payload and address in pending:
            cache[address] = ts, payload
            enriched += [
                (event_id, *payload, "lookup") for event_id in pending[address]
            ]
            pending[address] = pending[address] if rule == KEEP_LATEST else []
        elif (
            log_index == 2
            and address in cache
            and (not is_shared or ts < cache[address][0] + CACHE_TTL)
        ):
            enriched.append((seq, *cache[address][1], "cache"))
        elif log_index == 2:
            pending_ids = pending[address] if rule == KEEP_ALL else []
            requests += [] if pending_ids else [(seq,)]
            pending[address] = [*pending_ids, seq]
    return enriched, requests


def create_test_config(
    spark, folder, rule, is_shared, file_name="deployment.toml", logs=None, **settings
) -> str:
    service = {
        "rule": rule,
        "shared_cache": is_shared,
        "count_stages": True,
        **settings,
    }
    retention = {"cache_lifetime": "72h", "sweep_every": 2} if is_shared else {}
    return create_config(
        spark,
        str(folder),
        file_name,
        logs=logs or {},
        service=service,
        retention=retention,
    )


def assert_matches_model(config: Config, rule: str, is_shared: bool) -> None:
    enriched, requests = run_reference_model(rule, is_shared)
    assert to_multiset(
        config.log("enriched").read().select("event_id", "lat", "lng", "via")
    ) == to_multiset(enriched)
    assert to_multiset(config.log("requests").read().select("seq")) == to_multiset(
        requests
    )
    log = config.log("stage_counts")
    counts = defaultdict(dict)
    for stage, row_count, batch_id in log.read_batches(log.numbers()).collect():
        counts[batch_id][stage] = row_count
    assert all(
        batch["probes"] == batch["hits"] + batch["misses"] for batch in counts.values()
    )
    assert sum(batch["hits"] + batch["resolved"] for batch in counts.values()) == len(
        enriched
    )


def work_off_a_backlog(spark, folder, rule, is_shared, files_per_trigger):
    """Process three time-ordered files per log. Multi-batch runs crash in the second batch and restart."""
    for name, table in TABLES.items():
        (folder / name).mkdir(parents=True)
        rows = sorted(ROWS[table], key=lambda row: row[1])
        for i in range(3):
            chunk = rows[i * len(rows) // 3 : (i + 1) * len(rows) // 3]
            write_parquet_file(
                folder / name / f"{i}.parquet", chunk, schemas.TABLES[table]
            )
    options = {
        "maxBytesPerTrigger": files_per_trigger
        * (folder / "events/0.parquet").stat().st_size
    }
    logs = {name: {"inbox": name, "options": options} for name in TABLES}
    config_file = create_test_config(spark, folder, rule, is_shared, logs=logs)
    if files_per_trigger < 9:
        with raises_injected_crash():
            run_service(spark, config_file)
    run_service(spark, config_file)
    assert_matches_model(Config(spark, config_file), rule, is_shared)


def give_up_waiting(spark, folder, rule, batches, sweep_every):
    """Check that, with a timeout, released events and requests are unaffected by batching, sweeps or crashes."""
    retention = {"max_wait": "1h", "sweep_every": sweep_every}
    service = {"rule": rule, "min_batches": batches}
    config_file = create_config(
        spark, str(folder), service=service, retention=retention
    )
    config = Config(spark, config_file)
    for name in ("events", "responses"):
        config.log(name).append(
            frame(spark, ROWS[TABLES[name]], schemas.TABLES[TABLES[name]]), 0
        )
    if batches > 2:
        with raises_injected_crash():
            run_service(spark, config_file)
    run_service(spark, config_file)

    enriched, requests = run_reference_model(rule, False, timedelta(hours=1))
    assert enriched != run_reference_model(rule, False)[0]
    assert to_multiset(
        config.log("enriched").read().select("event_id", "lat", "lng", "via")
    ) == to_multiset(enriched)
    assert to_multiset(config.log("requests").read().select("seq")) == to_multiset(
        requests
    )
    if rule == KEEP_ALL:
        pending_df = EnrichmentService.from_config(config).parked()
        outcome_dfs = (
            config.log("enriched").read(),
            config.log("expired").read(),
            pending_df,
        )
        expected_ids = [
            (event_id,)
            for event_id, _, address, _ in ROWS["address_events"]
            if address is not None
        ]
        assert to_multiset(
            row for df in outcome_dfs for row in df.select("event_id").collect()
        ) == to_multiset(expected_ids)


def hand_over(spark, folder, rule, is_shared):
    """Check that a new instance restores state from the changelogs alone, with earlier input corrupted."""
    old_config_file = create_test_config(spark, folder, rule, is_shared)
    config = Config(spark, old_config_file)

    def append_batch(batch_id):
        for name, table in TABLES.items():
            rows = [
                row
                for row in ROWS[table]
                if (row[1] >= ts_at(7 * 24 * 60 + 15)) == batch_id
            ]
            config.log(name).append(frame(spark, rows, schemas.TABLES[table]), batch_id)

    append_batch(0)
    run_service(spark, old_config_file)
    with raises_injected_crash():
        compact_service(spark, old_config_file)
    compacted_df = compact_service(spark, old_config_file)
    assert compacted_df.count() == compacted_df.select("address").distinct().count()

    append_batch(1)
    for file in folder.glob("events/batch_id=0/*.parquet"):
        file.write_text("garbled by the test")
    resumed_logs = {
        name: {"path": name, "options": {"from_batch": 1}} for name in TABLES
    }
    run_service(
        spark,
        create_test_config(
            spark,
            folder,
            rule,
            is_shared,
            "new.toml",
            resumed_logs,
            state="new",
            restore=True,
        ),
    )
    assert_matches_model(config, rule, is_shared)
    with pytest.raises(Exception, match="another checkpoint"):
        run_service(spark, old_config_file)


SCENARIOS = {
    "all_at_once": (work_off_a_backlog, KEEP_ALL, False, 100),
    "all_by_3_files": (work_off_a_backlog, KEEP_ALL, False, 3),
    "all_by_1_file": (work_off_a_backlog, KEEP_ALL, False, 1),
    "latest_at_once": (work_off_a_backlog, KEEP_LATEST, False, 100),
    "latest_by_3_files": (work_off_a_backlog, KEEP_LATEST, False, 3),
    "latest_by_1_file": (work_off_a_backlog, KEEP_LATEST, False, 1),
    "all_shared": (work_off_a_backlog, KEEP_ALL, True, 3),
    "latest_shared": (work_off_a_backlog, KEEP_LATEST, True, 3),
    "all_give_up_at_once": (give_up_waiting, KEEP_ALL, 1, 20),
    "all_give_up_between_sweeps": (give_up_waiting, KEEP_ALL, 4, 2),
    "latest_give_up_between_sweeps": (give_up_waiting, KEEP_LATEST, 3, 2),
    "all_shared_handover": (hand_over, KEEP_ALL, True),
    "latest_handover": (hand_over, KEEP_LATEST, False),
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("backlogs")

    def run_scenario(job):
        scenario, *args = SCENARIOS[job]
        scenario(spark, root / job, *args)

    crash_paths = {
        work_off_a_backlog: "enriched/batch_id=1",
        give_up_waiting: "enriched/batch_id=2",
        hand_over: "pending/_compacted/version=1",
    }
    crash_points = [
        f"/{job}/{crash_paths[scenario]}" for job, (scenario, *_) in SCENARIOS.items()
    ]
    with crashes_before(*crash_points), running_ahead(request, run_scenario) as futures:
        yield futures


@pytest.mark.parametrize("job", SCENARIOS)
def test_service_matches_reference_model(runs, job):
    runs[job].result()
