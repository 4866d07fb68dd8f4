"""Tests for the configuration file, broker records and CLI. The input lines are synthetic."""

import shutil
from datetime import UTC, date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.folder_broker import FolderBroker, read_topic_records
from tests.support import (
    assert_matches_sql,
    ts_at,
    to_multiset,
    crashes_before,
    write_parquet_file,
    frame,
    raises_injected_crash,
    encode_request_frame,
    write_tables,
)
from warmjoin import schemas
from warmjoin.catalog import JOBS
from warmjoin.cli import build_parser, main
from warmjoin.sources.topics import UNREADABLE, Topic, from_records, to_records
from warmjoin.streaming.config import FOLDER_LOGS, LAYOUTS, Config, create_config
from warmjoin.streaming.deployments import (
    enrich_from_text_files,
    enrich_with_live_service,
    lookup_rate_limited,
)
from warmjoin.streaming.service import EnrichmentService, run_service
from warmjoin.streaming.worker import build_resolver, run_worker

ROOT = Path(__file__).parent.parent
GAZETTEER = [("Markt 1,Germany", 0, 53.5, 10.0)]


def test_example_config_is_valid(spark, tmp_path):
    config = Config(spark, shutil.copy(ROOT / "examples/deployment.toml", tmp_path))
    assert all(
        config.read_stream(name).isStreaming for name in (*LAYOUTS, *FOLDER_LOGS)
    )
    assert config.log("bad_lines").path == f"{tmp_path}/rejected/lines"
    assert (
        EnrichmentService.from_config(config).checkpoint
        == f"{tmp_path}/state/service/checkpoint"
    )
    assert callable(build_resolver(config))


@pytest.mark.parametrize(
    "logs",
    [
        {"event": "events"},
        {"events": {"folder": "events"}},
        {"events": {"path": "events", "format": "csv"}},
        {"bad_lines": {"topic": "bad"}},
    ],
)
def test_invalid_log_config_is_rejected(spark, tmp_path, logs):
    with pytest.raises(ValueError, match="log"):
        Config(spark, create_config(spark, str(tmp_path), logs=logs)).log(*logs)


def test_log_can_be_configured_as_topic(spark, tmp_path):
    logs = {"events": {"topic": "in", "schema_id": 5}}
    config = Config(
        spark,
        create_config(spark, str(tmp_path), logs=logs, broker={"kafka.acks": "all"}),
    )
    assert config.log("events") == Topic(
        spark, "in", LAYOUTS["events"], {"kafka.acks": "all"}, 5
    )


def to_broker_records(records_df):
    """Add the partition, offset and timestamp columns that the broker connector supplies on read."""
    arrival_ts = F.lit(ts_at(1).replace(tzinfo=UTC))
    return records_df.withColumns(
        {"partition": F.lit(3), "offset": F.lit(2**33), "timestamp": arrival_ts}
    )


@pytest.mark.parametrize("schema_id", [None, 5])
@pytest.mark.parametrize(
    ("log", "values"),
    [
        ("events", ("Mühle\n1", "")),
        ("requests", ("Markt 1", encode_request_frame("Markt 1"))),
        ("responses", ("Markt 1", 53.5, None, "markt 1")),
        ("enriched", ("Markt 1", None, 53.0, -1e-9, None)),
        ("outside_changes", ("Markt 1", 53.5, 10.0, False)),
        ("outside_changes", ("Markt 1", None, None, True)),
    ],
)
def test_rows_round_trip_through_broker_records(spark, log, values, schema_id):
    layout = LAYOUTS[log]
    sent_df = to_records(
        frame(spark, [(0, ts_at(0), *values)], layout.schema), layout, schema_id
    )
    received = (
        from_records(to_broker_records(sent_df), layout, schema_id).first().asDict()
    )
    assert received.pop(UNREADABLE, None) is None
    assert tuple(received.values()) == (2**49 + 3, ts_at(1), *values)


def test_service_and_worker_communicate_through_topics(spark, tmp_path):
    spark.dataSource.register(FolderBroker)
    write_parquet_file(tmp_path / "places.parquet", GAZETTEER, schemas.GAZETTEER)
    framed_topics = {
        name: {"topic": name, "schema_id": n}
        for name, n in (("requests", 42), ("responses", 43))
    }
    config_file = create_config(
        spark,
        str(tmp_path),
        logs={name: {"topic": name} for name in LAYOUTS} | framed_topics,
        broker={"connector": FolderBroker.name(), "folder": str(tmp_path)},
        worker={"gazetteer": "places.parquet"},
    )
    config = Config(spark, config_file)

    def send_events(*events):
        config.log("events").append(
            frame(spark, events, "address STRING, eventtype STRING"), 0
        )

    send_events(
        ("Markt 1", "fire"), ("Markt 1", "storm"), ("nowhere", "fire"), (None, None)
    )
    run_service(spark, config_file)
    run_worker(spark, config_file)
    send_events(("Markt 1", "flood"))
    run_service(spark, config_file)

    enriched_df = config.log("enriched").read().select("eventtype", "lat")
    assert to_multiset(enriched_df) == to_multiset(
        (event_type, 53.5) for event_type in ("fire", "storm", "flood")
    )
    assert [key for key, *_ in read_topic_records(tmp_path / "enriched")] == [
        b"Markt 1"
    ] * 3
    assert sorted(key for key, *_ in read_topic_records(tmp_path / "requests")) == [
        b"Markt 1",
        b"nowhere",
    ]
    assert {
        value[:5] for _, value, *_ in read_topic_records(tmp_path / "requests")
    } == {b"\0\0\0\0\x2a"}
    bad_records_df = config.log("bad_records").read().select("log", "frame", "reason")
    assert to_multiset(bad_records_df) == to_multiset(
        [("events", b"{}", "missing_field")]
    )


@pytest.mark.parametrize(
    ("log", "reasons"),
    [
        (
            "events",
            {
                None: "empty",
                b'{"address": "\xff", "eventtype": ""}': "malformed",
                b"{'address': 'a', 'eventtype': 'f'}": "malformed",
                b'{"address": "a"}': "missing_field",
                b'{"address": 12, "eventtype": true}': "wrong_type",
            },
        ),
        (
            "responses",
            {
                b'{"address": "a", "lat": "1"}': "wrong_type",
                b'{"lat": 1}': "missing_field",
            },
        ),
    ],
)
def test_invalid_broker_record_retains_raw_bytes_and_error_reason(spark, log, reasons):
    records_df = to_broker_records(
        frame(spark, [(None, value) for value in reasons], "key BINARY, value BINARY")
    )
    decoded_df = from_records(records_df, LAYOUTS[log]).select(
        "address", f"{UNREADABLE}.*"
    )
    assert to_multiset(decoded_df) == to_multiset(
        (None, *item) for item in reasons.items()
    )


def test_event_with_null_type_passes_through_avro_logs(spark, tmp_path):
    logs = {
        name: {"path": name, "format": "avro"} for name in LAYOUTS if name != "events"
    }
    config = Config(
        spark, config_file := create_config(spark, str(tmp_path), logs=logs)
    )
    config.log("events").append(
        frame(
            spark, [(1, ts_at(0), "a", None), (2, ts_at(0), None, None)], schemas.EVENTS
        ),
        0,
    )
    config.log("responses").append(
        frame(spark, [(1, ts_at(1), "a", 1.0, 2.0)], schemas.RESPONSES), 0
    )
    run_service(spark, config_file)
    assert to_multiset(config.log("enriched").read()) == to_multiset(
        [(1, ts_at(0), "a", None, 1.0, 2.0, "lookup")]
    )


def test_text_files_are_ingested_exactly_once_across_crash_and_rerun(spark, tmp_path):
    tables_dir = write_tables(tmp_path, gazetteer=GAZETTEER)
    lines_dir = tmp_path / "lines"
    lines_dir.mkdir()
    matched_line, unmatched_line = (
        f'{{"address": "{address}", "eventtype": "fire"}}'
        for address in ("Markt 1", "nowhere")
    )
    run = partial(
        enrich_from_text_files,
        spark,
        tables_dir,
        str(tmp_path / "out"),
        lines_dir=str(lines_dir),
    )
    (lines_dir / "a.txt").write_text(
        f"{matched_line}\n{matched_line}\r\n{unmatched_line}\n"
    )
    with crashes_before("events/batch_id=0"), raises_injected_crash():
        run()
    assert run().count() == 2
    (lines_dir / "b.txt").write_text(f"{{\n{matched_line}")
    assert to_multiset(run()) == to_multiset([("Markt 1", "fire", 53.5, 10.0)] * 3)

    config = Config(spark, str(tmp_path / "out/deployment.toml"))
    (bad_row,) = config.log("bad_lines").read().collect()
    assert (bad_row.line, bad_row.reason, Path(bad_row.file).name) == (
        "{",
        "malformed",
        "b.txt",
    )
    assert config.log("events").read().select("event_id").distinct().count() == 4
    assert to_multiset(
        EnrichmentService.from_config(config).parked().select("address")
    ) == to_multiset([("nowhere",)])


def test_cli_parses_options_as_declared_types():
    def parse_command(command):
        return build_parser().parse_args([*command.split(), "--data", "in"])

    assert parse_command(
        "enrich_daily --out out --last-day 2024-04-02"
    ).last_day == date(2024, 4, 2)
    assert parse_command("expire_cache --out out --lifetime 36h").lifetime == timedelta(
        hours=36
    )
    assert parse_command("ttl_tradeoff --ttl-hours 1 2").ttl_hours == [1, 2]
    assert parse_command("key_by --normalized").normalized is True
    assert (
        parse_command("lookup_external --out out --client pathlib:Path").client is Path
    )
    with pytest.raises(SystemExit):
        parse_command("expire_cache --out out --lifetime soon")


def test_cli_runs_job(spark, awkward_tables, tmp_path):
    main(
        [
            "enrich",
            "--data",
            awkward_tables,
            "--out",
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), awkward_tables, "enrich"
    )


def test_cli_runs_deployment_end_to_end(spark, tmp_path):
    lines = [
        f'{{"address": "Markt 1", "eventtype": "{event_type}"}}'
        for event_type in ("fire", "storm")
    ] + ["{"]
    input_rows = [(i, ts_at(i), line) for i, line in enumerate(lines)]
    write_parquet_file(tmp_path / "lines.parquet", input_rows, schemas.EVENT_LINES)
    write_parquet_file(tmp_path / "places.parquet", GAZETTEER, schemas.GAZETTEER)
    logs = {
        "lines": {"inbox": "lines.parquet"},
        "events": {"path": "events", "format": "avro"},
    }
    config_file = create_config(
        spark, str(tmp_path), logs=logs, worker={"gazetteer": "places.parquet"}
    )

    for command in ("feed", "service", "worker", "service"):
        main([command, "--config", config_file])
    main(
        [
            "show",
            "--config",
            config_file,
            "--log",
            "enriched",
            "--save",
            f"{tmp_path}/shown",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/shown").select(
        "eventtype", "lat", "via"
    )
    assert to_multiset(result_df) == to_multiset(
        [("fire", 53.5, "lookup"), ("storm", 53.5, "lookup")]
    )


def test_redrive_recovers_events_with_failed_lookups(spark, tmp_path):
    config_file = create_config(spark, str(tmp_path), worker={"gazetteer": "places"})
    config = Config(spark, config_file)
    config.log("events").append(
        frame(spark, [(1, ts_at(0), "Markt 1", "fire")], schemas.EVENTS), 0
    )
    (tmp_path / "places").mkdir()
    for command in ("service", "worker"):
        main([command, "--config", config_file])
    assert config.log("failed_lookups").read().count() == 1

    write_parquet_file(tmp_path / "places/new.parquet", GAZETTEER, schemas.GAZETTEER)
    for command in ("redrive", "worker", "service", "redrive"):
        main([command, "--config", config_file])
    assert to_multiset(
        config.log("enriched").read().select("event_id", "lat")
    ) == to_multiset([(1, 53.5)])
    assert config.log("requests").read().count() == 2


def test_live_service_drains_and_stops(spark, tmp_path):
    events = [
        (0, ts_at(0), "Markt 1", "lost"),
        (1, ts_at(1), "Markt 1", "fire"),
        (9, ts_at(9), "Markt 1", "storm"),
    ]
    tables_dir = write_tables(tmp_path, address_events=events, gazetteer=GAZETTEER)
    worker = {"gazetteer": "gazetteer.parquet"}
    config_file = create_config(
        spark, tables_dir, service={"rule": "latest"}, worker=worker
    )
    enriched_df = enrich_with_live_service(spark, tables_dir, config_file=config_file)
    assert to_multiset(enriched_df.select("eventtype", "via")) == to_multiset(
        [("fire", "lookup")] * 2 + [("storm", "cache")]
    )
    assert spark.streams.active == []


def test_rate_limited_worker_deduplicates_lookups_by_address(spark, tmp_path):
    requests = [
        (n, ts_at(n), None, encode_request_frame(address))
        for n, address in enumerate("aab")
    ]
    calls = spark.sparkContext.accumulator(0)

    def fake_provider(query):
        calls.add(1)
        return {"a,Germany": [(1.0, 2.0)]}[query]

    tables_dir = write_tables(tmp_path, lookup_requests=requests)
    result_df = lookup_rate_limited(
        spark, tables_dir, client=lambda: fake_provider, calls_per_second=100
    )
    assert to_multiset(result_df.select("request_seq", "status")) == to_multiset(
        [(0, "ok"), (1, "ok"), (2, "error")]
    )
    assert calls.value == 2


def test_worker_commits_in_chunks_and_retries_only_the_crashed_chunk(spark, tmp_path):
    requests = [
        (n, ts_at(n), None, encode_request_frame(str(n % 30))) for n in range(60)
    ] + [(60, ts_at(0), None, b"")]
    tables_dir = write_tables(tmp_path, lookup_requests=requests)
    calls = spark.sparkContext.accumulator(0)

    def fake_provider(query):
        calls.add(1)
        return [(1.0, 2.0)]

    options = {
        "client": lambda: fake_provider,
        "calls_per_second": 1000,
        "callers": 2,
        "calls_per_lot": 10,
    }
    run = partial(
        lookup_rate_limited, spark, tables_dir, str(tmp_path / "out"), **options
    )
    with crashes_before("answers/batch_id=1"), raises_injected_crash():
        run()
    config = Config(spark, str(tmp_path / "out/deployment.toml"))
    assert 0 < config.log("responses").read().count() < 60
    assert to_multiset(run().select("request_seq")) == to_multiset(zip(range(60)))
    assert (
        calls.value
        == 30 + config.log("responses").get(1).select("address").distinct().count()
    )
    assert config.log("bad_requests").read().count() == 1


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
