"""Test how many rows jobs read and shuffle, since this determines their cost on large inputs."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.support import (
    ts_at,
    to_multiset,
    write_parquet_file,
    frame,
    encode_request_frame,
    rows_moved,
    settings,
    create_parquet_df,
    write_tables,
)
from warmjoin import Log, Shape, enrich, gazetteer_resolver, schemas
from warmjoin.operators.changing_cache import MutableCacheExchange
from warmjoin.operators.parking import Exchange
from warmjoin.plans.daily import enrich_daily
from warmjoin.streaming.config import Config, create_config
from warmjoin.streaming.parked import PendingEventStore
from warmjoin.streaming.replay import replay
from warmjoin.streaming.worker import LookupWorker, WorkerLogs

# Half of the events share a single hot address.
SKEWED_EVENTS = [
    (n, ts_at(n), str(n % 400) if n % 2 else "hot", "") for n in range(4000)
]
KEY_STATE_SCHEMA = (
    f"address STRING, ts TIMESTAMP_NTZ, {schemas.COORDINATES_SCHEMA}, "
    "missed BOOLEAN, waiting_since TIMESTAMP_NTZ"
)


def test_replay_rows_read_do_not_scale_with_slice_count(spark, tmp_path):
    events_df = create_parquet_df(
        spark,
        tmp_path / "in",
        [(n, ts_at(n * 7 % 900), "a", "") for n in range(2000)],
        schemas.EVENTS,
    )
    rows_read = []
    for num_slices in (2, 16):
        log = Log(spark, str(tmp_path / str(num_slices)), schemas.EVENTS)
        with rows_moved(spark) as metrics:
            assert len(list(replay({log: events_df}, "ts", num_slices))) == num_slices
        rows_read.append(metrics["read"])
    assert rows_read == [4000, 4000]


def test_daily_run_skips_already_processed_days(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", gazetteer=[("a,Germany", 0, 1.0, 2.0)], address_events=None
    )
    (tmp_path / "in/address_events.parquet").mkdir()

    def write_daily_events(day):
        rows = [
            (1000 * day + n, ts_at(24 * 60 * day + n), "a", "") for n in range(1000)
        ]
        write_parquet_file(
            tmp_path / f"in/address_events.parquet/{day}.parquet", rows, schemas.EVENTS
        )

    for day in range(20):
        write_daily_events(day)
    enrich_daily(spark, data_dir, str(tmp_path / "out"))
    write_daily_events(20)
    with rows_moved(spark) as metrics:
        enriched_df = enrich_daily(spark, data_dir, str(tmp_path / "out"))
    assert metrics["read"] < 4000
    assert enriched_df.filter(enriched_df.run_day == date(2024, 4, 21)).count() == 1000


def test_few_cache_misses_shuffle_only_matching_gazetteer_rows(spark, tmp_path):
    places = [(f"{n},Germany", 0, n / 7, n / 3) for n in range(20_000)]
    gazetteer_df = create_parquet_df(
        spark, tmp_path / "places", places, schemas.GAZETTEER
    )
    events_df = create_parquet_df(
        spark,
        tmp_path / "events",
        [(n, ts_at(n), str(n % 500), "") for n in range(20_000)],
        schemas.EVENTS,
    )
    cache_df = frame(
        spark,
        [(str(n), 1.0, 1.0) for n in range(10, 500)],
        "address STRING, lat DOUBLE, lng DOUBLE",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}), rows_moved(
        spark
    ) as metrics:
        result = enrich(
            events_df,
            cache_df,
            gazetteer_resolver(gazetteer_df),
            "address",
            schemas.COORDINATES,
        )
    assert metrics["shuffled"] < 1100
    assert result.cache_updates.count() == 10


def test_worker_rows_read_do_not_scale_with_chunk_count(spark, tmp_path):
    rows = [(n, ts_at(n), None, encode_request_frame(str(n % 300))) for n in range(900)]
    requests_df = create_parquet_df(spark, tmp_path / "in", rows, schemas.REQUESTS)

    def stub_resolver(keys_df):
        return keys_df.withColumns(
            {"lat": F.lit(1.0), "lng": F.lit(2.0), "status": F.lit("ok")}
        )

    rows_read = []
    for num_chunks in (2, 6):
        config = Config(spark, create_config(spark, str(tmp_path / str(num_chunks))))
        logs = WorkerLogs.from_config(config)
        worker = LookupWorker(
            spark, config.state_folder("worker"), logs, stub_resolver, 300 // num_chunks
        )
        with rows_moved(spark) as metrics:
            worker.process(requests_df, 0)
        rows_read.append(metrics["read"])
        assert logs.responses.numbers() == list(range(num_chunks))
        assert to_multiset(logs.responses.read().select("seq")) == to_multiset(
            zip(range(900))
        )
    assert rows_read[1] < 1.25 * rows_read[0]


def test_pending_events_are_shuffled_once_on_release(
    spark, tmp_path, large_input_plans
):
    store = PendingEventStore(spark, str(tmp_path / "parked"), schemas.EVENTS, Shape())
    store.merge(frame(spark, SKEWED_EVENTS, schemas.EVENTS), 0)
    resolved = [
        (address, 1.0, 2.0)
        for address in {address for _, _, address, _ in SKEWED_EVENTS} - {"1"}
    ]
    responses_df = frame(
        spark, resolved, f"address STRING, {schemas.COORDINATES_SCHEMA}"
    )
    with rows_moved(spark) as metrics:
        released_df = store.released_by(responses_df, 1)
        store.merge(store.turnover(frame(spark, [], schemas.EVENTS), released_df), 1)
        assert to_multiset(released_df) == to_multiset(
            (*event, 1.0, 2.0, "lookup") for event in SKEWED_EVENTS if event[2] != "1"
        )
    assert metrics["shuffled"] < 2 * len(SKEWED_EVENTS)
    assert to_multiset(store.read()) == to_multiset(
        event for event in SKEWED_EVENTS if event[2] == "1"
    )
    assert store.released_by(responses_df, 2).isEmpty()


def test_cold_cache_routes_events_to_pending_without_shuffle(
    spark, tmp_path, large_input_plans
):
    events_df = create_parquet_df(
        spark, tmp_path / "events", SKEWED_EVENTS, schemas.EVENTS
    )
    exchange = Exchange(
        events_df,
        frame(spark, [], schemas.RESPONSES),
        lambda keys: frame(spark, [], KEY_STATE_SCHEMA),
    )
    with rows_moved(spark) as metrics:
        routed = exchange.by_outcome()
    assert metrics["shuffled"] == 0
    assert to_multiset(routed["pending"].select(events_df.columns)) == to_multiset(
        SKEWED_EVENTS
    )


def test_mutable_cache_shuffles_events_once(spark, tmp_path):
    events_df = create_parquet_df(
        spark, tmp_path / "events", SKEWED_EVENTS, schemas.EVENTS, files=1
    )
    responses = [
        (n, ts_at(2000), address, 1.0, 2.0)
        for n, address in enumerate(["hot", *map(str, range(400))])
    ]
    responses_df = frame(spark, responses, schemas.RESPONSES)
    state_df = frame(spark, [], KEY_STATE_SCHEMA)
    with rows_moved(spark) as metrics:
        exchange = MutableCacheExchange(
            events_df,
            responses_df,
            None,
            lambda keys: state_df,
            timedelta(minutes=1500),
        )
        routed = exchange.by_outcome()
    assert metrics["shuffled"] < 2 * len(SKEWED_EVENTS)
    counts = {outcome: df.count() for outcome, df in routed.items()}
    assert counts == {"lookup": 2000, "cache": 1500, "pending": 500, "quarantined": 0}
