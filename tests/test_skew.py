"""Test that skew-aware joins match regular joins under every strategy and distribute hot keys."""

from hashlib import sha256

import pytest

from tests.support import (
    ts_at,
    to_multiset,
    frame,
    get_max_task_share,
    get_physical_plan,
    settings,
    create_parquet_df,
)
from warmjoin import gazetteer_resolver, schemas
from warmjoin.operators.parking import Exchange
from warmjoin.operators.skew import fetch, detect_hot_keys, join_by_key
from warmjoin.streaming.runner import run_batches

# The hot key's rows are exact duplicates, so a content hash cannot spread them across partitions.
ROWS = (
    [("hot", 0)] * 400
    + [(None, n) for n in range(400)]
    + [(f"k{n % 100}", n) for n in range(400)]
)
LOOKUP_TABLE = {"hot": -1, **{f"k{n}": n for n in range(0, 150, 2)}}

EXPECTED_BY_JOIN_TYPE = {
    "left": [(key, n, LOOKUP_TABLE.get(key)) for key, n in ROWS],
    "inner": [(key, n, LOOKUP_TABLE[key]) for key, n in ROWS if key in LOOKUP_TABLE],
    "left_semi": [(key, n) for key, n in ROWS if key in LOOKUP_TABLE],
    "left_anti": [(key, n) for key, n in ROWS if key not in LOOKUP_TABLE],
}


@pytest.fixture
def rows(spark, tmp_path):
    return create_parquet_df(spark, tmp_path / "rows", ROWS, "key STRING, n INT")


@pytest.fixture
def table(spark, tmp_path):
    return create_parquet_df(
        spark,
        tmp_path / "table",
        list(LOOKUP_TABLE.items()),
        "key STRING, value INT",
        files=1,
    )


@pytest.mark.parametrize("how", EXPECTED_BY_JOIN_TYPE)
def test_join_by_key_matches_regular_join(rows, table, both_plans, how):
    assert to_multiset(join_by_key(rows, table, "key", how)) == to_multiset(
        EXPECTED_BY_JOIN_TYPE[how]
    )


def test_int_and_bigint_join_keys_match(spark, both_plans):
    df = frame(spark, [(1,)] * 30 + [(key,) for key in range(2, 20)], "key INT")
    lookup_df = frame(spark, [(key,) for key in range(20)], "key BIGINT")
    assert to_multiset(join_by_key(df, lookup_df, "key", "inner")) == to_multiset(df)


def test_hot_and_null_keys_are_distributed_across_tasks(rows, table, large_input_plans):
    assert get_max_task_share(rows.join(table, "key", "left")) > 1 / 3
    assert get_max_task_share(join_by_key(rows, table, "key")) < 1 / 5


def test_hot_key_from_single_file_is_distributed_across_tasks(
    spark, tmp_path, table, large_input_plans
):
    hot_rows = [("hot", n) for n in range(4000)]
    df = create_parquet_df(
        spark, tmp_path / "burst", hot_rows, "key STRING, id BIGINT", files=1
    )
    assert get_max_task_share(join_by_key(df, table, "key")) < 1 / 5


def test_hot_key_is_distributed_even_when_filtered_out_as_cached(
    spark, large_input_plans
):
    events_df = frame(
        spark, [(n, ts_at(n), "hot", "fire") for n in range(50)], schemas.EVENTS
    )
    responses_df = frame(
        spark, [(n, ts_at(n), "hot", 1.0, 1.0) for n in range(50)], schemas.RESPONSES
    )
    state_df = frame(
        spark,
        [("hot", 2.0, 2.0, False)],
        "address STRING, lat DOUBLE, lng DOUBLE, missed BOOLEAN",
    )
    exchange = Exchange(events_df, responses_df, lambda keys: state_df)
    assert exchange.misses().isEmpty() and exchange.accepted.isEmpty()
    assert "direct_shuffle_partition_id" in get_physical_plan(exchange.misses())


def test_only_frequent_keys_are_detected_as_hot(rows, table, large_input_plans):
    assert {row.key for row in rows.filter(detect_hot_keys(rows, "key")).collect()} == {
        "hot",
        None,
    }
    assert detect_hot_keys(table, "key") is None


def test_small_table_is_broadcast_without_shuffle(rows, table):
    plan = get_physical_plan(join_by_key(rows, table, "key"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_table_above_threshold_is_not_broadcast(spark, rows, table):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_physical_plan(join_by_key(rows, table, "key"))


def test_small_key_set_filters_large_table_before_shuffle(spark):
    lookup_df = spark.range(3_000_000).selectExpr("id", "id * 2 AS value")
    result_df = fetch(spark.range(-1, 2), lookup_df, "id")
    assert "LeftSemi, BuildRight" in get_physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset([(-1, None), (0, 0), (1, 2)])


def test_large_gazetteer_is_filtered_before_ranking_candidates(spark):
    gazetteer_df = spark.range(10**9).selectExpr(
        "string(id) query_text", "int(id) pos", "1d lat", "2d lng"
    )
    plan = get_physical_plan(
        gazetteer_resolver(gazetteer_df)(
            spark.range(3).selectExpr("string(id) address")
        )
    )
    assert plan.index("partial_min") < plan.index("LeftSemi, BuildRight")


def test_small_key_set_is_broadcast_as_hashes_only(spark):
    lookup_df = spark.range(3_000_000).selectExpr("string(id) AS key", "id AS value")
    result_df = fetch(
        spark.range(-1, 2).selectExpr("string(id) AS key"), lookup_df, "key"
    )
    assert "HashedRelationBroadcastMode(List(input[0, string" not in get_physical_plan(
        result_df
    )
    assert to_multiset(result_df) == to_multiset([("-1", None), ("0", 0), ("1", 1)])


def test_stream_does_not_broadcast_table_as_large_as_micro_batch(spark, tmp_path):
    entries = [(sha256(str(n).encode()).hexdigest(), n) for n in range(5000)]
    lookup_df = create_parquet_df(
        spark, tmp_path / "in", entries, "key STRING, value INT"
    )
    batch_results = []

    def process_batch(batch_df, batch_id):
        joined_df = join_by_key(batch_df.select("key"), lookup_df, "key")
        batch_results.append(
            ("Broadcast" in get_physical_plan(joined_df), to_multiset(joined_df))
        )

    stream_df = spark.readStream.schema(lookup_df.schema).parquet(str(tmp_path / "in"))
    run_batches(stream_df, process_batch, str(tmp_path / "checkpoint"))
    assert batch_results == [(False, to_multiset(entries))]
