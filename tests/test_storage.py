"""Test table and log storage under reruns, replays and crashes."""

import logging
import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.support import to_multiset, crashes_before, frame, raises_injected_crash
from warmjoin.sources.avro import RecordSchema, avro_log
from warmjoin.sources.daily_table import DailyTable
from warmjoin.sources.inbox import Inbox
from warmjoin.sources.keyed_table import KeyedTable
from warmjoin.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from warmjoin.sources.store import Log, Table, run_concurrently, write_split
from warmjoin.streaming.runner import run_batches


def collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_partitioned_input_uses_declared_schema_in_batch_and_stream(spark, tmp_path):
    input_df = spark.range(3).selectExpr("id", "id > 0 AS late", "id % 2 AS day")
    input_df.write.partitionBy("day", "late").parquet(str(tmp_path / "in"))
    inbox = Inbox(spark, str(tmp_path / "in"), "late BOOLEAN, id BIGINT")
    sink = Log(spark, str(tmp_path / "copy"))
    run_batches(inbox.read_stream(), sink.append, str(tmp_path / "checkpoint"))
    assert (
        to_multiset(inbox.read())
        == to_multiset(sink.read())
        == to_multiset([(False, 0), (True, 1), (True, 2)])
    )


def test_read_stream_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Inbox(spark, str(tmp_path / "missing"), "id BIGINT").read_stream()


def test_table_reads_latest_committed_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(spark.range(1))
    table.write(spark.range(2))
    with crashes_before("version=2"), raises_injected_crash():
        table.write(spark.range(3))
    assert collect_ids(Table(spark, str(tmp_path)).read()) == [0, 1]
    assert collect_ids(table.read(version=0)) == [0]


def test_log_skips_duplicate_batch_and_is_readable_as_parquet(spark, tmp_path, caplog):
    log = Log(spark, str(tmp_path / "log"), "id BIGINT")
    assert collect_ids(log.read()) == []
    for batch_id, start in [(0, 10), (1, 20), (1, 30)]:
        log.append(spark.range(start, start + 1), batch_id)
    assert (
        collect_ids(log.read()) == collect_ids(spark.read.parquet(log.path)) == [10, 20]
    )
    assert caplog.text.count("is already there") == 1


def test_stream_with_lost_checkpoint_fails_without_data_loss(spark, tmp_path):
    source, sink = (
        Log(spark, str(tmp_path / name), "id BIGINT") for name in ("source", "copy")
    )
    source.append(spark.range(2), 0)
    run_batches(source.read_stream(), sink.append, str(tmp_path / "checkpoint"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_batches(source.read_stream(), sink.append, str(tmp_path / "new_checkpoint"))
    assert collect_ids(spark.read.parquet(sink.path)) == [0, 1]


def test_retire_only_deletes_versions_written_by_current_run(spark, tmp_path):
    Table(spark, str(tmp_path)).write(spark.range(1))
    reopened_table = Table(spark, str(tmp_path))
    reopened_table.write(spark.range(2))
    reopened_table.write(spark.range(3))
    reopened_table.retire(below=2)
    assert reopened_table.numbers() == [0, 2]


def test_write_split_writes_every_target_even_when_empty(spark, tmp_path):
    targets = {
        name: Table(spark, str(tmp_path / name)) for name in ("even", "odd", "none")
    }
    outputs = write_split(
        spark.range(4), F.when(F.col("id") % 2 == 0, "even").otherwise("odd"), targets
    )
    assert {name: collect_ids(df) for name, df in outputs.items()} == {
        "even": [0, 2],
        "odd": [1, 3],
        "none": [],
    }


def test_write_split_rejects_rows_with_unknown_target(spark, tmp_path):
    target = Table(spark, str(tmp_path))
    with pytest.raises(ValueError, match="unknown targets"):
        write_split(spark.range(4), F.when(F.col("id") == 0, "zero"), {"zero": target})
    assert target.numbers() == []


def test_row_counts_are_logged_at_info_level(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, logger="warmjoin"):
        Log(spark, str(tmp_path)).append(spark.range(5), 3)
    assert f"stored 5 rows in {tmp_path}/batch_id=3" in caplog.messages


def test_concurrent_writes_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext

    def get_and_set_owner():
        inherited = sc.getLocalProperty("test.owner")
        sc.setLocalProperty("test.owner", "child")
        return inherited

    sc.setLocalProperty("test.owner", "parent")
    assert run_concurrently(spark, *[get_and_set_owner] * 20) == ["parent"] * 20


def test_keyed_table_matches_reference_dict_after_replays_and_compactions(
    spark, tmp_path, both_plans
):
    rng, expected = random.Random(6), {0: -1, 9: -1}
    table = KeyedTable(
        spark, str(tmp_path), "key INT, value INT", ["key"], compact_every=2
    )
    table.seed(frame(spark, expected.items(), "key INT, value INT"))
    for batch_id in range(7):
        previous = dict(expected)
        changes = [
            (key, rng.choice([batch_id, None]), rng.random() < 0.3)
            for key in rng.sample(range(6), 3)
        ]
        for _ in range(2):
            table.merge(
                frame(spark, changes, "key INT, value INT, deleted BOOLEAN"), batch_id
            )
        for key, value, deleted in changes:
            expected[key] = value
            if deleted:
                del expected[key]

    assert to_multiset(table.read()) == to_multiset(expected.items())
    assert to_multiset(table.read(before=6)) == to_multiset(previous.items())
    keys = [0, 1, 2, 9]
    matched_df = table.read_matching(
        frame(spark, [(key,) for key in keys], "key INT"), before=6
    )
    assert to_multiset(matched_df.filter(F.col("key").isin(keys))) == to_multiset(
        e for e in previous.items() if e[0] in keys
    )
    assert table.snapshots.numbers() == [4, 6]
    assert table.changes.numbers() == [4, 5, 6]


def test_empty_write_overwrites_only_target_day_partition(spark, tmp_path):
    first_day = date(2024, 4, 1)
    second_day = date(2024, 4, 2)
    table = DailyTable(spark, str(tmp_path), "id BIGINT")
    table.write(
        frame(spark, [(1, first_day), (2, second_day)], table.schema),
        [first_day, second_day],
    )
    table.write(frame(spark, [], table.schema), [first_day])
    assert table.days() == [first_day, second_day]
    assert to_multiset(table.read()) == to_multiset([(2, second_day)])


def test_avro_log_rejects_null_in_required_field(spark, tmp_path):
    log = avro_log(spark, str(tmp_path), RecordSchema("Note", "text STRING NOT NULL"))
    with pytest.raises(Py4JJavaError):
        log.append(frame(spark, [("a",), (None,)], "text STRING"), 0)
    assert log.numbers() == []


def test_intermediate_results_persist_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
