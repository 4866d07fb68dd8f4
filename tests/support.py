"""Helpers for building inputs and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from warmjoin import schemas
from warmjoin.catalog import load_reference_sql
from warmjoin.operators.skew import HOT_KEY_ROWS_SETTING
from warmjoin.sources.files import OwnFolder

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "12",
}
REFERENCE_SQL = load_reference_sql()


def ts_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after 2024-04-01 00:00."""
    return datetime(2024, 4, 1) + timedelta(minutes=minutes)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(schemas.as_struct(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema: str):
    """Create a DataFrame from tuples."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_parquet_df(spark, folder: Path, rows, schema: str, files: int = 8):
    """Create a DataFrame from tuples, backed by multiple Parquet files to mimic real input."""
    folder.mkdir(exist_ok=True)
    for i in range(files):
        write_parquet_file(folder / f"{i}.parquet", rows[i::files], schema)
    return spark.read.schema(schema).parquet(str(folder))


def write_parquet_file(path: Path, rows, schema: str) -> None:
    """Write tuples to a single Parquet file."""
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all input tables from tuples. Omitted tables are empty; tables set to None are skipped."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.TABLES.items():
        if (rows := rows_by_table.get(name, [])) is not None:
            write_parquet_file(folder / f"{name}.parquet", rows, schema)
    return str(folder)


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return run_sql(tables_dir, sql)[1]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to 11 significant digits to ignore numerical noise."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(float(f"{v:.11g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_matches_sql(result_df, tables_dir: str, job: str) -> None:
    """Assert that the result's column names and rows match those of the job's reference SQL."""
    expected_columns, expected_rows = run_sql(tables_dir, REFERENCE_SQL[job])
    assert result_df.columns == expected_columns
    assert to_multiset(result_df) == to_multiset(expected_rows)


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_task_share(df) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def rows_moved(spark):
    """Yield a counter of rows ``read`` from files and ``shuffled`` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    status_store = scala_sc.statusStore()
    retained_stage_ids = set()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        # In long-running sessions Spark evicts skipped stages immediately. They processed no rows.
        evicted_stage_ids = {
            stage_id
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id) is None
        }
        assert len(evicted_stage_ids) <= status_store.job(job.jobId).numSkippedStages()
        retained_stage_ids |= set(job.stageIds) - evicted_stage_ids
    for stage in map(status_store.lastStageAttempt, retained_stage_ids):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


@contextmanager
def running_ahead(request, check):
    """Yield futures of ``check(job)``, keyed by job, for the calling module's selected tests.

    Jobs on small tables spend most of their time in query planning, so they run concurrently.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(6)
    try:
        yield {job: pool.submit(check, job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def crashes_before(*path_suffixes: str):
    """Inject one crash per path suffix, just before a matching directory is published."""
    original_publish = OwnFolder.publish
    pending_crashes = dict.fromkeys(path_suffixes, True)

    def publish_or_crash(folder, target):
        if any(
            target.endswith(suffix) and pending_crashes.pop(suffix, False)
            for suffix in path_suffixes
        ):
            raise OSError("crash injected by the test")
        original_publish(folder, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(OwnFolder, "publish", publish_or_crash)
        yield


def raises_injected_crash():
    """Expect the block to raise the error injected by :func:`crashes_before`."""
    return pytest.raises(Exception, match="crash injected")


def encode_request_frame(text: str | bytes) -> bytes:
    """Encode a request frame independently of the library's encoder."""
    body = text.encode() if isinstance(text, str) else text
    zigzag_length, varint = 2 * len(body), b""
    while zigzag_length > 127:
        varint += bytes([zigzag_length % 128 + 128])
        zigzag_length //= 128
    return b"\0\0\0\0\7" + varint + bytes([zigzag_length]) + body
