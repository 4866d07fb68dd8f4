"""Streaming upserts, CDC merges and deduplication for stored tables and logs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warmjoin import geocoding, schemas
from warmjoin.functions.coordinates import is_complete
from warmjoin.operators.changelog import DELETED, latest_by_key, filter_valid_changes
from warmjoin.schemas import ADDRESS, COORDINATES
from warmjoin.sources.keyed_table import KeyedTable
from warmjoin.sources.store import Log, run_concurrently
from warmjoin.sources.workspace import Workspace
from warmjoin.streaming.replay import replay
from warmjoin.streaming.runner import force_state_commit, run_batches


def upsert_latest(
    records: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the record with the highest ``seq`` per key into ``table``, regardless of arrival order."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if table.changes.has(batch_id):
            force_state_commit(updates)
        table.merge(updates, batch_id)

    return run_batches(
        latest_by_key(records, table.key, ["seq"]),
        upsert_batch,
        checkpoint,
        interval,
        "update",
    )


def merge_changes(
    changelog: DataFrame,
    value_cols: Sequence[str],
    table: KeyedTable,
    rejected_log: Log,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a changelog that arrives in ``seq`` order, rejecting upserts with missing values."""

    def merge_batch(changes: DataFrame, batch_id: int) -> None:
        latest_changes = latest_by_key(
            filter_valid_changes(changes, value_cols), table.key, ["seq"]
        )
        incomplete_changes = changes.filter(~F.col(DELETED) & ~is_complete(value_cols))
        run_concurrently(
            changes.sparkSession,
            partial(table.merge, latest_changes, batch_id),
            partial(rejected_log.append, incomplete_changes, batch_id),
        )

    return run_batches(changelog, merge_batch, checkpoint, interval)


def deduplicate_stream(
    records: DataFrame,
    order_col: str,
    output: Log,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate on all columns except ``order_col``, no matter how late the duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary row and shuffle every duplicate. An aggregation keeps the
    first row and combines duplicates map-side. A group is new if all its rows come from one micro-batch.
    """
    dedup_cols = [column for column in records.columns if column != order_col]
    timestamped = records.withColumn("batch_time", F.current_timestamp())
    aggregated = timestamped.groupBy(*dedup_cols).agg(
        F.min(order_col).alias(order_col),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )

    def append_new_records(updates: DataFrame, batch_id: int) -> None:
        if output.has(batch_id):
            force_state_commit(updates)
        output.append(updates.filter("is_new").select(records.columns), batch_id)

    return run_batches(aggregated, append_new_records, checkpoint, interval, "update")


def read_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    log: str = "address_events",
) -> DataFrame:
    """Mirror an input log from its earliest record and return the mirrored records.

    Subsequent runs are incremental and ingest only new files.
    """
    ws = Workspace(spark, data_dir, out_dir)
    mirror = ws.log(log, schemas.TABLES[log])
    run_batches(ws.read_stream(log), mirror.append, ws.path(f"{log}_checkpoint"))
    return mirror.read()


def stream_to_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_batches: int = 3,
) -> DataFrame:
    """Stream the pending log into a table of the latest pending event per address, and return it."""
    ws = Workspace(spark, data_dir, out_dir)
    source = ws.log("pending_log", schemas.PENDING)
    table = ws.keyed_table("pending", schemas.PENDING, [ADDRESS])
    for _ in replay({source: ws.read("pending_log")}, "seq", min_batches):
        upsert_latest(source.read_stream(), table, ws.path("checkpoint"))
    return table.read().select(ADDRESS, "seq", "ts", "eventtype")


def upsert_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_batches: int = 3,
) -> DataFrame:
    """Seed the cache table, merge its changelog in micro-batches, and return the table.

    ``seq`` identifies the last change applied to an entry and is null for unchanged entries.
    """
    ws = Workspace(spark, data_dir, out_dir)
    initial_snapshot = geocoding.read_cache_entries(ws, "ts").withColumn(
        "seq", F.lit(None).cast("long")
    )
    table = ws.keyed_table("cache", initial_snapshot.schema, [ADDRESS])
    table.seed(initial_snapshot)
    source = ws.log("cache_log", schemas.CACHE_CHANGES)
    rejected_log = ws.log("rejected", schemas.CACHE_CHANGES)
    for _ in replay({source: ws.read("cache_log")}, "seq", min_batches):
        merge_changes(
            source.read_stream(),
            COORDINATES,
            table,
            rejected_log,
            ws.path("checkpoint"),
        )
    return table.read()


def stream_drop_resent_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_batches: int = 2,
) -> DataFrame:
    """Stream the events in arrival order, dropping redelivered duplicates.

    Events are duplicates if their timestamp, address and type all match. Returns the output log.
    """
    ws = Workspace(spark, data_dir, out_dir)
    source = ws.log("events", schemas.EVENTS)
    output = ws.log("passed", schemas.EVENTS)
    for _ in replay({source: ws.read("address_events")}, "event_id", min_batches):
        deduplicate_stream(
            source.read_stream(), "event_id", output, ws.path("checkpoint")
        )
    return output.read()
