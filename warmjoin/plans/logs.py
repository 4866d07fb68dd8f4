"""Jobs that export, validate, append to, archive and compact the retained logs."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin import geocoding, schemas
from warmjoin.functions.times import timestamp_ntz_lit
from warmjoin.operators import changelog, records
from warmjoin.operators.changelog import DELETED
from warmjoin.operators.ordered import with_rank
from warmjoin.schemas import ADDRESS, COORDINATES, EVENT_FIELDS, empty_df
from warmjoin.sources import avro
from warmjoin.sources.avro import RecordSchema
from warmjoin.sources.scratch import materialize
from warmjoin.sources.store import run_concurrently
from warmjoin.sources.workspace import Workspace

RETAINED_LOGS = ("address_events", "lookup_responses", "pending_log", "cache_log")

ARCHIVED_EVENT = RecordSchema(
    "ArchivedEvent",
    "log_name STRING NOT NULL, seq BIGINT NOT NULL, ts TIMESTAMP_NTZ NOT NULL, "
    "address STRING NOT NULL, eventtype STRING NOT NULL",
)
# Extends the same record type, so it can read files written with either schema.
ARCHIVED_ENRICHED = RecordSchema(
    "ArchivedEvent", f"{ARCHIVED_EVENT.ddl}, {schemas.COORDINATES_SCHEMA}"
)
ARCHIVED_RESPONSE = RecordSchema(
    "ArchivedResponse",
    f"seq BIGINT NOT NULL, ts TIMESTAMP_NTZ NOT NULL, address STRING NOT NULL, {schemas.COORDINATES_SCHEMA}",
)


def _read_normalized_log(ws: Workspace, name: str) -> DataFrame:
    """Read a retained log, adding ``log_name`` and any missing cache changelog columns."""
    log = ws.read(name).withColumnRenamed("event_id", "seq")
    normalized = empty_df(ws.spark, schemas.CACHE_CHANGES).unionByName(
        log, allowMissingColumns=True
    )
    return normalized.select(F.lit(name).alias("log_name"), "*").fillna(
        {DELETED: False}
    )


def scan_log(
    spark: SparkSession,
    data_dir: str,
    *,
    logs: Sequence[str] = RETAINED_LOGS,
    from_position: int | None = None,
    from_time: datetime = datetime(2024, 4, 24),
) -> DataFrame:
    """Export the keys and values of retained logs from a starting offset.

    Without ``from_position``, each log starts at its first record with a timestamp at or after
    ``from_time``. Tombstones have a key but no value, and events have a value but no key.
    """
    ws = Workspace(spark, data_dir)

    def get_start_offset(log: DataFrame) -> Column:
        if from_position is not None:
            return F.lit(from_position)
        # Unlike a subquery, a literal is pushed down to the Parquet scan to skip earlier records.
        return F.lit(
            log.filter(F.col("ts") >= timestamp_ntz_lit(from_time))
            .agg(F.min("seq"))
            .first()[0]
        )

    def export_log(name: str) -> DataFrame:
        log = _read_normalized_log(ws, name)
        key = F.lit(None).cast("string") if name == "address_events" else F.col(ADDRESS)
        value_cols = [
            F.when(~F.col(DELETED), F.col(f)).alias(f)
            for f in (*EVENT_FIELDS, *COORDINATES)
        ]
        filtered = log.filter(F.col("seq") >= get_start_offset(log))
        return filtered.select(
            "log_name", "seq", "ts", key.alias("record_key"), *value_cols
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(export_log, name) for name in logs]),
    )


def quarantine_event_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return input lines that violate the event schema, each with its ``reason``."""
    ws = Workspace(spark, data_dir, out_dir)
    _, invalid = records.quarantine(
        records.decode_records(ws.read("event_lines"), "line", EVENT_FIELDS)
    )
    return ws.table("quarantine").write(invalid.drop(*EVENT_FIELDS))


def decode_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the binary request log, marking each malformed record with an ``error``.

    Malformed records are also written to ``quarantine`` with their raw bytes.
    """
    ws = Workspace(spark, data_dir, out_dir)
    decoded = records.decode_requests(ws.read("lookup_requests"))
    _, malformed = records.quarantine(decoded)
    ws.table("quarantine").write(malformed.drop(ADDRESS))
    return decoded.select("seq", "record_key", ADDRESS, records.ERROR)


def append_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one request per uncached address to the ``requests`` log, at consecutive offsets.

    Batch 0 is a snapshot of the input log taken on the first run. Later runs append only addresses
    that no earlier run appended. Returns all appended records, with their frames encoded in
    hexadecimal.
    """
    ws = Workspace(spark, data_dir, out_dir)
    log = ws.log("requests", schemas.REQUESTS)

    def read_appended() -> DataFrame:
        return log.read_batches(log.numbers()[1:])

    uncached = geocoding.find_uncached_addresses(
        ws, event_id=F.min("event_id"), ts=F.min_by("ts", "event_id")
    )
    uncached = uncached.join(
        read_appended().select(F.col("record_key").alias(ADDRESS)), ADDRESS, "left_anti"
    )
    copy_input = partial(log.append, ws.read("lookup_requests"), 0)
    uncached, _ = run_concurrently(spark, partial(materialize, uncached), copy_input)

    if not uncached.isEmpty():
        next_seq = log.read().agg(F.coalesce(F.max("seq") + 1, F.lit(0))).scalar()
        sequenced = with_rank(uncached, ["event_id"], "rank").withColumn(
            "seq", F.col("rank") + next_seq
        )
        log.append(
            records.encode_requests(sequenced, ADDRESS, "seq"), log.next_number()
        )
    return read_appended().select(
        "seq", "ts", "record_key", F.hex("frame").alias("frame_hex")
    )


def avro_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive events and cache records as Avro, and read both back with the extended schema.

    Rows with a null in a required field are written to ``rejected`` instead. Later runs are
    incremental and archive only new records.
    """
    ws = Workspace(spark, data_dir, out_dir)
    archive_path = ws.path("archive")
    rejected_dfs = []
    for name, schema in {
        "address_events": ARCHIVED_EVENT,
        "cache_log": ARCHIVED_ENRICHED,
    }.items():
        rows = _read_normalized_log(ws, name).filter(~F.col(DELETED)).drop(DELETED)
        rejected_dfs.append(
            avro.write_avro(
                rows, archive_path, schema, "seq", among=F.col("log_name") == name
            )
        )
    ws.table("rejected").write(reduce(DataFrame.union, rejected_dfs))
    return avro.read_avro(spark, archive_path, ARCHIVED_ENRICHED)


def read_avro(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new lookup responses to the Avro ``archive``, then read back the full archive."""
    ws = Workspace(spark, data_dir, out_dir)
    avro.write_avro(
        ws.read("lookup_responses"), ws.path("archive"), ARCHIVED_RESPONSE, "seq"
    )
    return avro.read_avro(spark, ws.path("archive"), ARCHIVED_RESPONSE)


def compact_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = datetime(2024, 5, 1),
    keep_deletions: timedelta = timedelta(days=1),
) -> DataFrame:
    """Compact the cache and pending changelogs to the latest record per address.

    Tombstones are retained for ``keep_deletions`` so lagging readers see them. Each write creates a new
    table version, so an interrupted run leaves the previous one intact. Returns both compacted logs.
    """
    ws = Workspace(spark, data_dir, out_dir)

    def compact_log(name: str) -> DataFrame:
        log = _read_normalized_log(ws, name).drop("log_name")
        stored = ws.table(name).write(
            changelog.compact(log, ADDRESS, as_of - keep_deletions)
        )
        return stored.select(F.lit(name).alias("log_name"), "*")

    cache, pending = run_concurrently(
        spark, partial(compact_log, "cache_log"), partial(compact_log, "pending_log")
    )
    return cache.union(pending)
