"""Explicit schemas for the input tables and logs. Readers never use schema inference.

Every log has a unique position (``event_id``, ``line_id``, ``seq`` or ``call_id``) that increases
in arrival order, and a producer timestamp ``ts`` in UTC that may be out of order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ADDRESS = "address"
COORDINATES = ("lat", "lng")
COORDINATES_SCHEMA = "lat DOUBLE, lng DOUBLE"

EVENTS = "event_id BIGINT, ts TIMESTAMP_NTZ, address STRING, eventtype STRING"
EVENT_LINES = "line_id BIGINT, ts TIMESTAMP_NTZ, line STRING"
REQUESTS = "seq BIGINT, ts TIMESTAMP_NTZ, record_key STRING, frame BINARY"
RESPONSES = f"seq BIGINT, ts TIMESTAMP_NTZ, address STRING, {COORDINATES_SCHEMA}"
PENDING = "seq BIGINT, ts TIMESTAMP_NTZ, address STRING, eventtype STRING"
CACHE_SNAPSHOT = (
    f"address STRING, ts TIMESTAMP_NTZ, eventtype STRING, {COORDINATES_SCHEMA}"
)
CACHE_CHANGES = f"{PENDING}, {COORDINATES_SCHEMA}, deleted BOOLEAN"
GAZETTEER = f"query_text STRING, pos INT, {COORDINATES_SCHEMA}"
ENRICHED = f"{EVENTS}, {COORDINATES_SCHEMA}, via STRING"

# Required event fields, both strings.
EVENT_FIELDS = ("address", "eventtype")

TABLES = {
    "address_events": EVENTS,
    "event_lines": EVENT_LINES,
    "lookup_requests": REQUESTS,
    "lookup_responses": RESPONSES,
    "pending_log": PENDING,
    "cache_snapshot": CACHE_SNAPSHOT,
    "cache_log": CACHE_CHANGES,
    "cache_imports": "row_id BIGINT, address STRING, lat STRING, lng STRING",
    "gazetteer": GAZETTEER,
    "provider_calls": (
        "call_id BIGINT, ts TIMESTAMP_NTZ, query_text STRING, error STRING, results ARRAY<STRUCT<"
        "accuracy: STRING, geometry: STRUCT<location: STRUCT<lat: DOUBLE, lng: DOUBLE>>>>"
    ),
    "topic_records": (
        "record_id BIGINT, ts TIMESTAMP_NTZ, topic STRING, partition_id INT, record_offset BIGINT, "
        "record_key STRING, frame BINARY"
    ),
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "lineitem": "l_orderkey BIGINT, l_linenumber INT, l_extendedprice DOUBLE",
}


@dataclass(frozen=True)
class Shape:
    """Key, value and event id column names. Events also have ``ts``; responses have ``ts`` and ``seq``."""

    key: str = ADDRESS
    values: Sequence[str] = COORDINATES
    event_id: str = "event_id"


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(as_struct(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )
