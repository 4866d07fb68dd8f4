"""Logs backed by Kafka topics instead of directories.

Requires the ``spark-sql-kafka`` package. Micro-batch writes to a topic are not atomic, so delivery
is at-least-once: records may be resent after a crash.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin.functions.frames import encode_record
from warmjoin.functions.times import to_utc_ntz
from warmjoin.operators.changelog import DELETED
from warmjoin.operators.records import ERROR, decode_frames, decode_records
from warmjoin.schemas import as_struct
from warmjoin.sources.avro import RecordSchema

# Column holding the raw bytes and error reason for records that fail to deserialize.
UNREADABLE = "unreadable"

# Offsets are unique only within a partition, so a position reserves this many bits for the partition ID.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class RecordLayout:
    """The mapping between log rows and Kafka records.

    ``value`` is the schema of the record value. If it is None, the log's ``frame`` column is used
    as the raw value. In a changelog, a record with a key and a null value is a tombstone.
    """

    schema: str
    position: str
    key: str | None
    value: RecordSchema | None


def to_records(
    df: DataFrame, layout: RecordLayout, schema_id: int | None = None
) -> DataFrame:
    """Serialize rows to ``key`` and ``value``, using framed Avro if ``schema_id`` is set, otherwise JSON."""
    if layout.value is None:
        value = F.col("frame")
    elif schema_id is None:
        value = F.to_json(F.struct(*layout.value.fields))
    else:
        value = encode_record(as_struct(layout.value.ddl), schema_id)
    if DELETED in df.columns:
        value = F.when(~F.col(DELETED), value)
    key = F.col(layout.key) if layout.key else F.lit(None)
    return df.select(
        key.cast("binary").alias("key"), value.cast("binary").alias("value")
    )


def _decode_values(
    records: DataFrame, schema: RecordSchema, schema_id: int | None
) -> DataFrame:
    if schema_id is not None:
        return decode_frames(records, schema.ddl, schema_id)
    text = F.col("frame").cast("string")
    lines = records.withColumn(
        "_line", F.when(~F.is_valid_utf8(text), "not UTF-8").otherwise(text)
    )
    return decode_records(
        lines,
        "_line",
        schema.required,
        [f for f in as_struct(schema.ddl) if f.nullable],
    )


def from_records(
    records: DataFrame, layout: RecordLayout, schema_id: int | None = None
) -> DataFrame:
    """Deserialize Kafka records into log rows. Malformed values yield nulls and populate ``unreadable``."""
    schema = as_struct(layout.schema)
    df = records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            layout.position
        ),
        to_utc_ntz(F.col("timestamp")).alias("ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").alias("frame"),
    )
    if layout.value is None:
        return df.select(schema.names)
    df, is_malformed = (
        _decode_values(df, layout.value, schema_id),
        F.col(ERROR).isNotNull(),
    )
    if DELETED in schema.names:
        is_tombstone = F.col("frame").isNull() & F.col("record_key").isNotNull()
        key = F.when(is_tombstone, F.col("record_key")).otherwise(F.col(layout.key))
        df, is_malformed = (
            df.withColumns({DELETED: is_tombstone, layout.key: key}),
            is_malformed & ~is_tombstone,
        )
    columns = [
        (
            F.col(f.name)
            if f.name in df.columns
            else F.lit(None).cast(f.dataType).alias(f.name)
        )
        for f in schema
    ]
    return df.select(
        *columns,
        F.when(is_malformed, F.struct("frame", F.col(ERROR).alias("reason"))).alias(
            UNREADABLE
        )
    )


@dataclass(frozen=True)
class Topic:
    """A Kafka topic that can replace a :class:`~warmjoin.sources.store.Log` as a streaming source or sink."""

    spark: SparkSession
    name: str
    layout: RecordLayout
    options: Mapping[str, str]
    schema_id: int | None = None
    connector: str = "kafka"

    def read(self) -> DataFrame:
        """Read all records retained by the topic."""
        records = (
            self.spark.read.format(self.connector)
            .options(**self.options, subscribe=self.name)
            .load()
        )
        return from_records(records, self.layout, self.schema_id)

    def read_stream(self, **options: str) -> DataFrame:
        """Stream the topic, starting from the earliest offsets by default."""
        reader_options = {
            "startingOffsets": "earliest",
            **self.options,
            **options,
            "subscribe": self.name,
        }
        records = (
            self.spark.readStream.format(self.connector)
            .options(**reader_options)
            .load()
        )
        return from_records(records, self.layout, self.schema_id)

    def next_number(self) -> int:
        """Return 0, since topics do not track batch IDs."""
        return 0

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` to the topic and return it. Replayed batches are not deduplicated."""
        writer = (
            to_records(df, self.layout, self.schema_id)
            .write.format(self.connector)
            .mode("append")
        )
        writer.options(**self.options, topic=self.name).save()
        return df
