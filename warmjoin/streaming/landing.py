"""Ingest broker topics into typed landing tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warmjoin import schemas
from warmjoin.functions.frames import get_header_error
from warmjoin.operators.records import ERROR, decode_frames, quarantine
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.sources.scratch import materialize
from warmjoin.sources.store import Log, run_concurrently
from warmjoin.sources.workspace import Workspace
from warmjoin.streaming.runner import run_batches

_RECORD_METADATA_SCHEMA = "topic STRING, partition_id INT, record_offset BIGINT, ts TIMESTAMP_NTZ, record_key STRING"


@dataclass(frozen=True)
class TopicSchema:
    """A topic's Avro schema and schema ID. Fields without ``NOT NULL`` are nullable unions."""

    topic: str
    schema_id: int
    fields: str

    @classmethod
    def parse(cls, text: str) -> "TopicSchema":
        """Parse ``topic:schema_id:fields``, such as ``requests:42:address STRING NOT NULL``."""
        topic, schema_id, fields = text.split(":", 2)
        return cls(topic, int(schema_id), fields)


TOPICS = (
    TopicSchema("events", 41, "address STRING NOT NULL, eventtype STRING NOT NULL"),
    TopicSchema("requests", 42, "address STRING NOT NULL"),
    TopicSchema(
        "responses", 43, f"address STRING NOT NULL, {schemas.COORDINATES_SCHEMA}"
    ),
)


class LandingZone:
    """Writes one log per topic under ``folder``, plus a ``quarantine`` log for undecodable frames."""

    def __init__(self, spark: SparkSession, folder: str, topics: Sequence[TopicSchema]):
        self.checkpoint = f"{folder}/checkpoint"
        self.origin = schemas.as_struct(_RECORD_METADATA_SCHEMA).fieldNames()
        self.quarantine = Log(
            spark,
            f"{folder}/quarantine",
            f"{_RECORD_METADATA_SCHEMA}, frame BINARY, reason STRING",
        )
        self.tables: Mapping[TopicSchema, Log] = {
            schema: Log(
                spark,
                f"{folder}/topics/{schema.topic}",
                f"{_RECORD_METADATA_SCHEMA}, {schema.fields}",
            )
            for schema in topics
        }

    def run(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Ingest a stream of records with broker metadata columns and a binary ``frame``."""
        return run_batches(records, self.process, self.checkpoint, interval)

    def process(self, records: DataFrame, batch_id: int) -> None:
        """Decode a micro-batch and write each record to exactly one log."""
        records, topic = materialize_if_needed(
            records.select(*self.origin, "frame")
        ), F.col("topic")

        def ingest_topic(schema: TopicSchema) -> DataFrame:
            decoded = decode_frames(
                records.filter(topic == schema.topic), schema.fields, schema.schema_id
            )
            valid_df, invalid_df = quarantine(materialize(decoded))
            self.tables[schema].append(valid_df.drop("frame"), batch_id)
            return invalid_df.select(*records.columns, "reason")

        rejected_dfs = run_concurrently(
            records.sparkSession,
            *(partial(ingest_topic, schema) for schema in self.tables),
        )
        unknown_topic_df = records.filter(
            ~F.coalesce(
                topic.isin([schema.topic for schema in self.tables]), F.lit(False)
            )
        )
        rejected_dfs.append(
            unknown_topic_df.withColumn(
                "reason", get_header_error(F.col("frame"), schema_id=None)
            )
        )
        self.quarantine.append(reduce(DataFrame.union, rejected_dfs), batch_id)


def ingest_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topics: Sequence[TopicSchema] = TOPICS,
) -> DataFrame:
    """Stream a broker's framed Avro records into one typed table per topic.

    Undecodable records are quarantined with their raw bytes. Subsequent runs ingest only new files.
    Returns every record once, with either its decoded fields or an ``error``.
    """
    ws = Workspace(spark, data_dir, out_dir)
    landing_zone = LandingZone(spark, ws.out_dir, topics)
    landing_zone.run(ws.read_stream("topic_records"))
    quarantined = (
        landing_zone.quarantine.read().drop("frame").withColumnRenamed("reason", ERROR)
    )
    output_dfs = [
        *(table.read() for table in landing_zone.tables.values()),
        quarantined,
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        output_dfs,
    )
