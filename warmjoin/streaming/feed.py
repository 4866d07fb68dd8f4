"""Feed job that ingests raw JSON lines into the event log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warmjoin.operators.records import decode_records, quarantine
from warmjoin.schemas import EVENT_FIELDS
from warmjoin.sources.scratch import materialize
from warmjoin.sources.store import Log, Table, run_concurrently
from warmjoin.sources.topics import Topic
from warmjoin.sources.workspace import Workspace
from warmjoin.streaming.config import Config, create_config
from warmjoin.streaming.runner import run_batches


class _LineIdAssigner:
    """Assigns a ``line_id`` to lines that lack one. IDs increase monotonically across batches."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.numbered = Log(spark, f"{state_dir}/numbered")
        self.last = Table(spark, f"{state_dir}/last_position", "line_id BIGINT")

    def assign(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Add ``line_id`` to the lines and store the result so a retried batch gets the same IDs."""
        previous_max = self.last.read(batch_id - 1)
        start_id = F.coalesce(previous_max.scalar() + 1, F.lit(0))
        lines_with_ids = self.numbered.append(
            lines.withColumn("line_id", start_id + F.monotonically_increasing_id()),
            batch_id,
        )
        self.last.write(
            previous_max.union(lines_with_ids.select("line_id")).agg(
                F.max("line_id").alias("line_id")
            ),
            batch_id,
        )
        self.numbered.retire(below=batch_id)
        self.last.retire(below=batch_id - 1)
        return lines_with_ids


def feed_events(
    lines: DataFrame,
    event_log: Log | Topic,
    bad_lines: Log,
    state_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append lines that match the event schema to the event log, and the rest to ``bad_lines``."""
    id_assigner = _LineIdAssigner(lines.sparkSession, state_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch_df, "line", EVENT_FIELDS)
        materialized = (
            materialize(decoded)
            if "line_id" in batch_df.columns
            else id_assigner.assign(decoded, batch_id)
        )
        valid_df, invalid_df = quarantine(materialized)
        events = valid_df.select(
            F.col("line_id").alias("event_id"), "ts", *EVENT_FIELDS
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(event_log.append, events, batch_id),
            partial(bad_lines.append, invalid_df.drop(*EVENT_FIELDS), batch_id),
        )

    return run_batches(lines, process_batch, f"{state_dir}/checkpoint", interval)


def run_feed(
    spark: SparkSession, config_file: str, interval: str | None = None
) -> StreamingQuery:
    """Run the feed job on the logs configured in ``config_file``."""
    config = Config(spark, config_file)
    logs = config.log("events"), config.log("bad_lines")
    return feed_events(
        config.read_stream("lines"), *logs, config.state_folder("feed"), interval
    )


def ingest_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream raw input lines into an Avro event log and return its contents.

    Each line is written exactly once, to either the event log or the quarantine, even across restarts.
    """
    ws = Workspace(spark, data_dir, out_dir)
    logs = {
        "lines": {"inbox": ws.input_path("event_lines")},
        "events": {"path": "events", "format": "avro"},
    }
    config_file = create_config(spark, ws.out_dir, logs=logs)
    run_feed(spark, config_file)
    return (
        Config(spark, config_file)
        .log("events")
        .read()
        .withColumnRenamed("event_id", "line_id")
    )
