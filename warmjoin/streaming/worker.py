"""The lookup worker: turns a stream of encoded requests into a stream of responses."""

import math
from dataclasses import dataclass, fields
from datetime import timedelta
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warmjoin.functions.frames import REQUEST_SCHEMA_ID
from warmjoin.functions.keys import compute_shard_id
from warmjoin.operators.enrichment import EVENT_COUNT, to_requests
from warmjoin.operators.external import CallPolicy, client_resolver
from warmjoin.operators.lookup import (
    Resolver,
    gazetteer_resolver,
    split_failures,
    to_responses,
)
from warmjoin.operators.records import decode_requests, quarantine
from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.operators.skew import join_by_key
from warmjoin.schemas import ADDRESS, COORDINATES, GAZETTEER, empty_df
from warmjoin.sources import files
from warmjoin.sources.inbox import Inbox
from warmjoin.sources.scratch import materialize, scratch_folder
from warmjoin.sources.store import Log, run_concurrently
from warmjoin.sources.topics import Topic
from warmjoin.streaming.config import Config
from warmjoin.streaming.runner import run_batches
from warmjoin.streaming.steps import StepTracker

DEFAULT_CLIENT = "warmjoin.sources.geocoder:HttpGeocoder"
CALLS_PER_CHUNK = 10_000

_CHUNK = "lot"
_SHARD_BITS = 30

# Timestamp each response just after its request, so that it sorts after the cache miss that triggered
# it when the logs are replayed. Unlike wall-clock time, this is deterministic across retries.
_RESPONSE_DELAY = timedelta(microseconds=1)


@dataclass(frozen=True)
class WorkerLogs:
    """The worker's output sinks."""

    responses: Log | Topic
    failed_lookups: Log
    bad_requests: Log

    @classmethod
    def from_config(cls, config: Config) -> "WorkerLogs":
        """Look up each log in the configuration by its field name."""
        return cls(**{field.name: config.log(field.name) for field in fields(cls)})


class _AddressChunks:
    """Rows partitioned by address into chunks, stored separately so read cost is independent of backlog size.

    A very large chunk is written by multiple tasks, range-partitioned on ``order_col``.
    """

    def __init__(self, df: DataFrame, count: int, order_col: str):
        self.rows = df
        self.folder = scratch_folder(df.sparkSession) if count > 1 else None
        if self.folder:
            shard_id = compute_shard_id(ADDRESS, 2**_SHARD_BITS).cast("long")
            chunked = df.withColumn(
                _CHUNK, F.shiftright((shard_id + 1) * count - 1, _SHARD_BITS)
            )
            chunked.repartitionByRange(_CHUNK, order_col).write.parquet(
                self.folder, partitionBy=_CHUNK
            )

    def read(self, chunk_index: int) -> DataFrame:
        """Read the chunk at the given zero-based index. The result may be empty."""
        if not self.folder:
            return self.rows
        spark = self.rows.sparkSession
        schema = self.rows.schema
        path = f"{self.folder}/{_CHUNK}={chunk_index}"
        if not files.exists(spark, path):
            return empty_df(spark, schema)
        return spark.read.schema(schema).parquet(path)


class LookupWorker:
    """Handles every decodable request, resolving each address once per micro-batch.

    If ``calls_per_lot`` is set, a batch's addresses are split into chunks of about that size. Chunks are
    resolved one at a time, and each chunk's responses are published while the next is resolved. Results are
    persisted before publishing, so a crash repeats at most one chunk's lookups and never changes a response.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        logs: WorkerLogs,
        resolver: Resolver,
        calls_per_lot: int | None = None,
        schema_id: int = REQUEST_SCHEMA_ID,
    ):
        self.spark = spark
        self.logs = logs
        self.resolver = resolver
        self.calls_per_lot = calls_per_lot
        self.schema_id = schema_id
        self.checkpoint = f"{state_folder}/checkpoint"
        self.answers = Log(spark, f"{state_folder}/answers")
        self.steps = StepTracker(spark, f"{state_folder}/steps")

    @classmethod
    def from_config(cls, config: Config) -> "LookupWorker":
        """Build a worker from the configuration. By default, only geocoding client lookups are chunked."""
        settings = config.section("worker")
        return cls(
            config.spark,
            config.state_folder("worker"),
            WorkerLogs.from_config(config),
            build_resolver(config),
            settings.get(
                "calls_per_lot", None if "gazetteer" in settings else CALLS_PER_CHUNK
            ),
            config.request_schema_id(),
        )

    def run(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Run the streaming query that processes ``requests``."""
        return run_batches(requests, self.process, self.checkpoint, interval)

    def process(self, requests: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, routing malformed requests and failed lookups to dead-letter logs."""
        decoded = decode_requests(requests, self.schema_id)
        lookups = to_requests(decoded, ADDRESS)
        # Avoid a feedback loop: an empty response batch triggers the service, whose empty requests trigger the worker.
        num_chunks = 0 if requests.isEmpty() else 1
        if num_chunks and self.calls_per_lot:
            decoded = materialize(decoded)
            lookups = materialize(to_requests(decoded, ADDRESS))
            num_chunks = max(1, math.ceil(lookups.count() / self.calls_per_lot))
        num_chunks = self.steps.count(batch_id, num_chunks)
        address_chunks = _AddressChunks(lookups, num_chunks, ADDRESS)
        request_chunks = _AddressChunks(decoded, num_chunks, "seq")
        results_by_chunk: dict[int, DataFrame] = {}

        def resolve_chunk(chunk_index: int, step_id: int) -> None:
            if chunk_index < num_chunks and chunk_index not in results_by_chunk:
                results_by_chunk[chunk_index] = self.answers.append(
                    self.resolver(address_chunks.read(chunk_index)), step_id
                )

        def process_chunk(step_ids: range, step_id: int) -> None:
            resolve_chunk(chunk_index := step_ids.index(step_id), step_id)
            run_concurrently(
                self.spark,
                lambda: resolve_chunk(chunk_index + 1, step_id + 1),
                lambda: self._respond(
                    request_chunks.read(chunk_index),
                    results_by_chunk.pop(chunk_index),
                    step_id,
                ),
            )
            self.answers.retire(below=step_id)

        self.steps.run(batch_id, num_chunks, process_chunk)

    def _respond(
        self, decoded: DataFrame, lookup_results: DataFrame, step_id: int
    ) -> None:
        valid, malformed = quarantine(decoded)
        joined = join_by_key(
            valid.drop("frame"), lookup_results, ADDRESS, "inner", EVENT_COUNT
        )
        succeeded, failed = split_failures(materialize_if_needed(joined))
        responses = to_responses(
            succeeded.withColumn("ts", F.col("ts") + F.lit(_RESPONSE_DELAY)), "seq"
        )
        run_concurrently(
            self.spark,
            partial(self.logs.responses.append, responses, step_id),
            partial(
                self.logs.failed_lookups.append, failed.drop(*COORDINATES), step_id
            ),
            partial(self.logs.bad_requests.append, malformed.drop(ADDRESS), step_id),
        )


def build_resolver(config: Config) -> Resolver:
    """Build a resolver backed by the gazetteer if one is configured, otherwise by the geocoding client."""
    settings = config.section("worker")
    if "gazetteer" in settings:
        return gazetteer_resolver(
            Inbox(config.spark, config.locate(settings["gazetteer"]), GAZETTEER).read()
        )
    client_factory = partial(
        resolve_name(settings.get("client", DEFAULT_CLIENT)), **config.section("client")
    )
    return client_resolver(client_factory, CallPolicy(**config.section("calls")))


def run_worker(
    spark: SparkSession, config_file: str, interval: str | None = None
) -> StreamingQuery:
    """Run the lookup worker on the logs defined in ``config_file``."""
    config = Config(spark, config_file)
    return LookupWorker.from_config(config).run(
        config.read_stream("requests"), interval
    )
