"""SparkSession setup for the CLI, and sizing helpers based on the session configuration."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "warmjoin",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lets a task write several output partitions concurrently instead of sorting by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The default codegen cache is too small to reuse compiled classes across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keeps streaming state off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MICRO_BATCH_BYTES_PER_TASK = 256 * 2**20
# The Spark local property that holds the running streaming query's id.
_STREAM_ID = "sql.streaming.queryId"


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Config precedence is ``overrides``, then the cluster config, then ``DEFAULTS``."""
    conf = SparkConf()
    for name, value in DEFAULTS.items():
        conf.setIfMissing(name, value)
    conf.setAll(list((overrides or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def set_active_session(spark: SparkSession) -> None:
    """Set the current thread's active session, which Spark uses to resolve registered data sources."""
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


def current_stream_id(spark: SparkSession) -> str | None:
    """Return this thread's streaming query id, if any. It is stable across restarts from the same checkpoint."""
    return spark.sparkContext.getLocalProperty(_STREAM_ID)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def micro_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, which limits reprocessing after a crash."""
    return _MICRO_BATCH_BYTES_PER_TASK * shuffle_partitions(spark)


def parse_byte_size(spark: SparkSession, size: str) -> int:
    """Parse a Spark size string, such as ``4096`` or ``10g``, into bytes."""
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)
