"""Input and output locations for a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from warmjoin import schemas
from warmjoin.sources import files
from warmjoin.sources.inbox import Inbox
from warmjoin.sources.keyed_table import KeyedTable
from warmjoin.sources.scratch import scratch_folder
from warmjoin.sources.store import Log, Table


class Workspace:
    """Provides access to a job's input tables and outputs.

    Inputs are read-only files or directories at ``<data_dir>/<name>.parquet``. Outputs are written
    under ``out_dir``, which defaults to a new scratch directory for callers that only need the
    DataFrame the job returns.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = files.qualify_path(spark, str(data_dir))
        self.out_dir = files.qualify_path(spark, str(out_dir or scratch_folder(spark)))

    def input_path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return Inbox(self.spark, self.input_path(name), schemas.TABLES[name]).read()

    def read_stream(self, name: str) -> DataFrame:
        """Read an input table as a stream, including files added later."""
        return Inbox(
            self.spark, self.input_path(name), schemas.TABLES[name]
        ).read_stream()

    def path(self, name: str) -> str:
        """Return the path of an output."""
        return f"{self.out_dir}/{name}"

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return an output table that is fully replaced on each run."""
        return Table(self.spark, self.path(name), schema)

    def log(self, name: str, schema: StructType | str | None = None) -> Log:
        """Return an append-only output log."""
        return Log(self.spark, self.path(name), schema)

    def keyed_table(
        self, name: str, schema: StructType | str, key_cols: Sequence[str]
    ) -> KeyedTable:
        """Return an output table that supports upserts and deletes by key."""
        return KeyedTable(self.spark, self.path(name), schema, key_cols)
