"""Read-only sources for files delivered by upstream systems."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin.functions.times import to_utc_ntz
from warmjoin.schemas import as_struct
from warmjoin.session import micro_batch_bytes
from warmjoin.sources import files


def _with_batch_limit(spark: SparkSession, options: dict[str, str]) -> dict[str, str]:
    if options.keys() & {"maxFilesPerTrigger", "maxBytesPerTrigger"}:
        return options
    return options | {"maxBytesPerTrigger": str(micro_batch_bytes(spark))}


@dataclass(frozen=True)
class Inbox:
    """A Parquet file or an optionally partitioned directory. Only the columns in ``schema`` are read."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read all rows delivered so far."""
        return self._declared(self.spark.read.schema(self.schema).parquet(self.path))

    def read_stream(self, limit_batch_size: bool = True, **options: str) -> DataFrame:
        """Stream existing and new files in arrival order.

        With ``limit_batch_size``, a backlog is processed in micro-batches capped by ``options``,
        or by a default based on the cluster size.
        """
        options = (
            _with_batch_limit(self.spark, options) if limit_batch_size else options
        )
        source = self.path
        if files.is_file(self.spark, source):
            # The file source treats a plain path as a directory, so use a glob to match a single file.
            parent, filename = posixpath.split(source)
            source = posixpath.join(parent, f"{{{filename}}}")
        return self._declared(
            self.spark.readStream.schema(self.schema).options(**options).parquet(source)
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(as_struct(self.schema).fieldNames())


@dataclass(frozen=True)
class TextInbox:
    """A directory of plain text files. Files must be placed in it atomically."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read every ``line`` delivered so far, with its source ``file`` and the current time as ``ts``."""
        return self._lines(self.spark.read.text(self.path))

    def read_stream(self, **options: str) -> DataFrame:
        """Stream the files in arrival order. ``ts`` is the processing time of each line's micro-batch."""
        return self._lines(
            self.spark.readStream.options(
                **_with_batch_limit(self.spark, options)
            ).text(self.path)
        )

    @staticmethod
    def _lines(text_df: DataFrame) -> DataFrame:
        columns = {
            "ts": to_utc_ntz(F.current_timestamp()),
            "line": F.col("value"),
            "file": F.col("_metadata.file_path"),
        }
        return text_df.select([column.alias(name) for name, column in columns.items()])
