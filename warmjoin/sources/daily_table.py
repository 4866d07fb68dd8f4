"""A date-partitioned table that supports overwriting individual partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from warmjoin.schemas import empty_df
from warmjoin.sources import files
from warmjoin.sources.files import OwnFolder
from warmjoin.sources.store import STAGING, Table

DAY = "run_day"


class DailyTable:
    """A table stored as ``run_day=YYYY-MM-DD/version=N``. Each partition's highest version is current."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, {DAY} DATE"

    def days(self) -> list[date]:
        """Return the dates of the committed partitions, oldest first."""
        days = sorted(
            map(date.fromisoformat, files.partition_values(self.spark, self.path, DAY))
        )
        return [day for day in days if self._day(day).numbers()]

    def write(self, df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df`` in one Spark job, committing oldest first."""
        staging_dir = OwnFolder(self.spark, self.path, STAGING)
        df.write.partitionBy(DAY).parquet(staging_dir.path)
        staged_days = set(files.partition_values(self.spark, staging_dir.path, DAY))
        for day in sorted(days):
            table = self._day(day)
            if str(day) in staged_days:
                table.publish(staging_dir.child(f"{DAY}={day}"), table.next_number())
            else:
                files.make_folder(self.spark, table.folder(table.next_number()))
        staging_dir.remove()

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the latest version of the given committed partitions, or of all partitions by default."""
        tables = [self._day(day) for day in (self.days() if days is None else days)]
        if not tables:
            return empty_df(self.spark, self.schema)
        paths = [table.folder(table.numbers()[-1]) for table in tables]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).drop(Table.label)

    def _day(self, day: date) -> Table:
        return Table(self.spark, f"{self.path}/{DAY}={day}")
