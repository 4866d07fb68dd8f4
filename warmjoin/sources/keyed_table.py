"""A persistent table that supports upserts and deletes by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warmjoin.operators.changelog import DELETED, latest_by_key
from warmjoin.operators.sizes import fits_in_memory
from warmjoin.operators.skew import keep_matching
from warmjoin.schemas import as_struct
from warmjoin.sources.store import Log, Table

COMPACTION_INTERVAL = 20

# Version of the initial snapshot. It is lower than every batch ID, including a backfill's.
_SEED = -1


class KeyedTable:
    """A merge-on-read table made up of a snapshot and a changelog.

    A merge writes only its changes, regardless of table size. After ``compact_every`` merges, the
    changes are compacted into a new snapshot. Snapshot version N covers batch IDs below N.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
    ):
        schema = as_struct(schema)
        self.key = list(key)
        self.columns = schema.fieldNames()
        self.compact_every = compact_every
        self.snapshots = Table(spark, f"{path}/snapshot", schema)
        self.changes = Log(
            spark, f"{path}/changes", StructType(list(schema)).add(DELETED, "boolean")
        )

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot (one row per key), unless the table has already been written to."""
        if not self.snapshots.numbers() and not self.changes.numbers():
            self.snapshots.write(df.select(self.columns), _SEED)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``changes`` (at most one row per key). Rows where ``deleted`` is true delete their key.

        Merging the same ``batch_id`` again is idempotent.
        """
        if batch_id is None:
            batch_id = self.changes.next_number()
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        self.changes.append(changes.select(*self.columns, DELETED), batch_id)
        if len(self._layers(batch_id)[1]) >= self.compact_every:
            self.replace(self.read(before=batch_id), before=batch_id)

    def replace(self, df: DataFrame, before: int) -> None:
        """Write a snapshot that supersedes all batch IDs below ``before``.

        The previous snapshot is retained for in-flight readers; older files may be deleted.
        """
        previous_version, _ = self._layers(before)
        self.snapshots.write(df.select(self.columns), before)
        self.snapshots.retire(below=previous_version)
        self.changes.retire(below=previous_version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state prior to batch ``before``. Only changes are aggregated."""
        version, batch_ids = self._layers(before)
        changes = self.changes.read_batches(batch_ids)
        unchanged = self.snapshots.read(version).join(changes, self.key, "left_anti")
        return unchanged.select(self.columns).unionByName(self._fold(changes))

    def read_matching(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but only guaranteed to include the rows that match ``keys``.

        ``keys`` holds distinct values of one key column. Large tables are filtered at scan time
        to avoid shuffling the whole table for a small batch.
        """
        version, batch_ids = self._layers(before)
        changelog = self._history(version, batch_ids)
        if not fits_in_memory(changelog):
            (key_col,) = keys.columns
            # Skew is only possible when matching on part of a composite key.
            changelog = keep_matching(
                changelog, keys, key_col, skewed=self.key != [key_col]
            )
        return self._fold(changelog) if batch_ids else changelog.select(self.columns)

    def _layers(self, before: int | None) -> tuple[int, list[int]]:
        """Return the snapshot version and the subsequent batch IDs that make up the table."""
        versions = [
            v for v in self.snapshots.numbers() if before is None or v <= before
        ]
        version = max(versions, default=_SEED)
        batch_ids = [b for b in self.changes.numbers() if b >= version]
        return version, [b for b in batch_ids if before is None or b < before]

    def _history(self, version: int, batch_ids: Sequence[int]) -> DataFrame:
        """Union a snapshot and its subsequent batches into a single changelog."""
        snapshot_metadata = {DELETED: F.lit(False), Log.label: F.lit(version - 1)}
        snapshot = self.snapshots.read(version).withColumns(snapshot_metadata)
        return snapshot.unionByName(self.changes.read_batches(batch_ids))

    def _fold(self, changelog: DataFrame) -> DataFrame:
        latest = latest_by_key(changelog, self.key, [Log.label])
        return latest.filter(~F.col(DELETED)).select(self.columns)
