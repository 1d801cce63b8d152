"""A keyed Parquet table maintained by streaming upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from entrymill.operators.changes import get_latest_rows, upsert
from entrymill.session import force_evaluation
from entrymill.storage import Location, OwnedFolder, PathLike, committed_folder

UPDATES_PER_SNAPSHOT = 16

_SCHEMA_FILE = "schema.sql"
_BATCH = "_batch"


class UpsertTable:
    """A merge-on-read table stored as a snapshot plus subsequent micro-batches of updates.

    Each micro-batch writes only its own rows; the table is compacted into a new snapshot every
    `UPDATES_PER_SNAPSHOT` batches. Each folder is committed with a single rename and named after
    its batch ID, so replaying a batch after a failure is idempotent.
    """

    def __init__(self, spark: SparkSession, path: PathLike, key: str):
        self.folder = Location(spark, path)
        self.key = key
        self._own_folders: list[tuple[int, OwnedFolder]] = []

    def create(self, schema: StructType) -> None:
        """Create the table with the given schema if it does not exist."""
        if not (self.folder / _SCHEMA_FILE).exists():
            (self.folder / _SCHEMA_FILE).write_text(schema.toNullable().toDDL())

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch with at most one row per key. Set `deleted` to delete a key."""
        snapshot_ids, pending_ids = self._live_batches()
        if batch_id <= max(snapshot_ids + pending_ids, default=-1):
            # Evaluate the replayed batch anyway, as streaming state only advances when it is computed.
            force_evaluation(updates_df)
        elif not snapshot_ids:
            self._store(
                "snapshots",
                batch_id,
                updates_df.filter(~col("deleted")).drop("deleted"),
            )
        else:
            self._store("updates", batch_id, updates_df)
            if len(pending_ids) + 1 >= UPDATES_PER_SNAPSHOT:
                self._store("snapshots", batch_id, self.read())
                self._discard_before(snapshot_ids[-1])

    def read(self) -> DataFrame:
        """Return the current rows by merging pending updates into the latest snapshot."""
        spark = self.folder.spark
        schema = (self.folder / _SCHEMA_FILE).read_text()
        snapshot_ids, pending_ids = self._live_batches()
        if not snapshot_ids:
            return spark.createDataFrame([], schema)
        snapshot_df = spark.read.schema(schema).parquet(
            self._files("snapshots", snapshot_ids[-1])
        )
        if not pending_ids:
            return snapshot_df
        updates_df = spark.read.schema(
            f"{schema}, deleted BOOLEAN, {_BATCH} BIGINT"
        ).parquet(*(self._files("updates", batch_id) for batch_id in pending_ids))
        return upsert(
            snapshot_df, get_latest_rows(updates_df, self.key, [_BATCH]), self.key
        )

    def expired(self) -> list[Location]:
        """Return folders left by earlier runs of the stream that readers no longer need.

        A stream deletes only the folders written during its current run. Each restart therefore
        leaves up to two snapshots and their updates, which the table's operator must clean up.
        """
        min_retained_id = min(self._live_batches()[0][-2:], default=0)
        parents = self.folder / "snapshots", self.folder / "updates"
        batch_folders = (
            parent / name for parent in parents for name in parent.list_names()
        )
        return [
            folder for folder in batch_folders if int(folder.name) < min_retained_id
        ]

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of all snapshots and of the updates after the latest snapshot."""
        snapshot_ids = sorted(map(int, (self.folder / "snapshots").list_names()))
        update_ids = sorted(map(int, (self.folder / "updates").list_names()))
        return snapshot_ids, [
            batch_id for batch_id in update_ids if batch_id > snapshot_ids[-1]
        ]

    def _files(self, kind: str, batch_id: int) -> str:
        return (self.folder / f"{kind}/{batch_id}/rows").pattern

    def _store(self, kind: str, batch_id: int, df: DataFrame) -> None:
        with committed_folder(self.folder / f"{kind}/{batch_id}") as folder:
            batch_df = df.withColumn(_BATCH, lit(batch_id).cast("bigint"))
            batch_df.write.parquet((folder / "rows").uri)
        self._own_folders.append((batch_id, folder))

    def _discard_before(self, batch_id: int) -> None:
        """Delete folders this process wrote before snapshot `batch_id`, which may still be in use."""
        while self._own_folders and self._own_folders[0][0] < batch_id:
            self._own_folders.pop(0)[1].discard()
