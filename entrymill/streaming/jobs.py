"""Structured Streaming jobs.

Each job writes its output and checkpoint to a dedicated folder. When restarted on the same folder,
it resumes from the checkpoint without losing or duplicating rows. By default a job processes all
available data and terminates; with an `interval` such as "1 minute" it keeps running.

No job uses a watermark, because late rows must never be dropped. Stateful jobs therefore retain a
small state row per key indefinitely, in RocksDB unless the session configures another state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from entrymill.errors import InvalidRequest
from entrymill.formats import FINAL_PARQUET_OPTIONS
from entrymill.functions.json_text import as_text, value_at
from entrymill.functions.times import utc_now
from entrymill.manifest import Manifest
from entrymill.operators import runs
from entrymill.operators.batches import BATCH_KEY, split_batches
from entrymill.operators.changes import get_latest_rows
from entrymill.operators.shape import flatten_structs
from entrymill.plans.refresh import compute_change_effects
from entrymill.plans.search import find_matches
from entrymill.request import (
    DEFAULT_MAX_ENTRIES,
    ExportRequest,
    OutputSettings,
    SearchSettings,
)
from entrymill.schemas import KEY
from entrymill.session import overridden, get_parallelism
from entrymill.sinks.bundles import get_data_folder, with_data_stats
from entrymill.sinks.quarantine import OUTCOME_COLUMN, with_outcome
from entrymill.storage import Location, PathLike, escape_wildcards
from entrymill.streaming.upserts import UpsertTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_PARQUET_OUTPUT_SETTINGS = OutputSettings("parquet")
_DOCUMENT_TABLE_SCHEMA = f"""
    request_id BIGINT, page BIGINT, element_no INT, {KEY} STRING, doc STRING, content STRING,
    {OUTCOME_COLUMN} STRING
"""


def read_stream(
    spark: SparkSession,
    path: PathLike,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or file as a stream, with at most `max_files` files per micro-batch."""
    source = Location(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source.is_folder() or not source.exists():
        return reader.parquet(source.pattern)
    # The streaming file source rejects a single file path, so use a glob matching only that file.
    return reader.parquet(
        f"{source.parent.pattern}/{{{escape_wildcards(source.name)}}}"
    )


class StreamingEntryExport:
    """Appends incoming entries that match a request to `data.parquet`, with no row limit."""

    def __init__(self, entries: DataFrame, request: ExportRequest, path: PathLike):
        if request.output_settings.output_file_type != "parquet":
            raise InvalidRequest("A streaming export is always written as parquet")
        self._folder = Location(entries.sparkSession, path)
        self._data = get_data_folder(self._folder, _PARQUET_OUTPUT_SETTINGS)
        self._rows = flatten_structs(
            find_matches(entries, request.user_id, request.search_settings)
        )
        self._manifest = Manifest(
            search_start_time=utc_now(), user_input=request.to_dict()
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query that appends matching entries."""
        writer = self._rows.writeStream.format("parquet")
        return _start_query(
            writer.options(path=self._data.uri, **FINAL_PARQUET_OPTIONS),
            self._folder,
            interval,
        )

    def catch_up(self) -> Manifest:
        """Process all available entries, then write a manifest."""
        self.start().awaitTermination()
        return self.write_manifest()

    def write_manifest(self) -> Manifest:
        """Write a manifest with the row count to `manifests/`. The highest-numbered is current."""
        manifest = with_data_stats(
            self._manifest, self._rows, _PARQUET_OUTPUT_SETTINGS, self.read().count()
        )
        manifest_folder = self._folder / "manifests"
        (
            manifest_folder / f"{len(manifest_folder.list_names()) + 1:08d}.json"
        ).write_text(manifest.to_json())
        return manifest

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        return self._folder.spark.read.schema(self._rows.schema).parquet(
            self._data.pattern
        )


def merge_json_batches(
    batch_files_df: DataFrame, path: PathLike, interval: str | None = None
) -> StreamingQuery:
    """Append the elements of incoming JSON batch files to a document table.

    Malformed files are written in full to the quarantine partition in the same commit. An empty
    array produces one row with a null `element_no`, so every file is accounted for.
    """
    folder = Location(batch_files_df.sparkSession, path)
    key_col = as_text(value_at(col("document"), [KEY])).alias(KEY)
    documents_df = with_outcome(
        split_batches(batch_files_df, with_text=True), col("readable")
    ).select(*BATCH_KEY, "element_no", key_col, "doc", "content", OUTCOME_COLUMN)
    writer = documents_df.writeStream.format("parquet").partitionBy(OUTCOME_COLUMN)
    return _start_query(
        writer.option("path", (folder / "documents").uri), folder, interval
    )


def read_merged_documents(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read the document table that `merge_json_batches` writes under `path`."""
    table_location = Location(spark, path) / "documents"
    return spark.read.schema(_DOCUMENT_TABLE_SCHEMA).parquet(table_location.pattern)


def track_run_progress(
    page_log_df: DataFrame,
    table: UpsertTable,
    max_entries: int = DEFAULT_MAX_ENTRIES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each run's `runs.compute_run_progress` row as its pages arrive."""
    progress_df = runs.compute_run_progress(page_log_df, max_entries)
    return _start_upsert_query(
        progress_df.withColumn("deleted", lit(False)), table, interval
    )


def track_request_status(
    requests_df: DataFrame,
    page_log_df: DataFrame,
    table: UpsertTable,
    max_entries: int = DEFAULT_MAX_ENTRIES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each request's `runs.compute_request_status` row as requests and pages arrive."""
    status_df = runs.compute_request_status(requests_df, page_log_df, max_entries)
    return _start_upsert_query(
        status_df.withColumn("deleted", lit(False)), table, interval
    )


def refresh_export(
    changes_df: DataFrame,
    user_id: str,
    search_settings: SearchSettings,
    table: UpsertTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update a flattened export of a search from the change feed.

    The state store holds each entry's latest change, including deletes, so an out-of-order older
    change neither overwrites a newer one nor restores a deleted entry.
    """
    effects_df = flatten_structs(
        compute_change_effects(changes_df, user_id, search_settings)
    )
    return _start_upsert_query(get_latest_rows(effects_df), table, interval)


def _start_upsert_query(
    updates_df: DataFrame, table: UpsertTable, interval: str | None
) -> StreamingQuery:
    spark = updates_df.sparkSession
    table.create(updates_df.drop("deleted").schema)
    writer = updates_df.writeStream.outputMode("update").foreachBatch(table.apply)
    # The state store provider and state partition count are fixed when the query first starts.
    state_store_conf = (
        {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else _ROCKSDB_CONF
    )
    with overridden(
        spark,
        state_store_conf
        | {"spark.sql.shuffle.partitions": str(get_parallelism(spark))},
    ):
        return _start_query(writer, table.folder, interval)


def _start_query(
    writer: DataStreamWriter, folder: Location, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=(folder / "checkpoint").uri
    )
