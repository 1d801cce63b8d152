"""Merge page batches into final output files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, format_string, isnull, lit

from entrymill.errors import InvalidRequest
from entrymill.formats import JSON_SEPARATOR
from entrymill.functions.columns import array_length, with_computed_column
from entrymill.functions.json_text import array_to_json_lines
from entrymill.functions.times import utc_now
from entrymill.manifest import DATA_PREFIX, Kind, Manifest, bundle_name
from entrymill.operators.batches import BATCH_KEY
from entrymill.operators.shape import flatten_structs
from entrymill.request import OutputSettings
from entrymill.session import literal_column_names
from entrymill.sinks.bundles import publish_dataset
from entrymill.sinks.datasets import write_dataset
from entrymill.sinks.stitching import group_segments, stitch_files, write_segments
from entrymill.sources.bundles import Bundle
from entrymill.sources.datasets import read_dataset
from entrymill.sources.parquet_batches import read_parquet_batches
from entrymill.sources.stitched import SegmentedFiles
from entrymill.storage import Location, OwnedFolder, PathLike, scratch_folder


def merge_parquet_batches(
    spark: SparkSession,
    paths: Sequence[PathLike],
    folder: PathLike,
    file_type: str = "parquet",
    page_column: str | None = None,
) -> DataFrame:
    """Merge Parquet batches into `data.parquet` or `data.csv` in a folder, and return that table.

    Rows are not deduplicated. They are ordered by `page_column` if given, otherwise by the numbers
    in the file paths. Row order within each batch is preserved.
    """
    merged_df = _read_merged_table(spark, paths, file_type, page_column)
    data_path = Location(spark, folder) / (DATA_PREFIX + file_type)
    write_dataset(merged_df, data_path, OutputSettings(file_type, zip_output=False))
    return read_dataset(data_path, file_type, merged_df.schema)


def publish_merged_pages(
    spark: SparkSession,
    paths: Sequence[PathLike],
    destination: PathLike,
    manifest: Manifest | None = None,
    output: OutputSettings = OutputSettings(),
    page_column: str | None = None,
) -> Bundle:
    """Merge like `merge_parquet_batches` and publish a new bundle in an existing folder.

    `manifest` holds any known metadata about the run that wrote the pages. Column names are
    case-sensitive, so `T` and `t` remain distinct; read such a table inside
    `session.literal_column_names`.
    """
    manifest = manifest or Manifest(search_start_time=utc_now(), kind=Kind.DATASET)
    name = bundle_name(manifest.search_start_time)
    with literal_column_names(spark):
        merged_df = _read_merged_table(
            spark, paths, output.output_file_type, page_column
        )
        return publish_dataset(merged_df, destination, name, manifest, output)


def merge_json_batches(
    files_df: DataFrame, folder: PathLike, failures_path: PathLike
) -> SegmentedFiles:
    """Merge each run's batches, in page order, into one array `<request_id>.json` in a new folder.

    Runs with an unreadable file are skipped. The Parquet table at `failures_path` lists those files
    by `request_id` and `page`.
    """
    spark = files_df.sparkSession
    target = Location(spark, folder).create()
    with scratch_folder(spark) as scratch:
        segments_df = spool_json_batches(
            files_df.withColumn("zipped", lit(False)), scratch
        )
        unreadable_df = segments_df.select(
            "request_id", explode("missing").alias("page")
        )
        unreadable_df.write.parquet(str(failures_path))
        output_columns = {
            "name": format_string("%d.json", "request_id"),
            "zipped": lit(False),
            "manifest": lit(None).cast("string"),
        }
        complete_runs_df = group_segments(segments_df).filter(isnull("first_missing"))
        return stitch_files(
            complete_runs_df.withColumns(output_columns), scratch, target
        )


def spool_json_batches(files_df: DataFrame, scratch: OwnedFolder) -> DataFrame:
    """Write JSON batches as segments with `write_segments`. Requires a `zipped` column.

    Range partitioning splits a large run across partitions by page.
    """
    sorted_df = files_df.repartitionByRange(*BATCH_KEY).sortWithinPartitions(BATCH_KEY)
    fragments_df = with_computed_column(
        sorted_df, "lines", array_to_json_lines(col("content"))
    ).withColumns(
        {"n_items": array_length("lines"), "text": array_join("lines", JSON_SEPARATOR)}
    )
    return write_segments(fragments_df, scratch)


def _read_merged_table(
    spark: SparkSession,
    paths: Sequence[PathLike],
    file_type: str,
    page_column: str | None,
) -> DataFrame:
    if file_type not in ("parquet", "csv"):
        raise InvalidRequest(
            f"Parquet batches merge into parquet or csv, not {file_type!r}"
        )
    return flatten_structs(
        read_parquet_batches(spark, paths, in_order=True, page_column=page_column)
    )
