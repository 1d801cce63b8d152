"""Write entries as a folder of Parquet, CSV or JSON files, or as one file per page.

Writers never overwrite: each fails if its output folder exists. Each returns the row count written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count_if, desc, lit, struct, when

from entrymill.errors import InvalidRequest
from entrymill.formats import (
    BATCH_PARQUET_OPTIONS,
    CSV_DIALECT,
    EMPTY_JSON_ARRAY,
    FINAL_PARQUET_OPTIONS,
    JSON_ARRAY_PREFIX,
    JSON_INDENT,
    JSON_ARRAY_SUFFIX,
)
from entrymill.functions.columns import column, is_first_in_partition
from entrymill.functions.json_text import json_text
from entrymill.operators.ordering import RANGE, KeyOrder
from entrymill.operators.paging import PageSpan
from entrymill.operators.shape import nested_to_json, flatten_structs
from entrymill.request import DeploymentSettings, OutputSettings
from entrymill.schemas import KEY
from entrymill.session import write_with_metrics
from entrymill.storage import Location, PathLike

# The manifest marks the data as complete, so Hadoop's _SUCCESS marker is disabled.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_NO_FILE_SPLIT_OPTIONS = {"maxRecordsPerFile": "0"}
_JSON_LINES_OPTIONS = (
    {"format": "text", "mode": "append"}
    | _NO_FILE_SPLIT_OPTIONS
    | _NO_SUCCESS_MARKER_OPTIONS
)


def repartition_for_output(
    entries_df: DataFrame, deployment: DeploymentSettings, n_rows: int | None = None
) -> DataFrame:
    """Repartition entries for the deployment's file layout. Passing `n_rows` can avoid a count."""
    if deployment.num_files is None:
        return entries_df.hint("rebalance") if deployment.gathers_files else entries_df
    key_order = KeyOrder(
        entries_df, KEY, entries_df.count() if n_rows is None else n_rows
    )
    partitioned_df = key_order.ranges(deployment.num_files).distribute(entries_df)
    return partitioned_df.drop(RANGE).sortWithinPartitions(KEY)


def write_dataset(entries_df: DataFrame, path: PathLike, output: OutputSettings) -> int:
    """Write one file per partition in the requested format: flat Parquet or CSV, or nested JSON.

    `zip_output` gzips CSV and JSON files; Parquet always uses its built-in compression.
    """
    if output.output_file_type == "json":
        return write_json_arrays(entries_df, path, output.zip_output)
    if output.output_file_type == "csv":
        return write_csv(entries_df, path, output.zip_output)
    return write_parquet(entries_df, path)


def write_parquet(
    entries_df: DataFrame, path: PathLike, partition_by: str | None = None
) -> int:
    """Write a flat table with typed arrays as dictionary-encoded, Zstandard-compressed Parquet."""
    return _save(
        flatten_structs(entries_df),
        path,
        "parquet",
        FINAL_PARQUET_OPTIONS,
        partition_by,
    )


def write_csv(entries_df: DataFrame, path: PathLike, compress: bool = False) -> int:
    """Write a flat table as UTF-8 CSV, with a header in every file and arrays as JSON strings."""
    return _save(
        nested_to_json(flatten_structs(entries_df)),
        path,
        "csv",
        CSV_DIALECT | _compression_options(compress),
    )


def write_json_arrays(
    entries_df: DataFrame,
    path: PathLike,
    compress: bool = False,
    document: Column | None = None,
) -> int:
    """Write each partition's entries as one JSON array of nested documents, sorted by key.

    Empty input produces one file with an empty array. Arrays are never fully held in memory.
    `document` serializes each entry as one line of JSON; by default it includes all columns.
    """
    spark = entries_df.sparkSession
    options = _JSON_LINES_OPTIONS | _compression_options(compress)
    document = _to_json_document(entries_df.columns) if document is None else document
    # A task cannot look ahead for its last row, so sort descending and flag the first row instead.
    lines_df = (
        entries_df.sortWithinPartitions(desc(KEY))
        .withColumn("_is_last", is_first_in_partition())
        .sortWithinPartitions(KEY, "_is_last")
        .withColumn("_is_first", is_first_in_partition())
        .select(_format_array_line(document, col("_is_first"), col("_is_last")))
    )
    n_arrays = count_if(col("line").startswith("[")).alias("arrays")
    folder = Location(spark, path).create()
    metrics = write_with_metrics(lines_df, folder.uri, n_arrays, **options)
    # Spark writes a file for the first partition even if it is empty.
    if len(file_names := folder.list_names()) > metrics["arrays"]:
        folder.discard_file(file_names[0])
    if metrics["rows"] == 0:
        empty_array_df = spark.range(1, numPartitions=1).select(lit(EMPTY_JSON_ARRAY))
        empty_array_df.write.save(folder.uri, **options)
    folder.change_extensions("part-*", ".txt", ".json")
    return metrics["rows"]


def write_batches(span: PageSpan, path: PathLike, file_type: str) -> int:
    """Write one file per page into `page=<n>/`: a flat Parquet table or a nested JSON array."""
    spark = span.entries.sparkSession
    if file_type == "json":
        document = _to_json_document(span.entries.columns)
        folder = Location(spark, path).create()
        line = _format_array_line(document, col("start_page"), col("end_page"))
        lines_df = span.rows().select(line, "page")
        metrics = write_with_metrics(
            lines_df, folder.uri, partitionBy="page", **_JSON_LINES_OPTIONS
        )
        folder.change_extensions("page=*/part-*", ".txt", ".json")
        return metrics["rows"]
    if file_type == "parquet":
        flat_df = flatten_structs(
            span.rows().select(*map(column, span.entries.columns), "page")
        )
        return _save(
            flat_df,
            path,
            "parquet",
            BATCH_PARQUET_OPTIONS | _NO_FILE_SPLIT_OPTIONS,
            "page",
        )
    raise InvalidRequest(f"Batches are parquet or json, not {file_type!r}")


def _to_json_document(columns: list[str]) -> Column:
    return json_text(struct([column(name) for name in columns]))


def _format_array_line(document: Column, is_first: Column, is_last: Column) -> Column:
    prefix = when(is_first, JSON_ARRAY_PREFIX)
    suffix = when(is_last, JSON_ARRAY_SUFFIX)
    return concat(prefix.otherwise(JSON_INDENT), document, suffix.otherwise(",")).alias(
        "line"
    )


def _compression_options(compress: bool) -> dict[str, str]:
    return {"compression": "gzip" if compress else "none"}


def _save(
    df: DataFrame,
    path: PathLike,
    file_format: str,
    options: dict[str, str],
    partition_by: str | None = None,
) -> int:
    write_options = {
        "format": file_format,
        "partitionBy": partition_by,
        **options,
        **_NO_SUCCESS_MARKER_OPTIONS,
    }
    return write_with_metrics(df, str(path), **write_options)["rows"]
