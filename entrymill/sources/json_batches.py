"""Read page files that each contain a single JSON array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error

from entrymill.operators.batches import BATCH_KEY, count_elements, split_batches
from entrymill.sources.listing import (
    find_empty_files,
    list_files,
    extract_page_number,
    extract_request_id,
)
from entrymill.storage import PathLike


def read_json_batches(
    spark: SparkSession, source: DataFrame | PathLike, quarantine_path: PathLike
) -> DataFrame:
    """Explode a DataFrame or folder of JSON array files into one variant `document` per element.

    Files that are not exactly one array produce no rows and are written whole to `quarantine_path`.
    """
    files_df = (
        source
        if isinstance(source, DataFrame)
        else read_json_batch_files(spark, source)
    )
    malformed_df = count_elements(files_df).filter(col("file_entries").isNull())
    malformed_df.select(*BATCH_KEY, "content").write.parquet(str(quarantine_path))
    elements_df = split_batches(files_df).filter(col("element_no").isNotNull())
    return elements_df.select(*BATCH_KEY, "element_no", "document")


def read_json_batch_files(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read a folder of UTF-8 JSON page files as rows of `request_id`, `page` and `content`.

    The request ID and page number are parsed from paths such as `17/3.json` or
    `request_id=17/page=3/part-0.json`. Files outside a run folder get request ID 0. `content` is
    null for files that are not valid UTF-8.
    """
    listing_df = list_files(spark, [folder])
    files_df = listing_df.select(
        "path", expr("try_validate_utf8(string(content)) AS content")
    )
    if (empty_files_df := find_empty_files(listing_df, listing_df.count())) is not None:
        files_df = files_df.unionAll(empty_files_df.withColumn("content", lit("")))
    path = col("path")
    missing_page_error = raise_error(
        concat(lit("This path shows no page number: "), path)
    )
    return files_df.select(
        coalesce(extract_request_id(path), lit(0)).alias("request_id"),
        coalesce(extract_page_number(path), missing_page_error).alias("page"),
        "content",
    )
