"""List files as DataFrames and extract request IDs and page numbers from their paths.

A page file is either named `<page>.<type>` or stored under any name in a `page=<page>` partition
folder. The parent folder may be named `<request_id>` or `request_id=<request_id>`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, regexp_replace, substring_index

from entrymill.session import limit_listing_parallelism
from entrymill.storage import Location, PathLike

_PAGE_PATH_PATTERN = r"(?:page=(\d+)/[^/]+|(\d+)\.\w+)$"
_RUN_PATH_PATTERN = rf"/(?:request_id=)?(-?\d+)/{_PAGE_PATH_PATTERN}"


def list_files(spark: SparkSession, paths: Sequence[PathLike]) -> DataFrame:
    """Recursively list the files at `paths`, with their `path` and lazily loaded `content`."""
    patterns = [Location(spark, path).pattern for path in paths]
    with limit_listing_parallelism(spark):
        return spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)


def find_empty_files(listing_df: DataFrame, n_scanned: int) -> DataFrame | None:
    """Return the `path` of each zero-byte file, or None if there are none.

    Spark skips these files in every scan. `listing_df` is a `list_files` result with `n_scanned`
    rows. Its file list stays in the JVM.
    """
    spark = listing_df.sparkSession
    input_files = listing_df._jdf.inputFiles()
    if len(input_files) == n_scanned:
        return None
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(input_files)
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    files_df = DataFrame(
        spark._jsparkSession.createDataset(path_seq, encoder).toDF(), spark
    )

    def normalize_uri(column_name: str) -> Column:
        return regexp_replace(column_name, "^([^:]+):///", "$1:/").alias("path")

    return files_df.select(normalize_uri("value")).subtract(
        listing_df.select(normalize_uri("_metadata.file_path"))
    )


def extract_page_number(path: Column) -> Column:
    """Extract the page number from a file path, or null if it has none."""
    path_suffix = substring_index(path, "/", -2)
    return regexp_replace(
        path_suffix, f"^(?:[^/]*/)??{_PAGE_PATH_PATTERN}", "$1$2"
    ).try_cast("bigint")


def extract_request_id(path: Column) -> Column:
    """Extract the request ID from a page file path, or null if it has none."""
    return regexp_extract(path, _RUN_PATH_PATTERN, 1).try_cast("bigint")
