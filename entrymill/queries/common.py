"""Shared helpers for the predefined jobs: default user, table readers and output workspace."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit
from pyspark.sql.types import StructType

from entrymill.functions.columns import array_literal, array_length
from entrymill.functions.nested import iter_leaves, select_leaves
from entrymill.operators.counts import (
    AVAILABLE_COLUMN,
    EXPORTED_COLUMN,
    REACHED_LIMIT_COLUMN,
)
from entrymill.request import ExportRequest, OutputSettings, SearchSettings
from entrymill.schemas import KEY, TABLE_SCHEMAS
from entrymill.sources.bundles import Bundle
from entrymill.sources.entries import EntrySource, scan_entries
from entrymill.storage import Location, get_shared_folder

USER_ID = "u3"
PROJECT_ID = "exports"

ALL_PUBLIC = SearchSettings({}, owner="public")
ALL_VISIBLE = SearchSettings({}, owner="visible")
SAMPLE_RESULTS = SearchSettings(
    {"entry_type": "ELNSample"},
    required_include=["results*", "data.results*"],
    required_exclude=["results.method.method_name"],
)

SHARED_SQL = f"(owner_id = '{USER_ID}' OR list_contains(shared_with, '{USER_ID}'))"
VISIBLE_SQL = f"(published OR {SHARED_SQL})"
STAGING_SQL = f"({SHARED_SQL} AND published IS NOT TRUE)"
SCOPES_SQL = {
    "public": "published",
    "user": f"owner_id = '{USER_ID}'",
    "shared": SHARED_SQL,
    "visible": VISIBLE_SQL,
    "staging": STAGING_SQL,
}

FLAT_ENTRIES_SQL = """(
    SELECT e.* EXCLUDE (results, data),
           e.results.material.formula, e.results.material.elements, e.results.material.space_group,
           e.results.method.method_name, e.results.method.status,
           e.results.properties.total_energy, e.results.properties.band_gap,
           e.results.properties.spectrum,
           e.data.lab_id, e.data.description, e.data.results, e.data.steps
    FROM entries e
)"""

LAST_CHANGES_SQL = """(
    SELECT * FROM entry_changes
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""


def get_table_path(sf_dir: str, name: str) -> str:
    """Return the path of a table in `sf_dir`."""
    return f"{sf_dir}/{name}.parquet"


def source(sf_dir: str, name: str = "entries") -> EntrySource:
    """Return a table's source with its declared schema. Parquet batches have no fixed schema."""
    return EntrySource(get_table_path(sf_dir, name), schema=TABLE_SCHEMAS.get(name))


def table(spark: SparkSession, sf_dir: str, name: str = "entries") -> DataFrame:
    """Read a table from `sf_dir`."""
    return scan_entries(spark, source(sf_dir, name))


def create_workspace(spark: SparkSession) -> Location:
    """Create a shared folder with one empty project. It is kept, since the result outlives the job."""
    workspace = get_shared_folder(spark).new_folder("workspace")
    (workspace / PROJECT_ID).make_folder()
    return workspace


def build_request(
    search: SearchSettings, file_type: str = "parquet", zip_output: bool = False
) -> ExportRequest:
    """Build the default user's request to export a search to the workspace's project."""
    return ExportRequest(
        PROJECT_ID, USER_ID, search, OutputSettings(file_type, zip_output)
    )


def flatten_to_leaf_names(df: DataFrame) -> DataFrame:
    """Select every leaf field of a nested or flat DataFrame, named by its last path segment."""
    leaves = iter_leaves(df.schema)
    return select_leaves(df, ((leaf.name.rpartition(".")[2], leaf) for leaf in leaves))


def length(name: str) -> Column:
    """Return the length of an array column, aliased as `n_<name>`."""
    return array_length(name).alias(f"n_{name}")


def join_array(name: str, separator: str = "|") -> Column:
    """Join an array column's non-null elements into a string, keeping the column name."""
    return array_join(name, separator).alias(name)


def manifest_count_columns(bundle: Bundle) -> dict[str, Column]:
    """Return the counts and the limit flag from a bundle's manifest as literal columns."""
    return {
        EXPORTED_COLUMN: lit(bundle.manifest.num_entries_exported).cast("bigint"),
        AVAILABLE_COLUMN: lit(bundle.manifest.num_entries_available).cast("bigint"),
        REACHED_LIMIT_COLUMN: lit(bundle.manifest.reached_max_entries_limit),
    }


def summarize_key_ranges(
    spark: SparkSession, labels: dict[Bundle, tuple], label_schema: str
) -> DataFrame:
    """Return each bundle's labels with its `n_rows`, `first_entry_id` and `last_entry_id`."""
    # Add a null key for every bundle so that empty bundles still appear in the result.
    key_dfs = [
        spark.range(len(labels), numPartitions=1).select("id", lit(None).alias(KEY))
    ]
    for index, bundle in enumerate(labels):
        if bundle.has_data:
            key_dfs.append(bundle.read([KEY]).select(lit(index), KEY))
    schema = StructType.fromDDL(label_schema)
    label_array = array_literal(
        [dict(zip(schema.names, row)) for row in labels.values()], schema
    )
    return (
        union(key_dfs)
        .groupBy("id")
        .agg(
            count(KEY).alias("n_rows"),
            F.min(KEY).cast("string").alias("first_entry_id"),
            F.max(KEY).cast("string").alias("last_entry_id"),
        )
        .withColumn("label", label_array[col("id")])
        .select("label.*", "n_rows", "first_entry_id", "last_entry_id")
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by position, keeping duplicates."""
    return reduce(DataFrame.unionAll, dfs)
