"""Writing, validating and merging page batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_max,
    col,
    explode,
    expr,
    from_json,
    isnotnull,
    json_array_length,
    lit,
    posexplode,
    posexplode_outer,
    substring_index,
    when,
)

from entrymill import schemas
from entrymill.functions.columns import array_length
from entrymill.functions.json_text import (
    MAX_DEPTH_OPTIONS,
    as_text,
    key_count,
    value_at,
)
from entrymill.manifest import JSON_DATA_FILE
from entrymill.operators import batches
from entrymill.operators.paging import PageSpan
from entrymill.operators.scopes import filter_by_scope
from entrymill.operators.shape import include_fields, nested_to_json, flatten_structs
from entrymill.plans import merge, run_bundles
from entrymill.queries.common import (
    FLAT_ENTRIES_SQL,
    USER_ID,
    VISIBLE_SQL,
    flatten_to_leaf_names,
    join_array,
    length,
    create_workspace,
    table,
    get_table_path,
)
from entrymill.request import DEFAULT_PAGE_SIZE
from entrymill.sinks.datasets import write_batches
from entrymill.sources import json_batches
from entrymill.sources.datasets import read_csv, read_dataset

_PARQUET_BATCH_TABLES = ("parquet_batches_a", "parquet_batches_b")
_RUN_TABLES = ("json_batches", "export_requests", "page_results")
_MERGED_SCALARS = (
    "entry_id page entry_type formula description temperature lot grid".split()
)

_MERGED_BATCHES_SQL = """(
    SELECT entry_id, page, entry_type, formula, temperature::DOUBLE AS temperature,
           lot::TEXT AS lot, to_json(grid)::TEXT AS grid,
           [{'quantity': r.quantity, 'value': r.value::DOUBLE, 'unit': NULL::TEXT}
            FOR r IN readings] AS readings
    FROM parquet_batches_a
    UNION ALL BY NAME
    SELECT * REPLACE (
        [{'quantity': r.quantity, 'value': r.value, 'unit': r.unit} FOR r IN readings] AS readings
    )
    FROM parquet_batches_b
)"""


def write_parquet_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write visible entries as one Parquet file per page; return each with its page and file row count."""
    matches = filter_by_scope(table(spark, sf_dir), "visible", USER_ID)
    folder = create_workspace(spark) / "batches"
    write_batches(PageSpan.of(matches, DEFAULT_PAGE_SIZE), folder, "parquet")

    schema = (
        flatten_structs(matches).withColumn("page", lit(None).cast("bigint")).schema
    )
    written = read_dataset(folder, "parquet", schema).withColumn(
        "file", col("_metadata.file_name")
    )
    n_in_file = expr("count(*) OVER (PARTITION BY page, file)").alias("n_in_file")
    return flatten_to_leaf_names(written).select(
        "entry_id", "page", n_in_file, "entry_type", "formula", "band_gap"
    )


WRITE_PARQUET_BATCHES_SQL = f"""
    SELECT entry_id, page, count(*) OVER (PARTITION BY page) AS n_in_file,
           entry_type, formula, band_gap
    FROM (
        SELECT *, (row_number() OVER (ORDER BY entry_id) - 1) // 1000 + 1 AS page
        FROM {FLAT_ENTRIES_SQL} WHERE {VISIBLE_SQL}
    )
"""


def write_json_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write public entries as one JSON array per page; return each with its page and position."""
    matches = filter_by_scope(table(spark, sf_dir), "public", USER_ID)
    folder = create_workspace(spark) / "batches"
    write_batches(PageSpan.of(matches, DEFAULT_PAGE_SIZE), folder, "json")

    projected = include_fields(
        matches, ["entry_name", "created_at", "results.material.formula"]
    )
    array_type = f"ARRAY<STRUCT<{projected.schema.toDDL()}>>"
    documents = from_json("content", array_type, {"mode": "FAILFAST"})
    return (
        json_batches.read_json_batch_files(spark, folder)
        .select("page", posexplode(documents).alias("position", "entry"))
        .select(
            "entry.entry_id",
            "page",
            (col("position") + 1).alias("element_no"),
            "entry.entry_name",
            "entry.created_at",
            "entry.results.material.formula",
        )
    )


WRITE_JSON_BATCHES_SQL = f"""
    SELECT entry_id, earlier // 1000 + 1 AS page, (earlier % 1000 + 1)::INT AS element_no,
           entry_name, created_at, formula
    FROM (
        SELECT *, row_number() OVER (ORDER BY entry_id) - 1 AS earlier
        FROM {FLAT_ENTRIES_SQL} WHERE published
    )
"""


def concat_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union two batch tables with different array element schemas by name, and explode the readings."""
    unioned = batches.concat_batches(
        [table(spark, sf_dir, name) for name in _PARQUET_BATCH_TABLES]
    )
    readings = unioned.select(
        "*", posexplode_outer("readings").alias("position", "reading")
    )
    return readings.select(
        "entry_id",
        "page",
        (col("position") + 1).alias("element_no"),
        "reading.quantity",
        "reading.value",
        "reading.unit",
    )


CONCAT_BATCHES_SQL = f"""
    SELECT entry_id, page, generate_subscripts(readings, 1)::INT AS element_no,
           unnest(readings, recursive := true)
    FROM {_MERGED_BATCHES_SQL}
    UNION ALL BY NAME
    SELECT entry_id, page FROM {_MERGED_BATCHES_SQL} WHERE coalesce(len(readings), 0) = 0
"""


def merge_parquet_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge batches with mismatched columns and types into one compacted Parquet dataset."""
    paths = [get_table_path(sf_dir, name) for name in _PARQUET_BATCH_TABLES]
    merged = merge.merge_parquet_batches(
        spark, paths, create_workspace(spark), page_column="page"
    )
    return merged.select(
        *_MERGED_SCALARS,
        length("readings"),
        array_length(array_compact("readings.unit")).alias("n_units"),
        array_max("readings.value").alias("max_value"),
    )


MERGE_PARQUET_BATCHES_SQL = f"""
    SELECT entry_id, page, entry_type, formula, description, temperature, lot, grid,
           len(readings)::INT AS n_readings,
           list_count([r.unit FOR r IN readings])::INT AS n_units,
           list_max([r.value FOR r IN readings]) AS max_value
    FROM {_MERGED_BATCHES_SQL}
"""


def merge_batches_to_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the Parquet batches into one CSV table, with the readings serialized as JSON."""
    paths = [get_table_path(sf_dir, name) for name in _PARQUET_BATCH_TABLES]
    workspace = create_workspace(spark)
    merged = merge.merge_parquet_batches(
        spark, paths, workspace, "csv", page_column="page"
    )
    return read_csv(workspace / "data.csv", nested_to_json(merged).schema).select(
        *_MERGED_SCALARS,
        json_array_length("readings").alias("n_readings"),
        col("readings").alias("readings_json"),
    )


def read_json_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents from all JSON batch files, quarantining unreadable files."""
    files = table(spark, sf_dir, "json_batches")
    quarantine = create_workspace(spark) / "quarantine"
    document = col("document")
    return json_batches.read_json_batches(spark, files, quarantine).select(
        "request_id",
        "page",
        "element_no",
        _extract_text(document, "entry_id"),
        _extract_text(document, "entry_type"),
        _extract_text(document, "data", "description"),
        key_count(document).alias("n_keys"),
    )


def merge_json_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each run's batch files into one JSON array, and return one row per element."""
    files = table(spark, sf_dir, "json_batches")
    workspace = create_workspace(spark)
    merged = merge.merge_json_batches(
        files, workspace / "merged", workspace / "failed_runs"
    )
    document = col("document")
    parsed = merged.elements().withColumn(
        "document", from_json("doc", "variant", MAX_DEPTH_OPTIONS)
    )
    return parsed.select(
        "request_id",
        "element_no",
        _extract_text(document, "entry_id"),
        _extract_text(document, "results", "material", "formula"),
        "doc",
    )


def _extract_text(document: Column, *keys: str) -> Column:
    return as_text(value_at(document, keys)).alias(keys[-1])


def zip_run_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Package each run as a zip archive of its merged data and manifest, and list the members."""
    inputs = [table(spark, sf_dir, name) for name in _RUN_TABLES]
    archives = run_bundles.zip_runs(
        *inputs, create_workspace(spark) / "archives"
    ).bundles()
    manifest = from_json("manifest", schemas.MANIFEST_SCHEMA)["data"]
    data_file_count = when(col("member") == JSON_DATA_FILE, col("n_elements"))
    return archives.withColumn("member", explode("members")).select(
        "request_id",
        "member",
        data_file_count.otherwise(manifest["num_entries_exported"]).alias("n_entries"),
        manifest["user_input"]["user_id"].alias("user_id"),
    )


def publish_merged_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each past run's merged batches, or an error manifest, and summarize every bundle."""
    inputs = [table(spark, sf_dir, name) for name in (*_RUN_TABLES, "upload_files")]
    projects = (create_workspace(spark) / "projects").make_folder()
    bundles = run_bundles.publish_runs(*inputs, projects).bundles()
    has_data = array_contains("members", JSON_DATA_FILE)
    return bundles.withColumn(
        "data", from_json("manifest", schemas.MANIFEST_SCHEMA)["data"]
    ).select(
        "request_id",
        "data.user_input.upload_id",
        substring_index("name", "/", -1).alias("bundle_name"),
        isnotnull("data.error_info").alias("has_error_info"),
        when(has_data, col("n_elements")).alias("n_documents"),
        "data.num_entries_exported",
        "data.num_entries_available",
        "data.reached_max_entries_limit",
        "data.search_start_time",
        "data.search_end_time",
    )


def reconcile_json_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile batch files against the page log to find missing, corrupt and miscounted pages."""
    files = table(spark, sf_dir, "json_batches")
    page_log = table(spark, sf_dir, "page_results")
    return batches.reconcile_batches(files, page_log)


def find_repeated_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate entries within each run, with their pages and whether the copies differ."""
    return batches.find_duplicate_entries(table(spark, sf_dir, "json_batches"))


def batch_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per run, the columns that first appear late or change type, and their merged type."""
    return batches.detect_schema_drift(table(spark, sf_dir, "json_batches")).select(
        "request_id",
        "column_name",
        "is_late",
        "first_page",
        "n_pages",
        join_array("kinds", ","),
        "merged_kind",
    )
