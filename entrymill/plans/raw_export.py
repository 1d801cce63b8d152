"""Load and export documents that have no declared schema.

Invalid documents do not fail a job: they are written to a quarantine table with their key and the
rejection reason. A job fails if its table would exceed `max_columns`. Column names are
case-sensitive, so `T` and `t` remain distinct; read such a table inside
`session.literal_column_names`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from entrymill.functions.times import utc_now
from entrymill.manifest import Kind, Manifest, bundle_name
from entrymill.operators.paging import PageSpan
from entrymill.operators.raw import (
    DEFAULT_MAX_COLUMNS,
    apply_schema,
    column_kinds,
    flatten_documents,
    infer_schema,
    widen,
)
from entrymill.plans.export import ExportRun
from entrymill.plans.merge import publish_merged_pages
from entrymill.plans.search import search_documents
from entrymill.request import DEFAULT_PAGE_SIZE, DeploymentSettings, ExportRequest
from entrymill.schemas import KEY
from entrymill.session import literal_column_names, write_with_metrics
from entrymill.sinks.bundles import (
    get_data_folder,
    require_existing_folder,
    create_bundle_folder,
    publish_dataset,
    finalize_bundle,
    with_data_stats,
)
from entrymill.sinks.datasets import (
    repartition_for_output,
    write_csv,
    write_json_arrays,
)
from entrymill.sinks.quarantine import write_with_quarantine
from entrymill.sinks.raw_pages import write_raw_pages
from entrymill.sources.bundles import Bundle
from entrymill.storage import OwnedFolder, PathLike, scratch_folder


def load_raw_entries(
    raw_df: DataFrame, schema: StructType, path: PathLike
) -> DataFrame:
    """Store each document as a typed `entry` with its `status`, and return the stored rows.

    Documents whose status is not `ok` are quarantined together with their original text.
    """
    is_ok = col("status") == "ok"
    typed_df = apply_schema(raw_df, schema).withColumn("doc", when(~is_ok, col("doc")))
    return write_with_quarantine(typed_df, is_ok, path)


def export_raw_request(
    raw_df: DataFrame,
    request: ExportRequest,
    projects: PathLike,
    quarantine_path: PathLike,
    deployment: DeploymentSettings | None = None,
    max_columns: int = DEFAULT_MAX_COLUMNS,
) -> Bundle:
    """Run an export request against raw documents.

    Scope, criteria, patterns, limit, format and manifest work as in `export_entries`. JSON keeps
    the documents nested. Parquet and CSV contain the key column followed by the union of all
    exported documents' columns. A match whose selected fields collide on a column name is
    quarantined in every format, so that row counts do not depend on the format.
    """
    spark = raw_df.sparkSession
    file_type = request.output_settings.output_file_type
    run = ExportRun(spark, request, projects, deployment)
    with run, scratch_folder(spark) as scratch, literal_column_names(spark):
        run.note(kind=Kind.RAW_SEARCH)
        matches_df = search_documents(raw_df, request.user_id, request.search_settings)
        valid_df, n_quarantined = _flatten_and_quarantine(
            matches_df, quarantine_path, scratch, keep_doc=file_type == "json"
        )
        run.note(details={"num_quarantined": n_quarantined})
        limited_df, n_rows = run.first(valid_df)
        if file_type == "json":
            return _publish_documents(run, limited_df.select(KEY, "doc"), n_rows)
        build_schema = infer_schema if file_type == "parquet" else _build_string_schema
        return run.publish(
            _build_keyed_table(limited_df, build_schema(limited_df, max_columns)),
            n_rows,
        )


def export_raw_entries(
    raw_df: DataFrame,
    destination: PathLike,
    quarantine_path: PathLike,
    max_columns: int = DEFAULT_MAX_COLUMNS,
) -> Bundle:
    """Publish the documents as one Parquet table, inferring the schema from all of them.

    Columns that mix integers and floats are widened to double, any other mix of types falls back
    to string, and arrays stay typed.
    """
    spark, start_time = raw_df.sparkSession, utc_now()
    project = require_existing_folder(spark, destination)
    with scratch_folder(spark) as scratch, literal_column_names(spark):
        flattened, n_quarantined = _flatten_and_quarantine(
            raw_df, quarantine_path, scratch
        )
        schema = infer_schema(flattened, max_columns)
        # Parquet requires at least one column, so keep the key if the inferred schema is empty.
        output_df = widen(flattened, schema, keep=[] if schema else [KEY])
        details = {"num_fields": len(schema), "num_quarantined": n_quarantined}
        manifest = Manifest(
            search_start_time=start_time, kind=Kind.DATASET, details=details
        )
        return publish_dataset(output_df, project, bundle_name(start_time), manifest)


def export_raw_pages(
    raw_df: DataFrame,
    destination: PathLike,
    quarantine_path: PathLike,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> Bundle:
    """Write the documents in pages, each with its own schema, and publish the merged pages.

    The table is sorted by key. The intermediate page files are deleted after publishing.
    """
    spark, start_time = raw_df.sparkSession, utc_now()
    project = require_existing_folder(spark, destination)
    with scratch_folder(spark) as scratch:
        flattened, n_quarantined = _flatten_and_quarantine(
            raw_df, quarantine_path, scratch
        )
        span = PageSpan.of(flattened.select(KEY, "row"), page_size)
        manifest = Manifest(
            num_entries_available=span.n_available,
            search_start_time=start_time,
            kind=Kind.DATASET,
            details={"page_size": page_size, "num_quarantined": n_quarantined},
        )
        if not span.n_available:
            return publish_dataset(
                flattened.select(KEY), project, bundle_name(start_time), manifest
            )
        write_raw_pages(span, scratch / "pages")
        return publish_merged_pages(spark, [scratch / "pages"], project, manifest)


def write_raw_csv(
    raw_df: DataFrame,
    path: PathLike,
    quarantine_path: PathLike,
    max_columns: int = DEFAULT_MAX_COLUMNS,
) -> int:
    """Write the documents as CSV with a header that covers every field, and return the row count.

    The first column is the table's key.
    """
    spark = raw_df.sparkSession
    with scratch_folder(spark) as scratch, literal_column_names(spark):
        flattened, _ = _flatten_and_quarantine(raw_df, quarantine_path, scratch)
        return write_csv(
            _build_keyed_table(flattened, _build_string_schema(flattened, max_columns)),
            path,
        )


def _flatten_and_quarantine(
    raw_df: DataFrame,
    quarantine_path: PathLike,
    scratch: OwnedFolder,
    keep_doc: bool = False,
) -> tuple[DataFrame, int]:
    """Flatten and stage the documents once; return the valid rows and the quarantined row count."""
    is_valid = col("reason").isNull()
    staged_df = scratch.stage(flatten_documents(raw_df, keep_doc), "flattened")
    rejected_df = staged_df.filter(~is_valid).select(KEY, "reason", "doc")
    n_rejected = write_with_metrics(rejected_df, str(quarantine_path))["rows"]
    return staged_df.filter(is_valid), n_rejected


def _build_string_schema(flattened: DataFrame, max_columns: int) -> StructType:
    column_names = column_kinds(flattened, max_columns)
    return StructType([StructField(name, StringType()) for name in column_names])


def _build_keyed_table(flattened: DataFrame, schema: StructType) -> DataFrame:
    return widen(
        flattened,
        StructType([field for field in schema if field.name != KEY]),
        keep=[KEY],
    )


def _publish_documents(run: ExportRun, documents_df: DataFrame, n_rows: int) -> Bundle:
    """Publish the JSON documents unchanged. They have no schema, so the manifest records none."""
    with create_bundle_folder(run.destination, run.bundle_name) as folder:
        output_df = repartition_for_output(documents_df, run.deployment, n_rows)
        data_path = get_data_folder(folder, run.output)
        n_written = write_json_arrays(
            output_df, data_path, run.output.zip_output, document=col("doc")
        )
        manifest = with_data_stats(run.manifest, documents_df, run.output, n_written)
        return finalize_bundle(folder, replace(manifest, data_schema=None))
