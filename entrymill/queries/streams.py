"""Queries that run each streaming job on a table until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from entrymill import schemas
from entrymill.queries.common import (
    FLAT_ENTRIES_SQL,
    LAST_CHANGES_SQL,
    PROJECT_ID,
    SAMPLE_RESULTS,
    USER_ID,
    VISIBLE_SQL,
    flatten_to_leaf_names,
    length,
    create_workspace,
    build_request,
    get_table_path,
)
from entrymill.request import SearchSettings
from entrymill.sinks.quarantine import OUTCOME_COLUMN, QUARANTINED
from entrymill.streaming import jobs
from entrymill.streaming.upserts import UpsertTable


def _read_table_stream(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return jobs.read_stream(
        spark, get_table_path(sf_dir, table_name), schemas.TABLE_SCHEMAS[table_name]
    )


def stream_export_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the results of incoming samples visible to the user to a Parquet dataset."""
    entries_df = _read_table_stream(spark, sf_dir, "entries")
    output_dir = create_workspace(spark) / PROJECT_ID / "samples"
    export = jobs.StreamingEntryExport(
        entries_df, build_request(SAMPLE_RESULTS), output_dir
    )
    export.catch_up()
    flat_df = flatten_to_leaf_names(export.read())
    return flat_df.select(
        "entry_id", "formula", "status", "band_gap", length("results")
    )


STREAM_EXPORT_ENTRIES_SQL = f"""
    SELECT entry_id, formula, status, band_gap, len(results)::INT AS n_results
    FROM {FLAT_ENTRIES_SQL} WHERE {VISIBLE_SQL} AND entry_type = 'ELNSample'
"""


def stream_merge_json_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge incoming batch files into one document table and aggregate counts per run."""
    output_dir = create_workspace(spark) / "merged"
    jobs.merge_json_batches(
        _read_table_stream(spark, sf_dir, "json_batches"), output_dir
    ).awaitTermination()
    is_first_in_file = coalesce("element_no", lit(1)) == 1
    entry_counts_df = (
        jobs.read_merged_documents(spark, output_dir)
        .groupBy("request_id", "entry_id")
        .agg(
            count_if(is_first_in_file).alias("n_files"),
            count_if(col(OUTCOME_COLUMN) == QUARANTINED).alias("n_quarantined"),
            count("element_no").alias("n_documents"),
        )
    )
    return entry_counts_df.groupBy("request_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_files", "n_quarantined", "n_documents")
        ),
        count("entry_id").alias("n_distinct_entries"),
        F.max("entry_id").alias("last_entry_id"),
    )


def stream_run_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each run's progress from page records that may be late, duplicated or out of order."""
    progress_table = UpsertTable(
        spark, create_workspace(spark) / "progress", key="request_id"
    )
    jobs.track_run_progress(
        _read_table_stream(spark, sf_dir, "page_results"), progress_table
    ).awaitTermination()
    return progress_table.read()


STREAM_RUN_PROGRESS_SQL = """
    SELECT request_id, count(*) AS n_pages, max(page) AS last_page,
           sum(p.num_entries_exported)::BIGINT AS num_entries_exported,
           arg_min(p.num_entries_available, page) AS num_entries_available,
           CASE WHEN count(*) < max(page) THEN 'gap'
                WHEN arg_max_null(pagination_next_page_after_value, page) IS NULL
                  OR sum(p.num_entries_exported) >= 100000 THEN 'finished'
                ELSE 'running' END AS state
    FROM (SELECT DISTINCT * FROM page_results) p GROUP BY request_id
"""


def stream_refresh_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update a live export of the public entries from the change feed."""
    fields = ["entry_type", "results.material.formula", "results.properties.band_gap"]
    search_settings = SearchSettings({}, "public", required_include=fields)
    export_table = UpsertTable(
        spark, create_workspace(spark) / PROJECT_ID / "live", key="entry_id"
    )
    changes_df = _read_table_stream(spark, sf_dir, "entry_changes")
    jobs.refresh_export(
        changes_df, USER_ID, search_settings, export_table
    ).awaitTermination()
    return flatten_to_leaf_names(export_table.read()).select(
        "entry_id", "change_id", "changed_at", "entry_type", "formula", "band_gap"
    )


STREAM_REFRESH_EXPORT_SQL = f"""
    SELECT entry_id, change_id, changed_at, entry.entry_type, entry.results.material.formula,
           entry.results.properties.band_gap
    FROM {LAST_CHANGES_SQL} WHERE NOT deleted AND entry.published
"""


def stream_request_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join incoming requests to their first page to flag pending and over-limit requests."""
    requests_df = _read_table_stream(spark, sf_dir, "export_requests")
    page_results_df = _read_table_stream(spark, sf_dir, "page_results")
    status_table = UpsertTable(
        spark, create_workspace(spark) / "status", key="request_id"
    )
    jobs.track_request_status(
        requests_df, page_results_df, status_table
    ).awaitTermination()
    return status_table.read()


STREAM_REQUEST_STATUS_SQL = """
    SELECT DISTINCT request_id, submitted_at, page IS NOT NULL AS started,
           epoch_us(try_cast(search_start_time AS TIMESTAMP)) - epoch_us(submitted_at)
               AS wait_micros,
           num_entries_available, num_entries_available > 100000 AS over_limit
    FROM export_requests LEFT JOIN (SELECT * FROM page_results WHERE page = 1) USING (request_id)
"""
