"""Operational reports on the export service's requests, runs and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from entrymill.operators import backlog, project_files, runs
from entrymill.queries.common import join_array, create_workspace, table
from entrymill.sinks.quarantine import write_with_quarantine

_REQUESTS_SQL = "(SELECT DISTINCT * FROM export_requests)"
_PAGE_LOG_SQL = "(SELECT DISTINCT * FROM page_results)"


def validate_export_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write valid requests with defaults applied, quarantine invalid ones and report on each."""
    is_valid = col("error_field").isNull()
    validated_df = backlog.validate_requests(table(spark, sf_dir, "export_requests"))
    written_df = write_with_quarantine(
        validated_df, is_valid, create_workspace(spark) / "requests"
    )
    setting_names = ("owner", "page_size", "output_file_type", "zip_output")
    return written_df.select("*", "search_settings.*", "output_settings.*").select(
        "request_id",
        is_valid.alias("is_valid"),
        "error_field",
        *(when(is_valid, col(name)).alias(name) for name in setting_names),
    )


VALIDATE_EXPORT_REQUESTS_SQL = f"""
    SELECT request_id, error_field IS NULL AS is_valid, error_field,
           if(is_valid, coalesce(s.owner, 'visible'), NULL) AS owner,
           if(is_valid, coalesce(s.page_size, 1000), NULL) AS page_size,
           if(is_valid, coalesce(o.output_file_type, 'parquet'), NULL) AS output_file_type,
           if(is_valid, coalesce(o.zip_output, true), NULL) AS zip_output
    FROM (
        SELECT *, CASE
            WHEN upload_id IS NULL THEN 'upload_id'
            WHEN user_id IS NULL THEN 'user_id'
            WHEN s IS NULL THEN 'search_settings'
            WHEN s.owner NOT IN ('public', 'visible', 'shared', 'user', 'staging') THEN 'owner'
            WHEN s.page_size < 1 THEN 'page_size'
            WHEN s.query IS NULL THEN 'query'
            WHEN list_count(s.required_include) < len(s.required_include) THEN 'required_include'
            WHEN list_count(s.required_exclude) < len(s.required_exclude) THEN 'required_exclude'
            WHEN o IS NULL THEN 'output_settings'
            WHEN o.output_file_type NOT IN ('parquet', 'csv', 'json') THEN 'output_file_type'
        END AS error_field
        FROM (SELECT *, search_settings AS s, output_settings AS o FROM {_REQUESTS_SQL})
    )
"""


def prepare_search_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each request's user-entered query and patterns, and derive its batch file type."""
    prepared_df = backlog.prepare_search_inputs(table(spark, sf_dir, "export_requests"))
    pattern_columns = [
        when(size(name) > 0, join_array(name)).alias(name)
        for name in ("include_patterns", "exclude_patterns")
    ]
    return prepared_df.select(
        "request_id", "query_text", "query_ok", *pattern_columns, "batch_file_type"
    )


def check_export_destinations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each request's destination project exists and is accessible to its user."""
    requests = table(spark, sf_dir, "export_requests")
    return backlog.check_destinations(requests, table(spark, sf_dir, "uploads"))


CHECK_EXPORT_DESTINATIONS_SQL = f"""
    SELECT request_id, r.upload_id, user_id, CASE
        WHEN r.upload_id IS NULL OR user_id IS NULL THEN 'incomplete'
        WHEN u.upload_id IS NULL THEN 'not_found'
        WHEN owner_id = user_id OR list_contains(shared_with, user_id) THEN 'ok'
        ELSE 'no_access'
    END AS status
    FROM {_REQUESTS_SQL} r LEFT JOIN uploads u ON r.upload_id = u.upload_id
"""


def assign_bundle_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each request a bundle name that is unique among its project's files and requests."""
    table_names = ("export_requests", "page_results", "upload_files")
    return project_files.assign_bundle_names(
        *(table(spark, sf_dir, name) for name in table_names)
    )


def count_available_per_request(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the entries matched by each backlog request that uses equality criteria."""
    return backlog.count_matches_per_request(
        table(spark, sf_dir, "export_requests"), table(spark, sf_dir)
    )


def summarize_export_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the page log into manifest totals and timings for each run."""
    return runs.summarize_runs(table(spark, sf_dir, "page_results"))


SUMMARIZE_EXPORT_RUNS_SQL = f"""
    SELECT request_id, count(*) AS n_pages, sum(n)::BIGINT AS num_entries_exported,
           arg_min(total, page) AS num_entries_available,
           sum(n) >= 100000 AND arg_min(total, page) > sum(n) AS reached_max_entries_limit,
           arg_min(search_start_time, page) AS search_start_time,
           arg_max(search_end_time, page) AS search_end_time,
           arg_max_null(ended, page) - arg_min_null(started, page) AS elapsed_micros,
           max(ended - started) AS slowest_page_micros
    FROM (
        SELECT *, num_entries_exported AS n, num_entries_available AS total,
               epoch_us(try_cast(search_start_time AS TIMESTAMP)) AS started,
               epoch_us(try_cast(search_end_time AS TIMESTAMP)) AS ended
        FROM {_PAGE_LOG_SQL}
    )
    GROUP BY request_id
"""


def find_resume_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the next page, cursor and remaining limit needed to resume each incomplete run."""
    return runs.resume_points(table(spark, sf_dir, "page_results"))


FIND_RESUME_POINTS_SQL = f"""
    SELECT request_id, k + 1 AS next_page, last_cursor AS page_after_value,
           n AS num_entries_exported, 100000 - n AS remaining_limit
    FROM (
        SELECT request_id, count(*) FILTER (no_gap) AS k,
               coalesce(sum(num_entries_exported) FILTER (no_gap), 0)::BIGINT AS n,
               arg_max_null(pagination_next_page_after_value, page) FILTER (no_gap) AS last_cursor
        FROM (
            SELECT *, page = row_number() OVER (PARTITION BY request_id ORDER BY page) AS no_gap
            FROM {_PAGE_LOG_SQL}
        )
        GROUP BY request_id
    )
    WHERE k = 0 OR (last_cursor IS NOT NULL AND n < 100000)
"""


def find_leftover_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each run's leftover batch files and whether they are safe to delete."""
    table_names = ("json_batches", "export_requests", "page_results", "upload_files")
    return project_files.leftover_batches(
        *(table(spark, sf_dir, name) for name in table_names)
    )


def manifest_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all published directory bundles with their manifest fields and completeness status."""
    return project_files.build_manifest_catalog(table(spark, sf_dir, "upload_files"))
