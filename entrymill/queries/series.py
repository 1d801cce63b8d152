"""Export queries that span multiple bundles, attempts or runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    sort_array,
    substring_index,
    transform,
    when,
)

from entrymill.manifest import Manifest
from entrymill.operators.counts import (
    AVAILABLE_COLUMN,
    EXPORTED_COLUMN,
    REACHED_LIMIT_COLUMN,
)
from entrymill.operators.paging import assign_pages, count_pages
from entrymill.plans import refresh, saved_searches, split_export
from entrymill.plans.export import export_entries
from entrymill.plans.incremental import IncrementalExport
from entrymill.plans.resumable import ResumableExport
from entrymill.plans.search import find_matches
from entrymill.queries.common import (
    ALL_PUBLIC,
    ALL_VISIBLE,
    FLAT_ENTRIES_SQL,
    LAST_CHANGES_SQL,
    PROJECT_ID,
    USER_ID,
    VISIBLE_SQL,
    flatten_to_leaf_names,
    summarize_key_ranges,
    manifest_count_columns,
    create_workspace,
    build_request,
    table,
    union,
)
from entrymill.request import NO_LIMIT, DeploymentSettings, SearchSettings
from entrymill.session import run_concurrently
from entrymill.sources.bundles import Bundle


def export_saved_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each saved search to its own bundle and summarize the published files."""
    searches = table(spark, sf_dir, "saved_searches")
    project = create_workspace(spark) / PROJECT_ID
    bundles_by_id = saved_searches.export_saved_searches(
        spark, table(spark, sf_dir), searches, project, DeploymentSettings()
    )

    def summarize_manifest(manifest: Manifest) -> tuple:
        status = "failed" if manifest.error_info else "exported"
        return (
            status,
            manifest.num_entries_available,
            manifest.reached_max_entries_limit,
        )

    labels = {
        bundle: (search_id, *summarize_manifest(bundle.manifest))
        for search_id, bundle in bundles_by_id.items()
    }
    schema = f"search_id BIGINT, status STRING, {AVAILABLE_COLUMN} BIGINT, {REACHED_LIMIT_COLUMN} BOOLEAN"
    return summarize_key_ranges(spark, labels, schema).select(
        "search_id",
        "status",
        col("n_rows").alias(EXPORTED_COLUMN),
        AVAILABLE_COLUMN,
        REACHED_LIMIT_COLUMN,
        "first_entry_id",
        "last_entry_id",
    )


def export_by_entry_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export public entries as one dense table per type and summarize their rows and columns."""
    bundles = split_export.export_by_value(
        spark,
        table(spark, sf_dir),
        build_request(ALL_PUBLIC),
        create_workspace(spark),
        "entry_type",
    )

    def summarize_bundle(bundle: Bundle) -> tuple:
        column_names = spark.read.parquet(bundle.data.pattern).columns
        return bundle.manifest.details["entry_type"], ",".join(sorted(column_names))

    labels = dict(zip(bundles, run_concurrently(spark, summarize_bundle, bundles)))
    return summarize_key_ranges(
        spark, labels, "entry_type STRING, column_names STRING"
    ).select("entry_type", "n_rows", "column_names", "first_entry_id", "last_entry_id")


def export_in_slices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all visible entries as consecutive bundles, each capped at a quarter of the total."""
    entries = table(spark, sf_dir)
    slice_size = count_pages(find_matches(entries, USER_ID, ALL_VISIBLE).count(), 4)
    deployment = DeploymentSettings(max_entries=max(1, slice_size))
    slices = split_export.export_in_slices(
        spark, entries, build_request(ALL_VISIBLE), create_workspace(spark), deployment
    )
    if not slices:
        columns = "entry_id STRING, slice_no INT, entry_type STRING"
        return spark.createDataFrame(
            [], f"{columns}, {AVAILABLE_COLUMN} BIGINT, {REACHED_LIMIT_COLUMN} BOOLEAN"
        )
    return union(
        bundle.read()
        .withColumns({"slice_no": lit(slice_no), **manifest_count_columns(bundle)})
        .select(
            "entry_id", "slice_no", "entry_type", AVAILABLE_COLUMN, REACHED_LIMIT_COLUMN
        )
        for slice_no, bundle in enumerate(slices, 1)
    )


EXPORT_IN_SLICES_SQL = f"""
    SELECT entry_id, (earlier // size + 1)::INT AS slice_no, entry_type,
           total - (slice_no - 1) * size AS num_entries_available,
           num_entries_available > size AS reached_max_entries_limit
    FROM (
        SELECT entry_id, entry_type, row_number() OVER (ORDER BY entry_id) - 1 AS earlier,
               count(*) OVER () AS total, (total + 3) // 4 AS size
        FROM entries WHERE {VISIBLE_SQL}
    )
"""


def export_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt a paginated export halfway, leaving one page uncommitted, then resume it."""
    request = build_request(ALL_PUBLIC)
    workspace = create_workspace(spark)
    export_args = (
        spark,
        table(spark, sf_dir),
        request,
        workspace,
        workspace / "work",
        NO_LIMIT,
    )
    interrupted_export = ResumableExport(*export_args)
    if pages_to_commit := interrupted_export.pages_left // 2:
        interrupted_export.commit(interrupted_export.write_wave(pages_to_commit))
    if interrupted_export.pages_left:
        interrupted_export.write_wave(1)
    bundle = ResumableExport(*export_args).finish()

    attempt_cases = [
        when(col("page") <= wave["last_page"], wave["attempt"])
        for wave in bundle.manifest.details["waves"]
    ]
    attempt = coalesce(*attempt_cases, lit(None).cast("int")).alias("attempt")
    exported_df = flatten_to_leaf_names(bundle.read()).select(
        "entry_id", "entry_type", "formula"
    )
    return assign_pages(exported_df, ALL_PUBLIC.page_size).select(
        *exported_df.columns, "page", attempt
    )


EXPORT_RESUME_AFTER_STOP_SQL = f"""
    SELECT *, if(page <= max(page) OVER () // 2, 1, 2) AS attempt
    FROM (
        SELECT entry_id, entry_type, formula,
               (row_number() OVER (ORDER BY entry_id) - 1) // 1000 + 1 AS page
        FROM {FLAT_ENTRIES_SQL} WHERE published
    )
"""


def export_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an incremental export of public entries four times. The third run has no new entries."""
    entries = table(spark, sf_dir)
    export = IncrementalExport(
        spark, build_request(ALL_PUBLIC), create_workspace(spark), "public"
    )
    for cutoff in (
        datetime(2024, 1, 1),
        datetime(2025, 1, 1),
        datetime(2025, 1, 1),
        None,
    ):
        export.run(entries, cutoff)
    return export.read().select("entry_id", "entry_type", "created_at", "run_no")


EXPORT_INCREMENTAL_SQL = """
    SELECT entry_id, entry_type, created_at,
           CASE WHEN created_at < TIMESTAMP '2024-01-01' THEN 1
                WHEN created_at < TIMESTAMP '2025-01-01' THEN 2 ELSE 4 END AS run_no
    FROM entries WHERE published AND created_at IS NOT NULL
"""


def refresh_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export public entries, then refresh the export using only the change feed."""
    fields = [
        "entry_type",
        "entry_name",
        "results.material.formula",
        "results.properties.band_gap",
    ]
    request = build_request(SearchSettings({}, "public", required_include=fields))
    bundle = export_entries(
        spark, table(spark, sf_dir), request, create_workspace(spark), NO_LIMIT
    )
    return flatten_to_leaf_names(
        refresh.refresh_export(bundle, table(spark, sf_dir, "entry_changes")).read()
    )


REFRESH_EXPORT_SQL = f"""
    SELECT entry_id, entry_type, entry_name, formula, band_gap, NULL::BIGINT AS change_id
    FROM {FLAT_ENTRIES_SQL} ANTI JOIN entry_changes USING (entry_id) WHERE published
    UNION ALL
    SELECT entry_id, entry.entry_type, entry.entry_name, entry.results.material.formula,
           entry.results.properties.band_gap, change_id
    FROM {LAST_CHANGES_SQL} WHERE NOT deleted AND entry.published
"""


def diff_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the entries that the change feed would add, remove or update in a public export."""
    fields = [
        "results.properties.band_gap",
        "entry_name",
        "results.material.formula",
        "tags",
    ]
    search = SearchSettings({}, "public", required_include=fields)
    entries = table(spark, sf_dir)
    changes = table(spark, sf_dir, "entry_changes")
    leaf_names = transform(
        "changed_fields", lambda path: substring_index(path, ".", -1)
    )
    return refresh.diff_pending_changes(entries, changes, USER_ID, search).withColumn(
        "changed_fields", array_join(sort_array(leaf_names), ",")
    )


DIFF_EXPORTS_SQL = f"""
    WITH earlier AS (
        SELECT entry_id, band_gap, entry_name, formula, tags FROM {FLAT_ENTRIES_SQL} WHERE published
    ), later AS (
        SELECT * FROM earlier ANTI JOIN entry_changes USING (entry_id)
        UNION ALL
        SELECT entry_id, entry.results.properties.band_gap, entry.entry_name,
               entry.results.material.formula, entry.tags
        FROM {LAST_CHANGES_SQL} WHERE NOT deleted AND entry.published
    )
    SELECT entry_id,
           CASE WHEN a.entry_id IS NULL THEN 'added'
                WHEN b.entry_id IS NULL THEN 'removed' ELSE 'changed' END AS difference,
           CASE WHEN difference = 'changed' THEN concat_ws(',',
               CASE WHEN a.band_gap IS DISTINCT FROM b.band_gap THEN 'band_gap' END,
               CASE WHEN a.entry_name IS DISTINCT FROM b.entry_name THEN 'entry_name' END,
               CASE WHEN a.formula IS DISTINCT FROM b.formula THEN 'formula' END,
               CASE WHEN a.tags IS DISTINCT FROM b.tags THEN 'tags' END
           ) END AS changed_fields
    FROM earlier a FULL JOIN later b USING (entry_id)
    WHERE changed_fields IS DISTINCT FROM ''
"""
