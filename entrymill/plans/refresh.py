"""Refresh and snapshot exports driven by a collection's change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from entrymill.errors import InvalidRequest
from entrymill.functions.columns import is_true
from entrymill.functions.times import to_naive_utc, timestamp_literal
from entrymill.manifest import Kind
from entrymill.operators.changes import (
    VERSION_COLUMNS,
    changes_to_entries,
    diff_tables,
    get_latest_rows,
    upsert,
)
from entrymill.operators.shape import flatten_structs
from entrymill.plans.export import ExportRun
from entrymill.plans.search import (
    select_search_fields,
    find_matches,
    build_search_condition,
)
from entrymill.request import (
    NO_LIMIT,
    DeploymentSettings,
    ExportRequest,
    SearchSettings,
)
from entrymill.schemas import KEY
from entrymill.sinks.bundles import (
    get_data_folder,
    create_bundle_folder,
    finalize_bundle,
    with_data_stats,
)
from entrymill.sinks.datasets import write_dataset
from entrymill.sources.bundles import Bundle
from entrymill.sources.entries import Source, scan_entries
from entrymill.storage import PathLike, checkpoint_dataframe, scratch_folder

APPLIED_CHANGES_PATH = "applied_changes.parquet"


def compute_change_effects(
    changes: DataFrame, user_id: str, search: SearchSettings
) -> DataFrame:
    """Map each change to an upsert or delete on the search result. Supports streaming DataFrames.

    Each row has the entry's selected fields, the change's version columns and a `deleted` flag,
    which is also true for an entry that no longer matches.
    """
    versions_df = changes_to_entries(changes)
    entry_schema = versions_df.drop(*VERSION_COLUMNS, "deleted").schema
    should_delete = col("deleted") | ~is_true(
        build_search_condition(user_id, search, entry_schema)
    )
    return select_search_fields(
        versions_df.withColumn("deleted", should_delete),
        search,
        [*VERSION_COLUMNS, "deleted"],
    )


def refresh_export(previous_bundle: Bundle, changes: DataFrame) -> Bundle:
    """Apply changes to an export and publish a new bundle next to it, without reading the source.

    Adds a `change_id` column, which is null for unchanged entries. The bundle also stores the
    latest change per entry, so that later refreshes ignore duplicate or stale changes. An export
    that was truncated by the entry limit cannot be refreshed.
    """
    if previous_bundle.manifest.reached_max_entries_limit:
        raise InvalidRequest(
            f"{previous_bundle.name} lacks the matches beyond its limit; export anew"
        )
    if previous_bundle.manifest.kind not in (Kind.SEARCH, Kind.REFRESHED):
        raise InvalidRequest(
            f"The request alone does not describe the data in {previous_bundle.name}"
        )
    spark = changes.sparkSession
    request = previous_bundle.request
    with ExportRun(
        spark, request, previous_bundle.location.parent.parent, NO_LIMIT
    ) as run:
        run.note(kind=Kind.REFRESHED, details={"refreshed_from": previous_bundle.name})
        effects_df = compute_change_effects(
            changes, request.user_id, request.search_settings
        )
        if run.output.output_file_type != "json":
            effects_df = flatten_structs(effects_df)
        applied_path = previous_bundle.location / APPLIED_CHANGES_PATH
        if applied_path.exists():
            effects_df = effects_df.unionAll(
                spark.read.schema(effects_df.schema).parquet(applied_path.pattern)
            )

        with create_bundle_folder(run.destination, run.bundle_name) as folder:
            updates_df = folder.stage(get_latest_rows(effects_df), APPLIED_CHANGES_PATH)
            previous_df = previous_bundle.read().withColumn(
                "change_id", lit(None).cast("bigint")
            )
            refreshed_df = upsert(previous_df, updates_df)
            n_written = write_dataset(
                refreshed_df, get_data_folder(folder, run.output), run.output
            )
            return finalize_bundle(
                folder,
                with_data_stats(run.manifest, refreshed_df, run.output, n_written),
            )


def diff_pending_changes(
    entries: DataFrame, changes: DataFrame, user_id: str, search: SearchSettings
) -> DataFrame:
    """Compare the flattened search result before and after the changes, using `diff_tables`.

    Only entries with a change are compared, since the rest are identical on both sides.
    """
    updates_df = checkpoint_dataframe(
        get_latest_rows(
            flatten_structs(compute_change_effects(changes, user_id, search))
        )
    )
    previous_df = flatten_structs(find_matches(entries, user_id, search)).join(
        updates_df, KEY, "semi"
    )
    return diff_tables(previous_df, updates_df.filter(~col("deleted")))


def get_latest_change_time(spark: SparkSession, change_feed: Source) -> datetime:
    """Return the latest `received_at` in the change feed, or `datetime.min` if it is empty."""
    return (
        scan_entries(spark, change_feed).agg(F.max("received_at")).first()[0]
        or datetime.min
    )


def export_snapshot(
    spark: SparkSession,
    source: Source,
    change_feed: Source,
    request: ExportRequest,
    projects: PathLike,
    deployment: DeploymentSettings | None = None,
    as_of: datetime | None = None,
) -> Bundle:
    """Export a point-in-time snapshot of a collection while its change feed keeps growing.

    The snapshot is the entries plus the changes received up to and including `as_of`, which is
    recorded in the manifest and defaults to the latest change time when the export starts. The
    matches are materialized once, so the count, the entry limit and the exported data are all
    based on the same rows.
    """
    with ExportRun(spark, request, projects, deployment) as run, scratch_folder(
        spark
    ) as scratch:
        as_of = as_of or get_latest_change_time(spark, change_feed)
        details = {"changes_received_through": to_naive_utc(as_of).isoformat()}
        run.note(kind=Kind.SNAPSHOT, details=details)
        changes_df = scan_entries(spark, change_feed).filter(
            col("received_at") <= timestamp_literal(as_of)
        )
        effects_df = compute_change_effects(
            changes_df, request.user_id, request.search_settings
        )
        updates_df = scratch.stage(get_latest_rows(effects_df), "updates")
        return run.publish_first(
            scratch.stage(upsert(run.matches(source), updates_df), "matches")
        )
