"""Bulk finalization of past runs: merge their JSON batches into bundles with a manifest.

Manifest counts and timestamps come from the page log; request settings come from the request table.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    parse_json,
    regexp_replace,
    struct,
    url_encode,
    when,
)

from entrymill.functions.columns import first_matching_label, is_true
from entrymill.functions.json_text import json_text
from entrymill.manifest import JSON_DATA_FILE, MANIFEST_NOTE, Manifest
from entrymill.operators.backlog import output_settings, search_settings
from entrymill.operators.batches import BATCH_KEY
from entrymill.operators.counts import (
    AVAILABLE_COLUMN,
    EXPORTED_COLUMN,
    REACHED_LIMIT_COLUMN,
)
from entrymill.operators.project_files import allocate_bundle_names
from entrymill.operators.runs import compute_run_progress, summarize_runs
from entrymill.operators.skew import skew_aware_join
from entrymill.plans.merge import spool_json_batches
from entrymill.request import DEFAULT_MAX_ENTRIES
from entrymill.sinks.bundles import require_existing_folder
from entrymill.sinks.stitching import group_segments, stitch_files
from entrymill.sources.stitched import SegmentedFiles
from entrymill.storage import Location, PathLike, scratch_folder
from entrymill.task_files import TaskFileSystem

_RUN_SUMMARY_FIELDS = (
    EXPORTED_COLUMN,
    AVAILABLE_COLUMN,
    REACHED_LIMIT_COLUMN,
    "search_start_time",
    "search_end_time",
)


def zip_runs(
    files: DataFrame,
    requests: DataFrame,
    page_log: DataFrame,
    folder: PathLike,
    max_entries: int = DEFAULT_MAX_ENTRIES,
) -> SegmentedFiles:
    """Write each run's merged batch files and manifest to `<request_id>.zip` in a new folder.

    A run is skipped if any file is unreadable, or if its request is unknown or disables zip output.
    The manifest's exported count reflects the archive contents, even if the page log disagrees.
    """
    spark = files.sparkSession
    zip_requests = _prepare_requests(requests).filter("zipped")
    files_to_zip = skew_aware_join(
        files,
        zip_requests.select("request_id", "zipped"),
        ["request_id"],
        "page",
        "inner",
    )
    target = Location(spark, folder).create()
    with scratch_folder(spark) as scratch:
        runs = (
            group_segments(spool_json_batches(files_to_zip, scratch))
            .filter(isnull("first_missing"))
            .join(zip_requests, "request_id")
            .join(summarize_runs(page_log, max_entries), "request_id", "left")
            .withColumn(EXPORTED_COLUMN, col("n_items"))
            .withColumn(AVAILABLE_COLUMN, coalesce(AVAILABLE_COLUMN, EXPORTED_COLUMN))
            .withColumn("name", format_string("%d.zip", "request_id"))
            .withColumn(
                "manifest", _build_manifest_json(lit(None).cast("string"), max_entries)
            )
        )
        return stitch_files(runs, scratch, target)


def publish_runs(
    files: DataFrame,
    requests: DataFrame,
    page_log: DataFrame,
    project_files: DataFrame,
    projects: PathLike,
    max_entries: int = DEFAULT_MAX_ENTRIES,
) -> SegmentedFiles:
    """Publish a bundle for every run that has batch files and whose request specifies a project.

    A run succeeds if its page log is complete and every non-empty page has a readable file; those
    files are merged. Any other run gets a manifest-only error bundle with the failure reason.
    Bundles are zipped unless the request disables it, and are written to `<projects>/<upload_id>`
    (id percent-encoded) under the first name not already in the `project_files` listing. If that
    listing is stale and an allocated name already exists, nothing is written.
    """
    spark = files.sparkSession
    root = require_existing_folder(files.sparkSession, projects)
    with scratch_folder(spark) as scratch:
        logged_runs = scratch.stage(
            _get_logged_runs(files, requests, page_log, max_entries), "runs"
        )
        non_empty_pages = (
            page_log.filter(col(EXPORTED_COLUMN) > 0).select(BATCH_KEY).distinct()
        )
        finished_runs = logged_runs.filter("is_finished").select("request_id", "zipped")
        expected_pages = skew_aware_join(
            non_empty_pages,
            finished_runs,
            ["request_id"],
            "page",
            "inner",
            keys_like=page_log,
        )
        merged = group_segments(
            spool_json_batches(expected_pages.join(files, BATCH_KEY, "left"), scratch)
        )

        validated_runs = logged_runs.join(merged, "request_id", "left").withColumn(
            "error", _build_failure_reason()
        )
        runs = scratch.stage(validated_runs, "judged")
        succeeded = isnull("error")
        start_time = when(succeeded, col("search_start_time")).alias(
            "search_start_time"
        )
        name_requests = runs.select("request_id", "upload_id", "zipped", start_time)
        bundle_names = allocate_bundle_names(name_requests, project_files)
        path = concat_ws("/", _encode_folder_name(col("upload_id")), "bundle_name")
        paths = scratch.stage(
            bundle_names.select("request_id", path.alias("name")), "names"
        )
        _require_paths_absent(paths, root)

        content_columns = {
            "segments": when(succeeded, coalesce("segments", array())),
            "manifest": _build_manifest_json(col("error"), max_entries),
        }
        return stitch_files(
            runs.join(paths, "request_id").withColumns(content_columns), scratch, root
        )


def _prepare_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and derive the `zipped` flag and the manifest's `user_input`."""
    user_input = struct(
        "upload_id",
        "user_id",
        search_settings().alias("search_settings"),
        output_settings().alias("output_settings"),
    )
    return requests.select(
        "request_id",
        "upload_id",
        output_settings()["zip_output"].alias("zipped"),
        user_input.alias("user_input"),
    ).dropDuplicates(["request_id"])


def _get_logged_runs(
    files: DataFrame, requests: DataFrame, page_log: DataFrame, max_entries: int
) -> DataFrame:
    is_finished = (col("state") == "finished") & (col("n_pages") == col("last_page"))
    progress = compute_run_progress(page_log, max_entries).withColumn(
        "is_finished", is_finished
    )
    return (
        _prepare_requests(requests)
        .filter(isnotnull("upload_id"))
        .join(files.select("request_id").distinct(), "request_id")
        .join(summarize_runs(page_log, max_entries), "request_id", "left")
        .join(progress.select("request_id", "is_finished"), "request_id", "left")
    )


def _build_failure_reason() -> Column:
    unfinished_reason = first_matching_label(
        [("The page log has a gap or no end", ~is_true(col("is_finished")))]
    )
    missing_page = col("first_missing").cast("string")
    return coalesce(
        unfinished_reason,
        concat(lit("There is no readable file for page "), missing_page),
    )


def _encode_folder_name(upload_id: Column) -> Column:
    """Encode an upload id as a unique path segment that is never `.`, `..` or empty."""
    encoded = regexp_replace(url_encode(upload_id), r"^\.", "%2E")
    return coalesce(nullif(encoded, lit("")), lit("%"))


def _require_paths_absent(paths: DataFrame, root: Location) -> None:
    task_fs = TaskFileSystem.of(root.spark)
    uri = root.uri

    def filter_existing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_infos = task_fs.folder(uri).get_file_info(batch["name"].to_pylist())
            yield batch.filter(
                [info.type != fs.FileType.NotFound for info in file_infos]
            )

    if (
        conflict := paths.select("name")
        .mapInArrow(filter_existing, "name string")
        .first()
    ):
        raise FileExistsError(
            f"{conflict.name} exists in {root}, although the listing lacks it"
        )


def _build_manifest_json(error: Column, max_entries: int) -> Column:
    """Build a run's `metadata.json`. Failed runs get the default counts and timestamps."""

    def value_or_default(value: Column, name: str) -> Column:
        return coalesce(
            when(error.isNull(), value), lit(getattr(Manifest, name))
        ).alias(name)

    data = struct(
        *(value_or_default(col(name), name) for name in _RUN_SUMMARY_FIELDS),
        "user_input",
        error.alias("error_info"),
        lit(max_entries).alias("max_entries"),
        value_or_default(lit(JSON_DATA_FILE), "data_file"),
    )
    schema = parse_json(lit(json.dumps(Manifest.json_schema()))).alias("schema")
    return json_text(
        struct(lit(MANIFEST_NOTE).alias("note"), data.alias("data"), schema)
    )
