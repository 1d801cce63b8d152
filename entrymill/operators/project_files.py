"""Operators on the file listing of all projects (`upload_id`, `path` and other columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    instr,
    lit,
    octet_length,
    regexp_extract,
    substr,
    substring_index,
    translate,
    when,
)

from entrymill.functions.columns import first_matching_label, is_true
from entrymill.functions.json_text import (
    as_boolean,
    as_long,
    as_text,
    is_missing_or_null,
    value_at,
)
from entrymill.manifest import BUNDLE_PREFIX, DATA_PREFIX, ERROR_BUNDLE, MANIFEST_FILE
from entrymill.operators.backlog import output_settings
from entrymill.operators.counts import (
    AVAILABLE_COLUMN,
    EXPORTED_COLUMN,
    REACHED_LIMIT_COLUMN,
)
from entrymill.operators.ordering import with_running_totals, with_group_rank
from entrymill.operators.paging import get_block_index
from entrymill.operators.raw import with_parsed
from entrymill.operators.runs import compute_run_progress
from entrymill.storage import checkpoint_dataframe

SLOTS_PER_BLOCK = 16_384

# Captures a bundle name's base, optional counter and optional extension.
_BUNDLE_NAME_PATTERN = r"(?s)^(.*?)(?:\(([1-9][0-9]{0,17})\))?(\.zip)?\z"

# Requested names can collide only if all of these columns match.
_NAME_COLLISION_KEY = ["upload_id", "base_name", "extension"]

# Maps each catalog column's path under the manifest's `data` to its converter.
_CATALOG_FIELDS = {
    (EXPORTED_COLUMN,): as_long,
    (AVAILABLE_COLUMN,): as_long,
    (REACHED_LIMIT_COLUMN,): as_boolean,
    ("user_input", "user_id"): as_text,
    ("user_input", "output_settings", "output_file_type"): as_text,
}


def build_manifest_catalog(files: DataFrame) -> DataFrame:
    """Return one row per folder bundle, with its size, manifest fields and `status`.

    The status is `no_manifest`, `unreadable`, `failed`, `no_data` or `complete`.
    """
    path, parsed = col("path"), col("parsed")
    relative_path = substr(path, instr(path, "/") + 1)
    bundle_files_df = files.filter(
        path.startswith(BUNDLE_PREFIX) & path.contains("/")
    ).withColumn("doc", when(relative_path == MANIFEST_FILE, col("content")))
    status_rules = [
        ("no_manifest", ~bool_or(relative_path == MANIFEST_FILE)),
        ("unreadable", ~bool_or(parsed.isNotNull())),
        (
            "failed",
            bool_or(~is_missing_or_null(value_at(parsed, ("data", "error_info")))),
        ),
        ("no_data", ~bool_or(relative_path.startswith(DATA_PREFIX))),
    ]
    return (
        with_parsed(bundle_files_df)
        .groupBy("upload_id", substring_index(path, "/", 1).alias("bundle_name"))
        .agg(
            first_matching_label(status_rules, "complete").alias("status"),
            F.sum("size_bytes").alias("total_bytes"),
            *(
                F.max(convert(value_at(parsed, ("data", *field_path)))).alias(
                    field_path[-1]
                )
                for field_path, convert in _CATALOG_FIELDS.items()
            ),
        )
    )


def assign_bundle_names(
    requests: DataFrame, page_log: DataFrame, files: DataFrame
) -> DataFrame:
    """Apply `allocate_bundle_names` to all requests, using the start times from the page log."""
    return allocate_bundle_names(_get_started_runs(requests, page_log), files)


def allocate_bundle_names(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Assign each run the first of `name`, `name(1)`, ... that is unused in its project.

    `runs` has the columns `request_id`, `upload_id`, `zipped` and `search_start_time`. A run with
    a null start time gets the error bundle name.

    Lower request ids take priority. Counters are computed directly rather than by probing: among
    colliding requests, the one with 0-based rank k gets the free counter with k free counters below
    it. That is k plus a running total: the number of used counters with at most k free ones below.
    """
    number = col("number")
    is_request = col("is_request")
    names_df = checkpoint_dataframe(
        _get_requested_names(runs).unionByName(_get_existing_names(files))
    )

    n_preceding = col("rank") - 1
    n_free_below = when(is_request, n_preceding).otherwise(number - n_preceding)
    slots_df = checkpoint_dataframe(
        with_group_rank(names_df, [*_NAME_COLLISION_KEY, "is_request"], "number")
        .groupBy(*_NAME_COLLISION_KEY, n_free_below.alias("free_below"))
        .agg(
            F.max(when(is_request, number)).alias("request_id"),
            count_if(~is_request).alias("n_taken"),
        )
    )

    block = get_block_index(col("free_below"), SLOTS_PER_BLOCK)
    counter = col("free_below") + col("running_total")
    suffix = when(counter > 0, concat(lit("("), counter.cast("string"), lit(")")))
    bundle_name = concat_ws("", "base_name", suffix, "extension").alias("bundle_name")
    return (
        with_running_totals(
            slots_df, _NAME_COLLISION_KEY, col("free_below"), col("n_taken"), block
        )
        .filter(col("request_id").isNotNull())
        .select("request_id", "upload_id", "base_name", bundle_name)
    )


def leftover_batches(
    batches: DataFrame, requests: DataFrame, page_log: DataFrame, files: DataFrame
) -> DataFrame:
    """Report the storage used by each run's batch files and whether they are safe to delete.

    They are safe to delete if the run's `state` is `finished` and its project has a finished bundle
    with the run's name: a folder that `build_manifest_catalog` marks `complete`, or a non-empty
    zip file. The state is null for a run without log records. No files are deleted.
    """
    sizes_df = batches.groupBy("request_id").agg(
        count("*").alias("n_files"),
        coalesce(F.sum(octet_length("content")), lit(0)).alias("n_bytes"),
    )
    # Runs share a name only if they start in the same microsecond, or if they never started.
    started_df = _get_requested_names(
        _get_started_runs(requests, page_log).dropna(subset="search_start_time")
    )
    finished_df = (
        _get_existing_names(_get_finished_bundles(files))
        .select(_NAME_COLLISION_KEY)
        .distinct()
    )
    published_df = started_df.join(finished_df, _NAME_COLLISION_KEY, "semi")
    published_ids_df = published_df.select(
        col("number").alias("request_id"), lit(True).alias("found")
    )
    has_bundle = is_true(col("found"))
    return (
        sizes_df.join(
            compute_run_progress(page_log).select("request_id", "state"),
            "request_id",
            "left",
        )
        .join(published_ids_df, "request_id", "left")
        .withColumn("has_bundle", has_bundle)
        .withColumn("can_be_cleared", has_bundle & is_true(col("state") == "finished"))
        .drop("found")
    )


def _get_finished_bundles(files: DataFrame) -> DataFrame:
    """Return complete bundles' `upload_id` and `path`. A zip is named only once fully written."""
    zips_df = files.filter(
        col("path").rlike(r"^[^/]*\.zip\z") & (col("size_bytes") > 0)
    )
    folders_df = build_manifest_catalog(files).filter(col("status") == "complete")
    return zips_df.select("upload_id", "path").unionAll(
        folders_df.select("upload_id", "bundle_name")
    )


def _get_started_runs(requests: DataFrame, page_log: DataFrame) -> DataFrame:
    first_pages = page_log.filter(col("page") == 1).groupBy("request_id")
    start_times_df = first_pages.agg(
        F.max("search_start_time").alias("search_start_time")
    )
    return (
        requests.filter(col("upload_id").isNotNull())
        .select(
            "request_id", "upload_id", output_settings()["zip_output"].alias("zipped")
        )
        .dropDuplicates(["request_id"])
        .join(start_times_df, "request_id", "left")
    )


def _get_requested_names(runs: DataFrame) -> DataFrame:
    """Return each run's requested bundle name; `number` is its request id."""
    timestamped_name = concat(
        lit(BUNDLE_PREFIX), translate("search_start_time", ":", "-")
    )
    return runs.select(
        "upload_id",
        coalesce(timestamped_name, lit(ERROR_BUNDLE)).alias("base_name"),
        when(col("zipped"), ".zip").otherwise("").alias("extension"),
        col("request_id").alias("number"),
        lit(True).alias("is_request"),
    )


def _get_existing_names(files: DataFrame) -> DataFrame:
    """Return the top-level bundle names in use; `number` is the counter, or 0 if there is none."""
    name = substring_index("path", "/", 1)
    base, counter, extension = (
        regexp_extract(name, _BUNDLE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        files.filter(col("path").startswith(BUNDLE_PREFIX))
        .select(
            "upload_id",
            base.alias("base_name"),
            extension.alias("extension"),
            concat(lit("0"), counter).cast("bigint").alias("number"),
            lit(False).alias("is_request"),
        )
        .distinct()
    )
