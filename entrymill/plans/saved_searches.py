"""Batch execution of saved searches, so that they share scans of the collection.

A saved search is a row with `search_id`, `user_id` and the search and output settings as columns.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from entrymill.errors import ExportFailed, InvalidRequest
from entrymill.functions.columns import any_of, column, is_true
from entrymill.functions.nested import (
    conform_to_schema,
    conform_value,
    iter_value_paths,
)
from entrymill.functions.times import utc_now
from entrymill.manifest import Manifest
from entrymill.operators.changes import changes_to_entries, get_latest_rows
from entrymill.operators.ordering import KeyOrder
from entrymill.operators.shape import select_fields, selected_schema
from entrymill.plans.export import ExportRun, publish_failure
from entrymill.plans.search import build_search_condition
from entrymill.request import (
    DeploymentSettings,
    ExportRequest,
    OutputSettings,
    SearchSettings,
)
from entrymill.schemas import KEY
from entrymill.session import cached, in_groups, run_concurrently
from entrymill.sinks.bundles import require_existing_folder
from entrymill.sources.bundles import Bundle
from entrymill.sources.datasets import read_dataset
from entrymill.sources.entries import Source, scan_entries
from entrymill.storage import Location, PathLike, checkpoint_dataframe, scratch_folder

log = logging.getLogger(__name__)

DEFAULT_SEARCHES_PER_SCAN = 1000


@dataclass(frozen=True)
class SavedSearches:
    """Saved searches validated against a schema.

    Each `search_id` maps to a filter condition and the schema of its selected fields, or to an error.
    """

    rows: dict[int, Row]
    conditions: dict[int, Column]
    chosen: dict[int, StructType]
    errors: dict[int, InvalidRequest]

    @classmethod
    def in_groups(
        cls,
        searches: DataFrame,
        schema: StructType,
        group_size: int = DEFAULT_SEARCHES_PER_SCAN,
    ) -> Iterator[SavedSearches]:
        """Split the searches into groups that can share a query plan. Yields at least one group."""
        groups = in_groups(searches.toLocalIterator(), group_size)
        yield cls.check(next(groups, []), schema)
        yield from (cls.check(rows, schema) for rows in groups)

    @classmethod
    def check(cls, rows: list[Row], schema: StructType) -> SavedSearches:
        """Compile each search to a filter condition, logging and recording validation errors."""
        conditions, selected_schemas, errors = {}, {}, {}
        for row in rows:
            try:
                OutputSettings(**_extract_settings(row, OutputSettings))
                search = SearchSettings(**_extract_settings(row, SearchSettings))
                conditions[row.search_id] = build_search_condition(
                    row.user_id, search, schema
                )
                patterns = search.required_include, search.required_exclude
                selected_schemas[row.search_id] = selected_schema(schema, *patterns)
            except InvalidRequest as error:
                log.warning("Saved search %s is invalid: %s", row.search_id, error)
                errors[row.search_id] = error
        return cls(
            {row.search_id: row for row in rows}, conditions, selected_schemas, errors
        )

    def matches(self, entries: DataFrame) -> DataFrame:
        """Return one row per valid search and matching entry, using a single scan."""
        pairs = entries.select(
            explode(_build_matching_ids(self.conditions)).alias("search_id"), KEY
        )
        return pairs.filter(col("search_id").isNotNull())

    def stage(
        self, entries: DataFrame, cutoff_keys: dict[int, str], folder: Location
    ) -> DataFrame:
        """Stage each search's matches up to its cutoff key, if any, partitioned by `search_id`.

        Only fields selected by at least one search are written.
        """
        capped_conditions = {
            search_id: (col(KEY) <= key) & self.conditions[search_id]
            for search_id, key in cutoff_keys.items()
        }
        conditions = self.conditions | capped_conditions
        matched = entries.filter(any_of(conditions.values()))
        tagged = matched.withColumn(
            "search_id", explode(array_compact(_build_matching_ids(conditions)))
        )
        paths = {
            path for schema in self.chosen.values() for path in iter_value_paths(schema)
        }
        projected = select_fields(
            tagged, exclude=["*"], always={KEY, "search_id", *paths}
        )
        projected.write.partitionBy("search_id").parquet(folder.uri)
        return read_dataset(folder, "parquet", projected.schema)

    def pending_changes(self, entries: DataFrame, changes: DataFrame) -> DataFrame:
        """Count the added, removed and changed entries for each search affected by a change feed.

        Only entries in the feed are evaluated, before and after the change, for all searches at
        once. An entry counts as changed only if a field that the search exports differs.
        """
        latest_changes = checkpoint_dataframe(
            get_latest_rows(changes_to_entries(changes))
        )
        state = struct(
            _build_matching_ids(self.conditions).alias("ids"),
            *map(column, entries.columns),
        )
        before = entries.join(latest_changes, KEY, "semi").select(
            KEY, state.alias("before")
        )
        after = latest_changes.filter(~col("deleted")).select(KEY, state.alias("after"))
        versions = col("before"), col("after")

        def has_changed(schema: StructType) -> Column:
            old, new = (
                conform_value(version, before.schema["before"].dataType, schema)
                for version in versions
            )
            return ~old.eqNullSafe(new)

        changed_by_schema = {
            schema: has_changed(schema) for schema in set(self.chosen.values())
        }
        changed_ids = _build_matching_ids(
            {sid: changed_by_schema[schema] for sid, schema in self.chosen.items()}
        )
        old_ids, new_ids = (coalesce(version["ids"], array()) for version in versions)
        search_id = col("search_id")
        was_match, is_match, is_changed = (
            is_true(array_contains(ids, search_id))
            for ids in (old_ids, new_ids, "changed")
        )
        return (
            before.join(after, KEY, "full")
            .withColumn("changed", changed_ids)
            .withColumn(
                "search_id", explode(array_compact(array_union(old_ids, new_ids)))
            )
            .filter((was_match != is_match) | is_changed)
            .groupBy("search_id")
            .agg(
                count_if(~was_match).alias("n_added"),
                count_if(~is_match).alias("n_removed"),
                count_if(was_match & is_match).alias("n_changed"),
            )
        )


def write_invalid_search_report(
    groups: Iterable[SavedSearches], file: Location
) -> None:
    """Write the invalid searches and their error messages to a JSON file."""
    errors = (pair for group in groups for pair in group.errors.items())
    report = [
        {"search_id": search_id, "reason": str(error)} for search_id, error in errors
    ]
    file.write_text(json.dumps(report, indent=2) + "\n")


def export_saved_searches(
    spark: SparkSession,
    source: Source,
    searches: DataFrame,
    destination: PathLike,
    deployment: DeploymentSettings | None = None,
    searches_per_scan: int = DEFAULT_SEARCHES_PER_SCAN,
) -> dict[int, Bundle]:
    """Publish one bundle per saved search to a project folder; failed searches get an error bundle.

    Full entries are read once per `searches_per_scan` searches. Match counts and cutoff keys come
    from column-pruned scans, and each bundle is built from its partition of a shared staged dataset.
    """
    project = require_existing_folder(spark, destination)
    deployment = deployment or DeploymentSettings.from_session(spark)
    entries = scan_entries(spark, source)
    bundles = {}
    for group in SavedSearches.in_groups(searches, entries.schema, searches_per_scan):
        bundles |= _export_group(entries, group, project, deployment)
    return bundles


def _export_group(
    entries: DataFrame,
    searches: SavedSearches,
    project: Location,
    deployment: DeploymentSettings,
) -> dict[int, Bundle]:
    spark = entries.sparkSession
    match_counts, cutoff_keys = _compute_counts_and_cutoffs(
        searches.matches(entries), deployment.max_entries
    )
    with scratch_folder(spark) as scratch:
        staged = searches.stage(entries, cutoff_keys, scratch / "entries")

        def export_search(search_id: int) -> Bundle:
            settings = _build_request_settings(searches.rows[search_id], project)
            details = {"search_id": search_id}
            if search_id in searches.errors:
                manifest = Manifest(
                    search_start_time=utc_now(), user_input=settings, details=details
                )
                return publish_failure(project, manifest, searches.errors[search_id])
            run = ExportRun(
                spark, ExportRequest.from_dict(settings), project.parent, deployment
            )
            run.note(
                num_entries_available=match_counts.get(search_id, 0), details=details
            )
            matches = staged.filter(col("search_id") == search_id)
            return _publish(run, conform_to_schema(matches, searches.chosen[search_id]))

        search_ids = sorted(searches.rows)
        return dict(zip(search_ids, run_concurrently(spark, export_search, search_ids)))


def _publish(run: ExportRun, df: DataFrame) -> Bundle:
    """Publish one search's entries. On failure, return its error bundle so other searches continue."""
    n_matches = run.manifest.num_entries_available
    try:
        with run:
            return run.publish(
                df, min(n_matches, run.deployment.max_entries or n_matches)
            )
    except ExportFailed as failure:
        return Bundle(run.spark, failure.bundle)


def _extract_settings(row: Row, settings_cls: type) -> dict:
    return {field.name: row[field.name] for field in fields(settings_cls)}


def _build_request_settings(row: Row, project: Location) -> dict:
    return {
        "upload_id": project.name,
        "user_id": row.user_id,
        "search_settings": _extract_settings(row, SearchSettings),
        "output_settings": _extract_settings(row, OutputSettings),
    }


def _build_matching_ids(conditions: dict[int, Column]) -> Column:
    """Build an array with one element per condition: its search id if true, otherwise null."""
    ids = [when(condition, search_id) for search_id, condition in conditions.items()]
    return array(ids).cast("array<bigint>")


def _compute_counts_and_cutoffs(
    matches: DataFrame, limit: int | None
) -> tuple[dict[int, int], dict[int, str]]:
    """Return each search's match count and, for searches over the limit, the last key to keep."""
    with cached(matches.select(struct("search_id", KEY).alias("pair"))) as pairs:
        match_counts = dict(sorted(pairs.groupBy("pair.search_id").count().collect()))
        # Sorted by search id and key, a search's cutoff is `limit` rows after the previous search ends.
        *offsets, total = accumulate(match_counts.values(), initial=0)
        offsets_and_counts = zip(offsets, match_counts.values())
        cutoff_ranks = [
            offset + limit
            for offset, count in offsets_and_counts
            if limit and count > limit
        ]
        return match_counts, dict(KeyOrder(pairs, "pair", total).keys_at(cutoff_ranks))
