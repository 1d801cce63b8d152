"""The standard export and the run context shared by all other export types."""

from __future__ import annotations

import logging
import traceback
from dataclasses import replace
from types import TracebackType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from entrymill.errors import ExportFailed, InvalidRequest
from entrymill.functions.times import utc_now
from entrymill.manifest import ERROR_BUNDLE, Kind, Manifest, bundle_name
from entrymill.operators.citations import with_cited
from entrymill.operators.paging import limit_and_count
from entrymill.operators.scopes import filter_by_scope
from entrymill.plans.search import select_search_fields, find_matches, scan_for_search
from entrymill.request import NO_LIMIT, DeploymentSettings, ExportRequest
from entrymill.sinks.bundles import (
    require_existing_folder,
    create_bundle_folder,
    publish_dataset,
    finalize_bundle,
)
from entrymill.sinks.datasets import repartition_for_output
from entrymill.sources.bundles import Bundle
from entrymill.sources.entries import Source, scan_entries
from entrymill.storage import Location, PathLike, scratch_folder

log = logging.getLogger(__name__)


def export_entries(
    spark: SparkSession,
    source: Source,
    request: ExportRequest,
    projects: PathLike,
    deployment: DeploymentSettings | None = None,
) -> Bundle:
    """Search the source and publish the result in the folder `<projects>/<request.upload_id>`.

    Raises `DestinationNotFound` if that folder is missing. Any later error leaves only an error
    manifest there and raises `ExportFailed`.
    """
    with ExportRun(spark, request, projects, deployment) as run:
        return run.publish_first(run.matches(source))


def replay_export(
    spark: SparkSession, source: Source, previous_bundle: Bundle, projects: PathLike
) -> Bundle:
    """Rerun a bundle's request with its original entry limit and publish a new bundle."""
    if previous_bundle.manifest.kind != Kind.SEARCH:
        raise InvalidRequest(
            f"The request alone does not describe the data in {previous_bundle.name}"
        )
    deployment = DeploymentSettings(previous_bundle.manifest.max_entries)
    return export_entries(spark, source, previous_bundle.request, projects, deployment)


def export_with_citations(
    spark: SparkSession, source: Source, request: ExportRequest, projects: PathLike
) -> Bundle:
    """Export the matches and all directly or transitively cited entries visible to the user.

    Adds a `depth` column with the length of the shortest citation path from a match. No entry
    limit applies, because truncating the result would leave dangling citations.
    """
    with ExportRun(spark, request, projects, NO_LIMIT) as run, scratch_folder(
        spark
    ) as scratch:
        entries = scan_entries(spark, source)
        visible_df = filter_by_scope(entries, "visible", request.user_id)
        reachable_df = with_cited(visible_df, run.matches(entries), scratch)
        output_df = select_search_fields(
            reachable_df, request.search_settings, also=["depth"]
        )
        return run.publish(output_df, kind=Kind.WITH_CITED)


class ExportRun:
    """The state of a single export run: its destination, limits and in-progress manifest.

    When used as a context manager, an exception in the block publishes an error bundle and is
    re-raised as `ExportFailed`.
    """

    def __init__(
        self,
        spark: SparkSession,
        request: ExportRequest,
        projects: PathLike,
        deployment: DeploymentSettings | None = None,
    ):
        self.spark = spark
        self.request = request
        self.output = request.output_settings
        self.deployment = deployment or DeploymentSettings.from_session(spark)
        self.destination = require_existing_folder(
            spark, Location(spark, projects) / request.upload_id
        )
        self.manifest = Manifest(
            search_start_time=utc_now(),
            user_input=request.to_dict(),
            max_entries=self.deployment.max_entries,
        )

    def __enter__(self) -> ExportRun:
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        exc_value: BaseException | None,
        exc_traceback: TracebackType | None,
    ) -> None:
        if isinstance(exc_value, Exception):
            error_bundle = publish_failure(self.destination, self.manifest, exc_value)
            raise ExportFailed(error_bundle.location.uri) from exc_value

    @property
    def bundle_name(self) -> str:
        """The preferred name for this run's bundle, derived from its start time."""
        return bundle_name(self.manifest.search_start_time)

    def note(self, **manifest_fields: Any) -> None:
        """Update manifest fields. They also appear in the error manifest if the run fails later."""
        self.manifest = replace(self.manifest, **manifest_fields)

    def matches(self, source: Source) -> DataFrame:
        """Return all entries that match the request, projected to the selected fields."""
        search = self.request.search_settings
        return find_matches(
            scan_for_search(self.spark, source, search), self.request.user_id, search
        )

    def first(self, matches: DataFrame) -> tuple[DataFrame, int]:
        """Record the total match count and return the rows within the limit and their count."""
        limit = self.deployment.max_entries
        limited_df, n_available = (
            limit_and_count(matches, limit) if limit else (matches, matches.count())
        )
        self.note(num_entries_available=n_available)
        return limited_df, min(n_available, limit or n_available)

    def publish_first(self, matches: DataFrame) -> Bundle:
        """Publish the matches up to the limit, skipping the separate count if there is no limit."""
        if self.deployment.max_entries is None:
            return self.publish(matches)
        return self.publish(*self.first(matches))

    def publish(
        self,
        df: DataFrame,
        n_rows: int | None = None,
        suffix: str = "",
        **manifest_overrides: Any,
    ) -> Bundle:
        """Publish all rows of `df`. `manifest_overrides` apply to this bundle only."""
        bundle = publish_dataset(
            repartition_for_output(df, self.deployment, n_rows),
            self.destination,
            self.bundle_name + suffix,
            replace(self.manifest, **manifest_overrides),
            self.output,
        )
        log.info("Published %s", bundle.location)
        return bundle


def publish_failure(
    destination: Location, manifest: Manifest, error: Exception
) -> Bundle:
    """Publish a bundle that contains only a manifest with the request and the error."""
    error_info = "".join(traceback.format_exception(error))
    with create_bundle_folder(destination, ERROR_BUNDLE) as folder:
        log.warning("Export failed, see %s: %s", folder, error)
        return finalize_bundle(
            folder, replace(manifest, search_end_time=utc_now(), error_info=error_info)
        )
