"""Publish data and its manifest as a uniquely named bundle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import replace
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from entrymill.errors import DestinationNotFound
from entrymill.functions.nested import flatten_schema
from entrymill.functions.times import utc_now
from entrymill.manifest import DATA_PREFIX, MANIFEST_FILE, Kind, Manifest
from entrymill.request import OutputSettings
from entrymill.sinks.datasets import write_dataset
from entrymill.sources.bundles import Bundle
from entrymill.storage import Location, OwnedFolder, PathLike, discarded_on_error


def publish_dataset(
    entries_df: DataFrame,
    destination: PathLike,
    name: str,
    manifest: Manifest | None = None,
    output: OutputSettings = OutputSettings(),
) -> Bundle:
    """Write entries and then their manifest into a new bundle in an existing folder.

    On a name collision, the lowest available numeric suffix is appended. The manifest's counts,
    end time, data location and schema are populated from the write.
    """
    manifest = manifest or Manifest(search_start_time=utc_now(), kind=Kind.DATASET)
    with create_bundle_folder(
        require_existing_folder(entries_df.sparkSession, destination), name
    ) as folder:
        n_written = write_dataset(entries_df, get_data_folder(folder, output), output)
        return finalize_bundle(
            folder, with_data_stats(manifest, entries_df, output, n_written)
        )


def require_existing_folder(spark: SparkSession, destination: PathLike) -> Location:
    """Return the destination folder, raising `DestinationNotFound` rather than creating it."""
    folder = Location(spark, destination)
    if not folder.is_folder():
        raise DestinationNotFound(f"The destination {folder} does not exist")
    return folder


def create_bundle_folder(
    destination: Location, name: str
) -> AbstractContextManager[OwnedFolder]:
    """Reserve the first available folder of `name`, `name(1)`, ...; delete it if the block fails."""
    claim_attempts = (
        (destination / candidate).claim() for candidate in _iter_candidate_names(name)
    )
    return discarded_on_error(
        next(folder for folder in claim_attempts if folder is not None)
    )


def _iter_candidate_names(name: str) -> Iterator[str]:
    return chain([name], (f"{name}({counter})" for counter in count(1)))


def get_data_folder(bundle_dir: Location, output: OutputSettings) -> Location:
    """Return the location of a bundle's data files."""
    return bundle_dir / (DATA_PREFIX + output.output_file_type)


def with_data_stats(
    manifest: Manifest, entries_df: DataFrame, output: OutputSettings, n_written: int
) -> Manifest:
    """Return the manifest updated with the write's counts, end time, data location and schema."""
    n_available = max(manifest.num_entries_available, n_written)
    output_schema = (
        entries_df.schema
        if output.output_file_type == "json"
        else flatten_schema(entries_df.schema)
    )
    return replace(
        manifest,
        num_entries_exported=n_written,
        num_entries_available=n_available,
        reached_max_entries_limit=n_available > n_written,
        search_end_time=utc_now(),
        data_file=DATA_PREFIX + output.output_file_type,
        data_schema=output_schema.toNullable().toDDL(),
    )


def finalize_bundle(folder: Location, manifest: Manifest) -> Bundle:
    """Write the manifest, which marks the bundle as complete."""
    (folder / MANIFEST_FILE).write_text(manifest.to_json())
    return Bundle(folder.spark, folder)
