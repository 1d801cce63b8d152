"""Import a project's exported bundles into a single table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    max_by,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from entrymill.errors import EntrymillError
from entrymill.functions.nested import conform_to_schema, flatten_schema
from entrymill.manifest import MANIFEST_FILE
from entrymill.operators.shape import flatten_structs
from entrymill.request import FILE_TYPES
from entrymill.schemas import KEY
from entrymill.session import run_concurrently
from entrymill.sinks.bundles import require_existing_folder
from entrymill.sinks.datasets import write_parquet
from entrymill.sources.bundles import Bundle
from entrymill.sources.datasets import read_dataset
from entrymill.storage import Location, PathLike, scratch_folder

log = logging.getLogger(__name__)

ORIGINS = "origins"


@dataclass(frozen=True)
class ImportResult:
    """The combined table and the skip reason for each file or folder that was not imported."""

    rows: DataFrame
    skipped: dict[str, str]


def import_bundles(
    spark: SparkSession, destination: PathLike, schema: StructType, path: PathLike
) -> ImportResult:
    """Combine a project's complete folder bundles, of any format, into a new Parquet table.

    The table has one column per leaf field of the entry schema. Entries are deduplicated by key,
    keeping the row from the most recently started export. `origins` lists the start time, name and
    format of each bundle that contains the entry. If a bundle's row count does not match its
    manifest, the import fails and no table is created.
    """
    project = require_existing_folder(spark, destination)
    target = Location(spark, path)
    candidates = [Bundle(spark, project / name) for name in project.list_names()]
    skip_reasons = dict(
        zip(candidates, run_concurrently(spark, _get_skip_reason, candidates))
    )
    skipped = {bundle.name: reason for bundle, reason in skip_reasons.items() if reason}
    for name, reason in skipped.items():
        log.warning("Skipping %s: %s", name, reason)
    valid_bundles = [bundle for bundle in candidates if not skip_reasons[bundle]]

    bundle_dfs = [
        _with_origin(
            bundle.read(),
            schema,
            str(bundle.manifest.search_start_time),
            bundle.name,
            bundle.file_type,
        )
        for bundle in valid_bundles
    ]
    combined_df = (
        reduce(
            DataFrame.unionAll,
            bundle_dfs or [_with_origin(spark.range(0), schema, "", "", "")],
        )
        .groupBy(col("entry")[KEY])
        .agg(
            max_by("entry", "origin").alias("entry"),
            sort_array(collect_list("origin")).alias(ORIGINS),
        )
        .select("entry.*", ORIGINS)
    )
    with scratch_folder(spark, inside=target.parent) as scratch:
        staging_path = scratch / "table"
        write_parquet(combined_df, staging_path)
        _validate_row_counts(
            read_dataset(staging_path, "parquet", combined_df.schema), valid_bundles
        )
        staging_path.move_to(target)
    return ImportResult(read_dataset(target, "parquet", combined_df.schema), skipped)


def _get_skip_reason(bundle: Bundle) -> str | None:
    if not bundle.location.is_folder():
        return "not_a_folder"
    if not (bundle.location / MANIFEST_FILE).exists():
        return "no_manifest"
    try:
        manifest = bundle.manifest
    except (ValueError, KeyError, TypeError):
        return "unreadable"
    if manifest.error_info is not None:
        return "failed"
    return None if bundle.file_type in FILE_TYPES else "unreadable"


def _with_origin(df: DataFrame, schema: StructType, *origin_values: str) -> DataFrame:
    field_names = "started", "bundle", "file_type"
    origin_struct = struct(
        *(lit(value).alias(name) for name, value in zip(field_names, origin_values))
    )
    flattened_df = conform_to_schema(flatten_structs(df), flatten_schema(schema))
    return flattened_df.select(
        struct("*").alias("entry"), origin_struct.alias("origin")
    )


def _validate_row_counts(df: DataFrame, bundles: list[Bundle]) -> None:
    counts = dict(
        df.select(explode(f"{ORIGINS}.bundle")).groupBy("col").count().collect()
    )
    for bundle in bundles:
        actual = counts.get(bundle.name, 0)
        expected = bundle.manifest.num_entries_exported
        if actual != expected:
            raise EntrymillError(
                f"{bundle.name} has {actual} rows; its manifest says {expected}"
            )
