"""Exports that split one search across several bundles while reading full entries only once."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2

from entrymill.functions.nested import iter_leaves, select_leaves
from entrymill.manifest import Kind
from entrymill.operators.counts import count_non_null
from entrymill.operators.ordering import KeyRanges, key_order
from entrymill.operators.paging import between, count_pages
from entrymill.plans.export import ExportRun
from entrymill.plans.search import select_search_fields, build_search_condition
from entrymill.request import NO_LIMIT, DeploymentSettings, ExportRequest
from entrymill.schemas import KEY
from entrymill.session import in_groups, run_concurrently
from entrymill.sinks.bundles import (
    get_data_folder,
    create_bundle_folder,
    finalize_bundle,
    with_data_stats,
)
from entrymill.sinks.datasets import write_parquet
from entrymill.sources.bundles import Bundle
from entrymill.sources.entries import Source, scan_entries
from entrymill.storage import Location, PathLike, scratch_folder

DEFAULT_BUNDLES_PER_WAVE = 10_000

# Without a shuffle, every task writes one file per slice. Above this many slices, shuffling is cheaper.
MAX_SLICES_WITHOUT_SHUFFLE = 16

_PART_COLUMN = "bundle_part"
_VALUE_COLUMN = "_value"


def export_in_slices(
    spark: SparkSession,
    source: Source,
    request: ExportRequest,
    projects: PathLike,
    deployment: DeploymentSettings | None = None,
    bundles_per_wave: int = DEFAULT_BUNDLES_PER_WAVE,
) -> list[Bundle]:
    """Export all matches as consecutive bundles, each within the entry limit.

    Each manifest records the slice number and its exclusive start cursor; its available count
    excludes matches in earlier slices. An empty result produces no bundles. Slices are published
    in waves of up to `bundles_per_wave`, and each wave reads only its own key range.
    """
    with ExportRun(spark, request, projects, deployment) as run:
        matches = run.matches(source)
        with key_order(matches, KEY) as order:
            slice_size = run.deployment.max_entries or max(order.total, 1)
            bundles, cursors = [], [None]
            for wave in in_groups(
                range(count_pages(order.total, slice_size)), bundles_per_wave
            ):
                end_ranks = [
                    min((index + 1) * slice_size, order.total) for index in wave
                ]
                cursors = [cursors[-1], *order.keys_at(end_ranks)]
                remaining_counts = [order.total - index * slice_size for index in wave]
                bundles += _publish_wave(
                    run, matches, wave[0], cursors, remaining_counts
                )
            return bundles


def _publish_wave(
    run: ExportRun,
    matches: DataFrame,
    slice_offset: int,
    cursors: list,
    remaining_counts: list[int],
) -> list[Bundle]:
    """Publish the slices between consecutive cursors, given the remaining match count at each."""
    ranges = KeyRanges(matches.schema[KEY], cursors[1:-1])
    sliced = between(matches, cursors[0], cursors[-1]).withColumn(
        _PART_COLUMN, ranges.index
    )
    if len(remaining_counts) > MAX_SLICES_WITHOUT_SHUFFLE:
        sliced = sliced.hint("rebalance", _PART_COLUMN)

    with scratch_folder(run.spark, inside=run.destination) as scratch:
        # Parquet partitions are written in their final format, then just moved into their bundles.
        staging_folder = scratch / "parts"
        is_final_format = (
            run.output.output_file_type == "parquet" and not run.deployment.num_files
        )
        if is_final_format:
            write_parquet(sliced, staging_folder, partition_by=_PART_COLUMN)
        else:
            sliced.write.partitionBy(_PART_COLUMN).parquet(staging_folder.uri)

        def publish_slice(index: int) -> Bundle:
            slice_no = slice_offset + index + 1
            n_available = remaining_counts[index]
            n_rows = min(run.deployment.max_entries or n_available, n_available)
            suffix = f"_slice-{slice_no:05d}"
            details = {"slice_no": slice_no, "page_after_value": cursors[index]}
            manifest_fields = {
                "kind": Kind.PART,
                "num_entries_available": n_available,
                "details": details,
            }
            if not is_final_format:
                return run.publish(
                    _read_partition(staging_folder, index, matches),
                    n_rows,
                    suffix,
                    **manifest_fields,
                )
            with create_bundle_folder(
                run.destination, run.bundle_name + suffix
            ) as folder:
                (staging_folder / f"{_PART_COLUMN}={index}").move_to(
                    get_data_folder(folder, run.output)
                )
                manifest = replace(run.manifest, **manifest_fields)
                return finalize_bundle(
                    folder, with_data_stats(manifest, matches, run.output, n_rows)
                )

        return run_concurrently(run.spark, publish_slice, range(len(remaining_counts)))


def export_by_value(
    spark: SparkSession,
    source: Source,
    request: ExportRequest,
    projects: PathLike,
    field: str = "entry_type",
    bundles_per_wave: int = DEFAULT_BUNDLES_PER_WAVE,
) -> list[Bundle]:
    """Export one flat table per distinct value of a field, dropping each table's all-null columns.

    Null forms its own group, and no entry limit applies. Bundle names contain a sanitized form of
    the value; the exact value is stored in the manifest.
    """
    with ExportRun(spark, request, projects, NO_LIMIT) as run, scratch_folder(
        spark
    ) as scratch:
        entries = scan_entries(spark, source)
        search = request.search_settings
        matches = entries.filter(
            build_search_condition(request.user_id, search, entries.schema)
        )
        labelled = matches.withColumn(_VALUE_COLUMN, col(field).cast("string"))
        projected = select_search_fields(labelled, search, also=[_VALUE_COLUMN])

        # Partition by hash, since file systems handle case, slashes and long names differently.
        digest = coalesce(sha2(_VALUE_COLUMN, 256), lit("null"))
        staging_folder = scratch / "parts"
        projected.withColumn(_PART_COLUMN, digest).write.partitionBy(
            _PART_COLUMN
        ).parquet(staging_folder.uri)
        staged = spark.read.schema(projected.schema).parquet(
            staging_folder.pattern, recursiveFileLookup=True
        )
        non_null_counts = count_non_null(staged, _VALUE_COLUMN).withColumn(
            _PART_COLUMN, digest
        )

        def publish_group(group: Row) -> Bundle:
            value = group[_VALUE_COLUMN]
            partition_df = _read_partition(
                staging_folder, group[_PART_COLUMN], projected.drop(_VALUE_COLUMN)
            )
            populated_leaves = [
                leaf
                for leaf in iter_leaves(partition_df.schema)
                if group.filled[leaf.name]
            ]
            flattened = select_leaves(
                partition_df, ((leaf.name, leaf) for leaf in populated_leaves)
            )
            slug = re.sub(r"[^A-Za-z0-9]+", "-", str(value))[:40]
            return run.publish(
                flattened, suffix=f"_{slug}", kind=Kind.PART, details={field: value}
            )

        waves = in_groups(non_null_counts.toLocalIterator(), bundles_per_wave)
        return [
            bundle
            for wave in waves
            for bundle in run_concurrently(spark, publish_group, wave)
        ]


def _read_partition(
    folder: Location, partition_value: int | str, reference_df: DataFrame
) -> DataFrame:
    return folder.spark.read.schema(reference_df.schema).parquet(
        (folder / f"{_PART_COLUMN}={partition_value}").pattern
    )
