"""Tests for exports that span multiple bundles, attempts or runs."""

import re
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from entrymill import (
    NO_LIMIT,
    DeploymentSettings,
    ExportFailed,
    InvalidRequest,
    export_entries,
    schemas,
)
from entrymill.operators import citations
from entrymill.operators.changes import apply_changes, diff_tables
from entrymill.plans import resumable
from entrymill.plans.export import export_with_citations, replay_export
from entrymill.plans.incremental import IncrementalExport
from entrymill.plans.refresh import export_snapshot, refresh_export
from entrymill.plans.resumable import ResumableExport
from entrymill.plans.saved_searches import SavedSearches, export_saved_searches
from entrymill.plans.split_export import export_by_value, export_in_slices
from entrymill.request import FILE_TYPES
from entrymill.storage import Location
from tests import brute_force
from tests.expectations import make_table_loader
from tests.helpers import (
    list_data_files,
    make_df,
    make_request,
    get_executed_plan,
    values,
)

FIELDS = ["entry_name", "created_at", "data.results"]


@pytest.fixture(scope="module")
def changes(spark, awkward_dir):
    return spark.read.parquet(str(awkward_dir / "entry_changes.parquet"))


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in list_data_files(folder)}


def collect_bundle_rows(bundle):
    return sorted(bundle.read().drop("change_id").collect())


@pytest.mark.parametrize("file_type", FILE_TYPES)
def test_resumed_export_matches_uninterrupted_export(
    spark, entries, project, tmp_path, file_type
):
    request = make_request("{}", file_type, page_size=40, required_include=FIELDS)
    export_args = (spark, entries, request, project.parent)
    deployment = DeploymentSettings(max_entries=250)
    work_dir = tmp_path / "work"
    interrupted_export = ResumableExport(*export_args, work_dir, deployment)
    committed_wave = interrupted_export.write_wave(3)
    interrupted_export.commit(committed_wave)
    uncommitted_wave = interrupted_export.write_wave(1)
    list_data_files(work_dir / uncommitted_wave.folder)[0].write_text(
        "cut off, as made up for the test"
    )
    mtimes_before = get_file_mtimes(work_dir / committed_wave.folder)
    (work_dir / "wave-of-someone-else").mkdir()
    assert not list(project.iterdir())

    resumed_export = ResumableExport(*export_args, work_dir, deployment)
    assert not (work_dir / uncommitted_wave.folder).exists()
    assert get_file_mtimes(work_dir / committed_wave.folder) == mtimes_before
    bundle = resumed_export.finish()
    expected_bundle = export_entries(*export_args, deployment)
    assert collect_bundle_rows(bundle) == collect_bundle_rows(expected_bundle)
    assert (
        bundle.manifest.num_entries_available
        == expected_bundle.manifest.num_entries_available
    )
    waves = [
        (wave["attempt"], wave["num_entries"])
        for wave in bundle.manifest.details["waves"]
    ]
    assert waves == [(1, 120), (2, 130)]
    assert bundle.read().columns == expected_bundle.read().columns
    assert [path.name for path in work_dir.glob("wave-*")] == ["wave-of-someone-else"]
    assert (
        ResumableExport(*export_args, work_dir, deployment).finish().name == bundle.name
    )


def test_large_export_commits_in_multiple_waves(
    spark, entries, project, tmp_path, monkeypatch
):
    monkeypatch.setattr(resumable, "MIN_PAGES_PER_WAVE", 2)
    request = make_request(page_size=10, required_include=["entry_type"])
    export_args = (
        spark,
        entries,
        request,
        project.parent,
        tmp_path / "work",
        DeploymentSettings(45),
    )
    bundle = ResumableExport(*export_args).finish()
    assert [wave["last_page"] for wave in bundle.manifest.details["waves"]] == [2, 4, 5]
    assert len(set(values(bundle.read()))) == 45
    assert not list((tmp_path / "work").glob("wave-*"))


def test_resume_rejects_different_request_or_changed_source(
    spark, entries, project, tmp_path
):
    request = make_request(required_include=["entry_type"])
    export_dirs = project.parent, tmp_path / "work"
    interrupted_export = ResumableExport(spark, entries, request, *export_dirs)
    interrupted_export.commit(interrupted_export.write_wave(1))
    with pytest.raises(ExportFailed):
        ResumableExport(spark, entries, make_request(owner="user"), *export_dirs)
    with pytest.raises(ExportFailed) as exc_info:
        ResumableExport(
            spark, entries.where("entry_id < 'z'"), request, *export_dirs
        ).finish()
    assert "has changed" in str(exc_info.value.__cause__)


def test_failed_incremental_run_can_be_retried(spark, entries, project):
    def make_export():
        request = make_request(
            owner="public", required_include=["created_at", "entry_name"]
        )
        return IncrementalExport(spark, request, project.parent, "daily")

    make_export().run(entries, datetime(2024, 1, 1))
    mtimes_before = get_file_mtimes(make_export().data)
    failing_col = when(col("entry_id") > "z", raise_error("lost disk")).otherwise(
        "name"
    )
    with pytest.raises(ExportFailed):
        make_export().run(entries.withColumn("entry_name", failing_col))
    assert get_file_mtimes(make_export().data) == mtimes_before

    assert make_export().run(entries).details["run_no"] == 2
    assert make_export().run(entries).num_entries_exported == 0
    assert make_export().run(entries, datetime(2020, 1, 1)).num_entries_exported == 0
    new_entry = {
        "entry_id": "newer",
        "published": True,
        "created_at": datetime(2026, 1, 1),
    }
    updated_df = entries.unionAll(make_df(spark, schemas.ENTRY_SCHEMA, [new_entry]))
    assert make_export().run(updated_df).num_entries_exported == 1
    assert values(make_export().read()) == values(
        updated_df.where("published AND created_at IS NOT NULL")
    )
    assert mtimes_before.items() <= get_file_mtimes(make_export().data).items()


def test_non_matching_entry_does_not_advance_watermark(spark, project):
    def make_entry(entry_id, published, year):
        return {
            "entry_id": entry_id,
            "published": published,
            "created_at": datetime(year, 1, 1),
        }

    export = IncrementalExport(
        spark, make_request(owner="public"), project.parent, "daily"
    )
    rows = [make_entry("old", True, 2024), make_entry("private", False, 2099)]
    export.run(make_df(spark, schemas.ENTRY_SCHEMA, rows))
    export.run(
        make_df(spark, schemas.ENTRY_SCHEMA, [*rows, make_entry("new", True, 2025)])
    )
    assert values(export.read()) == ["new", "old"]


@pytest.mark.parametrize("file_type", FILE_TYPES)
def test_out_of_order_refresh_matches_full_export(
    spark, entries, changes, project, file_type
):
    request = make_request(
        {"tags": {"none": ["draft"]}}, file_type, required_include=FIELDS
    )
    initial_bundle = export_entries(spark, entries, request, project.parent)
    mtimes_before = get_file_mtimes(initial_bundle.location)
    is_recent = F.year("changed_at") >= 2025

    refreshed_bundle = initial_bundle
    for batch_filter in (is_recent, ~is_recent, lit(True)):
        refreshed_bundle = refresh_export(refreshed_bundle, changes.where(batch_filter))
    expected_bundle = export_entries(
        spark, apply_changes(entries, changes), request, project.parent
    )
    assert collect_bundle_rows(refreshed_bundle) == collect_bundle_rows(expected_bundle)
    assert (
        refreshed_bundle.manifest.num_entries_exported
        == expected_bundle.manifest.num_entries_exported
    )
    assert diff_tables(expected_bundle.read(), refreshed_bundle.read()).count() == 0
    assert get_file_mtimes(initial_bundle.location) == mtimes_before


def test_truncated_export_cannot_be_refreshed(spark, entries, changes, project):
    truncated_bundle = export_entries(
        spark, entries, make_request(), project.parent, DeploymentSettings(3)
    )
    with pytest.raises(InvalidRequest):
        refresh_export(truncated_bundle, changes)


def test_snapshot_ignores_changes_received_after_as_of(
    spark, entries, changes, project
):
    request = make_request(required_include=FIELDS)
    as_of = datetime(2026, 3, 1)
    bundle = export_snapshot(
        spark, entries, changes, request, project.parent, as_of=as_of
    )
    state_df = apply_changes(
        entries, changes.where("received_at <= TIMESTAMP_NTZ '2026-03-01'")
    )
    assert collect_bundle_rows(bundle) == collect_bundle_rows(
        export_entries(spark, state_df, request, project.parent)
    )


def test_snapshot_is_consistent_with_nondeterministic_source(
    spark, entries, changes, project
):
    def prefix_ids_with_timestamp(batches):
        for batch in batches:
            yield batch.assign(entry_id=f"{time.time_ns()}-" + batch["entry_id"])

    projected_df = entries.select("entry_id", "owner_id", "shared_with", "published")
    nondeterministic_df = projected_df.mapInPandas(
        prefix_ids_with_timestamp, projected_df.schema
    )
    request = make_request(required_include=["owner_id"])
    deployment = DeploymentSettings(100)
    bundle = export_snapshot(
        spark,
        nondeterministic_df,
        changes.limit(0),
        request,
        project.parent,
        deployment,
    )
    assert bundle.read().count() == bundle.manifest.num_entries_exported == 100


@pytest.mark.parametrize(
    ("file_type", "size"), [("parquet", 100), ("json", 1000), ("csv", 10**6)]
)
def test_slices_cover_contiguous_key_ranges(spark, entries, project, file_type, size):
    request = make_request(
        "{}", file_type, owner="public", required_include=["entry_type"]
    )
    export_args = spark, entries, request, project.parent, DeploymentSettings(size)
    slices = export_in_slices(
        *export_args, bundles_per_wave=17 if file_type == "parquet" else 1
    )
    keys = values(entries.where("published"))
    offsets = range(0, len(keys), size)
    assert [values(bundle.read()) for bundle in slices] == [
        keys[offset : offset + size] for offset in offsets
    ]
    for bundle, offset in zip(slices, offsets):
        assert bundle.manifest.details["page_after_value"] == (
            keys[offset - 1] if offset else None
        )
        assert bundle.manifest.num_entries_available == len(keys) - offset
    assert len(list(project.iterdir())) == len(slices)


def test_citations_are_followed_only_through_visible_entries(
    spark, project, monkeypatch
):
    monkeypatch.setattr(citations, "MAX_BROADCAST_KEYS", 3)
    rows = [
        ("own", "u3", False, ["own", "near", "near", "hidden", "unknown", None]),
        ("near", "u4", True, ["own", "far"]),
        ("far", "u4", True, ["near", "farthest"]),
        ("farthest", None, True, None),
        ("hidden", "u4", False, ["behind"]),
        ("behind", "u4", True, []),
    ]
    schema = (
        "entry_id string, owner_id string, published boolean, entry_refs array<string>"
    )
    graph_df = make_df(spark, schema, rows).withColumn("shared_with", lit(["u5"]))
    bundle = export_with_citations(
        spark, graph_df, make_request(owner="user"), project.parent
    )
    depths = dict(bundle.read(["entry_id", "depth"]).collect())
    assert depths == {"own": 0, "near": 1, "far": 2, "farthest": 3}


def test_split_export_bundle_cannot_be_replayed_or_refreshed(
    spark, entries, changes, project
):
    request = make_request(required_include=["tags"])
    bundles = export_by_value(
        spark, entries, request, project.parent, "results.method.status", 2
    )
    statuses = {bundle.manifest.details["results.method.status"] for bundle in bundles}
    assert statuses == {"failed", "finished", None}
    with pytest.raises(InvalidRequest):
        replay_export(spark, entries, bundles[0], project.parent)
    with pytest.raises(InvalidRequest):
        refresh_export(bundles[0], changes)


@pytest.mark.parametrize(
    "deployment", [DeploymentSettings(60), NO_LIMIT], ids=["cut", "whole"]
)
def test_exports_one_bundle_per_saved_search(
    spark, entries, awkward_dir, project, deployment
):
    searches_df = spark.read.parquet(str(awkward_dir / "saved_searches.parquet"))
    bundles = export_saved_searches(spark, entries, searches_df, project, deployment, 6)
    matches = list(brute_force.saved_search_matches(make_table_loader(awkward_dir)))
    for search in searches_df.collect():
        bundle = bundles[search.search_id]
        assert bundle.request.search_settings.query == search.query
        assert (
            bundle.has_data
            == (bundle.manifest.error_info is None)
            == (search.search_id < 8)
        )
        if bundle.has_data:
            keys = [key for search_id, key in matches if search_id == search.search_id]
            assert values(bundle.read(["entry_id"])) == keys[: deployment.max_entries]
            assert bundle.manifest.num_entries_available == len(keys)
            assert bundle.data.name == f"data.{search.output_file_type}"
    replayed_bundle = replay_export(spark, entries, bundles[4], project.parent)
    assert collect_bundle_rows(bundles[4]) == collect_bundle_rows(replayed_bundle)


def saved_searches(spark, entries, **patterns):
    rows = [
        (search_id, "u3", "public", 10, "{}", include, [], "parquet", False)
        for search_id, include in enumerate(patterns.values())
    ]
    return SavedSearches.check(
        make_df(spark, schemas.SAVED_SEARCH_SCHEMA, rows).collect(), entries.schema
    )


def test_staged_saved_searches_prune_columns_and_partitions(spark, entries, tmp_path):
    searches = saved_searches(
        spark, entries, names=["entry_name"], flags=["data.results.flag"]
    )
    staged_df = searches.stage(entries, {}, Location(spark, tmp_path / "staged"))
    assert dict(staged_df.dtypes) == {
        "entry_id": "string",
        "entry_name": "string",
        "data": "struct<results:array<struct<flag:string>>>",
        "search_id": "bigint",
    }
    assert re.search(
        r"PartitionFilters: \[[^]]*search_id",
        get_executed_plan(staged_df.where("search_id = 1")),
    )


def test_change_to_unexported_field_does_not_make_search_stale(spark):
    def make_entry_state(flag, value):
        return {
            "published": True,
            "data": {"results": [{"flag": flag, "value": value}]},
        }

    entries_df = make_df(
        spark, schemas.ENTRY_SCHEMA, [{"entry_id": "a", **make_entry_state("ok", 1.0)}]
    )
    change = {
        "change_id": 1,
        "entry_id": "a",
        "deleted": False,
        "entry": make_entry_state("ok", 2.0),
    }
    searches = saved_searches(
        spark, entries_df, flags=["*.flag"], values=["*.value"], everything=[]
    )
    stale_df = searches.pending_changes(
        entries_df, make_df(spark, schemas.ENTRY_CHANGE_SCHEMA, [change])
    )
    assert sorted(map(tuple, stale_df.collect())) == [(1, 0, 0, 1), (2, 0, 0, 1)]
