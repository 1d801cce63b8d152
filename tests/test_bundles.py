"""Tests for publishing past runs as bundles, then validating and importing those bundles.

The corrupt manifests and files are synthetic test data.
"""

import json
import zipfile

import pytest
from pyspark.sql.types import StructType

from entrymill import EntrymillError, export_entries, schemas
from entrymill.operators.project_files import leftover_batches
from entrymill.operators.shape import flatten_structs
from entrymill.plans.imports import import_bundles
from entrymill.plans.run_bundles import publish_runs
from tests.helpers import list_data_files, make_df, local, make_request

START_TIME = "2025-01-01T00:00:00+00:00"
BUNDLE_NAME = "export_entries_2025-01-01T00-00-00+00-00"


def make_run_tables(spark, runs):
    """Build batch, request and page log tables from single-page (upload_id, zip_output, cursor, content) runs."""
    batches = [(run_id, 1, content) for run_id, (*_, content) in enumerate(runs)]
    requests = [
        {
            "request_id": run_id,
            "upload_id": upload_id,
            "output_settings": ("json", zip_output),
        }
        for run_id, (upload_id, zip_output, *_) in enumerate(runs)
    ]
    page_log = [
        (run_id, 1, 2, 9, START_TIME, "end", cursor)
        for run_id, (_, _, cursor, _) in enumerate(runs)
    ]
    return (
        make_df(spark, schemas.JSON_BATCH_SCHEMA, batches),
        make_df(spark, schemas.EXPORT_REQUEST_SCHEMA, requests * 2),
        make_df(spark, schemas.PAGE_RESULT_SCHEMA, page_log * 2),
    )


def test_batch_cleanup_requires_complete_bundle(spark):
    data_file = (f"{BUNDLE_NAME}/data.json", 5, None)
    manifest_file = (f"{BUNDLE_NAME}/metadata.json", 5, '{"data": {}}')
    projects = {
        "complete": [data_file, manifest_file],
        "zip": [(f"{BUNDLE_NAME}(2).zip", 5, None)],
        "no_manifest": [data_file],
        "unreadable": [data_file, (*manifest_file[:2], '{"data": {')],
        "failed": [data_file, (*manifest_file[:2], '{"data": {"error_info": "lost"}}')],
        "no_data": [manifest_file],
        "empty zip": [(f"{BUNDLE_NAME}.zip", 0, None)],
        "nothing": [],
    }
    tables = make_run_tables(
        spark, [(upload_id, "zip" in upload_id, None, "[]") for upload_id in projects]
    )
    files = [
        (upload_id, *file)
        for upload_id, project_files in projects.items()
        for file in project_files
    ]
    leftover_df = leftover_batches(
        *tables, make_df(spark, schemas.UPLOAD_FILE_SCHEMA, files)
    )
    assert [row.can_be_cleared for row in sorted(leftover_df.collect())] == [
        True
    ] * 2 + [False] * 6


def test_publishes_one_bundle_per_run_inside_its_project(spark, project):
    tables = make_run_tables(
        spark,
        [
            ("lab", True, None, "[1, null]"),
            ("lab", False, None, "[2]"),
            ("lab", False, "stopped here", "[3]"),
            ("lab", True, None, "[4,"),
            ("../x", False, None, "[]"),
        ],
    )
    listing_df = make_df(
        spark, schemas.UPLOAD_FILE_SCHEMA, [("lab", f"{BUNDLE_NAME}/data.csv", 1, None)]
    )
    publish_runs(*tables, listing_df, project.parent)
    assert [
        str(path.relative_to(project.parent))
        for path in list_data_files(project.parent)
    ] == [
        f"%2E.%2Fx/{BUNDLE_NAME}/data.json",
        f"%2E.%2Fx/{BUNDLE_NAME}/metadata.json",
        f"lab/{BUNDLE_NAME}(1)/data.json",
        f"lab/{BUNDLE_NAME}(1)/metadata.json",
        f"lab/{BUNDLE_NAME}.zip",
        "lab/export_entries_error/metadata.json",
        "lab/export_entries_error.zip",
    ]
    with zipfile.ZipFile(project / f"{BUNDLE_NAME}.zip") as archive:
        assert json.loads(archive.read("data.json")) == [1, None]
        assert (
            json.loads(archive.read("metadata.json"))["data"]["num_entries_available"]
            == 9
        )
    with zipfile.ZipFile(project / "export_entries_error.zip") as archive:
        assert archive.namelist() == ["metadata.json"]
        assert (
            "page 1" in json.loads(archive.read("metadata.json"))["data"]["error_info"]
        )
    with pytest.raises(FileExistsError):
        publish_runs(*tables, listing_df, project.parent)


def test_import_takes_each_entry_from_latest_complete_bundle(
    spark, entries, project, tmp_path
):
    stale_df = entries.withColumn("entry_name", entries.entry_id)
    export_entries(spark, stale_df, make_request(owner="user"), project.parent)
    for file_type, owner in ("csv", "shared"), ("json", "public"):
        request = make_request("{}", file_type, True, owner=owner)
        export_entries(spark, entries, request, project.parent)
    for name, text in {
        "cut": '{"data": {',
        "failed": '{"data": {"error_info": "x"}}',
    }.items():
        (project / name).mkdir()
        (project / name / "metadata.json").write_text(text)
    (project / "begun").mkdir()
    files_before = list_data_files(project)

    imported = import_bundles(
        spark, project, StructType.fromDDL(schemas.ENTRY_SCHEMA), tmp_path / "table"
    )
    assert imported.skipped == {
        "cut": "unreadable",
        "failed": "failed",
        "begun": "no_manifest",
    }
    visible_df = entries.filter(
        "published OR owner_id = 'u3' OR array_contains(shared_with, 'u3')"
    )
    assert sorted(imported.rows.drop("origins").collect()) == sorted(
        flatten_structs(visible_df).collect()
    )
    assert list_data_files(project) == files_before


def test_import_fails_on_manifest_row_count_mismatch(spark, entries, project, tmp_path):
    schema = StructType.fromDDL(schemas.ENTRY_SCHEMA)
    assert (
        import_bundles(spark, project, schema, tmp_path / "nothing").rows.count() == 0
    )
    bundle = export_entries(
        spark, entries, make_request({"entry_id": "M"}), project.parent
    )
    manifest_path = local(bundle.location) / "metadata.json"
    manifest_path.write_text(
        manifest_path.read_text().replace('exported": 1', 'exported": 2')
    )
    with pytest.raises(EntrymillError, match="manifest says 2"):
        import_bundles(spark, project, schema, tmp_path / "table")
    assert not (tmp_path / "table").exists()
