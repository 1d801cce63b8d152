"""Tests for the standard export: output files, manifest, error handling and entry points."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from entrymill import (
    NO_LIMIT,
    Bundle,
    DeploymentSettings,
    DestinationNotFound,
    EntrySource,
    ExportFailed,
    InvalidQuery,
    InvalidRequest,
    OutputSettings,
    SearchSettings,
    cli,
    export_entries,
    schemas,
    search_entries,
)
from entrymill.operators.shape import flatten_structs
from entrymill.plans import sizing
from entrymill.plans.export import replay_export
from entrymill.request import FILE_TYPES
from entrymill.session import overridden
from entrymill.sinks.bundles import create_bundle_folder
from entrymill.sinks.datasets import write_dataset, write_json_arrays
from entrymill.sources.datasets import read_csv
from entrymill.storage import Location
from tests.helpers import (
    list_data_files,
    local,
    make_request,
    read_file,
    read_files,
    values,
)


def collect_public_rows(entries, file_type):
    public_df = entries.filter("published")
    return sorted(
        (public_df if file_type == "json" else flatten_structs(public_df)).collect()
    )


@pytest.mark.parametrize("zip_output", [False, True])
@pytest.mark.parametrize("file_type", FILE_TYPES)
def test_values_round_trip_in_every_format(
    spark, entries, project, file_type, zip_output
):
    request = make_request("{}", file_type, zip_output, owner="public")
    bundle = export_entries(spark, entries, request, project.parent)
    expected = collect_public_rows(entries, file_type)

    assert sorted(bundle.read().collect()) == expected
    names = {
        row["entry_id"]: row["entry_name"] or "" for row in read_files(bundle.data)
    }
    assert names == {row.entry_id: row.entry_name or "" for row in expected}
    extension = (
        f".{file_type}.gz" if zip_output and file_type != "parquet" else f".{file_type}"
    )
    assert {path.name.endswith(extension) for path in list_data_files(bundle.data)} == {
        True
    }
    assert [path.name for path in project.iterdir()] == [bundle.name]
    bundle_contents = {path.name for path in local(bundle.location).iterdir()}
    assert bundle_contents == {f"data.{file_type}", "metadata.json"}


def test_parquet_uses_zstd_and_dictionary_encoding(spark, entries, project):
    bundle = export_entries(spark, entries, make_request(), project.parent)
    column_metadata = (
        pq.ParquetFile(list_data_files(bundle.data)[0]).metadata.row_group(0).column(2)
    )
    assert column_metadata.compression == "ZSTD"
    assert column_metadata.has_dictionary_page


@pytest.mark.parametrize("file_type", FILE_TYPES)
def test_empty_result_writes_readable_empty_dataset(spark, entries, project, file_type):
    request = make_request({"or": []}, file_type, required_include=["tags"])
    bundle = export_entries(spark, entries, request, project.parent)
    (file,) = list_data_files(bundle.data)
    assert read_file(file) == bundle.read().collect() == []
    assert (bundle.manifest.num_entries_exported, bundle.manifest.error_info) == (
        0,
        None,
    )
    if file_type != "parquet":
        assert file.read_text() == {"csv": "entry_id,tags\n", "json": "[]\n"}[file_type]


@pytest.mark.parametrize("file_type", FILE_TYPES)
def test_writes_configured_number_of_files_in_key_order(
    spark, entries, project, file_type
):
    request = make_request(
        "{}", file_type, owner="public", required_include=["entry_type"]
    )
    bundle = export_entries(
        spark, entries, request, project.parent, DeploymentSettings(2000, 3)
    )
    assert len(list_data_files(bundle.data)) == 3
    written_ids = [row["entry_id"] for row in read_files(bundle.data)]
    assert written_ids == values(entries.filter("published"))[:2000]


def test_max_records_per_file_does_not_split_json_arrays(spark, entries, tmp_path):
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        n_written = write_json_arrays(entries, tmp_path / "data")
    assert len(read_files(tmp_path / "data")) == n_written == entries.count()


@pytest.mark.parametrize("compress", [False, True])
def test_empty_partitions_write_no_json_file(spark, tmp_path, compress):
    keys_df = (
        spark.range(12, numPartitions=4)
        .filter("id > 4")
        .selectExpr("string(id) AS entry_id")
    )
    assert write_json_arrays(keys_df, tmp_path / "data", compress) == 7
    arrays = [
        [row["entry_id"] for row in read_file(path)]
        for path in list_data_files(tmp_path / "data")
    ]
    assert arrays == [["5"], ["6", "7", "8"], ["10", "11", "9"]]


def test_manifest_contains_run_metadata_and_schema(spark, entries, project):
    request = make_request("{'entry_type': 'Simulation'}", owner="public")
    bundle = export_entries(
        spark, entries, request, project.parent, DeploymentSettings(12)
    )
    manifest = json.loads((local(bundle.location) / "metadata.json").read_text())
    data = manifest["data"]

    assert list(manifest) == ["note", "data", "schema"]
    assert manifest["schema"]["properties"].keys() == data.keys()
    assert data["user_input"] == request.to_dict()
    n_available = entries.filter("published AND entry_type = 'Simulation'").count()
    assert (data["num_entries_exported"], data["num_entries_available"]) == (
        12,
        n_available,
    )
    assert data["reached_max_entries_limit"] is True
    start, end = (
        datetime.fromisoformat(data[f"search_{bound}_time"])
        for bound in ("start", "end")
    )
    assert start < end and start.utcoffset() == timedelta(0)
    assert bundle.name == "export_entries_" + data["search_start_time"].replace(
        ":", "-"
    )


def test_missing_destination_raises_and_is_not_created(spark, entries, tmp_path):
    with pytest.raises(DestinationNotFound):
        export_entries(spark, entries, make_request(), tmp_path)
    assert not list(tmp_path.iterdir())


def test_invalid_query_writes_error_manifest(spark, entries, project):
    with pytest.raises(ExportFailed) as exc_info:
        export_entries(spark, entries, make_request({"colour": "red"}), project.parent)
    assert isinstance(exc_info.value.__cause__, InvalidQuery)
    bundle = Bundle(spark, exc_info.value.bundle)
    assert "colour: unknown path" in bundle.manifest.error_info
    assert bundle.request == make_request({"colour": "red"})


def test_write_failure_publishes_no_partial_data(spark, entries, project):
    failing_col = when(
        col("entry_id") == "M", raise_error("unreadable block")
    ).otherwise("name")
    with pytest.raises(ExportFailed):
        export_entries(
            spark,
            entries.withColumn("note", failing_col),
            make_request(),
            project.parent,
        )
    remaining_paths = [
        str(path.relative_to(project)) for path in sorted(project.rglob("*"))
    ]
    assert remaining_paths == [
        "export_entries_error",
        "export_entries_error/metadata.json",
    ]
    manifest = Bundle(spark, project / "export_entries_error").manifest
    assert "unreadable block" in manifest.error_info
    assert manifest.num_entries_exported == 0 < manifest.num_entries_available


def test_concurrent_publishers_get_unique_bundle_names(spark, project):
    (project / "x.1(2)").write_text("a file that was here before")

    def reserve_bundle_name(_):
        with create_bundle_folder(Location(spark, project), "x.1") as folder:
            return folder.name

    with ThreadPoolExecutor(8) as pool:
        names = sorted(pool.map(reserve_bundle_name, range(8)))
    assert names == ["x.1", *(f"x.1({counter})" for counter in (1, 3, 4, 5, 6, 7, 8))]
    assert (project / "x.1(2)").read_text() == "a file that was here before"


@pytest.mark.parametrize("file_type", FILE_TYPES)
def test_special_characters_in_destination_are_treated_literally(
    spark, entries, tmp_path, file_type
):
    projects_dir = tmp_path / "a [b] {c} 50% *é"
    (projects_dir / "lab").mkdir(parents=True)
    bundle = export_entries(
        spark, entries, make_request({"entry_id": "M"}, file_type), projects_dir
    )
    assert values(bundle.read()) == ["M"]


def test_search_results_match_across_source_types(
    spark, entries, awkward_dir, tmp_path
):
    write_json_arrays(entries, tmp_path / "arrays")
    entries.write.json(str(tmp_path / "lines"))
    entries.createOrReplaceTempView("collection")
    sources = [
        awkward_dir / "entries.parquet",
        EntrySource(tmp_path / "arrays", "json", schemas.ENTRY_SCHEMA),
        EntrySource(tmp_path / "lines", "jsonl", schemas.ENTRY_SCHEMA),
        EntrySource("collection", "table"),
    ]
    search = SearchSettings(
        {"data.results.flag": "ok"}, required_include=["data.results.value"]
    )
    deployment = DeploymentSettings(max_entries=50)
    expected = sorted(
        search_entries(spark, entries, "u3", search, deployment).collect()
    )
    assert len(expected) == 50
    for source in sources:
        assert (
            sorted(search_entries(spark, source, "u3", search, deployment).collect())
            == expected
        )
    with pytest.raises(InvalidRequest):
        EntrySource(tmp_path / "arrays", "json")


def test_replay_preserves_limit_and_validates_request(spark, entries, project):
    original = export_entries(
        spark, entries, make_request(), project.parent, DeploymentSettings(5)
    )
    replayed = replay_export(spark, entries, original, project.parent)
    assert replayed.name != original.name
    assert sorted(replayed.read().collect()) == sorted(original.read().collect())

    manifest_path = local(original.location) / "metadata.json"
    manifest_path.write_text(
        manifest_path.read_text().replace('"visible"', '"everyone"')
    )
    with pytest.raises(InvalidRequest, match="owner"):
        replay_export(spark, entries, Bundle(spark, original.location), project.parent)


@pytest.mark.parametrize(
    "text",
    [
        "n,other\n1,[]\n",
        "n,steps\none,[]\n",
        "n,steps\n1,[{\n",
        "n,steps\n1,[] x\n",
        "n,steps\n1,[]]\n",
        'n,steps\n1,""\n',
        'n,steps\n1,"{""grams"": 1}"\n',
        'n,steps\n1,"[{""grams"": ""much""}]"\n',
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    # The malformed files are synthetic test data.
    (tmp_path / "part.csv").write_text(text)
    schema = StructType.fromDDL("n bigint, steps array<struct<grams double>>")
    with pytest.raises(
        Exception, match="MALFORMED|FAILED_READ_FILE|not one JSON value"
    ):
        read_csv(Location(spark, tmp_path), schema).collect()


def test_reads_bundle_written_by_external_tool(spark, tmp_path):
    (tmp_path / "data.json").write_text(
        json.dumps([{"entry_id": key} for key in "ab"], indent=4)
    )
    (tmp_path / "metadata.json").write_text(
        json.dumps({"data": {"num_entries_exported": 2}})
    )
    assert values(Bundle(spark, tmp_path).read()) == ["a", "b"]


@pytest.mark.parametrize(
    ("deployment", "n_files"),
    [
        (DeploymentSettings(), 1),
        (DeploymentSettings(gather=False), 3),
        (NO_LIMIT, 3),
        (DeploymentSettings(None, gather=True), 1),
    ],
)
def test_output_coalescing_depends_only_on_deployment_settings(
    spark, project, deployment, n_files
):
    columns = (
        "string(id) entry_id",
        "'u3' owner_id",
        "array('') shared_with",
        "true published",
    )
    entries = spark.range(30, numPartitions=3).selectExpr(*columns)
    bundle = export_entries(spark, entries, make_request(), project.parent, deployment)
    assert len(list_data_files(bundle.data)) == n_files


def test_size_estimates_are_within_tolerance(spark, sample_dir, tmp_path):
    matches_df = spark.read.parquet(
        str(sample_dir.parent / "sf0.1" / "entries.parquet")
    )
    estimates = sizing.estimate_export_bytes(matches_df).collect()
    assert len(estimates) == 6
    for file_type, zip_output, n_entries, n_sampled, estimated_bytes in estimates:
        folder = tmp_path / f"{file_type}-{zip_output}"
        write_dataset(matches_df, folder, OutputSettings(file_type, zip_output))
        actual_bytes = sum(path.stat().st_size for path in list_data_files(folder))
        assert n_sampled < n_entries / 8
        assert estimated_bytes == pytest.approx(actual_bytes, rel=0.15)


def test_cli_exports_and_replays(spark, awkward_dir, project, capsys):
    request_path = project.parent / "request.json"
    request_path.write_text(json.dumps(make_request("{}", "csv").to_dict()))
    path_args = [
        "--source",
        str(awkward_dir / "entries.parquet"),
        "--projects",
        str(project.parent),
    ]

    assert (
        cli.main(["export", str(request_path), *path_args, "--max-entries", "7"]) == 0
    )
    export_path = capsys.readouterr().out.strip()
    assert cli.main(["replay", export_path, *path_args]) == 0
    replay_path = capsys.readouterr().out.strip()
    assert (
        len(read_files(f"{export_path}/data.csv"))
        == len(read_files(f"{replay_path}/data.csv"))
        == 7
    )

    assert (
        cli.main(["export", str(request_path), *path_args, "--max-entries", "0"]) == 1
    )
    assert "max_entries" in capsys.readouterr().err


def test_unreadable_source_raises_and_writes_error_bundle(spark, project):
    with pytest.raises(ExportFailed):
        export_entries(
            spark, project / "nowhere", make_request(), project.parent, NO_LIMIT
        )
    assert not Bundle(spark, project / "export_entries_error").has_data
