"""Tests for schemaless documents: schema inference, quarantine and loading with an explicit schema."""

import json
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from entrymill import Bundle, DeploymentSettings, ExportFailed, cli
from entrymill.plans import raw_export
from tests.helpers import list_data_files, make_df, make_request, read_files

# The truncated document and the one with a name collision are synthetic test cases.
DOCUMENTS = {
    "a": '{"id": "a", "T": 1, "t": 2, "n": 1, "mix": 5.0, "list": [{"x": 1}], "o": {"p": null}}',
    "b": '{"id": "b", "n": 0.5, "mix": [1, "é"], "list": [{"x": 2.5, "VOID": "y"}, null], "e": {}}',
    "c": '{"id": "c", "mix": "", "list": [], "odd": [1, "1", {}], "_corrupt_record": true}',
    "cut": '{"id": "cut", "only_here": 1',
    "clash": '{"o.p": null, "o": {"p": 1}, "only_here": 1}',
}


def raw_entries(spark, documents):
    return make_df(spark, "entry_id string, doc string", documents.items())


def test_raw_export_infers_schema_from_all_valid_documents(spark, project, tmp_path):
    bundle = raw_export.export_raw_entries(
        raw_entries(spark, DOCUMENTS), project, tmp_path / "bad"
    )
    schema = pq.read_schema(list_data_files(bundle.data)[0])
    scalar_types = {
        field.name: str(field.type) for field in schema if not field.type.num_fields
    }
    assert scalar_types == {
        "T": "int64",
        "t": "int64",
        "n": "double",
        "id": "string",
        "mix": "string",
        "o.p": "string",
        "_corrupt_record": "bool",
    }
    rows = sorted(read_files(bundle.data), key=itemgetter("id"))
    assert list(map(itemgetter("T", "t", "n", "mix", "list", "odd"), rows)) == [
        (1, 2, 1.0, "5.0", [{"VOID": None, "x": 1.0}], None),
        (None, None, 0.5, '[1,"é"]', [{"VOID": "y", "x": 2.5}, None], None),
        (None, None, None, "", [], ["1", "1", "{}"]),
    ]
    quarantined_rows = read_files(tmp_path / "bad")
    assert {
        row["entry_id"]: (row["reason"], row["doc"]) for row in quarantined_rows
    } == {
        "cut": ("not_an_object", DOCUMENTS["cut"]),
        "clash": ("name_collision", DOCUMENTS["clash"]),
    }
    assert bundle.manifest.details == {"num_fields": 9, "num_quarantined": 2}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_variable_substitution_is_not_applied_to_keys(spark, project, tmp_path):
    document = {"${env:HOME}": [{"${env:HOME}": 1}]}
    raw_df = raw_entries(spark, {"a": json.dumps(document)})
    bundle = raw_export.export_raw_entries(raw_df, project, tmp_path / "bad")
    assert read_files(bundle.data) == [document]


def test_raw_csv_has_same_header_in_every_file(spark, tmp_path):
    raw_df = raw_entries(spark, DOCUMENTS).repartition(3)
    assert raw_export.write_raw_csv(raw_df, tmp_path / "csv", tmp_path / "bad") == 3
    headers = {
        path.read_text().splitlines()[0] for path in list_data_files(tmp_path / "csv")
    }
    assert headers == {"entry_id,T,_corrupt_record,id,list,mix,n,o.p,odd,t"}
    rows_by_id = {row["entry_id"]: row for row in read_files(tmp_path / "csv")}
    assert json.loads(rows_by_id["c"]["odd"]) == [1, "1", {}]


def test_load_quarantines_invalid_documents_with_original_text(spark, tmp_path):
    schema = StructType.fromDDL("mix string")
    raw_export.load_raw_entries(raw_entries(spark, DOCUMENTS), schema, tmp_path / "out")
    quarantined_rows = read_files(tmp_path / "out" / "outcome=quarantined")
    assert {(row["status"], row["doc"]) for row in quarantined_rows} == {
        ("type_mismatch", DOCUMENTS["a"]),
        ("type_mismatch", DOCUMENTS["b"]),
        ("malformed", DOCUMENTS["cut"]),
    }


def nested(spark, depth, closed=True):
    return raw_entries(
        spark, {"deep": '{"a":' * depth + '"}"' + "}" * (depth - (not closed))}
    )


@pytest.fixture(scope="module")
def lab_notes(spark):
    matching_fields = {"runs": [{"flag": "bad"}, [{"flag": "ok", "note": "left out"}]]}
    documents = {
        "b": {"entry_id": 7, "published": True, "v": 1, **matching_fields},
        "a": {"shared_with": [5, "u3"], "v": "x", "V": {}, **matching_fields},
        "c": {"owner_id": "u3", **matching_fields},
        "not shared": {"published": "yes", "shared_with": "u3", **matching_fields},
        "no good run": {"published": True, "runs": [{"flag": "OK"}]},
        "clash": {"published": True, "v": {"w": 1}, "v.w": 2, **matching_fields},
        "no object": [1],
    }
    return raw_entries(
        spark, {key: json.dumps(value) for key, value in documents.items()}
    )


def make_notes_request(file_type, query="{'runs.flag': 'ok'}"):
    patterns = {"required_include": ["v*", "V", "runs"], "required_exclude": ["*.note"]}
    return make_request(query, file_type, zip_output=True, **patterns)


@pytest.mark.parametrize("file_type", ["parquet", "csv", "json"])
def test_raw_request_runs_end_to_end(lab_notes, project, tmp_path, file_type):
    output_dirs = project.parent, tmp_path / "bad"
    request = make_notes_request(file_type)
    bundle = raw_export.export_raw_request(
        lab_notes, request, *output_dirs, DeploymentSettings(2)
    )
    rows = sorted(read_files(bundle.data), key=itemgetter("entry_id"))
    expected_runs = [{"flag": "bad"}, [{"flag": "ok"}]]
    if file_type == "json":
        assert rows[0] == {"entry_id": "a", "v": "x", "V": {}, "runs": expected_runs}
    if file_type == "csv":
        assert json.loads(rows[0]["runs"]) == expected_runs
    assert [(row["entry_id"], str(row["v"])) for row in rows] == [
        ("a", "x"),
        ("b", "1"),
    ]
    assert (bundle.read_manifest().first()[:3], bundle.request) == (
        (2, 3, True),
        request,
    )
    quarantine_reasons = {
        row["entry_id"]: row["reason"] for row in read_files(tmp_path / "bad")
    }
    assert quarantine_reasons == {
        "clash": "name_collision",
        "no object": "not_an_object",
    }


def test_failed_raw_request_writes_only_error_manifest(lab_notes, project, tmp_path):
    request = make_notes_request("csv", query={"runs": {}})
    with pytest.raises(ExportFailed):
        raw_export.export_raw_request(
            lab_notes, request, project.parent, tmp_path / "bad"
        )
    assert [path.parent.name for path in list_data_files(tmp_path)] == [
        "export_entries_error"
    ]


def test_cli_exports_raw_documents(spark, lab_notes, project, tmp_path):
    lab_notes.write.parquet(f"{tmp_path}/notes")
    (tmp_path / "request.json").write_text(
        json.dumps(make_notes_request("json").to_dict())
    )
    path_args = ["--source", f"{tmp_path}/notes", "--projects", str(project.parent)]
    command = [
        "export",
        f"{tmp_path}/request.json",
        *path_args,
        "--raw",
        f"{tmp_path}/bad",
    ]
    assert Bundle(spark, cli.run(spark, command)).manifest.num_entries_exported == 3


def test_pages_with_different_schemas_merge_without_data_loss(spark, project, tmp_path):
    input_values = [
        [1],
        [2.5],
        [1, True],
        [{}],
        2**62,
        0.5,
        None,
        None,
        "x",
        [None],
        [],
        [{"a": 1}],
    ]
    documents = {
        f"k{index:02}": json.dumps({"v": value})
        for index, value in enumerate(input_values)
    }
    raw_df = raw_entries(spark, documents)
    bundle = raw_export.export_raw_pages(raw_df, project, tmp_path / "bad", page_size=2)
    exported_values = [row["v"] for row in read_files(bundle.data)]
    assert [
        text if text in (None, "x") else json.loads(text) for text in exported_values
    ] == input_values
