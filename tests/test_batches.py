"""Tests for writing and merging page files, and for writing a single file from multiple tasks."""

import json
import re
import zipfile
import zlib
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from entrymill import InvalidRequest, schemas
from entrymill.manifest import Manifest
from entrymill.operators.paging import PageSpan
from entrymill.plans import merge, run_bundles
from entrymill.session import overridden
from entrymill.sinks.datasets import write_batches
from entrymill.sinks.zipping import combine_crc32
from entrymill.sources import parquet_batches
from entrymill.sources.json_batches import read_json_batch_files, read_json_batches
from entrymill.task_files import TaskFileSystem, finished_file
from tests.helpers import (
    list_data_files,
    collect_dicts,
    make_df,
    get_executed_plan,
    read_file,
    read_files,
    values,
)

MANY_SMALL_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "2000",
}
LONG_RUN_PAGES = {
    page: [
        {"page": page, "n": n, "x": 5.0, "text": "é\n"}
        for n in range(page % 4 * (page > 60))
    ]
    for page in range(1, 200)
}
LONG_RUN_ELEMENTS = [
    element for elements in LONG_RUN_PAGES.values() for element in elements
]


@pytest.fixture(scope="module")
def files(spark):
    # The malformed files in run 3 are synthetic test data.
    other_runs = [
        (2, 1, "[]"),
        (3, 1, "[1]"),
        (3, 2, "[1,"),
        (3, 7, None),
        (-4, 1, '["a", null, []]'),
    ]
    pages = [
        (1, page, json.dumps(LONG_RUN_PAGES[page], indent=2))
        for page in reversed(LONG_RUN_PAGES)
    ]
    return make_df(spark, schemas.JSON_BATCH_SCHEMA, pages + other_runs)


@pytest.mark.parametrize("file_type", ["parquet", "json"])
def test_writes_one_file_per_page_in_key_order(spark, entries, tmp_path, file_type):
    keys = values(entries)
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        assert write_batches(
            PageSpan.of(entries, 300), tmp_path / "out", file_type
        ) == len(keys)
    assert len(list_data_files(tmp_path / "out")) == 12
    for page in range(1, 13):
        (file,) = list_data_files(tmp_path / "out" / f"page={page}")
        assert file.suffix == f".{file_type}"
        assert [row["entry_id"] for row in read_file(file)] == keys[
            (page - 1) * 300 : page * 300
        ]
    if file_type == "parquet":
        column_metadata = pq.ParquetFile(file).metadata.row_group(0).column(2)
        assert (column_metadata.compression, column_metadata.has_dictionary_page) == (
            "SNAPPY",
            True,
        )


def test_empty_result_writes_no_batches(entries, tmp_path):
    span = PageSpan.of(entries.filter("entry_type = 'Notebook'"), 10)
    assert write_batches(span, tmp_path / "out", "json") == 0
    assert list_data_files(tmp_path / "out") == []


@pytest.mark.parametrize("file_type", ["parquet", "csv"])
def test_merges_page_files_in_numeric_filename_order(spark, tmp_path, file_type):
    (tmp_path / "pages").mkdir()
    for page in range(1, 13):
        drifting_values = [[1, 2], [0.5, None], [None, None]][page % 3]
        columns = {
            "entry_id": [f"{page}-z", f"{page}-a"],
            "v": drifting_values,
            "never": [None, None],
        }
        added_columns = {"late": [[page], None]} if page == 12 else {}
        pq.write_table(
            pa.table(columns | added_columns), tmp_path / "pages" / f"{page}.parquet"
        )
    with overridden(spark, MANY_SMALL_TASKS_CONF):
        merged_df = merge.merge_parquet_batches(
            spark, [tmp_path / "pages"], tmp_path, file_type
        )
    assert merged_df.dtypes[1:] == [
        ("v", "double"),
        ("never", "string"),
        ("late", "array<bigint>"),
    ]
    written_ids = [
        row["entry_id"] for row in read_files(tmp_path / f"data.{file_type}")
    ]
    assert written_ids == [
        f"{page}-{suffix}" for page in range(1, 13) for suffix in "za"
    ]


def write_pages_with_schema_drift(folder, n_pages, values_by_column):
    """Write `n_pages` files with distinct schemas; the `bit` column types encode the page number."""
    for page in range(1, n_pages + 1):
        row = {
            name: options[page % len(options)]
            for name, options in values_by_column.items()
        }
        bits = {f"bit.{bit}": "1" if page >> bit & 1 else 0 for bit in range(8)}
        rows = [{"entry_id": f"{page}-z", **row, **bits}, {"entry_id": f"{page}-a"}]
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{page}.parquet")


@pytest.mark.parametrize("n_layouts", [2, 16, 17, 200])
def test_string_cast_is_independent_of_schema_count(spark, tmp_path, n_layouts):
    expected_strings = {
        1.5e-19: "1.5E-19",
        12345678.0: "1.2345678E7",
        datetime(2024, 1, 1): "2024-01-01 00:00:00",
    }
    write_pages_with_schema_drift(
        tmp_path, n_layouts, {text: [text, x] for x, text in expected_strings.items()}
    )
    df = parquet_batches.read_parquet_batches(spark, [tmp_path], in_order=True)
    assert get_executed_plan(df).count("FileScan") <= parquet_batches.MAX_SCANS
    rows = collect_dicts(df)
    assert [row["entry_id"] for row in rows[::2]] == [
        f"{n + 1}-z" for n in range(n_layouts)
    ]
    assert all(
        row[text] == text for row in rows[::2] for text in expected_strings.values()
    )


def test_read_strategies_cast_nested_and_untyped_columns_consistently(
    spark, tmp_path, monkeypatch
):
    values_by_column = {
        "number": [2**53 + 1, 0.5, None],
        "anything": [7, 5.0, True, "é", [1e-19, None], {"a": None, "b": "x"}, None],
        "readings": [
            [{"v": 1}],
            [None, {"unit": "K", "v": 0.5}],
            [],
            [{"unit": [1]}],
            None,
        ],
        "moment": [datetime(2024, 3, 10, 2, 30, 0, 1), None],
    }
    write_pages_with_schema_drift(tmp_path, 7, values_by_column)

    def read_rows():
        return parquet_batches.read_parquet_batches(
            spark, [tmp_path], in_order=True
        ).collect()

    expected = read_rows()
    monkeypatch.setattr(parquet_batches, "MAX_SCANS", 1)
    assert read_rows() == expected
    monkeypatch.setattr(parquet_batches, "_HANDFUL", 7)
    assert read_rows() == expected


def test_files_differing_only_in_missing_columns_use_single_scan(spark, tmp_path):
    for page in range(30):
        pq.write_table(
            pa.table({"v": [page], f"only.{page}": [1]}), tmp_path / f"{page}.parquet"
        )
    df = parquet_batches.read_parquet_batches(spark, [tmp_path])
    assert re.findall("FileScan|Arrow", get_executed_plan(df)) == ["FileScan"]
    assert (len(df.columns), values(df, "v")) == (31, list(range(30)))


@pytest.mark.parametrize(("page_column", "order"), [(None, "abc"), ("page", "cba")])
def test_merge_sorts_by_page_column_only_when_specified(
    spark, project, tmp_path, page_column, order
):
    pq.write_table(
        pa.table({"entry_id": ["a", "b"], "page": [9, 8]}), tmp_path / "1.parquet"
    )
    pq.write_table(
        pa.table({"entry_id": ["c"], "page": [7], "PAGE": [0]}), tmp_path / "2.parquet"
    )
    base_manifest = Manifest(
        num_entries_available=5, search_start_time="2025-01-01T00:00:00+00:00"
    )
    pages = sorted(tmp_path.glob("*.parquet"))
    bundle = merge.publish_merged_pages(
        spark, pages, project, base_manifest, page_column=page_column
    )
    assert "".join(row["entry_id"] for row in read_files(bundle.data)) == order
    assert bundle.name == "export_entries_2025-01-01T00-00-00+00-00"
    assert bundle.read_manifest().first()[:3] == (3, 5, True)


def test_zero_byte_batch_file_raises(spark, tmp_path):
    pq.write_table(pa.table({"entry_id": ["a"]}), tmp_path / "1.parquet")
    (tmp_path / "2.parquet").touch()
    with pytest.raises(ValueError, match="2.parquet"):
        parquet_batches.read_parquet_batches(spark, [tmp_path])


def test_merge_rejects_empty_input_and_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="no batch files"):
        merge.merge_parquet_batches(spark, [], tmp_path)
    with pytest.raises(InvalidRequest):
        merge.merge_parquet_batches(spark, [tmp_path], tmp_path, "xlsx")


def test_json_merge_writes_one_array_per_run_and_skips_malformed_runs(
    spark, files, tmp_path
):
    with overridden(spark, MANY_SMALL_TASKS_CONF):
        merged = merge.merge_json_batches(
            files, tmp_path / "merged", tmp_path / "failed"
        )
    element_rows = merged.elements().filter("request_id = 1").collect()
    arrays = {path.name: read_file(path) for path in (tmp_path / "merged").iterdir()}
    assert arrays == {
        "1.json": LONG_RUN_ELEMENTS,
        "2.json": [],
        "-4.json": ["a", None, []],
    }
    assert type(arrays["1.json"][0]["x"]) is float
    failed_pages = sorted(
        (row["request_id"], row["page"]) for row in read_files(tmp_path / "failed")
    )
    assert failed_pages == [(3, 2), (3, 7)]
    elements_by_number = {row.element_no: json.loads(row.doc) for row in element_rows}
    assert elements_by_number == dict(enumerate(LONG_RUN_ELEMENTS, 1))
    with pytest.raises(FileExistsError):
        merge.merge_json_batches(files, tmp_path / "merged", tmp_path / "failed again")


def test_large_array_is_read_in_parallel_without_shuffling_or_staging_data(
    spark, tmp_path, shared_dir
):
    pages = [
        (1, n, json.dumps([[f"{n * 9 + k:>30000}"] for k in range(1, 10)]))
        for n in range(80)
    ]
    files_before = set(list_data_files(shared_dir))
    with overridden(spark, MANY_SMALL_TASKS_CONF):
        batches_df = make_df(spark, schemas.JSON_BATCH_SCHEMA, pages)
        elements_df = merge.merge_json_batches(
            batches_df, tmp_path / "merged", tmp_path / "bad"
        ).elements()
    assert (
        sum(
            path.stat().st_size
            for path in set(list_data_files(shared_dir)) - files_before
        )
        < 50_000
    )
    assert get_executed_plan(elements_df).index("MapInArrow") < get_executed_plan(
        elements_df
    ).index("Exchange")
    rows = elements_df.withColumn("task", spark_partition_id()).collect()
    numbered_values = sorted(
        (row.element_no, int(json.loads(row.doc)[0])) for row in rows
    )
    assert numbered_values == [(number, number) for number in range(1, 721)]
    assert len({row.task for row in rows}) > 1

    merged_path = tmp_path / "merged" / "1.json"
    merged_path.write_text(json.dumps(json.loads(merged_path.read_text()), indent=4))
    with pytest.raises(Exception, match="has changed"):
        elements_df.collect()


def test_parallel_compression_produces_valid_zip(spark, files, tmp_path):
    output_settings = {1: None, 2: (None, True), 3: None, -4: ("json", False)}
    rows = [
        {"request_id": run_id, "output_settings": output}
        for run_id, output in output_settings.items()
    ]
    requests_df = make_df(spark, schemas.EXPORT_REQUEST_SCHEMA, rows * 2)
    page_log_df = make_df(
        spark, schemas.PAGE_RESULT_SCHEMA, [(1, 1, 5, 900, "start", "end", None)]
    )
    with overridden(spark, MANY_SMALL_TASKS_CONF):
        archives_df = run_bundles.zip_runs(
            files, requests_df, page_log_df, tmp_path / "zips"
        ).bundles()
    assert dict(archives_df.select("request_id", "n_elements").collect()) == {
        1: len(LONG_RUN_ELEMENTS),
        2: 0,
    }
    assert sorted(path.name for path in (tmp_path / "zips").iterdir()) == [
        "1.zip",
        "2.zip",
    ]
    for run_id, elements in {1: LONG_RUN_ELEMENTS, 2: []}.items():
        with zipfile.ZipFile(tmp_path / "zips" / f"{run_id}.zip") as archive:
            assert archive.namelist() == ["data.json", "metadata.json"]
            assert {member.compress_type for member in archive.infolist()} == {
                zipfile.ZIP_DEFLATED
            }
            assert json.loads(archive.read("data.json")) == elements
            manifest = json.loads(archive.read("metadata.json"))
        assert list(manifest) == ["note", "data", "schema"]
        assert manifest["data"]["num_entries_exported"] == len(elements)
        logged_values = [
            manifest["data"][name]
            for name in ("num_entries_available", "search_end_time")
        ]
        assert logged_values == ([900, "end"] if elements else [0, ""])
        assert manifest["data"]["user_input"]["output_settings"]["zip_output"] is True


@settings(database=None, deadline=None)
@given(st.binary(), st.binary(), st.integers(1, 70_000))
def test_combine_crc32_matches_checksum_of_concatenation(first, chunk, repeats):
    second = chunk * repeats
    combined = combine_crc32(zlib.crc32(first), zlib.crc32(second), len(second))
    assert combined == zlib.crc32(first + second)


def test_partially_written_file_is_not_committed(tmp_path):
    (tmp_path / "drafts").mkdir()
    with pytest.raises(OSError, match="lost"):
        with finished_file(
            TaskFileSystem().folder(f"file:{tmp_path}"), "1.zip", "drafts"
        ) as out:
            out.write(b"half")
            raise OSError("lost")
    assert not (tmp_path / "1.zip").exists()


def test_reads_page_directory_and_quarantines_malformed_files(spark, tmp_path):
    # The empty, truncated and incorrectly encoded files are synthetic test data.
    contents = {
        "7/1.json": '[{"a": "é"}, null]'.encode(),
        "7/2.json": b"",
        "7/3.json": b'[{"a": 1}, {',
        "7/4.json": '["é"]'.encode("latin-1"),
        "request_id=8/page=5/part-0.txt": b"[1]",
        "6.json": b"[true]",
    }
    for name, content in contents.items():
        (tmp_path / "my pages" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "my pages" / name).write_bytes(content)
    documents = read_json_batches(
        spark, tmp_path / "my pages", tmp_path / "quarantine"
    ).collect()
    actual = {
        tuple(row[:3]): row.document and row.document.toPython() for row in documents
    }
    assert actual == {
        (0, 6, 1): True,
        (7, 1, 1): {"a": "é"},
        (7, 1, 2): None,
        (8, 5, 1): 1,
    }
    quarantined = {
        (row["request_id"], row["page"]) for row in read_files(tmp_path / "quarantine")
    }
    assert quarantined == {(7, 2), (7, 3), (7, 4)}


def test_json_pages_round_trip_through_merge(spark, entries, tmp_path):
    write_batches(PageSpan.of(entries, 300), tmp_path / "pages", "json")
    pages_df = read_json_batch_files(spark, tmp_path / "pages")
    merge.merge_json_batches(pages_df, tmp_path / "merged", tmp_path / "failed")
    assert [row["entry_id"] for row in read_files(tmp_path / "merged")] == values(
        entries
    )
