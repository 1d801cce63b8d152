"""Check that streaming jobs match batch results regardless of micro-batching, order and restarts."""

import shutil

import pytest
from pyspark.sql.functions import col

from entrymill import SearchSettings, schemas
from entrymill.operators import runs
from entrymill.operators.batches import split_batches
from entrymill.operators.changes import VERSION_COLUMNS, apply_changes
from entrymill.operators.shape import flatten_structs
from entrymill.plans.search import find_matches
from entrymill.streaming import jobs, upserts
from entrymill.streaming.upserts import UpsertTable
from tests.helpers import make_df, make_request


class FileArrivalSimulator:
    """Copies each table's three part files into the stream's input directory one at a time."""

    def __init__(self, spark, tables_dir, work_dir):
        self.spark = spark
        self.tables = tables_dir
        self.inbox = work_dir / "in"
        self.job = work_dir / "job"

    def whole(self, name):
        return self.spark.read.parquet(str(self.tables / f"{name}.parquet"))

    def stream_after(self, name, part, schema):
        (self.inbox / name).mkdir(parents=True, exist_ok=True)
        if part is not None:
            shutil.copy(
                self.tables / f"{name}.parquet" / f"part-{part}.parquet",
                self.inbox / name,
            )
        return jobs.read_stream(self.spark, self.inbox / name, schema)

    def parts(self):
        """Yield the part number to add before each run, or None for the run that replays a batch."""
        yield 2
        yield 0
        # Simulate a crash after batch 1 wrote its output but before it was committed to the checkpoint.
        for commit_file in (self.job / "checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()
        yield None
        yield 1


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path):
    return FileArrivalSimulator(spark, awkward_dir, tmp_path)


def assert_same_rows(actual_df, expected_df):
    assert actual_df.columns == expected_df.columns
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_entries_are_appended_exactly_once(arrivals):
    request = make_request({"entry_type": "ELNSample"}, required_include=["results*"])
    for part in arrivals.parts():
        entries_stream = arrivals.stream_after("entries", part, schemas.ENTRY_SCHEMA)
        export = jobs.StreamingEntryExport(entries_stream, request, arrivals.job)
        manifest = export.catch_up()
    expected_df = flatten_structs(
        find_matches(arrivals.whole("entries"), "u3", request.search_settings)
    )
    assert_same_rows(export.read(), expected_df)
    assert manifest.num_entries_exported == expected_df.count()
    assert len(list((arrivals.job / "manifests").iterdir())) == 4


def test_batch_files_are_merged_or_quarantined_exactly_once(spark, arrivals):
    for part in arrivals.parts():
        files_stream = arrivals.stream_after(
            "json_batches", part, schemas.JSON_BATCH_SCHEMA
        )
        jobs.merge_json_batches(files_stream, arrivals.job).awaitTermination()
    columns = ["request_id", "page", "element_no", "doc", "content"]
    merged_df = jobs.read_merged_documents(spark, arrivals.job)
    assert_same_rows(
        merged_df.select(*columns, (col("outcome") == "accepted").alias("readable")),
        split_batches(arrivals.whole("json_batches"), with_text=True).select(
            *columns, "readable"
        ),
    )


def test_run_progress_counts_each_page_once(spark, arrivals):
    for part in arrivals.parts():
        table = UpsertTable(spark, arrivals.job, "request_id")
        pages_stream = arrivals.stream_after(
            "page_results", part, schemas.PAGE_RESULT_SCHEMA
        )
        jobs.track_run_progress(pages_stream, table).awaitTermination()
    assert_same_rows(
        table.read(), runs.compute_run_progress(arrivals.whole("page_results"))
    )


def test_request_status_handles_pages_arriving_before_or_after_request(spark, arrivals):
    for part in arrivals.parts():
        table = UpsertTable(spark, arrivals.job, "request_id")
        requests_stream = arrivals.stream_after(
            "export_requests", part, schemas.EXPORT_REQUEST_SCHEMA
        )
        pages_stream = arrivals.stream_after(
            "page_results", part, schemas.PAGE_RESULT_SCHEMA
        )
        jobs.track_request_status(
            requests_stream, pages_stream, table
        ).awaitTermination()
    expected_df = runs.compute_request_status(
        *map(arrivals.whole, ["export_requests", "page_results"])
    )
    assert_same_rows(table.read(), expected_df)


def test_late_change_does_not_overwrite_newer_row_or_restore_deleted_row(
    spark, arrivals
):
    search = SearchSettings(
        {"tags": {"none": ["draft"]}}, required_include=["data.results"]
    )
    for part in arrivals.parts():
        table = UpsertTable(spark, arrivals.job, "entry_id")
        changes_stream = arrivals.stream_after(
            "entry_changes", part, schemas.ENTRY_CHANGE_SCHEMA
        )
        jobs.refresh_export(changes_stream, "u3", search, table).awaitTermination()
    state_df = apply_changes(
        make_df(spark, schemas.ENTRY_SCHEMA, []), arrivals.whole("entry_changes")
    )
    assert_same_rows(
        table.read().drop(*VERSION_COLUMNS),
        flatten_structs(find_matches(state_df, "u3", search)),
    )


def test_running_query_processes_files_in_micro_batches(spark, awkward_dir, tmp_path):
    path = awkward_dir / "page_results.parquet"
    table = UpsertTable(spark, tmp_path, "request_id")
    pages_stream = jobs.read_stream(
        spark, path, schemas.PAGE_RESULT_SCHEMA, max_files=1
    )
    query = jobs.track_run_progress(pages_stream, table, interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted(path.name for path in (tmp_path / "updates").iterdir()) == ["1", "2"]
    assert_same_rows(
        table.read(), runs.compute_run_progress(spark.read.parquet(str(path)))
    )


def test_updates_are_compacted_into_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "UPDATES_PER_SNAPSHOT", 2)
    table = UpsertTable(spark, tmp_path, "id")
    expected = {}
    table.create(make_df(spark, "id bigint, seen bigint", []).schema)
    assert table.read().collect() == []
    for batch_id in range(8):
        rows = [
            (batch_id, batch_id, False),
            (-9, batch_id, False),
            (batch_id - 3, None, True),
        ]
        table.apply(
            make_df(spark, "id bigint, seen bigint, deleted boolean", rows), batch_id
        )
        expected |= {batch_id: batch_id, -9: batch_id}
        expected.pop(batch_id - 3, None)
        assert dict(table.read().collect()) == expected
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "4",
        "6",
    ]
    assert table.expired() == []

    restarted_table = UpsertTable(spark, tmp_path, "id")
    for batch_id in (8, 9):
        restarted_table.apply(
            make_df(spark, "id bigint, seen bigint, deleted boolean", []), batch_id
        )
    expired_paths = [
        f"{folder.parent.name}/{folder.name}" for folder in restarted_table.expired()
    ]
    assert expired_paths == ["snapshots/4", "updates/4", "updates/5"]
