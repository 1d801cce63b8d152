"""Physical plan checks for performance problems that small datasets would not reveal."""

import re

import pytest

from entrymill import NO_LIMIT, SearchSettings, search_entries
from entrymill.queries import batches, operations, paging, search, shape
from entrymill.queries.common import SAMPLE_RESULTS
from entrymill.session import overridden
from tests.helpers import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    config_keys = [
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    ]
    with overridden(spark, dict.fromkeys(config_keys, "5000")):
        yield


def extract_scan_detail(plan, name):
    return re.search(rf"{name}: (.*?)(, ReadSchema|$)", plan, re.MULTILINE)[1]


def test_search_prunes_columns_and_pushes_down_filter_without_shuffle(
    spark, sample_dir
):
    matches_df = search_entries(
        spark, sample_dir / "entries.parquet", "u3", SAMPLE_RESULTS, NO_LIMIT
    )
    plan = get_executed_plan(matches_df)
    assert "Exchange" not in plan
    assert "EqualTo(entry_type,ELNSample)" in extract_scan_detail(plan, "PushedFilters")
    assert not re.search(
        "method_name|description|steps|tags", extract_scan_detail(plan, "ReadSchema")
    )


def test_unused_fields_inside_arrays_are_pruned(spark, sample_dir):
    settings = SearchSettings(
        {"data.results.flag": "ok"}, required_include=["data.results.value"]
    )
    matches_df = search_entries(
        spark, sample_dir / "entries.parquet", "u3", settings, NO_LIMIT
    )
    assert "array<struct<value:double,flag:string>>" in extract_scan_detail(
        get_executed_plan(matches_df), "ReadSchema"
    )


def test_nested_range_and_cursor_filters_are_pushed_down(spark, sample_dir):
    pushed_filters = extract_scan_detail(
        get_executed_plan(search.match_range(spark, str(sample_dir))), "PushedFilters"
    )
    assert "GreaterThanOrEqual(results.properties.band_gap,1.0)" in pushed_filters
    assert "GreaterThan(created_at," in pushed_filters
    assert "GreaterThan(entry_id,M)" in get_executed_plan(
        paging.page_after(spark, str(sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        paging.cap_entries,
        search.owner_scopes,
        search.saved_search_matches,
        shape.exclude_fields,
        shape.tabulate_entries,
        shape.nested_to_json,
        batches.read_json_batches,
    ],
)
def test_row_wise_jobs_scan_once_without_shuffle_or_python_udfs(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, str(sample_dir)))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "job",
    [
        paging.assign_pages,
        paging.page_stats,
        paging.page_each_upload,
        paging.page_by_bytes,
        operations.assign_bundle_names,
        operations.count_available_per_request,
        operations.find_resume_points,
    ],
)
def test_ordered_jobs_avoid_single_partition_and_cross_joins(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, str(sample_dir)))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    ("job", "parser"),
    [
        (batches.reconcile_json_batches, "from_json|JsonToStructs"),
    ],
)
def test_documents_are_parsed_once(spark, sample_dir, job, parser):
    assert len(re.findall(parser, get_executed_plan(job(spark, str(sample_dir))))) == 1
