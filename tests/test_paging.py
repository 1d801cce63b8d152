"""Tests for ranking, pagination, cursors and limits, including their handling of data skew."""

from itertools import accumulate

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import spark_partition_id

from entrymill import InvalidRequest
from entrymill.operators import estimates, ordering, paging
from entrymill.operators.counts import summarize_export
from entrymill.operators.skew import skew_aware_join
from entrymill.session import overridden
from tests.helpers import make_df, values

KEYS = sorted(
    ["", " ", "A", "a", "é", "～", "😀", '"', "\\", *(f"k{n}" for n in range(21))]
)
SHUFFLE_ONLY_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def keys(spark):
    return make_df(spark, "entry_id string", [(key,) for key in reversed(KEYS)])


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 20,000 rows, about 90% of them in group 0."""
    return spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id % 700, 0) AS grp")


def get_max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("page_size", [7, 10, 31])
def test_cursor_pagination_matches_assigned_pages(keys, page_size):
    cursor_rows, cursor = [], None
    for page in range(1, paging.count_pages(len(KEYS), page_size) + 1):
        assert (cursor is None) == (page == 1)
        rows = paging.get_page_after(keys, cursor, page_size).collect()
        cursor_rows += [(row.entry_id, page, row.row_no) for row in rows]
        cursor = rows[0][paging.NEXT_CURSOR]
    assert cursor is None
    assert [key for key, _, _ in cursor_rows] == KEYS
    paged_df = paging.assign_pages(keys.repartition(5), page_size).drop("entry_rank")
    assert sorted(map(tuple, paged_df.collect())) == cursor_rows


def test_distributed_page_matches_single_task_page(spark, keys, monkeypatch):
    cursors = [None, KEYS[17], KEYS[25], KEYS[-1]]
    single_task_df = paging.get_pages_after(keys, cursors, 12)
    monkeypatch.setattr(paging, "MAX_PAGE_IN_ONE_TASK", 11)
    distributed_df = paging.get_pages_after(keys, cursors, 12)
    assert distributed_df.dtypes == single_task_df.dtypes
    assert sorted(distributed_df.collect(), key=repr) == sorted(
        single_task_df.collect(), key=repr
    )
    large_page_df = paging.get_page_after(
        spark.range(30_000).toDF("entry_id"), 99, 20_000
    )
    assert large_page_df.count() == 20_000
    assert get_max_partition_size(large_page_df) < 10_000


@pytest.mark.parametrize("limit", [1, 12, 29, 30, 31])
def test_limit_keeps_first_keys_and_flags_truncation_only_when_exceeded(keys, limit):
    assert values(paging.cap_entries(keys, limit)) == KEYS[:limit]
    assert tuple(summarize_export(keys, limit).first()) == (
        30,
        min(limit, 30),
        limit < 30,
    )


@pytest.mark.parametrize(
    "margin", [1.15, 0.3], ids=["first bound suffices", "bound is widened"]
)
def test_small_limit_ranks_only_lowest_keys(spark, monkeypatch, margin):
    ranked_counts = []

    def key_order_spy(input_df, key):
        ranked_counts.append(input_df.count())
        return ordering.key_order(input_df, key)

    monkeypatch.setattr(paging, "key_order", key_order_spy)
    monkeypatch.setattr(paging, "_BOUND_MARGIN", margin)
    df = spark.range(200_000).selectExpr("id * 7919 % 200000 AS entry_id")
    limited_df, total = paging.limit_and_count(df, 5000)
    assert (values(limited_df), total) == (list(range(5000)), 200_000)
    assert max(ranked_counts) < 7500
    assert (len(ranked_counts) == 1) == (margin > 1)


def test_rejects_non_positive_sizes(keys):
    for operator in (paging.cap_entries, paging.assign_pages, paging.page_stats):
        with pytest.raises(InvalidRequest):
            operator(keys, 0)


def test_ranks_are_exact_across_many_key_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 400)
    numbers_df = spark.range(50_000).selectExpr("id * 7919 % 50000 AS number")
    ranked_df = paging.assign_pages(numbers_df, 10, key="number")
    assert ranked_df.filter("entry_rank != number + 1").count() == 0
    assert get_max_partition_size(ranked_df) < 1000


def test_cap_entries_preserves_input_cache_state(keys):
    df = keys.select("entry_id").persist()
    paging.cap_entries(df, 3)
    assert df.storageLevel != StorageLevel.NONE
    df.unpersist()
    paging.cap_entries(df, 3)
    assert df.storageLevel == StorageLevel.NONE


def test_oversized_document_leaves_gap_in_page_numbers(spark):
    sizes = [4, None, 6, 35, 0, 1]
    df = make_df(spark, "entry_id string, size bigint", zip("abcdef", sizes))
    paged_rows = sorted(paging.paginate_by_bytes(df, "size", page_bytes=10).collect())
    assert [row.byte_offset for row in paged_rows] == [
        0,
        *accumulate(size or 0 for size in sizes[:-1]),
    ]
    assert [row.page for row in paged_rows] == [1, 1, 1, 2, 5, 5]


def test_skewed_group_is_ranked_across_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 500)
    with overridden(spark, SHUFFLE_ONLY_CONF):
        ranked_df = ordering.with_group_rank(skewed, ["grp"], "id")
        assert get_max_partition_size(ranked_df) < 8000
    expected_df = skewed.selectExpr(
        "grp",
        "id",
        "row_number() OVER (PARTITION BY grp ORDER BY id)",
        "count(*) OVER (PARTITION BY grp)",
    )
    actual_df = ranked_df.select("grp", "id", "rank", "group_total")
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_aware_join_distributes_hot_key_and_matches_regular_join(
    spark, skewed, how
):
    lookup_df = spark.range(300).selectExpr("int(id) AS grp", "id * 2 AS doubled")
    with overridden(spark, SHUFFLE_ONLY_CONF):
        joined_df = skew_aware_join(skewed, lookup_df, ["grp"], spread_by="id", how=how)
        assert get_max_partition_size(joined_df) < 12_000
    assert sorted(joined_df.collect()) == sorted(
        skewed.join(lookup_df, "grp", how).collect()
    )


def test_estimated_cursors_are_within_one_percent(spark):
    numbers_df = spark.range(640_000).toDF("entry_id")
    cursors = sorted(estimates.estimate_range_cursors(numbers_df, 16).collect())
    assert len(cursors) == 15
    assert all(abs(cursor - split_no * 40_000) < 6400 for split_no, cursor in cursors)


def test_cursors_repeat_when_fewer_matches_than_ranges(keys):
    cursors = sorted(
        estimates.estimate_range_cursors(
            keys.filter("entry_id IN ('A', 'a')"), 4
        ).collect()
    )
    assert list(map(tuple, cursors)) == [(1, "A"), (2, "A"), (3, "a")]


def test_sample_is_independent_of_partitioning(entries):
    sampled_ids = values(estimates.sample_entries(entries, 0.1))
    assert values(estimates.sample_entries(entries.repartition(7), 0.1)) == sampled_ids
