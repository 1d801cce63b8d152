"""Tests for staged tables and the size checks that guard every broadcast."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest

from entrymill.llm.key_filter import bloom_filter_size, sift
from entrymill.llm.staging import (
    BROADCAST_SETTING,
    join_sparse,
    join_staged,
    most_frequent,
    staging_area,
)
from entrymill.session import overridden
from tests.helpers import make_df


def get_broadcast_kind(joined_df):
    """Return the set of broadcast kinds in the plan: `table` or `filter` (a key Bloom filter).

    The set is empty if the join broadcasts nothing.
    """
    first_columns = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", get_formatted_plan(joined_df)
    )
    return {
        "filter" if first_column == "word_number" else "table"
        for first_column in first_columns
    }


def get_formatted_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize(
    ("limit", "sent"), [("640", {"table"}), ("319", {"filter"}), ("15", set())]
)
def test_table_is_broadcast_only_within_size_limit(spark, shared_dir, limit, sent):
    conf = {BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    left_df = spark.range(300).selectExpr("id AS n", "if(id % 3 = 0, 0, id) AS id")
    with overridden(spark, conf), staging_area(spark) as stage:
        table = stage(spark.range(10).selectExpr("id", "id * 2 AS twice"))
        expected = sorted(left_df.join(table.rows, "id", "left").collect())
        salted_df = join_staged(left_df, table, ["id"], "left", "n", rereadable=True)
        single_pass_df = join_staged(left_df, table, ["id"], "left", "n")
        sparse_df = join_sparse(left_df, table, "id", "left")
        assert get_broadcast_kind(salted_df) == get_broadcast_kind(sparse_df) == sent
        assert get_broadcast_kind(single_pass_df) == sent - {"filter"}
        for joined_df in (salted_df, single_pass_df, sparse_df):
            assert sorted(joined_df.collect()) == expected
    assert not list(shared_dir.glob("scratch-*"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "key", ["nullif(id, 7)", "named_struct('a', nullif(id, 7), 'b', 'x')"]
)
def test_bloom_filter_false_positives_do_not_change_join_results(spark, how, key):
    left_df = spark.range(2000).selectExpr("id % 1000 AS id")
    left_df = left_df.selectExpr(f"{key} AS key", "'own' AS word_bits", "id AS `a.b`")
    with overridden(spark, {BROADCAST_SETTING: "160"}), staging_area(spark) as stage:
        int_keys_df = spark.range(0, 1000, 7).selectExpr("int(id) AS id")
        table = stage(int_keys_df.selectExpr(f"{key} AS key", "id AS extra"))
        joined_df = join_staged(left_df, table, ["key"], how, rereadable=True)
        assert "filter" in get_broadcast_kind(joined_df)
        assert Counter(joined_df.collect()) == Counter(
            left_df.join(table.rows, "key", how).collect()
        )


@pytest.mark.parametrize(("max_bytes", "max_share"), [(10**9, 0.01), (5100, 0.2)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, max_share
):
    n_words = bloom_filter_size(5000, max_bytes)
    assert n_words * 16 <= max_bytes
    candidates_df, unmatched_df = sift(
        spark.range(105_000), spark.range(5000), ["id"], n_words
    )
    assert candidates_df.filter("id < 5000").count() == 5000
    assert (
        candidates_df.count()
        == 105_000 - unmatched_df.count()
        < 5000 + max_share * 100_000
    )


@pytest.mark.parametrize(("n_keys", "max_bytes"), [(5000, 4900), (0, 0), (0, -1)])
def test_bloom_filter_size_is_none_when_byte_limit_is_too_small(n_keys, max_bytes):
    assert bloom_filter_size(n_keys, max_bytes) is None


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, []), (3, [90]), (4, [7, 7, 7, 90])]
)
def test_most_frequent_never_exceeds_row_limit(spark, limit, expected):
    counts_df = make_df(spark, "count bigint", [(n,) for n in (7, 1, 90, 7, 1, 7)])
    assert (
        sorted(row[0] for row in most_frequent(counts_df, limit).collect()) == expected
    )
