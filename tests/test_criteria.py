"""Tests for scopes and search criteria on typed entries and raw documents."""

from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from entrymill import InvalidQuery, InvalidRequest
from entrymill.operators.criteria import build_condition, match_entries
from entrymill.operators.scopes import OwnershipColumns, filter_by_scope
from tests import brute_force
from tests.expectations import make_table_loader
from tests.helpers import make_df, values

FIELD_VALUES = {
    "entry_type": ["ELNSample", "elnsample", ""],
    "tags": ["draft", "reviewed", ""],
    "results.material.space_group": [1, 1.5, 2**53],
    "results.properties.spectrum": [0, 3.0, 1e22],
    "data.results.flag": ["ok", "OK"],
    "data.steps.inputs.grams": [1, 500.0],
}


def _condition_strategy(path):
    value = st.sampled_from(FIELD_VALUES[path])
    value_lists = st.lists(value, min_size=1, max_size=3)
    set_filters = st.dictionaries(
        st.sampled_from(["any", "all", "none"]), value_lists, min_size=1, max_size=1
    )
    range_filters = st.dictionaries(
        st.sampled_from(["gt", "gte", "lt", "lte"]), value, min_size=1
    )
    return st.fixed_dictionaries({path: value | set_filters | range_filters})


QUERIES = st.recursive(
    st.sampled_from(sorted(FIELD_VALUES)).flatmap(_condition_strategy),
    lambda inner: st.fixed_dictionaries({"not": inner})
    | st.dictionaries(st.sampled_from(["and", "or"]), st.lists(inner, max_size=3)),
    max_leaves=5,
)


@pytest.fixture(scope="module")
def entry_dicts(awkward_dir):
    return make_table_loader(awkward_dir)("entries")


def test_query_matches_brute_force_and_negation_matches_complement(
    entries, entry_dicts
):
    @settings(max_examples=40, deadline=None, derandomize=True, database=None)
    @given(QUERIES)
    def check_query(query):
        expected = {
            entry["entry_id"]
            for entry in entry_dicts
            if brute_force.matches_query(entry, query)
        }
        conditions = [
            build_condition(q, entries.schema) for q in (query, {"not": query})
        ]
        for key, is_match, is_negated_match in entries.select(
            "entry_id", *conditions
        ).collect():
            assert (bool(is_match), is_negated_match) == (
                key in expected,
                key not in expected,
            )

    check_query()


@pytest.mark.parametrize(
    "query",
    [
        {"colour": "red"},
        {"Entry_type": "ELNSample"},
        {"entry_type.name": "x"},
        {"entry_type.": "x"},
        {"": "x"},
        {"entry_type": 1},
        {"entry_type": None},
        {"entry_type": ["ELNSample"]},
        {"entry_type": {}},
        {"entry_type": {"like": "E"}},
        {"entry_type": {"any": "ELNSample"}},
        {"entry_type": {"any": ["a"], "gt": "a"}},
        {"entry_type": "\ud800"},
        {"published": 1},
        {"published": {"gt": False}},
        {"results_version": True},
        {"results_version": "1"},
        {"results_version": 10**400},
        {"created_at": {"gt": "yesterday"}},
        {"results": {"method.status": "failed"}},
        {"results.method": "DFT"},
        {"data.results": {"colour": "red"}},
        {"or": {"tags": "draft"}},
        {"not": [{"tags": "draft"}]},
        {"and": [{}, {"not": {"colour": "red"}}]},
    ],
    ids=lambda query: str(query)[:50],
)
def test_invalid_query_is_rejected_before_reading(entries, query):
    with pytest.raises(InvalidQuery):
        match_entries(entries, query)


def test_nested_query_requires_same_element_to_match_all_conditions(spark):
    readings_df = make_df(
        spark,
        "entry_id string, readings array<struct<flag string, value double>>",
        [
            ("apart", [("ok", 1.0), ("bad", 50.0)]),
            ("same", [("ok", 50.0)]),
            ("null", [None]),
        ],
    )
    nested_query = {"readings": {"flag": "ok", "value": {"gte": 45}}}
    dotted_query = {"readings.flag": "ok", "readings.value": {"gte": 45}}
    assert values(match_entries(readings_df, nested_query)) == ["same"]
    assert values(match_entries(readings_df, dotted_query)) == ["apart", "same"]
    assert values(
        match_entries(readings_df, {"readings": {"not": {"flag": "ok"}}})
    ) == ["apart"]


def test_both_timestamp_types_compare_in_utc_with_microsecond_precision(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, microsecond) for microsecond in (0, 1)
    ]
    rows = [
        (str(ts.microsecond), ts, ts.replace(tzinfo=timezone.utc)) for ts in timestamps
    ]
    df = make_df(spark, "entry_id string, clock timestamp_ntz, instant timestamp", rows)
    for field in ("clock", "instant"):
        for bound in ("2024-03-10T02:30:00", "2024-03-10T04:30:00+02:00"):
            assert values(match_entries(df, {field: {"gt": bound}})) == ["1"]


def test_criteria_support_flattened_tables_and_column_expressions(spark):
    flat_df = make_df(spark, "entry_id string, `a.b` bigint", [("x", 1), ("y", 2)])
    assert values(match_entries(flat_df, {"a.b": 2})) == ["y"]
    assert values(match_entries(flat_df, col("`a.b`") < 2)) == ["x"]


def test_ownership_column_names_are_configurable(spark):
    rows = [
        ("mine", "ann", None, None),
        ("given", "bo", ["ann"], True),
        ("other", "bo", [], False),
    ]
    df = make_df(
        spark, "entry_id string, author string, team array<string>, open boolean", rows
    )
    columns = OwnershipColumns(owner="author", shared_with="team", published="open")
    assert values(filter_by_scope(df, "shared", "ann", columns)) == ["given", "mine"]
    assert values(filter_by_scope(df, "staging", "ann", columns)) == ["mine"]
    with pytest.raises(InvalidRequest):
        filter_by_scope(df, "everyone", "ann", columns)
