"""Tests for field selection, struct flattening and schema merging."""

import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DataType

from entrymill.errors import ColumnNameCollision
from entrymill.functions.nested import common_type, iter_value_paths
from entrymill.operators.batches import concat_batches
from entrymill.operators.shape import nested_to_json, select_fields, flatten_structs
from entrymill.session import literal_column_names
from tests.helpers import collect_dicts, make_df

NESTED_SCHEMA = """
    entry_id string, results_raw string, results struct<a bigint, b struct<c bigint>>,
    data struct<results array<struct<x bigint, y bigint>>, `w (mm)` bigint>
"""


@pytest.mark.parametrize(
    ("include", "exclude", "kept"),
    [
        (["results*"], [], "results_raw results.a results.b.c"),
        (["results"], ["results.b.c"], "results.a"),
        (["results.a"], ["results"], ""),
        (["result", "*.b.", "RESULTS", ""], [], ""),
        ([" '*.x' ", '"data.w (mm)"'], ["nothing"], "data.results.x data.w (mm)"),
        (["data?results", "data.[r]esults"], [], ""),
        ([], ["*"], ""),
        ([], ["*results*"], "data.w (mm)"),
    ],
)
def test_patterns_select_fields_and_always_keep_entry_id(spark, include, exclude, kept):
    selected_df = select_fields(make_df(spark, NESTED_SCHEMA, []), include, exclude)
    assert " ".join(iter_value_paths(selected_df.schema)) == f"entry_id {kept}".strip()


def test_selection_preserves_null_structs_arrays_and_elements(spark):
    rows = [
        ("nulls", None, None, (None, 1)),
        ("hollow", None, (None, (5,)), ([None, (None, 2)], 1)),
    ]
    assert collect_dicts(
        select_fields(make_df(spark, NESTED_SCHEMA, rows), ["results.a", "*.x"])
    ) == [
        {"entry_id": "nulls", "results": None, "data": {"results": None}},
        {
            "entry_id": "hollow",
            "results": {"a": None},
            "data": {"results": [None, {"x": None}]},
        },
    ]


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ColumnNameCollision, match="a.b"):
        flatten_structs(make_df(spark, "`a.b` bigint, a struct<b bigint>", []))
    mixed_case_df = make_df(spark, "a struct<T bigint, t bigint>", [((1, 2),)])
    with pytest.raises(ColumnNameCollision):
        flatten_structs(mixed_case_df)
    with literal_column_names(spark):
        assert collect_dicts(flatten_structs(mixed_case_df)) == [{"a.T": 1, "a.t": 2}]


def test_flatten_does_not_substitute_variables_in_column_names(spark):
    nested_df = spark.range(1).select(struct(col("id").alias("${env:HOME}")).alias("a"))
    assert collect_dicts(flatten_structs(nested_df)) == [{"a.${env:HOME}": 0}]


def test_nested_to_json_serializes_values_and_preserves_nulls(spark):
    schema = "`a.list` array<bigint>, text string, pair struct<a bigint>, lookup map<string,bigint>"
    rows = [([1, None], '"', (None,), {"k": None}), ([], None, None, None)]
    assert list(map(tuple, nested_to_json(make_df(spark, schema, rows)).collect())) == [
        ("[1,null]", '"', '{"a":null}', '{"k":null}'),
        ("[]", None, None, None),
    ]


@pytest.mark.parametrize(
    ("left", "right", "merged"),
    [
        ("void", "array<int>", "array<int>"),
        ("int", "bigint", "bigint"),
        ("bigint", "float", "double"),
        ("decimal(5,2)", "decimal(4,3)", "decimal(6,3)"),
        ("bigint", "decimal(3,1)", "decimal(21,1)"),
        ("bigint", "boolean", "string"),
        ("array<void>", "array<double>", "array<double>"),
        ("array<bigint>", "struct<a bigint>", "string"),
        ("map<string,int>", "map<string,double>", "map<string,double>"),
        (
            "array<struct<a bigint>>",
            "array<struct<a string>>",
            "array<struct<a:string>>",
        ),
    ],
)
def test_common_type_is_commutative(spark, left, right, merged):
    left = DataType.fromDDL(left)
    right = DataType.fromDDL(right)
    assert common_type(left, right).simpleString() == merged
    assert common_type(right, left).simpleString() == merged


def test_concat_batches_keeps_new_columns_and_casts_directly_to_final_type(spark):
    batches = [
        make_df(spark, "v bigint", [(1,), (1,)]),
        make_df(spark, "late boolean, v double", [(True, 2.5)]),
        make_df(spark, "v struct<a bigint>", [((None,),), (None,)]),
    ]
    assert list(map(tuple, concat_batches(batches).collect())) == [
        ("1", None),
        ("1", None),
        ("2.5", True),
        ('{"a":null}', None),
        (None, None),
    ]
