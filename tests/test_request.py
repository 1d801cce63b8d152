"""Tests for request validation, deployment settings and user input cleaning."""

import pytest
from pyspark.sql.functions import col

from entrymill import DeploymentSettings, ExportRequest, InvalidQuery, InvalidRequest
from entrymill.functions.typed_input import clean, cleaned, parse_query
from entrymill.request import MAX_ENTRIES_SETTING
from entrymill.session import overridden
from tests.helpers import make_df

MINIMAL_REQUEST = {
    "upload_id": "lab",
    "user_id": "u3",
    "search_settings": {"query": "{}"},
    "output_settings": {},
}
CLEANING_CASES = {
    "  'results*'　\n": "results*",
    "'\"a\"'": "a",
    "\"'a'\"": "'a'",
    "' a '": " a ",
    "​a": "​a",
    "''": "",
}


def test_defaults_apply_to_missing_or_null_settings():
    request = ExportRequest.from_dict(
        MINIMAL_REQUEST | {"output_settings": {"zip_output": None}}
    )
    assert request.to_dict() == MINIMAL_REQUEST | {
        "search_settings": {
            "query": "{}",
            "owner": "visible",
            "page_size": 1000,
            "required_include": [],
            "required_exclude": [],
        },
        "output_settings": {"output_file_type": "parquet", "zip_output": True},
    }
    assert ExportRequest.from_dict(request.to_dict()) == request


@pytest.mark.parametrize(
    ("change", "named"),
    [
        ({"upload_id": None}, "upload_id"),
        ({"upload_id": "../elsewhere"}, "upload_id"),
        ({"upload_id": ".."}, "upload_id"),
        ({"user_id": 3}, "user_id"),
        ({"output_settings": None}, "output_settings"),
        ({"output_file_type": "csv"}, "output_file_type"),
        ({"output_settings": {"output_file_type": "xlsx"}}, "output_file_type"),
        ({"output_settings": {"zip_output": "yes"}}, "zip_output"),
        ({"search_settings": {}}, "query"),
        ({"search_settings": {"query": [1]}}, "query"),
        ({"search_settings": {"query": "{}", "owner": "Public"}}, "owner"),
        ({"search_settings": {"query": "{}", "page_size": 0}}, "page_size"),
        ({"search_settings": {"query": "{}", "page_size": True}}, "page_size"),
        (
            {"search_settings": {"query": "{}", "required_include": "results*"}},
            "required_include",
        ),
        (
            {"search_settings": {"query": "{}", "required_exclude": [None]}},
            "required_exclude",
        ),
    ],
)
def test_validation_error_names_invalid_setting(change, named):
    with pytest.raises(InvalidRequest, match=named):
        ExportRequest.from_dict(MINIMAL_REQUEST | change)


@pytest.mark.parametrize("limit", [0, -1, 2.5, "10"])
def test_max_entries_must_be_positive_integer(limit):
    with pytest.raises(InvalidRequest):
        DeploymentSettings(max_entries=limit)


def test_max_entries_is_read_from_session_config(spark):
    assert DeploymentSettings.from_session(spark).max_entries == 100_000
    for config_value, expected_limit in {"25": 25, "none": None}.items():
        with overridden(spark, {MAX_ENTRIES_SETTING: config_value}):
            assert DeploymentSettings.from_session(spark).max_entries == expected_limit
    with overridden(spark, {MAX_ENTRIES_SETTING: "0"}), pytest.raises(InvalidRequest):
        DeploymentSettings.from_session(spark)
    assert spark.conf.get(MAX_ENTRIES_SETTING, None) is None


def test_python_and_spark_text_cleaning_match(spark):
    assert {text: clean(text) for text in CLEANING_CASES} == CLEANING_CASES
    text_df = make_df(spark, "text string", [(text,) for text in CLEANING_CASES])
    assert (
        dict(text_df.select("text", cleaned(col("text"))).collect()) == CLEANING_CASES
    )


def test_query_text_allows_single_quotes_and_duplicate_keys():
    assert parse_query(" \"{'a': 1, 'a': 'b'}\"\n") == {"a": "b"}


def test_query_with_apostrophe_must_be_passed_as_dict():
    assert parse_query({"entry_name": "O'Brien"}) == {"entry_name": "O'Brien"}
    with pytest.raises(InvalidQuery):
        parse_query('{"entry_name": "O\'Brien"}')


@pytest.mark.parametrize(
    "text", ["", "[]", "{'a': True}", "{'a': NaN}", "{} x", "{a: 1}"]
)
def test_invalid_query_text_is_rejected(text):
    with pytest.raises(InvalidQuery):
        parse_query(text)
