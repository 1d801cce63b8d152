"""Fuzz tests for the JSON parsers and text format round trips. All test data is synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from entrymill import OutputSettings
from entrymill.functions.json_text import array_to_json_lines, object_keys, parse_value
from entrymill.sinks.datasets import write_dataset
from entrymill.sources.datasets import read_dataset
from entrymill.storage import Location
from tests.helpers import make_df, read_files

N_TEXTS = 20_000
INVALID_JSON = object()

VALID_JSON_TEXTS = [
    '{"a": [1, -2.5e3, null], "bb": {"ccc": "x\\"\\u00e9\\n"}, "dddd": true}',
    '[{"a": "}"}, "[1]", [[], {}], 0.10, false, null]',
    '[\n  {"a": {"bb": []}},\n  ""\n]',
    '[{"a": "x\\"y"}, [1.0, {}], null, 7]',
    '[{"a": "\\u0022\\u0022"}, "{}"]',
]
JSON_FRAGMENTS = [
    *"{}[],:\"\\ \n\t'.-+eE0/",
    "NaN",
    "null",
    "\x00",
    "\x0c",
    "\xa0",
    "/**/",
]
TEXT_FRAGMENTS = [
    *'"",,\\\r\n\t #\x00\'é😀[]',
    "\r\n",
    "\\N",
    "null",
    "﻿",
    " ",
    "x" * 120,
]


def generate_mutated_json(rng):
    text = rng.choice(VALID_JSON_TEXTS)
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        head = text[:pos]
        tail = text[pos:]
        fragment = rng.choice(JSON_FRAGMENTS)
        text = rng.choice(
            [head, tail, head + tail[1:], head + fragment + tail, text + fragment]
        )
    return text


def parse_json_strict(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def test_spark_json_parsing_matches_strict_python_parser(spark):
    rng, text_col = random.Random(1), col("text")
    input_df = make_df(
        spark, "text string", {(generate_mutated_json(rng),) for _ in range(N_TEXTS)}
    )
    lines_col = array_to_json_lines(text_col)
    result_df = input_df.select(
        text_col, parse_value(text_col).isNotNull(), object_keys(text_col), lines_col
    )
    for raw_text, is_json, keys, elements in result_df.collect():
        expected = parse_json_strict(raw_text)
        assert is_json == (expected is not INVALID_JSON), raw_text
        assert keys == (
            list(expected) if isinstance(expected, dict) else None
        ), raw_text
        parsed = None if elements is None else list(map(json.loads, elements))
        assert parsed == (expected if isinstance(expected, list) else None), raw_text


@pytest.mark.parametrize("file_type", ["csv", "json"])
def test_text_format_round_trip_preserves_random_strings(spark, tmp_path, file_type):
    rng = random.Random(2)

    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))

    rows = [
        (
            random_text(),
            rng.choice([random_text(), None]),
            [random_text()],
            random_text(),
        )
        for _ in range(N_TEXTS)
    ]
    input_df = make_df(
        spark, "entry_id string, middle string, list array<string>, last string", rows
    )
    write_dataset(
        input_df, tmp_path / "data", OutputSettings(file_type, zip_output=False)
    )

    result_df = read_dataset(
        Location(spark, tmp_path / "data"), file_type, input_df.schema
    )
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(rows, key=repr)
    file_rows = sorted(
        (row["entry_id"], row["last"]) for row in read_files(tmp_path / "data")
    )
    assert file_rows == sorted((entry_id, last) for entry_id, _, _, last in rows)
