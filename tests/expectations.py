"""Assertions that compare a built-in job's output with its SQL or brute-force reference."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def make_table_loader(table_dir):
    return lambda name: pq.read_table(table_dir / f"{name}.parquet").to_pylist()


def assert_expected_schema(result_df, job_name):
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    expected_schemas = dict(line.split(": ") for line in lines if ": " in line)
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schemas[job_name]


def assert_matches_sql(result_df, sql, table_dir):
    with duckdb.connect() as conn:
        for path in table_dir.glob("*.parquet"):
            source_path = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source_path}'")
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        _assert_same_rows(map(tuple, result_df.collect()), expected.fetchall())


def assert_matches_brute_force(result_df, reference_fn, table_dir):
    def parse_if_json(column, value):
        is_json = value is not None and (column == "doc" or column.endswith("_json"))
        return json.loads(value) if is_json else value

    rows = [
        tuple(map(parse_if_json, result_df.columns, row)) for row in result_df.collect()
    ]
    _assert_same_rows(rows, reference_fn(make_table_loader(table_dir)))


def _assert_same_rows(actual, expected):
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:2]}, missing {missing[:2]}"


def _to_hashable(value):
    if isinstance(value, dict):
        return frozenset((key, _to_hashable(child)) for key, child in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds")
    return ("boolean", value) if isinstance(value, bool) else value
