"""Check every built-in job against an independent reference implementation."""

import importlib
import inspect
import math
import pkgutil
from bisect import bisect_left, bisect_right

import pytest

from entrymill import queries
from entrymill.queries import estimates
from tests import brute_force
from tests.expectations import (
    assert_matches_brute_force,
    assert_matches_sql,
    assert_expected_schema,
    make_table_loader,
)


def _discover_exact_jobs():
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name not in ("common", "estimates"):
            module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
            for name, job in inspect.getmembers(module, inspect.isfunction):
                if job.__module__ == module.__name__ and not name.startswith("_"):
                    yield pytest.param(
                        job, getattr(module, f"{name.upper()}_SQL", None), id=name
                    )


@pytest.mark.parametrize(("job", "sql"), list(_discover_exact_jobs()))
def test_exact_job_matches_reference(spark, table_dir, shared_dir, job, sql):
    result_df = job(spark, str(table_dir))
    assert_expected_schema(result_df, job.__name__)
    if sql:
        assert_matches_sql(result_df, sql, table_dir)
    else:
        assert_matches_brute_force(
            result_df, getattr(brute_force, job.__name__), table_dir
        )
    assert not list(shared_dir.glob("scratch-*"))


def test_estimates_have_expected_schema(spark, awkward_dir):
    for name, job in inspect.getmembers(estimates, inspect.isfunction):
        if job.__module__ == estimates.__name__:
            assert_expected_schema(job(spark, str(awkward_dir)), name)


def test_estimated_match_counts_are_within_tolerance_and_deterministic(
    spark, table_dir
):
    samples = [
        entry
        for entry in make_table_loader(table_dir)("entries")
        if entry["entry_type"] == "ELNSample"
    ]
    estimates_by_scope = dict(
        estimates.estimate_available(spark, str(table_dir)).collect()
    )
    assert len(estimates_by_scope) == 5
    for scope, estimate in estimates_by_scope.items():
        exact_count = sum(brute_force.in_scope(entry, scope, "u3") for entry in samples)
        assert abs(estimate - exact_count) <= 4 * math.sqrt(9 * exact_count)
    assert (
        dict(estimates.estimate_available(spark, str(table_dir)).collect())
        == estimates_by_scope
    )


def test_cursors_split_matches_evenly(spark, table_dir):
    keys = sorted(
        entry["entry_id"]
        for entry in make_table_loader(table_dir)("entries")
        if entry["published"]
    )
    cursors = sorted(estimates.approx_page_cursors(spark, str(table_dir)).collect())
    assert [split_no for split_no, _ in cursors] == list(range(1, 16))
    for split_no, cursor in cursors:
        assert abs(
            keys.index(cursor) + 1 - split_no * len(keys) / 16
        ) <= 1 + 0.01 * len(keys)


def test_size_percentiles_are_within_rank_tolerance(spark, table_dir):
    documents = [
        row["doc"]
        for row in make_table_loader(table_dir)("raw_entries")
        if row["doc"] is not None
    ]
    sizes = sorted(len(doc.encode()) for doc in documents)
    rows = sorted(estimates.approx_entry_sizes(spark, str(table_dir)).collect())
    assert [row.pct for row in rows] == [50, 90, 95, 99]
    for pct, size, n_docs, max_bytes in rows:
        assert (n_docs, max_bytes) == (len(sizes), sizes[-1])
        assert size in sizes
        tolerance = 1 + 0.002 * n_docs
        min_rank = bisect_left(sizes, size) + 1
        max_rank = bisect_right(sizes, size)
        assert min_rank - tolerance <= pct * n_docs / 100 <= max_rank + tolerance


def test_distinct_counts_are_within_five_percent(spark, table_dir):
    entries = make_table_loader(table_dir)("entries")
    rows = estimates.approx_field_cardinality(spark, str(table_dir)).collect()
    assert len(rows) == 16
    for path, n_values, approx_distinct in rows:
        field_values = entries
        for key in path.split("."):
            field_values = [
                value[key] for value in field_values if value[key] is not None
            ]
        assert n_values == len(field_values)
        assert abs(approx_distinct - len(set(field_values))) <= 0.05 * len(
            set(field_values)
        )
