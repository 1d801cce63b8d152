"""Exact counts for planning an export before running it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    map_from_arrays,
)

from entrymill.functions.columns import is_true
from entrymill.functions.nested import iter_leaves
from entrymill.operators.criteria import resolve_field
from entrymill.operators.scopes import OwnershipColumns, build_scope_condition, members
from entrymill.request import SCOPES

AVAILABLE_COLUMN = "num_entries_available"
EXPORTED_COLUMN = "num_entries_exported"
REACHED_LIMIT_COLUMN = "reached_max_entries_limit"


def count_available(matches: DataFrame) -> DataFrame:
    """Return a single row with the number of matches before any limit is applied."""
    return matches.agg(count("*").alias(AVAILABLE_COLUMN))


def with_limit_counts(counts: DataFrame, max_entries: int | Column) -> DataFrame:
    """Add the exported count, capped at `max_entries`, and whether the limit was exceeded."""
    limit = lit(max_entries)
    return counts.withColumns(
        {
            EXPORTED_COLUMN: least(AVAILABLE_COLUMN, limit),
            REACHED_LIMIT_COLUMN: col(AVAILABLE_COLUMN) > limit,
        }
    )


def summarize_export(matches: DataFrame, max_entries: int) -> DataFrame:
    """Return a single row with the manifest counts for an export of these matches."""
    return with_limit_counts(count_available(matches), max_entries)


def count_by_scope(
    entries: DataFrame,
    user: str,
    ownership_columns: OwnershipColumns = OwnershipColumns(),
) -> DataFrame:
    """Count the entries in each of a user's five scopes in a single scan."""
    counts = entries.agg(
        *(
            count_if(build_scope_condition(scope, user, ownership_columns)).alias(scope)
            for scope in SCOPES
        )
    )
    return counts.unpivot([], list(SCOPES), "scope", AVAILABLE_COLUMN)


def count_scopes_per_user(
    entries: DataFrame, ownership_columns: OwnershipColumns = OwnershipColumns()
) -> DataFrame:
    """Count the entries per scope for every user who owns an entry or has one shared with them.

    Public entries are counted once rather than per user: a user's visible scope is the disjoint
    union of the public entries and their staging entries.
    """
    is_published = is_true(col(ownership_columns.published))
    n_public = entries.agg(count_if(is_published)).scalar()
    per_user = (
        entries.withColumn("user_id", explode(members(ownership_columns)))
        .groupBy("user_id")
        .agg(
            count_if(col("user_id") == col(ownership_columns.owner)).alias("n_user"),
            count("*").alias("n_shared"),
            count_if(~is_published).alias("n_staging"),
        )
        .withColumn("n_public", n_public)
    )
    n_visible = (col("n_public") + col("n_staging")).alias("n_visible")
    return per_user.select(
        "user_id", "n_public", "n_user", "n_shared", n_visible, "n_staging"
    )


def count_by_value(entries: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Count the entries matching "path equals value" for each distinct value of each path."""
    value_columns = []
    for path in paths:
        field = resolve_field(path, entries.schema)
        values = array_distinct(field.value) if field.is_list else array(field.value)
        value_columns.append(values.cast("array<string>").alias(path))
    return (
        entries.unpivot([], value_columns, "field_path", "values")
        .select("field_path", explode("values").alias("field_value"))
        .filter(col("field_value").isNotNull())
        .groupBy("field_path", "field_value")
        .agg(count("*").alias(AVAILABLE_COLUMN))
    )


def count_non_null(entries: DataFrame, by: str) -> DataFrame:
    """Group on `by` and return `n_entries` and `filled`, a map of leaf field to non-null count."""
    leaves = list(iter_leaves(entries.schema))
    counts = array([count(leaf.sql) for leaf in leaves])
    return entries.groupBy(by).agg(
        count("*").alias("n_entries"),
        map_from_arrays(lit([leaf.name for leaf in leaves]), counts).alias("filled"),
    )


def compute_field_coverage(entries: DataFrame, by: str) -> DataFrame:
    """Explode the result of `count_non_null` into one row per group and leaf field."""
    return (
        count_non_null(entries, by)
        .select(by, "n_entries", explode("filled").alias("column_name", "n_filled"))
        .select(by, "column_name", "n_entries", "n_filled")
    )
