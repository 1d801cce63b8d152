"""Apply a change feed to entries, and diff two versions of a table.

The feed follows `schemas.ENTRY_CHANGE_SCHEMA`. An entry's latest change is the one with the
greatest `changed_at`, with ties broken by the highest `change_id`. Arrival order has no effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, max_by, size, struct, when

from entrymill.functions.columns import column, first_matching_label
from entrymill.schemas import KEY

VERSION_COLUMNS = ("changed_at", "change_id")


def changes_to_entries(changes: DataFrame) -> DataFrame:
    """Flatten each change into an entry row with its version columns and `deleted` flag."""
    return changes.select(KEY, "entry.*", *VERSION_COLUMNS, "deleted")


def get_latest_rows(
    df: DataFrame, key: str = KEY, version_columns: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Return the row with the highest version for each key. Supports streaming DataFrames.

    Uses an aggregation rather than a window, so skewed keys are partially aggregated in each task
    before the shuffle.
    """
    values = struct([column(name) for name in df.columns if name != key])
    latest = max_by(values, struct(*version_columns)).alias("latest")
    return df.groupBy(key).agg(latest).select(key, "latest.*")


def upsert(target: DataFrame, updates: DataFrame, key: str = KEY) -> DataFrame:
    """Update or insert rows by key, and delete those whose update has `deleted` set.

    Expects at most one update per key.
    """
    columns = [column(name) for name in target.columns]
    unchanged = target.join(updates.select(key), key, "anti").select(columns)
    return unchanged.unionAll(updates.filter(~col("deleted")).select(columns))


def apply_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change for each entry as an insert, update or delete."""
    return upsert(entries, get_latest_rows(changes_to_entries(changes)))


def diff_tables(old: DataFrame, new: DataFrame, key: str = KEY) -> DataFrame:
    """Return one row per key that differs between two tables, comparing the columns of `old`.

    `difference` is `added`, `removed` or `changed`. For changed rows, `changed_fields` lists the
    columns that differ. Comparison is null-safe, and array order is significant.
    """
    value_columns = [name for name in old.columns if name != key]
    before, after = col("before"), col("after")

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            key, struct([column(name) for name in value_columns]).alias(alias)
        )

    changed_fields = array_compact(
        array(
            [
                when(~before[name].eqNullSafe(after[name]), name)
                for name in value_columns
            ]
        )
    )
    diff_conditions = [
        ("added", before.isNull()),
        ("removed", after.isNull()),
        ("changed", size(changed_fields) > 0),
    ]
    return (
        pack_values(old, "before")
        .join(pack_values(new, "after"), key, "full")
        .select(
            key,
            first_matching_label(diff_conditions).alias("difference"),
            when(before.isNotNull() & after.isNotNull(), changed_fields).alias(
                "changed_fields"
            ),
        )
        .filter(col("difference").isNotNull())
    )
