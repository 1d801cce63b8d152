"""Search queries over the typed entries table: scopes, filter criteria and match counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, greatest, lit, size

from entrymill.operators import counts
from entrymill.operators.criteria import match_entries, filter_elements
from entrymill.operators.scopes import explode_scopes, filter_by_scope
from entrymill.plans import search
from entrymill.plans.saved_searches import SavedSearches, write_invalid_search_report
from entrymill.queries.common import (
    FLAT_ENTRIES_SQL,
    SCOPES_SQL,
    USER_ID,
    VISIBLE_SQL,
    flatten_to_leaf_names,
    create_workspace,
    source,
    table,
    union,
)
from entrymill.request import DEFAULT_MAX_ENTRIES, DeploymentSettings, SearchSettings


def owner_scopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the entries accessible to the user in each of the five scopes."""
    return explode_scopes(table(spark, sf_dir), USER_ID).select("scope", "entry_id")


OWNER_SCOPES_SQL = " UNION ALL ".join(
    f"SELECT '{scope}' AS scope, entry_id FROM entries WHERE {condition}"
    for scope, condition in SCOPES_SQL.items()
)


def owner_scope_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the entries in each scope for every user."""
    return counts.count_scopes_per_user(table(spark, sf_dir))


OWNER_SCOPE_COUNTS_SQL = """
    WITH members AS (
        SELECT entry_id, owner_id, published, owner_id AS user_id FROM entries
        UNION SELECT entry_id, owner_id, published, unnest(shared_with) FROM entries
    ), per_user AS (
        SELECT user_id, (SELECT count(*) FROM entries WHERE published) AS n_public,
               count(*) FILTER (owner_id = user_id) AS n_user, count(*) AS n_shared,
               count(*) FILTER (published IS NOT TRUE) AS n_staging
        FROM members WHERE user_id IS NOT NULL GROUP BY user_id
    )
    SELECT user_id, n_public, n_user, n_shared, n_public + n_staging AS n_visible, n_staging
    FROM per_user
"""


def match_equality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find DFT simulations with oxygen using equality on top-level, nested and array fields."""
    criteria = {
        "entry_type": "Simulation",
        "results.method.method_name": "DFT",
        "results.material.elements": "O",
    }
    matches = match_entries(table(spark, sf_dir), criteria)
    return flatten_to_leaf_names(matches).select(
        "entry_id", "upload_id", "formula", "total_energy"
    )


MATCH_EQUALITY_SQL = f"""
    SELECT entry_id, upload_id, formula, total_energy FROM {FLAT_ENTRIES_SQL}
    WHERE entry_type = 'Simulation' AND method_name = 'DFT' AND list_contains(elements, 'O')
"""


def match_membership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find entries of three types with oxygen and silicon, excluding draft and retracted ones."""
    criteria = {
        "entry_type": {"any": ["ELNSample", "Measurement", "Simulation"]},
        "results.material.elements": {"all": ["O", "Si"]},
        "tags": {"none": ["draft", "retracted"]},
    }
    matches = match_entries(table(spark, sf_dir), criteria)
    return flatten_to_leaf_names(matches).select("entry_id", "entry_type", "formula")


MATCH_MEMBERSHIP_SQL = f"""
    SELECT entry_id, entry_type, formula FROM {FLAT_ENTRIES_SQL}
    WHERE entry_type IN ('ELNSample', 'Measurement', 'Simulation')
      AND list_has_all(elements, ['O', 'Si'])
      AND list_has_any(tags, ['draft', 'retracted']) IS NOT TRUE
"""


def match_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter by inclusive and exclusive bounds on numeric, timestamp and string fields."""
    criteria = {
        "results.properties.band_gap": {"gte": 1, "lt": 3},
        "created_at": {"gt": "2024-01-01T00:00:00", "lte": "2025-07-01T00:00:00"},
        "results.material.formula": {"gte": "B", "lt": "O"},
    }
    matches = match_entries(table(spark, sf_dir), criteria)
    return flatten_to_leaf_names(matches).select(
        "entry_id", "created_at", "formula", "band_gap"
    )


MATCH_RANGE_SQL = f"""
    SELECT entry_id, created_at, formula, band_gap FROM {FLAT_ENTRIES_SQL}
    WHERE band_gap >= 1 AND band_gap < 3 AND formula >= 'B' AND formula < 'O'
      AND created_at > TIMESTAMP '2024-01-01' AND created_at <= TIMESTAMP '2025-07-01'
"""


def match_boolean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter by nested AND, OR and NOT criteria. Negation keeps entries where the field is null."""
    criteria = {
        "or": [
            {"results.method.method_name": {"any": ["XRD", "XPS"]}},
            {"not": {"results.properties.band_gap": {"gt": 0}}},
        ],
        "not": {"or": [{"results.method.status": "failed"}, {"tags": "retracted"}]},
    }
    matches = match_entries(table(spark, sf_dir), criteria)
    return flatten_to_leaf_names(matches).select(
        "entry_id", "method_name", "status", "band_gap"
    )


MATCH_BOOLEAN_SQL = f"""
    SELECT entry_id, method_name, status, band_gap FROM {FLAT_ENTRIES_SQL}
    WHERE (method_name IN ('XRD', 'XPS') OR (band_gap > 0) IS NOT TRUE)
      AND (status = 'failed' OR list_contains(tags, 'retracted')) IS NOT TRUE
"""


def match_element(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter by three conditions on `data.results` and flag whether one element satisfies all."""
    conditions = {"quantity": "temperature", "value": {"gte": 500}, "flag": "ok"}
    entries = table(spark, sf_dir)
    matches = match_entries(
        entries, {f"data.results.{name}": cond for name, cond in conditions.items()}
    )
    n_matching = size(filter_elements("data.results", conditions, entries.schema))
    return matches.withColumn("n_matching", n_matching).select(
        "entry_id", (col("n_matching") > 0).alias("same_element"), "n_matching"
    )


MATCH_ELEMENT_SQL = """
    WITH readings AS (SELECT entry_id, unnest(e.data.results, recursive := true) FROM entries e),
    passing AS (
        SELECT entry_id,
               count(*) FILTER (quantity = 'temperature' AND value >= 500 AND flag = 'ok') AS n
        FROM readings GROUP BY entry_id
        HAVING bool_or(quantity = 'temperature') AND bool_or(value >= 500) AND bool_or(flag = 'ok')
    )
    SELECT entry_id, n > 0 AS same_element, n::INT AS n_matching FROM passing
"""


def search_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an end-to-end search that filters on fields excluded from its projection."""
    settings = SearchSettings(
        {"tags": "reviewed", "results.properties.band_gap": {"gt": 0}},
        required_include=["entry_name", "results.*"],
        required_exclude=["results.properties", "*.elements"],
    )
    matches = search.search_entries(
        spark, source(sf_dir), USER_ID, settings, DeploymentSettings()
    )
    return flatten_to_leaf_names(matches)


SEARCH_ENTRIES_SQL = f"""
    SELECT entry_id, entry_name, formula, space_group, method_name, status FROM {FLAT_ENTRIES_SQL}
    WHERE {VISIBLE_SQL} AND list_contains(tags, 'reviewed') AND band_gap > 0
    ORDER BY entry_id LIMIT 100000
"""


def saved_search_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all saved search matches and write a report of invalid searches and their errors."""
    entries = table(spark, sf_dir)
    groups = list(
        SavedSearches.in_groups(table(spark, sf_dir, "saved_searches"), entries.schema)
    )
    write_invalid_search_report(
        groups, create_workspace(spark) / "invalid_searches.json"
    )
    return union(group.matches(entries) for group in groups)


def find_stale_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find saved searches with stale exports and count their pending changes in the change feed."""
    entries = table(spark, sf_dir)
    changes = table(spark, sf_dir, "entry_changes")
    groups = SavedSearches.in_groups(
        table(spark, sf_dir, "saved_searches"), entries.schema
    )
    return union(group.pending_changes(entries, changes) for group in groups)


def export_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute export counts for each of the user's scopes under small, default and exact limits."""
    limits = create_map(
        *(lit("small"), lit(100)),
        *(lit("default"), lit(DEFAULT_MAX_ENTRIES)),
        *(lit("exact"), greatest(counts.AVAILABLE_COLUMN, lit(1))),
    )
    scope_limits_df = counts.count_by_scope(table(spark, sf_dir), USER_ID).select(
        "scope",
        explode(limits).alias("limit_name", "max_entries"),
        counts.AVAILABLE_COLUMN,
    )
    return counts.with_limit_counts(scope_limits_df, col("max_entries"))


_SCOPE_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{scope}' AS scope, count(*) AS n FROM entries WHERE {condition}"
    for scope, condition in SCOPES_SQL.items()
)
EXPORT_SUMMARY_SQL = f"""
    SELECT scope, limit_name, max_entries, n AS num_entries_available,
           least(n, max_entries) AS num_entries_exported,
           n > max_entries AS reached_max_entries_limit
    FROM (
        SELECT scope, n, unnest(['small', 'default', 'exact']) AS limit_name,
               unnest([100, 100000, greatest(n, 1)]) AS max_entries
        FROM ({_SCOPE_SIZES_SQL})
    )
"""


def count_available_by_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the visible entries for each distinct value of the main search fields."""
    paths = [
        "entry_type",
        "results.method.method_name",
        "results.material.formula",
        "results.material.elements",
        "tags",
    ]
    return counts.count_by_value(
        filter_by_scope(table(spark, sf_dir), "visible", USER_ID), paths
    )


COUNT_AVAILABLE_BY_VALUE_SQL = f"""
    WITH visible AS (SELECT * FROM {FLAT_ENTRIES_SQL} WHERE {VISIBLE_SQL})
    SELECT field_path, field_value, count(*) AS num_entries_available
    FROM (
        SELECT entry_id, 'entry_type' AS field_path, entry_type AS field_value FROM visible
        UNION SELECT entry_id, 'results.method.method_name', method_name FROM visible
        UNION SELECT entry_id, 'results.material.formula', formula FROM visible
        UNION SELECT entry_id, 'results.material.elements', unnest(elements) FROM visible
        UNION SELECT entry_id, 'tags', unnest(tags) FROM visible
    )
    WHERE field_value IS NOT NULL GROUP BY ALL
"""
