"""Lazy query plans for a search: access scope, criteria, field selection and entry limit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    rtrim,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from entrymill.functions import documents
from entrymill.functions.columns import with_computed_column
from entrymill.functions.json_text import (
    as_boolean,
    as_list,
    as_text,
    json_text,
    value_at,
)
from entrymill.functions.typed_input import compile_path_patterns, parse_query
from entrymill.operators.criteria import (
    build_condition,
    build_document_condition,
    iter_criteria_paths,
)
from entrymill.operators.paging import cap_entries
from entrymill.operators.raw import with_parsed
from entrymill.operators.scopes import OwnershipColumns, build_scope_condition
from entrymill.operators.shape import select_fields, selected_schema
from entrymill.request import DeploymentSettings, SearchSettings
from entrymill.schemas import KEY
from entrymill.sources.entries import Source, scan_entries


def scan_for_search(
    spark: SparkSession, source: Source, search: SearchSettings
) -> DataFrame:
    """Scan a source, reading at least the fields that the search filters on or selects."""
    required_paths = {
        KEY,
        *astuple(OwnershipColumns()),
        *iter_criteria_paths(parse_query(search.query)),
    }
    patterns = search.required_include, search.required_exclude
    return scan_entries(
        spark, source, lambda schema: selected_schema(schema, *patterns, required_paths)
    )


def build_search_condition(
    user_id: str, search: SearchSettings, schema: StructType
) -> Column:
    """Build the filter for entries in the user's scope that match the query. Raises `InvalidQuery`."""
    return build_scope_condition(search.owner, user_id) & build_condition(
        parse_query(search.query), schema
    )


def select_search_fields(
    entries: DataFrame, search: SearchSettings, also: Sequence[str] = ()
) -> DataFrame:
    """Select the fields matching the search's patterns, plus the key and the columns in `also`."""
    return select_fields(
        entries, search.required_include, search.required_exclude, (KEY, *also)
    )


def find_matches(entries: DataFrame, user_id: str, search: SearchSettings) -> DataFrame:
    """Return all matches with their selected fields. Criteria may reference unselected fields."""
    return select_search_fields(
        entries.filter(build_search_condition(user_id, search, entries.schema)), search
    )


def search_entries(
    spark: SparkSession,
    source: Source,
    user_id: str,
    search: SearchSettings,
    deployment: DeploymentSettings | None = None,
) -> DataFrame:
    """Return the entries this search would export: the first matches by key, up to the limit."""
    limit = (deployment or DeploymentSettings.from_session(spark)).max_entries
    matches = find_matches(scan_for_search(spark, source, search), user_id, search)
    return matches if limit is None else cap_entries(matches, limit)


def search_documents(
    raw_entries: DataFrame, user_id: str, search: SearchSettings
) -> DataFrame:
    """Like `find_matches`, for raw entries: each `doc` has the selected fields and the table's key.

    Documents that are not JSON objects cannot be evaluated, so they pass through unchanged.
    """
    parsed = col("parsed")
    column_names = OwnershipColumns()
    shared_users = as_list(value_at(parsed, [column_names.shared_with]))
    ownership_columns = {
        column_names.owner: as_text(value_at(parsed, [column_names.owner])),
        column_names.shared_with: transform(shared_users, lambda user: as_text(user)),
        column_names.published: as_boolean(value_at(parsed, [column_names.published])),
    }
    is_match = build_scope_condition(search.owner, user_id) & build_document_condition(
        parse_query(search.query), parsed
    )
    filtered = (
        with_parsed(raw_entries)
        .withColumns(ownership_columns)
        .filter(parsed.isNull() | is_match)
    )

    include = compile_path_patterns(search.required_include or ["*"])
    exclude = compile_path_patterns([*search.required_exclude, KEY])
    pruned = with_computed_column(
        filtered,
        "cut",
        documents.prune_document(col("doc"), include, exclude, key=None),
    )
    key_prefix = rtrim(json_text(struct(KEY)), lit("}"))
    comma = when(col("cut.n_values") > 0, ",").otherwise("")
    doc_with_key = concat(key_prefix, comma, substr("cut.doc", lit(2)))
    return pruned.select(KEY, coalesce(doc_with_key, "doc").alias("doc"))
