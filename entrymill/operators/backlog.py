"""Bulk validation and size calculation for a table of submitted export requests.

The table follows `schemas.EXPORT_REQUEST_SCHEMA`. Null means that a setting was not provided.
Rows with the same `request_id` are duplicates and are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    from_json,
    getbit,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType, VariantType

from entrymill.functions.columns import (
    array_literal,
    first_matching_label,
    is_true,
    let,
    with_computed_column,
)
from entrymill.functions.json_text import as_text, object_keys
from entrymill.functions.typed_input import cleaned, normalize_query_json
from entrymill.operators.counts import AVAILABLE_COLUMN, with_limit_counts
from entrymill.operators.scopes import build_scope_condition, members
from entrymill.operators.skew import skew_aware_join
from entrymill.request import (
    BATCH_FILE_TYPES,
    DEFAULT_FILE_TYPE,
    DEFAULT_MAX_ENTRIES,
    DEFAULT_PAGE_SIZE,
    DEFAULT_SCOPE,
    DEFAULT_ZIP_OUTPUT,
    FILE_TYPES,
    SCOPES,
)
from entrymill.storage import checkpoint_dataframe

EQUALITY_PATHS = (
    "entry_type",
    "upload_id",
    "results.method.method_name",
    "results.material.formula",
)

MAX_BROADCAST_PREDICATES = 2_000_000


def search_settings() -> Column:
    """Return a request's search settings with defaults applied."""
    return _with_defaults(
        "search_settings",
        owner=DEFAULT_SCOPE,
        page_size=DEFAULT_PAGE_SIZE,
        query=None,
        required_include=[],
        required_exclude=[],
    )


def output_settings() -> Column:
    """Return a request's output settings with defaults applied."""
    return _with_defaults(
        "output_settings",
        output_file_type=DEFAULT_FILE_TYPE,
        zip_output=DEFAULT_ZIP_OUTPUT,
    )


def _with_defaults(settings: str, **defaults: object) -> Column:
    settings_col = col(settings)
    return struct(
        [
            coalesce(settings_col[name], lit(default)).alias(name)
            for name, default in defaults.items()
        ]
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `error_field`, the name of the first missing or invalid setting.

    Defaults are applied to valid requests; invalid requests are left as submitted.
    """
    search = col("search_settings")
    output = col("output_settings")
    error_conditions = [
        ("upload_id", col("upload_id").isNull()),
        ("user_id", col("user_id").isNull()),
        ("search_settings", search.isNull()),
        ("owner", ~search["owner"].isin(*SCOPES)),
        ("page_size", search["page_size"] < 1),
        ("query", search["query"].isNull()),
        ("required_include", exists(search["required_include"], isnull)),
        ("required_exclude", exists(search["required_exclude"], isnull)),
        ("output_settings", output.isNull()),
        ("output_file_type", ~output["output_file_type"].isin(*FILE_TYPES)),
    ]
    is_valid = col("error_field").isNull()
    return (
        requests.distinct()
        .withColumn("error_field", first_matching_label(error_conditions))
        .withColumn(
            "search_settings", when(is_valid, search_settings()).otherwise(search)
        )
        .withColumn(
            "output_settings", when(is_valid, output_settings()).otherwise(output)
        )
    )


def prepare_search_inputs(requests: DataFrame) -> DataFrame:
    """Return the normalized query, patterns and batch file type of each request with a query.

    `query_ok` is true if `query_text` is a single JSON object; its paths are not validated.
    """
    search = search_settings()
    file_type = output_settings()["output_file_type"]
    batch_types = [
        (batch_type, file_type == output_type)
        for output_type, batch_type in BATCH_FILE_TYPES.items()
    ]

    def clean_patterns(name: str) -> Column:
        return transform(array_compact(search[name]), cleaned)

    return (
        requests.filter(search["query"].isNotNull())
        .select(
            "request_id",
            normalize_query_json(search["query"]).alias("query_text"),
            clean_patterns("required_include").alias("include_patterns"),
            clean_patterns("required_exclude").alias("exclude_patterns"),
            first_matching_label(batch_types).alias("batch_file_type"),
        )
        .distinct()
        .withColumn("query_ok", object_keys(col("query_text")).isNotNull())
    )


def check_destinations(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each request's destination `status`: `incomplete`, `not_found`, `no_access` or `ok`.

    A user may export into a project that they own or that is shared with them.
    """
    columns = ["request_id", "upload_id", "user_id"]
    projects = uploads.select(
        "upload_id", "owner_id", "shared_with", lit(True).alias("found")
    )
    status_conditions = [
        ("incomplete", col("upload_id").isNull() | col("user_id").isNull()),
        ("not_found", col("found").isNull()),
        ("ok", build_scope_condition("shared", col("user_id"))),
    ]
    distinct_requests = requests.select(columns).distinct()
    joined = skew_aware_join(
        distinct_requests,
        projects,
        ["upload_id"],
        spread_by="request_id",
        keys_like=requests,
    )
    return joined.select(
        *columns, first_matching_label(status_conditions, "no_access").alias("status")
    )


def count_matches_per_request(
    requests: DataFrame,
    entries: DataFrame,
    paths: Sequence[str] = EQUALITY_PATHS,
    max_entries: int = DEFAULT_MAX_ENTRIES,
) -> DataFrame:
    """Count the matches of each request whose query only tests string equality on `paths`.

    Requests are never joined directly to entries. Each request is split into at most two
    predicates, one for public entries and one for those its user owns or has shared access to,
    and entries are counted once per predicate.
    """
    predicate_key = ["is_public", "member", "tested", *_value_column_names(paths)]
    request_predicates = checkpoint_dataframe(
        _build_request_predicates(requests, paths)
    )
    # Safe to collect: there are at most 2 ** len(paths) combinations of tested paths.
    counts_by_mask = dict(request_predicates.groupBy("tested").count().collect())

    entry_predicates = _explode_entry_predicates(entries, paths, sorted(counts_by_mask))
    if sum(counts_by_mask.values()) <= MAX_BROADCAST_PREDICATES:
        # Broadcast an 8-byte hash per predicate to drop unrequested rows before the shuffle.
        predicate_hashes = broadcast(
            request_predicates.select(xxhash64(*predicate_key).alias("digest"))
        )
        entry_predicates = entry_predicates.join(
            predicate_hashes, xxhash64(*predicate_key) == col("digest"), "semi"
        )
    counts = entry_predicates.groupBy(predicate_key).agg(
        count("*").alias("n_entries"),
        count_if(col("member") == col("owner_id")).alias("n_owned"),
        count_if(~is_true(col("published"))).alias("n_unpublished"),
    )

    scope = col("owner")
    n_in_scope = (
        when(col("is_public") | (scope == "shared"), col("n_entries"))
        .when(scope == "user", col("n_owned"))
        .otherwise(col("n_unpublished"))
    )
    totals = (
        skew_aware_join(
            request_predicates, counts, predicate_key, spread_by="request_id"
        )
        .groupBy("request_id")
        .agg(coalesce(F.sum(n_in_scope), lit(0)).alias(AVAILABLE_COLUMN))
    )
    return with_limit_counts(totals, max_entries)


def _value_column_names(paths: Sequence[str]) -> list[str]:
    return [f"value_{index}" for index in range(len(paths))]


def _build_request_predicates(requests: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Build the predicates of eligible requests.

    `tested` is a bitmask with one bit per path. Untested paths get an empty string as their value.
    """
    search, scope = search_settings(), col("owner")
    candidates = (
        requests.select(
            "request_id",
            "user_id",
            search["owner"].alias("owner"),
            normalize_query_json(search["query"]).alias("query"),
        )
        .filter(col("user_id").isNotNull() & scope.isin(*SCOPES))
        .distinct()
    )
    parsed_query = from_json(
        "query", StructType([StructField(p, VariantType()) for p in paths])
    )
    string_values = let(
        parsed_query, lambda query: array([as_text(query[path]) for path in paths])
    )
    values = [col("texts")[index] for index in range(len(paths))]
    tested_mask = sum(
        when(value.isNull(), 0).otherwise(1 << bit) for bit, value in enumerate(values)
    )
    n_keys = size(array_distinct(object_keys(col("query"))))
    eligible = (
        with_computed_column(candidates, "texts", string_values)
        .filter(n_keys == size(array_compact("texts")))
        .withColumn("tested", tested_mask)
    )
    users = when(scope != "public", array("user_id")).otherwise(array())
    exploded = _explode_by_audience(eligible, scope.isin("public", "visible"), users)
    return _with_value_columns(exploded, paths, values).drop(
        "user_id", "query", "texts"
    )


def _explode_entry_predicates(
    entries: DataFrame, paths: Sequence[str], path_masks: list[int]
) -> DataFrame:
    """Explode each entry into one row per predicate it would match, for the given path bitmasks."""
    exploded = _explode_by_audience(entries, col("published"), members())
    tested_mask = explode(array_literal(path_masks, IntegerType()))
    predicates = _with_value_columns(
        exploded.withColumn("tested", tested_mask), paths, list(map(col, paths))
    )
    return predicates.dropna(subset=_value_column_names(paths))


def _explode_by_audience(df: DataFrame, is_public: Column, users: Column) -> DataFrame:
    """Explode each row into one row per user (as `member`), plus a public row if `is_public`."""
    audiences = when(is_public, array_append(users, lit(None))).otherwise(users)
    return df.withColumn("member", explode(audiences)).withColumns(
        {"is_public": isnull("member"), "member": coalesce("member", lit(""))}
    )


def _with_value_columns(
    df: DataFrame, paths: Sequence[str], values: list[Column]
) -> DataFrame:
    masked_values = [
        when(getbit("tested", lit(bit)) == 1, value).otherwise("")
        for bit, value in enumerate(values)
    ]
    return df.withColumns(dict(zip(_value_column_names(paths), masked_values)))
