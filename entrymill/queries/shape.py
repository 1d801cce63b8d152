"""Field selection and flattening queries over the typed entries table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType

from entrymill.functions.columns import array_length
from entrymill.functions.json_text import json_text
from entrymill.functions.nested import iter_value_paths
from entrymill.operators import counts, shape
from entrymill.queries.common import (
    FLAT_ENTRIES_SQL,
    flatten_to_leaf_names,
    length,
    source,
    table,
)
from entrymill.sources.entries import scan_entries


def include_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the entry fields that match wildcard patterns, including fields inside arrays."""
    patterns = [
        "results*",
        "*_name",
        "data.results.value",
        "data.steps.inputs.substance",
        "magnetic*",
    ]
    projected_df = shape.include_fields(
        _scan_with_patterns(spark, sf_dir, include=patterns), patterns
    )
    return projected_df.select(
        "entry_id",
        _selected_paths_column(projected_df),
        col("data").isNotNull().alias("has_data"),
        array_length("data.results").alias("n_results"),
        array_max("data.results.value").alias("max_value"),
        json_text(struct("*")).alias("doc"),
    )


def exclude_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the entry fields that match wildcard patterns, and any structs left empty."""
    patterns = [
        "results.method.method_name",
        "results.properties.*",
        "data.results.flag",
        "data.steps.inputs.grams",
        "*_id",
    ]
    projected_df = shape.exclude_fields(
        _scan_with_patterns(spark, sf_dir, exclude=patterns), patterns
    )
    return projected_df.select(
        "entry_id",
        _selected_paths_column(projected_df),
        col("results").isNotNull().alias("has_results"),
        col("results.method").isNotNull().alias("has_method"),
        "results.method.status",
        array_length("data.steps").alias("n_steps"),
        json_text(struct("*")).alias("doc"),
    )


def _scan_with_patterns(
    spark: SparkSession, sf_dir: str, **patterns: list[str]
) -> DataFrame:
    prune_schema = partial(shape.selected_schema, **patterns)
    return scan_entries(spark, source(sf_dir), prune_schema)


def _selected_paths_column(projected_df: DataFrame) -> Column:
    return lit(",".join(sorted(iter_value_paths(projected_df.schema)))).alias(
        "kept_paths"
    )


def tabulate_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten all entries and replace each array column with its length."""
    flat_df = flatten_to_leaf_names(shape.flatten_structs(table(spark, sf_dir)))
    array_columns = {
        field.name for field in flat_df.schema if isinstance(field.dataType, ArrayType)
    }
    return flat_df.select(
        [length(name) if name in array_columns else name for name in flat_df.columns]
    )


TABULATE_ENTRIES_SQL = f"""
    SELECT entry_id, upload_id, entry_type, entry_name, owner_id,
           len(shared_with)::INT AS n_shared_with, published, created_at, len(tags)::INT AS n_tags,
           len(entry_refs)::INT AS n_entry_refs, results_version, formula,
           len(elements)::INT AS n_elements, space_group, method_name, status, total_energy,
           band_gap, len(spectrum)::INT AS n_spectrum, lab_id, description,
           len(results)::INT AS n_results, len(steps)::INT AS n_steps
    FROM {FLAT_ENTRIES_SQL}
"""


def nested_to_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize arrays and structs to JSON strings, then parse three values back out of them."""
    paths_by_alias = {
        "tags_json": "tags",
        "method_json": "results.method",
        "spectrum_json": "results.properties.spectrum",
        "results_json": "data.results",
        "steps_json": "data.steps",
    }
    columns = [col(path).alias(name) for name, path in paths_by_alias.items()]
    json_df = shape.nested_to_json(
        table(spark, sf_dir).select("entry_id", "entry_name", *columns)
    )
    return json_df.withColumns(
        {
            "first_tag": get(from_json("tags_json", "array<string>"), 0),
            "n_method_keys": array_length(json_object_keys("method_json")),
            "n_results": json_array_length("results_json"),
        }
    )


def field_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count non-null values per leaf field and entry type, to help choose field patterns."""
    return counts.compute_field_coverage(table(spark, sf_dir), by="entry_type")


_LEAF_PATHS = """
    entry_id upload_id entry_type entry_name owner_id shared_with published created_at tags
    entry_refs results_version results.material.formula results.material.elements
    results.material.space_group results.method.method_name results.method.status
    results.properties.total_energy results.properties.band_gap results.properties.spectrum
    data.lab_id data.description data.results data.steps
""".split()
FIELD_COVERAGE_SQL = " UNION ALL ".join(f"""
    SELECT entry_type, '{path}' AS column_name, count(*) AS n_entries, count(e.{path}) AS n_filled
    FROM entries e GROUP BY entry_type
    """ for path in _LEAF_PATHS)
