"""Nested field projection and flattening for typed entries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from entrymill.errors import ColumnNameCollision
from entrymill.functions.columns import column
from entrymill.functions.json_text import json_text
from entrymill.functions.nested import (
    conform_to_schema,
    is_nested,
    iter_leaves,
    select_leaves,
)
from entrymill.functions.typed_input import compile_path_patterns
from entrymill.schemas import KEY


def select_fields(
    entries: DataFrame,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    always: Collection[str] = (KEY,),
) -> DataFrame:
    """Select the nested fields that match an include pattern and no exclude pattern.

    A pattern matches a full dotted path from the root, traversing arrays, and applies to all its
    descendants; `*` matches any characters, including dots. An empty pattern list applies no
    filter, unmatched patterns are ignored, and paths in `always` are never dropped. A struct with
    no remaining fields is dropped; null structs, arrays and elements stay null.
    """
    return conform_to_schema(
        entries, selected_schema(entries.schema, include, exclude, always)
    )


def selected_schema(
    schema: StructType,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    always: Collection[str] = (KEY,),
) -> StructType:
    """Return the output schema of `select_fields`."""
    include_regex = compile_path_patterns(include or ["*"])
    exclude_regex = compile_path_patterns(exclude)

    def prune(data_type: DataType, paths: tuple[str, ...]) -> DataType | None:
        """Prune a field's type. `paths` lists its ancestors' dotted paths, followed by its own."""
        if isinstance(data_type, ArrayType):
            element_type = prune(data_type.elementType, paths)
            return (
                None
                if element_type is None
                else ArrayType(element_type, data_type.containsNull)
            )
        if isinstance(data_type, StructType):
            pruned_struct = StructType()
            for field in data_type:
                path = ".".join((*paths[-1:], field.name))
                if (field_type := prune(field.dataType, (*paths, path))) is not None:
                    pruned_struct.add(
                        field.name, field_type, field.nullable, field.metadata
                    )
            return pruned_struct or None
        is_selected = any(map(include_regex.fullmatch, paths)) and not any(
            map(exclude_regex.fullmatch, paths)
        )
        return (
            data_type if is_selected or any(path in always for path in paths) else None
        )

    return prune(schema, ()) or StructType()


def include_fields(
    entries: DataFrame, patterns: Sequence[str], key: str = KEY
) -> DataFrame:
    """Select only the key and the fields matching the patterns."""
    return select_fields(entries, include=patterns, always=(key,))


def exclude_fields(
    entries: DataFrame, patterns: Sequence[str], key: str = KEY
) -> DataFrame:
    """Drop the fields matching the patterns, except for the key."""
    return select_fields(entries, exclude=patterns, always=(key,))


def flatten_structs(entries: DataFrame) -> DataFrame:
    """Flatten structs into one column per leaf, named by its dotted path. Arrays stay typed.

    Raises `ColumnNameCollision` if two leaf names collide, respecting `spark.sql.caseSensitive`.
    """
    leaves = list(iter_leaves(entries.schema))
    case_sensitive = (
        entries.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    name_counts = Counter(
        leaf.name if case_sensitive else leaf.name.lower() for leaf in leaves
    )
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ColumnNameCollision(
            f"Several fields flatten to the same name: {duplicates}"
        )
    if all(len(leaf.path) == 1 for leaf in leaves) and len(leaves) == len(
        entries.columns
    ):
        return entries
    return select_leaves(entries, ((leaf.name, leaf) for leaf in leaves))


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialize struct, array and map columns to JSON, preserving names, order and nulls."""
    return df.withColumns(
        {
            field.name: json_text(column(field.name))
            for field in df.schema
            if is_nested(field.dataType)
        }
    )
