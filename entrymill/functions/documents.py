"""Column functions that traverse JSON documents of unknown schema and depth.

Spark has no recursive expressions, so these traversals run as Python UDFs on Arrow batches.
Cross-document operations and lookups of known paths use native Spark.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from entrymill.functions.json_text import (
    MAX_DEPTH,
    NON_BRACKET_PATTERN,
    MAX_DEPTH_MESSAGE,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "long",
    float: "double",
    str: "string",
    list: "list",
}
_encode_compact = json.JSONEncoder(
    ensure_ascii=False, check_circular=False, separators=(",", ":")
).encode


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def strict_decoder() -> Callable[[str], Any]:
    """Return a JSON parser that rejects NaN and Infinity."""
    return json.JSONDecoder(parse_constant=_reject_constant).decode


def cells(document: Column) -> Column:
    """Extract a JSON object's non-null values with their dotted paths; null for any other input.

    Arrays are not expanded and empty objects produce no cells. Each cell sets `text_value` for a
    string or boolean, `number_value` for a number, or `list_length` for an array.
    """

    def to_cell(name: str, value: Any) -> tuple:
        type_name = _JSON_TYPE_NAMES[type(value)]
        if type_name == "string":
            return name, type_name, value, None, None
        if type_name == "boolean":
            return name, type_name, "true" if value else "false", None, None
        if type_name == "list":
            return name, type_name, None, None, len(value)
        return name, type_name, None, float(value), None

    def extract_cells(root: dict) -> list[tuple]:
        return [
            to_cell(name, value)
            for name, value in _flatten_values(root)
            if value is not None
        ]

    fields_ddl = (
        "column_name string, kind string, text_value string, number_value double"
    )
    return _map_documents(
        document, dict, extract_cells, f"array<struct<{fields_ddl}, list_length int>>"
    )


def flattened(document: Column) -> Column:
    """Flatten a JSON object into a single-level `row`, with its column `names` and types (`kinds`).

    Explicit nulls have the type `null`. `row` is null if two flattened names collide, and the
    whole result is null if the input is not a JSON object.
    """

    def flatten(root: dict) -> tuple:
        flat_items = _flatten_values(root)
        row = dict(flat_items)
        type_names = [_JSON_TYPE_NAMES[type(value)] for value in row.values()]
        return (
            _encode_compact(row) if len(row) == len(flat_items) else None,
            list(row),
            type_names,
        )

    return _map_documents(
        document, dict, flatten, "row string, names array<string>, kinds array<string>"
    )


def infer_column_types(batch: Column) -> Column:
    """Infer the types of each column with a non-null value in a JSON array; null for other input."""

    def infer_types(elements: list) -> list[tuple]:
        column_types = defaultdict(set)
        for element in elements:
            if type(element) is dict:
                for name, value in _flatten_values(element):
                    if value is not None:
                        column_types[name].add(type(value))
        return [
            (name, sorted(map(_JSON_TYPE_NAMES.get, types)))
            for name, types in column_types.items()
        ]

    return _map_documents(
        batch,
        list,
        infer_types,
        "array<struct<column_name:string,kinds:array<string>>>",
    )


def json_pointers(document: Column) -> Column:
    """Return each cell's JSON pointer and whether its name collides with another in the document.

    Names collide if they are equal when ignoring ASCII case and treating dots as nesting.
    """

    def extract_pointers(root: dict) -> list[tuple]:
        pointers = [
            "/" + name for name, _ in _flatten_values(root, "/", _escape_pointer_token)
        ]
        normalized = [
            pointer.encode().lower().replace(b"/", b".") for pointer in pointers
        ]
        name_counts = Counter(normalized)
        return [
            (pointer, name_counts[name] > 1)
            for pointer, name in zip(pointers, normalized)
        ]

    return _map_documents(
        document,
        dict,
        extract_pointers,
        "array<struct<pointer:string,clashes:boolean>>",
    )


def prune_document(
    document: Column,
    include: re.Pattern[str],
    exclude: re.Pattern[str],
    key: str | None,
) -> Column:
    """Prune a JSON object to the leaves that are included and not excluded, always keeping `key`.

    A leaf is a scalar, null, empty array or empty object. Returns the pruned document with its
    leaf count and distinct leaf paths, or null if the input is not a JSON object.
    """
    match_cache: dict[str, tuple[bool, bool]] = {}

    def prune(root: dict) -> tuple:
        leaf_paths, pruned = [], {}
        stack = [(None, pruned, iter(root.items()), None, False, False)]
        while stack:
            (
                container_name,
                container,
                members,
                parent_path,
                parent_included,
                parent_in_key,
            ) = stack[-1]
            for name, value in members:
                path = (
                    name
                    if container is pruned
                    else parent_path + f".{name}" * (type(container) is dict)
                )
                if path not in match_cache:
                    match_cache[path] = (
                        bool(include.fullmatch(path)),
                        bool(exclude.fullmatch(path)),
                    )
                in_key = parent_in_key or (container is pruned and name == key)
                included = in_key or parent_included or match_cache[path][0]
                if match_cache[path][1] and not in_key:
                    continue
                if value and type(value) in (dict, list):
                    children = (
                        iter(value.items()) if type(value) is dict else enumerate(value)
                    )
                    stack.append(
                        (name, type(value)(), children, path, included, in_key)
                    )
                    break
                if included:
                    leaf_paths.append(path)
                    _add_to_container(container, name, value)
            else:
                stack.pop()
                if container and stack:
                    _add_to_container(stack[-1][1], container_name, container)
        return _encode_compact(pruned), len(leaf_paths), sorted(set(leaf_paths))

    return _map_documents(
        document, dict, prune, "struct<doc:string,n_values:int,paths:array<string>>"
    )


def _add_to_container(container: dict | list, name: str, value: Any) -> None:
    if type(container) is dict:
        container[name] = value
    else:
        container.append(value)


def _flatten_values(
    root: dict, separator: str = ".", escape_key: Callable[[str], str] | None = None
) -> list[tuple[str, Any]]:
    flat_items, stack = [], [("", root)]
    while stack:
        prefix, members = stack.pop()
        for key, value in members.items():
            name = prefix + (escape_key(key) if escape_key else key)
            if type(value) is dict:
                stack.append((name + separator, value))
            else:
                flat_items.append((name, value))
    return flat_items


def _escape_pointer_token(key: str) -> str:
    return key.replace("~", "~0").replace("/", "~1")


def _map_documents(
    text: Column, root_type: type, func: Callable[[Any], Any], result_ddl: str
) -> Column:
    """Apply `func` to each JSON string that parses to `root_type`; return null for the rest."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        decode = strict_decoder()
        roots = (_parse_json(text, decode) for text in texts.to_pylist())
        return pa.array(
            [func(root) if type(root) is root_type else None for root in roots],
            arrow_type,
        )

    return arrow_udf(process_batch, result_type)(text)


def _parse_json(text: str | None, decode: Callable[[str], Any]) -> Any:
    if text and text.count("{") + text.count("[") > MAX_DEPTH:
        depths = [
            0,
            *accumulate(
                1 if char in "[{" else -1
                for char in re.sub(NON_BRACKET_PATTERN, "", text)
            ),
        ]
        if depths[-1] == 0 and max(depths) > MAX_DEPTH:
            raise ValueError(MAX_DEPTH_MESSAGE)
    try:
        value = decode(text or "")
    except (ValueError, RecursionError):
        return None
    if "\\ud" in text or "\\uD" in text:
        # UTF-8 cannot encode unpaired surrogates. Replace them with "?", as Spark's parser does.
        return json.loads(_encode_compact(value).encode("utf-8", "replace"))
    return value
