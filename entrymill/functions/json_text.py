"""Lossless JSON serialization and strict parsing with Spark's built-in functions.

Spark's JSON readers are lenient: they accept single quotes and NaN, coerce types, and ignore
anything after the first value. The parsers here return null in all of those cases. To detect
trailing content they parse `[<text>, <sentinel>]` and check that the sentinel is the second element.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    is_variant_null,
    lit,
    map_keys,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    schema_of_variant,
    split,
    to_json,
    transform,
    try_variant_get,
    when,
    zip_with,
)

from entrymill.functions.columns import let

# Spark's default formats truncate to milliseconds.
TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
STRICT_SYNTAX_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# The parsers are recursive, so nesting depth is capped. Deeper documents fail the job instead of
# being silently dropped.
MAX_DEPTH = 2500
MAX_DEPTH_MESSAGE = f"A document is nested more than {MAX_DEPTH} levels deep"
MAX_DEPTH_OPTIONS = {"maxNestingDepth": str(MAX_DEPTH + 1)}
NON_BRACKET_PATTERN = r""""(?:[^"\\]++|\\.)*+"?|[^\[\]{}"]++"""

_END_SENTINEL = "end-of-text-7c1f0b6e"


def json_text(value: Column) -> Column:
    """Serialize a struct, array or map to JSON, preserving null fields and microseconds.

    Null input returns null.
    """
    return to_json(value, {"ignoreNullFields": "false", **TIME_FORMATS})


def parse_value(text: Column) -> Column:
    """Parse exactly one JSON value into a variant; return null for any other input."""
    return _parse_with_sentinel(
        text, "variant", f'"{_END_SENTINEL}"', lambda last: last.cast("string")
    )


def parse_array(text: Column, element_type: str = "variant") -> Column:
    """Parse exactly one JSON array; return null for any other input. See `raise_if_too_deep`."""
    elements = _parse_with_sentinel(
        text,
        f"array<{element_type}>",
        f'["{_END_SENTINEL}"]',
        lambda last: get(last, 0).cast("string"),
    )
    return raise_if_too_deep(elements, text)


def raise_if_too_deep(parsed: Column, text: Column) -> Column:
    """Return `parsed`, or raise an error if it is null and `text` nests deeper than `MAX_DEPTH`."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    is_too_deep = aggregate(
        split(regexp_replace(text, NON_BRACKET_PATTERN, ""), ""),
        lit([0, 0]),
        track_depth,
        lambda acc: (acc[0] == 0) & (acc[1] > MAX_DEPTH),
    )
    is_long = octet_length(text) > 2 * MAX_DEPTH
    return coalesce(parsed, when(is_long & is_too_deep, raise_error(MAX_DEPTH_MESSAGE)))


def array_to_json_lines(text: Column) -> Column:
    """Split exactly one JSON array into one JSON line per element; return null for other input.

    String elements lose their quotes on the first pass, so only arrays containing them are reparsed.
    """

    def count_quotes(value: Column) -> Column:
        return octet_length(value) - octet_length(replace(value, lit('"')))

    def restore_quotes_and_nulls(lines: Column) -> Column:
        quotes_intact = (
            count_quotes(array_join(lines, "")) == count_quotes(text)
        ) & ~text.contains("\\u0022")
        nulls_filled = transform(lines, lambda line: coalesce(line, lit("null")))
        reparsed = elements_to_json_lines(text, parse_array(text))
        return when(lines.isNull() | quotes_intact, nulls_filled).otherwise(reparsed)

    return let(parse_array(text, "string"), restore_quotes_and_nulls)


def object_keys(text: Column) -> Column:
    """Return the keys of exactly one JSON object, including duplicates; null for other input."""
    members = _parse_with_sentinel(
        text,
        "map<string,string>",
        f'{{"{_END_SENTINEL}":""}}',
        lambda last: get(map_keys(last), 0),
    )
    return map_keys(members)


def _parse_with_sentinel(
    text: Column,
    value_type: str,
    sentinel_json: str,
    extract_sentinel: Callable[[Column], Column],
) -> Column:
    wrapped = concat(lit("["), text, lit(f",{sentinel_json}]"))
    return let(
        from_json(
            wrapped, f"array<{value_type}>", STRICT_SYNTAX_OPTIONS | MAX_DEPTH_OPTIONS
        ),
        lambda pair: when(
            extract_sentinel(get(pair, 1)) == _END_SENTINEL, get(pair, 0)
        ),
    )


def elements_to_json_lines(text: Column, elements: Column) -> Column:
    """Return one JSON line per array element, given the array's text and its `parse_array` result.

    Variants sort keys and serialize 5.0 as 5, so the lines are read from the original text. That
    strips the quotes from string elements, so only those are re-serialized.
    """
    return zip_with(
        elements,
        from_json(text, "array<string>", MAX_DEPTH_OPTIONS),
        lambda element, line: when(
            as_text(element).isNotNull(), to_json(element)
        ).otherwise(coalesce(line, lit("null"))),
    )


def value_at(value: Column, keys: Sequence[str]) -> Column:
    """Return the variant at a path of object keys, or null if the path crosses a non-object."""
    return try_variant_get(value, _path(keys), "variant") if keys else value


def _path(keys: Sequence[str]) -> str:
    return "$" + "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in keys)


def is_missing_or_null(value: Column) -> Column:
    """Check whether a variant is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_object(value: Column, keys: Sequence[str] = ()) -> Column:
    """Check whether a variant, or its nested value at `keys`, is a JSON object."""
    return try_variant_get(value, _path(keys), "struct<>").isNotNull()


def key_count(value: Column) -> Column:
    """Return the number of keys if the variant is an object, otherwise null."""
    return array_size(map_keys(try_variant_get(value, "$", "map<string,struct<>>")))


def as_list(value: Column) -> Column:
    """Return the elements if the variant is an array, otherwise null."""
    return try_variant_get(value, "$", "array<variant>")


def as_text(value: Column) -> Column:
    """Return the value if the variant is a string, otherwise null."""
    return _as_scalar(value, "string", lambda type_name: type_name == "STRING")


def as_boolean(value: Column) -> Column:
    """Return the value if the variant is a boolean, otherwise null."""
    return _as_scalar(value, "boolean", lambda type_name: type_name == "BOOLEAN")


def as_long(value: Column) -> Column:
    """Return the value if the variant is a number without fraction or exponent, otherwise null."""
    return _as_scalar(value, "bigint", lambda type_name: type_name == "BIGINT")


def as_number(value: Column) -> Column:
    """Return the value as a double if the variant is numeric, otherwise null."""
    return _as_scalar(
        value, "double", lambda type_name: type_name.rlike("^(BIGINT|DOUBLE|DECIMAL)")
    )


def _as_scalar(
    value: Column, sql_type: str, accepts_type: Callable[[Column], Column]
) -> Column:
    # Rule out objects first, because `schema_of_variant` would traverse their entire contents.
    return let(
        value,
        lambda bound: when(
            ~is_object(bound) & accepts_type(schema_of_variant(bound)),
            bound.cast(sql_type),
        ),
    )
