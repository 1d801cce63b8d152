"""Compile search criteria into Spark filter conditions.

A criteria object maps dotted paths to predicates, all of which must match:

    {"entry_type": "Simulation"}                          equality
    {"tags": {"any": ["a", "b"]}}                         also "all" and "none"
    {"results.properties.band_gap": {"gte": 1, "lt": 3}}  also "gt" and "lte"
    {"data.results": {"flag": "ok", "value": {"gt": 5}}}  one element matches every predicate
    {"or": [{...}, {...}]}                                also "and", and "not": {...}

If a path ends at or traverses an array, at least one element must match. A predicate on null is
false, so `not` and `none` match nulls. Only those two coalesce their operand from null to false;
all other predicates remain plain comparisons, which allows predicate pushdown.
"""

from __future__ import annotations

import operator
import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_repeat,
    arrays_overlap,
    coalesce,
    exists,
    flatten,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from entrymill.errors import InvalidQuery
from entrymill.functions.columns import all_of, any_of, column, is_true, let
from entrymill.functions.json_text import (
    MAX_DEPTH,
    as_boolean,
    as_list,
    as_long,
    as_number,
    as_text,
    is_missing_or_null,
    value_at,
)
from entrymill.functions.times import to_naive_utc, timestamp_literal

Criteria = Mapping[str, Any]
Comparison = tuple[Callable[[Column, Column], Column], Any]

_RANGE_OPERATORS = {
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}
_SET_OPERATORS = {"any", "all", "none"}

# JSON can encode an unpaired surrogate, but stored strings cannot contain one.
_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff]")


def match_entries(entries: DataFrame, criteria: Criteria | Column) -> DataFrame:
    """Filter entries by a criteria object or a boolean column."""
    if isinstance(criteria, Column):
        return entries.filter(criteria)
    return entries.filter(build_condition(criteria, entries.schema))


def build_condition(criteria: Criteria, schema: StructType) -> Column:
    """Compile criteria into a condition on rows of `schema`. Non-matching rows may yield null."""
    try:
        return _compile_criteria(criteria, lambda path: resolve_field(path, schema))
    except RecursionError:
        raise InvalidQuery("The query is nested too deeply") from None


def build_document_condition(
    criteria: Criteria, document: Column, traverse_arrays: bool = True
) -> Column:
    """Compile criteria into a non-null boolean condition on a schemaless variant column.

    Any path is accepted, and a value of the wrong type does not match. If `traverse_arrays` is
    false, paths only traverse objects, and an array at the end of a path is flattened one level.
    """

    def resolve_path(path: str) -> _JsonField:
        keys = path.split(".")
        if not traverse_arrays:
            return _JsonField(array(value_at(document, keys)), _flatten_once)
        values = array(value_at(document, keys[:1]))
        for key in keys[1:]:
            values = _members(_flatten_fully(values), key)
        return _JsonField(values, _flatten_fully)

    return is_true(_compile_criteria(criteria, resolve_path))


def iter_criteria_paths(criteria: Any) -> Iterator[str]:
    """Yield the paths referenced by the criteria, skipping malformed clauses without raising."""
    for key, operand in criteria.items() if isinstance(criteria, Mapping) else ():
        if key not in ("and", "or", "not"):
            yield key
            continue
        for clause in operand if isinstance(operand, list | tuple) else [operand]:
            yield from iter_criteria_paths(clause)


def filter_elements(path: str, criteria: Criteria, schema: StructType) -> Column:
    """Filter the array of structs at `path` to the elements that match the criteria."""
    field = resolve_field(path, schema)
    return F.filter(field.value, field.element_test(criteria))


@dataclass(frozen=True)
class TypedField:
    """A path resolved against a schema: a single value, or a flattened array of nested values."""

    value: Column
    item_type: DataType
    is_list: bool

    def is_present(self) -> Column:
        """Check that the field is not null."""
        return self.value.isNotNull()

    def has_any(self, values: Sequence[Any]) -> Column:
        """Check whether the field, or any of its elements, is in `values`."""
        literals = [_to_typed_literal(value, self.item_type) for value in values]
        if not literals:
            return lit(False)
        if not self.is_list:
            return self.value.isin(literals)
        if len(literals) == 1:
            return array_contains(self.value, literals[0])
        return arrays_overlap(self.value, array(literals))

    def passes(self, comparisons: Sequence[Comparison]) -> Column:
        """Check whether the field, or any single element, satisfies all the comparisons."""

        def predicate(item: Column) -> Column:
            return all_of(
                compare(item, _to_typed_literal(bound, self.item_type))
                for compare, bound in comparisons
            )

        return exists(self.value, predicate) if self.is_list else predicate(self.value)

    def has_element(self, criteria: Criteria) -> Column:
        """Check whether any single element matches all the criteria."""
        return exists(self.value, self.element_test(criteria))

    def element_test(self, criteria: Criteria) -> Callable[[Column], Column]:
        """Compile criteria into a predicate on one element of this array of structs."""
        if not (self.is_list and isinstance(self.item_type, StructType)):
            raise InvalidQuery(
                f"{sorted(criteria)} is no test for a field that is no struct list"
            )
        return lambda item: item.isNotNull() & _compile_criteria(
            criteria, lambda path: resolve_field(path, self.item_type, item)
        )


def resolve_field(
    path: str, schema: StructType, parent: Column | None = None
) -> TypedField:
    """Resolve a dotted path through structs and arrays. Field names may themselves contain dots."""
    value, data_type, is_list, remaining_path = parent, schema, False, f"{path}."
    while remaining_path:
        field_names = data_type.names if isinstance(data_type, StructType) else []
        name = max(
            (name for name in field_names if remaining_path.startswith(f"{name}.")),
            key=len,
            default=None,
        )
        if name is None:
            raise InvalidQuery("unknown path")
        value = column(name) if value is None else value[name]
        data_type, remaining_path = (
            data_type[name].dataType,
            remaining_path[len(name) + 1 :],
        )
        while isinstance(data_type, ArrayType):
            value = flatten(array_compact(value)) if is_list else value
            data_type, is_list = data_type.elementType, True
    return TypedField(value, data_type, is_list)


@dataclass(frozen=True)
class _JsonField:
    """The counterpart of `TypedField` for the variant values at a path in a JSON document."""

    values: Column
    open_lists: Callable[[Column], Column]

    def is_present(self) -> Column:
        return exists(self.values, lambda value: ~is_missing_or_null(value))

    def has_any(self, values: Sequence[Any]) -> Column:
        return self._some(
            lambda item: any_of(
                _compare_variant(item, operator.eq, value) for value in values
            )
        )

    def passes(self, comparisons: Sequence[Comparison]) -> Column:
        return self._some(
            lambda item: all_of(
                _compare_variant(item, *comparison) for comparison in comparisons
            )
        )

    def has_element(self, criteria: Criteria) -> Column:
        arrays = F.filter(self.values, lambda value: _is_list(value))
        return exists(
            self.open_lists(arrays),
            lambda item: ~is_missing_or_null(item)
            & build_document_condition(criteria, item),
        )

    def _some(self, predicate: Callable[[Column], Column]) -> Column:
        return exists(self.open_lists(self.values), predicate)


def _is_list(value: Column) -> Column:
    return as_list(value).isNotNull()


def _members(values: Column, key: str) -> Column:
    return transform(values, lambda value: value_at(value, [key]))


def _flatten_once(values: Column) -> Column:
    """Flatten an array of variants by one level, keeping non-array values as they are."""
    return flatten(
        transform(values, lambda value: coalesce(as_list(value), array(value)))
    )


def _flatten_fully(values: Column) -> Column:
    """Apply `_flatten_once` until no arrays remain. The loop only runs for (rare) nested arrays."""

    def build_state(items: Column) -> Column:
        return struct(
            items.alias("items"), exists(items, lambda x: _is_list(x)).alias("open")
        )

    def flatten_step(acc: Column, _: Column) -> Column:
        return when(
            acc["open"], let(_flatten_once(acc["items"]), build_state)
        ).otherwise(acc)

    def flatten_remaining(initial_state: Column) -> Column:
        iterations = array_repeat(
            lit(0), when(initial_state["open"], MAX_DEPTH).otherwise(0)
        )
        return aggregate(iterations, initial_state, flatten_step)["items"]

    return let(let(_flatten_once(values), build_state), flatten_remaining)


def _compile_criteria(
    criteria: Any, resolve_path: Callable[[str], TypedField | _JsonField]
) -> Column:
    if not isinstance(criteria, Mapping):
        raise InvalidQuery(f"expected an object of criteria, not {criteria!r}")
    conditions = []
    for key, operand in criteria.items():
        try:
            if key == "not":
                conditions.append(~is_true(_compile_criteria(operand, resolve_path)))
            elif key in ("and", "or"):
                clauses = [
                    _compile_criteria(clause, resolve_path)
                    for clause in _require_list(operand)
                ]
                conditions.append(all_of(clauses) if key == "and" else any_of(clauses))
            else:
                conditions.append(_compile_field_test(resolve_path(key), operand))
        except InvalidQuery as error:
            raise InvalidQuery(f"{key}: {error}") from None
    return all_of(conditions)


def _compile_field_test(field: TypedField | _JsonField, spec: Any) -> Column:
    if not isinstance(spec, Mapping):
        return field.has_any([spec])
    if not spec:
        raise InvalidQuery("the test is empty")
    if spec.keys() <= _RANGE_OPERATORS.keys():
        if any(isinstance(bound, bool) for bound in spec.values()):
            raise InvalidQuery("a range runs over numbers, text or times")
        return field.passes(
            [(_RANGE_OPERATORS[op], bound) for op, bound in spec.items()]
        )
    if spec.keys() <= _SET_OPERATORS:
        return all_of(
            _compile_set_test(field, op, _require_list(values))
            for op, values in spec.items()
        )
    return field.has_element(spec)


def _compile_set_test(
    field: TypedField | _JsonField, op: str, values: Sequence[Any]
) -> Column:
    if op == "all":
        return field.is_present() & all_of(field.has_any([value]) for value in values)
    return field.has_any(values) if op == "any" else ~is_true(field.has_any(values))


def _require_list(operand: Any) -> Sequence[Any]:
    if not isinstance(operand, list | tuple):
        raise InvalidQuery(f"expected a list, not {operand!r}")
    return operand


def _to_typed_literal(value: Any, data_type: DataType) -> Column:
    is_number = type(value) in (int, float) and abs(value) <= sys.float_info.max
    match data_type, value:
        case StringType(), str() if not _SURROGATE_PATTERN.search(value):
            return lit(value)
        case BooleanType(), bool():
            return lit(value)
        case FloatType(), _ if is_number:
            return lit(float(value)).cast(data_type)
        case NumericType(), _ if is_number:
            return lit(value if -(2**63) <= value < 2**63 else float(value))
        case TimestampNTZType() | DateType(), str():
            return timestamp_literal(_parse_timestamp(value))
        case TimestampType(), str():
            return lit(f"{_parse_timestamp(value).isoformat()}Z").cast(data_type)
    raise InvalidQuery(
        f"{value!r} cannot be compared with a {data_type.typeName()} field"
    )


def _parse_timestamp(text: str) -> datetime:
    try:
        return to_naive_utc(datetime.fromisoformat(text))
    except (ValueError, OverflowError):
        raise InvalidQuery(f"{text!r} is no ISO 8601 time") from None


def _compare_variant(
    item: Column, compare: Callable[[Column, Column], Column], value: Any
) -> Column:
    if isinstance(value, str):
        return compare(as_text(item), lit(value))
    if isinstance(value, bool):
        return compare(as_boolean(item), lit(value))
    number = _to_typed_literal(value, DoubleType())
    return coalesce(compare(as_long(item), number), compare(as_number(item), number))
