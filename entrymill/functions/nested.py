"""Helpers for traversing, merging and casting nested types."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, transform, transform_values, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from entrymill.functions.columns import column, quoted
from entrymill.functions.json_text import json_text

_MAX_DECIMAL_DIGITS = 38
_LONG_AS_DECIMAL = DecimalType(20, 0)


@dataclass(frozen=True)
class LeafField:
    """A non-struct field outside any array, corresponding to one column of the flattened table."""

    path: tuple[str, ...]
    data_type: DataType

    @property
    def name(self) -> str:
        """The dotted path."""
        return ".".join(self.path)

    @property
    def sql(self) -> str:
        """The SQL expression for this leaf, which evaluates to null if a parent struct is null."""
        return ".".join(map(quoted, self.path))


def is_nested(data_type: DataType) -> bool:
    """Check whether a type is a struct, array, map or variant."""
    return isinstance(data_type, StructType | ArrayType | MapType | VariantType)


def iter_leaves(
    schema: StructType, parent: tuple[str, ...] = ()
) -> Iterator[LeafField]:
    """Yield the leaf fields in schema order."""
    for field in schema:
        path = (*parent, field.name)
        if isinstance(field.dataType, StructType):
            yield from iter_leaves(field.dataType, path)
        else:
            yield LeafField(path, field.dataType)


def select_leaves(
    df: DataFrame, aliased_leaves: Iterable[tuple[str, LeafField]]
) -> DataFrame:
    """Select leaf fields as top-level columns, given `(alias, leaf)` pairs."""
    aliased_leaves = list(aliased_leaves)
    expressions = [f"{leaf.sql} AS {quoted(name)}" for name, leaf in aliased_leaves]
    # `selectExpr` needs one JVM call instead of many, but Spark substitutes `${name}` in SQL text.
    if any("${" in expression for expression in expressions):
        return df.select([col(leaf.sql).alias(name) for name, leaf in aliased_leaves])
    return df.selectExpr(expressions)


def flatten_schema(schema: StructType) -> StructType:
    """Flatten a schema to one column per leaf, named by its dotted path."""
    return StructType(
        [StructField(leaf.name, leaf.data_type) for leaf in iter_leaves(schema)]
    )


def iter_value_paths(schema: StructType, parent: tuple[str, ...] = ()) -> Iterator[str]:
    """Yield the dotted paths of all scalars and scalar arrays, including those inside arrays."""
    for leaf in iter_leaves(schema, parent):
        innermost_type = leaf.data_type
        while isinstance(innermost_type, ArrayType):
            innermost_type = innermost_type.elementType
        if isinstance(innermost_type, StructType):
            yield from iter_value_paths(innermost_type, leaf.path)
        else:
            yield leaf.name


def common_type(left: DataType, right: DataType) -> DataType:
    """Return a type that can represent the values of both input types.

    NullType is promoted to the other type and numeric types are widened. Structs, arrays and maps
    merge recursively, with struct fields matched by name. Any other conflict falls back to string.
    """
    if left == right or isinstance(right, NullType):
        return left
    match left, right:
        case NullType(), _:
            return right
        case NumericType(), NumericType():
            return _common_numeric_type(left, right)
        case ArrayType(), ArrayType():
            return ArrayType(common_type(left.elementType, right.elementType))
        case MapType(), MapType() if left.keyType == right.keyType:
            return MapType(left.keyType, common_type(left.valueType, right.valueType))
        case StructType(), StructType():
            merged: dict[str, DataType] = {}
            for field in (*left, *right):
                merged[field.name] = common_type(
                    merged.get(field.name, NullType()), field.dataType
                )
            return StructType(
                [StructField(name, dtype) for name, dtype in merged.items()]
            )
    return StringType()


def _common_numeric_type(left: DataType, right: DataType) -> DataType:
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    promoted = [
        _LONG_AS_DECIMAL if isinstance(dtype, IntegralType) else dtype
        for dtype in (left, right)
    ]
    if not all(isinstance(dtype, DecimalType) for dtype in promoted):
        return DoubleType()
    scale = max(dtype.scale for dtype in promoted)
    precision = scale + max(dtype.precision - dtype.scale for dtype in promoted)
    return (
        DecimalType(precision, scale)
        if precision <= _MAX_DECIMAL_DIGITS
        else DoubleType()
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to a schema, recursively matching fields by name.

    Extra fields are dropped, missing fields are filled with null, and nested values with a string
    target type are serialized to JSON. Null structs, arrays and elements remain null.
    """
    return df.select(_conform_fields(None, df.schema, schema))


def _conform_fields(
    parent: Column | None, source: StructType, target: StructType
) -> list[Column]:
    source_types = {field.name: field.dataType for field in source}
    fields = []
    for field in target:
        if field.name in source_types:
            value = column(field.name) if parent is None else parent[field.name]
            value = conform_value(value, source_types[field.name], field.dataType)
        else:
            value = lit(None).cast(field.dataType)
        fields.append(value.alias(field.name))
    return fields


def conform_value(value: Column, source: DataType, target: DataType) -> Column:
    """Convert a value from type `source` to type `target`, as in `conform_to_schema`."""
    if source == target:
        return value
    match source, target:
        case StructType(), StructType():
            return when(
                value.isNotNull(), struct(_conform_fields(value, source, target))
            )
        case ArrayType(elementType=from_type), ArrayType(elementType=to_type):
            return transform(
                value, lambda element: conform_value(element, from_type, to_type)
            )
        case MapType(valueType=from_type), MapType(valueType=to_type):
            return transform_values(
                value, lambda _, item: conform_value(item, from_type, to_type)
            )
        case _, StringType() if is_nested(source):
            return json_text(value)
    return value.cast(target)
