"""General helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name, which may contain dots."""
    return col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. True if there are no conditions."""
    return _reduce_balanced(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. False if there are no conditions."""
    return _reduce_balanced(operator.or_, list(conditions) or [lit(False)])


def _reduce_balanced(
    op: Callable[[Column, Column], Column], operands: list[Column]
) -> Column:
    """Reduce operands as a balanced tree; a chain of a thousand would overflow Spark's stack."""
    middle = len(operands) // 2
    if middle == 0:
        return operands[0]
    return op(
        _reduce_balanced(op, operands[:middle]), _reduce_balanced(op, operands[middle:])
    )


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def first_matching_label(
    cases: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in cases), lit(otherwise)
    )


def array_length(values: Column | str) -> Column:
    """Return the array length including null elements, or null for a null array."""
    return array_size(values)


def array_literal(values: Sequence[Any], element_type: DataType) -> Column:
    """Build a single array constant from any number of strings, numbers or Rows of them."""
    json_values = [
        value.asDict() if isinstance(value, Row) else value for value in values
    ]
    return from_json(lit(json.dumps(json_values)), ArrayType(element_type))


def is_first_in_partition() -> Column:
    """Check whether a row is the first in its partition.

    The low 33 bits of `monotonically_increasing_id` are the row's index within the partition.
    """
    return monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row.

    With plain `withColumn`, Spark would inline the expression into every filter on the column.
    """
    return df.withColumn(name, explode(array(value)))
