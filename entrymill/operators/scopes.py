"""Ownership scopes, which determine the entries a user can access.

public   the entry is published
user     the user owns it
shared   the user owns it, or it is shared with them
visible  it is public or shared
staging  it is shared and not published
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from entrymill.errors import InvalidRequest
from entrymill.functions.columns import is_true
from entrymill.request import SCOPES


@dataclass(frozen=True)
class OwnershipColumns:
    """Names of the columns that control access to an entry."""

    owner: str = "owner_id"
    shared_with: str = "shared_with"
    published: str = "published"


def build_scope_condition(
    scope: str, user: str | Column, columns: OwnershipColumns = OwnershipColumns()
) -> Column:
    """Build the filter predicate for a user's scope. It may evaluate to null instead of false."""
    is_public = col(columns.published)
    is_owned = col(columns.owner) == user
    is_shared = is_owned | array_contains(columns.shared_with, user)
    match scope:
        case "public":
            return is_public
        case "user":
            return is_owned
        case "shared":
            return is_shared
        case "visible":
            return is_public | is_shared
        case "staging":
            return is_shared & ~is_true(is_public)
    raise InvalidRequest(f"owner must be one of {SCOPES}, not {scope!r}")


def filter_by_scope(
    entries: DataFrame,
    scope: str,
    user: str,
    columns: OwnershipColumns = OwnershipColumns(),
) -> DataFrame:
    """Filter to the entries in the given scope for `user`."""
    return entries.filter(build_scope_condition(scope, user, columns))


def explode_scopes(
    entries: DataFrame, user: str, columns: OwnershipColumns = OwnershipColumns()
) -> DataFrame:
    """Explode each entry into one row per matching `scope` for `user`, in a single scan."""
    labels = [
        when(build_scope_condition(scope, user, columns), scope) for scope in SCOPES
    ]
    return entries.withColumn("scope", explode(array(labels))).dropna(subset="scope")


def members(columns: OwnershipColumns = OwnershipColumns()) -> Column:
    """Return an array of the distinct users who own an entry or with whom it is shared."""
    shared_with = coalesce(col(columns.shared_with), array())
    return array_except(array_append(shared_with, col(columns.owner)), array(lit(None)))
