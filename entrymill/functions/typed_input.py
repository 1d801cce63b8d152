"""Normalization and parsing of user-entered queries and field patterns.

Each rule is implemented twice: in Python for a single request, and as a column expression for a
table of requests.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, replace

from entrymill.errors import InvalidQuery
from entrymill.functions.documents import strict_decoder

# All Unicode whitespace characters; U+3000 is the highest code point among them.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Characters stripped from both ends, in this order.
_STRIP_CHARS = (WHITESPACE, "'", '"')


def clean(text: str) -> str:
    """Strip surrounding whitespace, then single quotes, then double quotes."""
    for characters in _STRIP_CHARS:
        text = text.strip(characters)
    return text


def cleaned(text: Column) -> Column:
    """Apply the same stripping as `clean` to a column."""
    for characters in _STRIP_CHARS:
        text = btrim(text, lit(characters))
    return text


def parse_query(query: str | Mapping[str, Any]) -> Mapping[str, Any]:
    """Parse a query into a mapping of search criteria.

    Every single quote in a query string is replaced with a double quote, even inside values. To
    search for a value containing an apostrophe, pass a mapping, which is returned unchanged.
    """
    if isinstance(query, Mapping):
        return query
    try:
        criteria = strict_decoder()(clean(query).replace("'", '"'))
    except (ValueError, RecursionError) as error:
        raise InvalidQuery(f"The query is not JSON: {error}") from error
    if not isinstance(criteria, dict):
        raise InvalidQuery("The query must be a JSON object")
    return criteria


def normalize_query_json(query: Column) -> Column:
    """Normalize a query column to the JSON string that `parse_query` would parse."""
    return replace(cleaned(query), lit("'"), lit('"'))


def compile_path_patterns(patterns: Iterable[str]) -> re.Pattern[str]:
    """Compile wildcard patterns into a single regex for full-matching dotted paths."""
    alternatives = (
        ".*".join(map(re.escape, re.split(r"\*+", clean(text)))) for text in patterns
    )
    return re.compile("|".join(("(?!)", *alternatives)), re.DOTALL)
