"""Column expressions that find pattern matches in a text, with their positions, and rewrite them.

Positions count code points from 0, and the end is exclusive. The work stays close to linear in the
length of the text however many matches it has.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from entrymill.functions.columns import let


@dataclass(frozen=True)
class SpanRule:
    """A kind of span: the leftmost, non-overlapping matches of a pattern that pass a test.

    `hint` is text that every match contains; texts without it are not searched. Raise `version`
    whenever `accepts` changes, so that stored findings of the rule count as out of date.
    """

    kind: str
    pattern: str
    hint: str = ""
    accepts: Callable[[Column], Column] | None = None
    version: int = 1


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each non-negative number of a list combined with all before it, in log n doubling steps."""

    def step(totals: Column, distance: Column) -> Column:
        def with_earlier(total: Column, i: Column) -> Column:
            return combine(total, coalesce(get(totals, i - distance), lit(0)))

        return transform(totals, with_earlier)

    def scan(numbers: Column) -> Column:
        powers = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
        return aggregate(
            transform(powers, lambda k: F.pow(2, k).cast("int")), numbers, step
        )

    return let(values, scan)


def find_spans(text: Column, rule: SpanRule) -> Column:
    """A rule's spans in a text, as a list of `kind`, `start`, `end` and the matched `value`."""

    def span(value: Column, end: Column) -> Column:
        return struct(
            lit(rule.kind).alias("kind"),
            (end - length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, rule.pattern), 1, size(values))
        )
        strides = zip_with(
            values,
            gaps.otherwise(values),
            lambda value, gap: length(gap) + length(value),
        )
        return zip_with(values, running(strides, operator.add), span)

    matches = regexp_extract_all(text, lit(rule.pattern), 0)
    spans = let(when(text.contains(rule.hint), matches).otherwise(array()), locate)
    return (
        F.filter(spans, lambda found: rule.accepts(found["value"]))
        if rule.accepts
        else spans
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans sorted by their start, and then by kind as listed."""

    def keyed(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return sort_array(transform(spans, keyed))["span"]


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """The spans of some kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def with_substring_index(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """`body(excerpt)`, where `excerpt(start, end)` costs only the length of what it cuts out.

    `substring` walks a UTF-8 text from its beginning each time, so this cuts from UTF-32.
    """

    def excerpt(wide: Column, start: Column, end: Column) -> Column:
        part = substring(wide, start * 4 + 1, greatest(end - start, lit(0)) * 4)
        return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda wide: body(lambda start, end: excerpt(wide, start, end)),
    )


def with_running_max_end(spans: Column, body: Callable[[Column], Column]) -> Column:
    """`body(reach)` for ordered spans, where `reach[i]` is the furthest end among the first i."""
    return let(running(concat(array(lit(0)), spans["end"]), greatest), body)


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each of its ordered spans exchanged for that span's `replacement`.

    A span that lies wholly within earlier ones vanishes with them.
    """

    def pieces(excerpt: Callable[[Column, Column], Column], reach: Column) -> Column:
        def up_to_end(span: Column, i: Column) -> Column:
            piece = concat(excerpt(reach[i], span["start"]), span["replacement"])
            return when(span["end"] > reach[i], piece)

        rest = excerpt(element_at(reach, -1), length(text))
        return concat(array_join(transform(spans, up_to_end), ""), rest)

    changed = with_substring_index(
        text, lambda cut: with_running_max_end(spans, lambda reach: pieces(cut, reach))
    )
    return when(size(spans) > 0, changed).otherwise(text)
