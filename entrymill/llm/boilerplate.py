"""Remove boilerplate lines that appear on a large fraction of a website's pages.

Menus and footers are frequent within one site regardless of their corpus frequency, while a
sentence quoted once by many sites is content. Line frequency is therefore computed per host.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from entrymill.functions.columns import with_computed_column
from entrymill.llm.corpus import text_or_empty
from entrymill.llm.staging import (
    StageFn,
    StagedTable,
    join_staged,
    checkpoint_result,
    staging_area,
)

# HTML elements that start a new line.
_BLOCK_TAGS = (
    "article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav"
    "|ol|p|pre|section|table|td|th|title|tr|ul"
)
_LINE_BREAK_PATTERN = (
    r"<(?is:script\b.*?(?:</script\s*>|\z)|style\b.*?(?:</style\s*>|\z)|!--.*?(?:-->|\z)"
    rf"|/?(?:{_BLOCK_TAGS})(?=[\s/>])[^<>]*+>)"
)
_OTHER_TAG_PATTERN = r"<[/!?A-Za-z][^<>]*+>"

# Common HTML entities. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without credentials or port, or null if the URL has no host."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def html_to_text(html: Column) -> Column:
    """Convert HTML to one line of text per block, stripping scripts, styles, comments and tags."""

    def decode_line(line: Column) -> Column:
        replaced = reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)),
            _HTML_ENTITIES.items(),
            line,
        )
        return _trim_line(when(line.contains("&"), replaced).otherwise(line))

    text = regexp_replace(
        regexp_replace(html, _LINE_BREAK_PATTERN, "\n"), _OTHER_TAG_PATTERN, ""
    )
    return array_join(array_remove(transform(split(text, "\n"), decode_line), ""), "\n")


def drop_site_boilerplate(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Drop lines found on more than `max_ratio` of a host's pages and on at least `min_pages`.

    `pages` must have `page_id`, `url` and `text`; other columns are ignored. Returns one row per
    input row with `page_id`, `host`, `n_lines`, `n_dropped` and the remaining `text` in its
    original order. Lines are trimmed before comparison and counted once per page; a line at exactly
    `max_ratio` is kept. Blank lines and pages without a host are unchanged, null or empty text
    counts as one blank line, and duplicate rows count as separate pages. Null ids, texts of any
    length and empty input are supported.
    """
    page_lines = pages.select(
        "page_id",
        struct("page_id", xxhash64("url", "text").alias("content")).alias("page"),
        extract_host(col("url")).alias("host"),
        split(text_or_empty("text"), "\n").alias("lines"),
    )
    with staging_area(pages.sparkSession) as stage:
        site = when(col("host").isNotNull(), xxhash64("host"))
        hashes = transform("lines", _line_hash)
        hashed_pages = stage(
            page_lines.select("page", site.alias("site"), hashes.alias("hashes"))
        ).rows
        hashed_pages = hashed_pages.filter(col("site").isNotNull())
        boilerplate = _find_frequent_lines(hashed_pages, max_ratio, min_pages, stage)
        lines = hashed_pages.select(
            "page", "site", posexplode("hashes").alias("position", "line")
        )
        dropped_by_page = checkpoint_result(
            join_staged(
                lines.dropna(subset="line"),
                boilerplate,
                ["site", "line"],
                "semi",
                "page",
            )
            .groupBy("page")
            .agg(collect_set("position").alias("dropped"))
        )

    dropped_positions = coalesce("dropped", array())
    kept_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    return page_lines.join(dropped_by_page.rows, "page", "left").select(
        "page_id",
        "host",
        size("lines").cast("bigint").alias("n_lines"),
        size(dropped_positions).cast("bigint").alias("n_dropped"),
        array_join(transform(kept_positions, lambda i: col("lines")[i]), "\n").alias(
            "text"
        ),
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the visible `text` of each page's `html`, preserving nulls."""
    raw = pages.select("page_id", "url", "html")
    return with_computed_column(raw, "text", html_to_text(col("html"))).drop("html")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    return when(_trim_line(line) != "", xxhash64(_trim_line(line)))


def _find_frequent_lines(
    hashed_pages: DataFrame, max_ratio: float, min_pages: int, stage: StageFn
) -> StagedTable:
    """Return the `site` and `line` hashes of all boilerplate lines."""
    site_totals = stage(
        hashed_pages.groupBy("site").agg(count("*").alias("site_pages"))
    )
    repeated_lines = (
        hashed_pages.select("site", explode(array_distinct("hashes")).alias("line"))
        .dropna()
        .groupBy("site", "line")
        .count()
        .filter(col("count") >= min_pages)
    )
    line_stats = join_staged(repeated_lines, site_totals, ["site"], spread_by="line")
    too_frequent = col("count") / col("site_pages") > max_ratio
    return stage(line_stats.filter(too_frequent).select("site", "line"))
