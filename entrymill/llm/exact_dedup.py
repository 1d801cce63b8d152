"""Exact deduplication using content-defined chunking.

Texts are compared by their ordered chunk identifiers (the `recipe` column), which take 8 bytes per
few hundred characters, so full texts are never shuffled. Only chunks with a duplicate fingerprint
are shuffled and compared byte by byte, which keeps the result exact even if fingerprints collide.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from entrymill.llm.corpus import ROW_KEY, filter_documents, select_texts
from entrymill.llm.staging import StageFn, join_staged, staging_area
from entrymill.operators.skew import skew_aware_join
from entrymill.storage import checkpoint_dataframe

WHITESPACE = " \t\n\x0b\x0c\r"
MIN_CHUNK_CHARS = 256
MAX_CHUNK_CHARS = 4096

# A chunk ends at a sentence terminator unless it follows one of these ASCII letters (about 3 in 4).
_NO_CUT_AFTER = "".join(letter for letter in string.ascii_letters if ord(letter) % 4)
_SENTENCE_TERMINATORS = re.escape(".!?;。।")
_CHUNK_PATTERN = (
    f"(?s).{{{MIN_CHUNK_CHARS - 1},{MAX_CHUNK_CHARS - 1}}}?"
    f"[{_SENTENCE_TERMINATORS}](?<![{_NO_CUT_AFTER}].)|.{{1,{MAX_CHUNK_CHARS}}}+"
)

FingerprintFn = Callable[[Column], Column]


def remove_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def content_defined_chunks(text: Column) -> Column:
    """Split text at content-defined boundaries so that shared passages produce identical chunks."""
    return regexp_extract_all(text, lit(_CHUNK_PATTERN), 0)


def find_exact_duplicates(
    docs: DataFrame, fingerprint_fn: FingerprintFn = xxhash64
) -> DataFrame:
    """Group documents whose texts are identical after removing all whitespace.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the text without
    whitespace) and `row_key`. Each group keeps the row with the most code points, breaking ties by
    smallest id with nulls last; only one copy of a duplicate row is kept. Null, empty and blank
    texts form one group, and long texts are compared in full. Other columns are ignored, and empty
    input produces empty output. `fingerprint_fn` hashes a chunk to a number; a weak hash affects
    performance but not correctness.
    """
    texts = select_texts(docs).select(
        "doc_id",
        ROW_KEY,
        length("text").alias("length"),
        remove_whitespace(col("text")).alias("text"),
    )
    fingerprints = transform(
        content_defined_chunks(col("text")), lambda chunk: fingerprint_fn(chunk)
    )
    with staging_area(docs.sparkSession) as stage:
        hashed_docs = stage(
            texts.select(
                "doc_id",
                ROW_KEY,
                "length",
                monotonically_increasing_id().alias("row_number"),
                sha2("text", 256).alias("text_sha256"),
                fingerprints.alias("prints"),
            )
        ).rows
        variants = _resolve_fingerprint_collisions(
            texts, hashed_docs, fingerprint_fn, stage
        )
        keyed_docs = hashed_docs.join(variants, ROW_KEY, "left").withColumn(
            "recipe", struct("prints", "variants")
        )
        return checkpoint_dataframe(_select_canonical_docs(keyed_docs, stage))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using `find_exact_duplicates`, preserving all columns."""
    return filter_documents(docs, find_exact_duplicates(docs), col("kept"))


def _resolve_fingerprint_collisions(
    texts: DataFrame,
    hashed_docs: DataFrame,
    fingerprint_fn: FingerprintFn,
    stage: StageFn,
) -> DataFrame:
    """Return the `variants` that disambiguate colliding fingerprints, for affected documents only.

    Distinct chunks with the same fingerprint are numbered from 0, so the fingerprint and variant
    number uniquely identify a chunk. `variants` lists a document's positions with a nonzero number.
    """
    counts = (
        hashed_docs.select(explode("prints").alias("print")).groupBy("print").count()
    )
    duplicates = stage(counts.filter("count > 1").select("print"))
    chunks = texts.select(
        ROW_KEY,
        posexplode(content_defined_chunks(col("text"))).alias("position", "chunk"),
    ).withColumn("print", fingerprint_fn(col("chunk")))
    candidates = stage(
        join_staged(chunks, duplicates, ["print"], "semi", ROW_KEY, row_bytes=16)
    ).rows

    variant_number = row_number().over(Window.partitionBy("print").orderBy("chunk")) - 1
    numbered_chunks = (
        candidates.select("print", "chunk")
        .distinct()
        .withColumn("variant", variant_number)
    )
    collisions = stage(numbered_chunks.filter("variant > 0"))
    affected_chunks = join_staged(
        candidates,
        collisions,
        ["print", "chunk"],
        "inner",
        ROW_KEY,
        row_bytes=4 * MAX_CHUNK_CHARS,
    )
    variant_list = sort_array(collect_set(struct("position", "variant")))
    return stage(
        affected_chunks.groupBy(ROW_KEY).agg(variant_list.alias("variants"))
    ).rows


def _select_canonical_docs(keyed_docs: DataFrame, stage: StageFn) -> DataFrame:
    sort_key = struct(
        (-col("length")).alias("shortness"),
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        "row_number",
    )
    groups = keyed_docs.groupBy("recipe").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    duplicate_groups = stage(groups.filter("group_size > 1")).rows
    canonical = coalesce("keeper", sort_key)
    return skew_aware_join(
        keyed_docs, duplicate_groups, ["recipe"], spread_by="row_number"
    ).select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical["row_number"] == col("row_number")).alias("kept"),
        "text_sha256",
        ROW_KEY,
    )
