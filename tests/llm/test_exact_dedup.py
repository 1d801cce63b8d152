"""Tests for exact deduplication against a reference that groups by the full text."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, xxhash64

from entrymill.llm.exact_dedup import (
    MAX_CHUNK_CHARS,
    content_defined_chunks,
    find_exact_duplicates,
)
from tests.helpers import make_df
from tests.llm.corpora import documents, collect_sorted_by_id, generate_text, sha256


def brute_force_exact_dedup(texts):
    normalized_texts = [re.sub(r"[ \t-\r]", "", text or "") for text in texts]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[normalized_texts[doc_id]].append((-len(text or ""), doc_id))
    keep_ids = [min(groups[text])[1] for text in normalized_texts]
    return [
        (doc_id, keep_id, len(groups[text]), doc_id == keep_id, sha256(text))
        for doc_id, (keep_id, text) in enumerate(zip(keep_ids, normalized_texts))
    ]


@pytest.mark.parametrize(
    "fingerprint",
    [xxhash64, lambda chunk: xxhash64(chunk) % 2],
    ids=["wide", "colliding"],
)
def test_duplicate_groups_match_brute_force(spark, any_join_plan, fingerprint):
    rng = random.Random(9)
    long_text = generate_text("long", 4000)
    blocks = [letter * MAX_CHUNK_CHARS for letter in "abcd"]
    texts = [
        *(
            None,
            "",
            " \t\x0b\x0c\r\n",
            "\xa0",
            "a b",
            "ab",
            "a\nb",
            "Ab",
            "😀 😀",
            "😀😀  ",
        ),
        *(
            long_text,
            long_text.replace(" ", "\n"),
            long_text + "!",
            "!" + long_text,
            long_text[:9000] + "!" + long_text[9001:],
        ),
        *("".join(rng.choices(blocks, k=2)) for _ in range(40)),
    ]
    rows = collect_sorted_by_id(
        find_exact_duplicates(documents(spark, texts), fingerprint)
    )
    assert [row[:5] for row in rows] == brute_force_exact_dedup(texts)


def test_chunks_cover_text_and_resynchronize_after_insertion(spark):
    passage = generate_text("passage", 3000)
    texts = [passage, "An added opening of some length. " + passage, "😀\u2028" * 5000]
    chunked_df = documents(spark, texts).select(
        "doc_id", content_defined_chunks(col("text"))
    )
    original, shifted, _ = chunks = [row[1] for row in collect_sorted_by_id(chunked_df)]
    assert list(map("".join, chunks)) == texts
    assert len(set(original) - set(shifted)) <= 2 < len(original) / 5
    assert (
        max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks)
        == MAX_CHUNK_CHARS
    )


def test_keeps_one_duplicate_row_and_prefers_non_null_id(spark):
    docs_df = make_df(
        spark, "doc_id bigint, text string", [(None, "x"), (5, "x"), (5, "x"), (5, "y")]
    )
    actual = sorted(
        (row[:4] for row in find_exact_duplicates(docs_df).collect()), key=str
    )
    assert actual == [
        (5, 5, 1, True),
        (5, 5, 3, False),
        (5, 5, 3, True),
        (None, 5, 3, False),
    ]
