"""Tests for vectorised tokenization and hashing, using regular expressions as the reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from entrymill.llm import batches
from entrymill.llm.words import (
    split_by_offsets,
    tokenize_alphanumeric,
    tokenize_whitespace,
)

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "É",
    "\0",
    "x" * 7,
    "y" * 31,
    " ",
    "\t",
    "\x0b",
    "\n",
    "\x1c",
    "\xa0",
    "😀",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=6
)


def assert_hashes_match_values(expected, hashes, offsets):
    actual = [part.tolist() for part in split_by_offsets(hashes, offsets)]
    assert list(map(len, actual)) == list(map(len, expected))
    pairs = {
        pair
        for row_values, row_hashes in zip(expected, actual)
        for pair in zip(row_values, row_hashes)
    }
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_hashes_map_one_to_one_to_words_and_ngrams(texts, n):
    expected_words = [
        re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts
    ]
    expected_ngrams = [
        [tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))]
        for w in expected_words
    ]
    words = tokenize_whitespace(pa.array(texts, pa.string()))
    assert_hashes_match_values(expected_words, words.hashes, words.offsets)
    assert_hashes_match_values(expected_ngrams, *words.ngrams(n))


def test_tokenize_alphanumeric_ignores_unicode_case_and_punctuation():
    text = "«ÉTÉ»—“Straße”…😀ПРИВЕТ\xa0x2。end"
    words = tokenize_alphanumeric(["first", text])
    assert (
        words.hashes[1:].tolist()
        == tokenize_alphanumeric(["été straße привет x2 end"]).hashes.tolist()
    )
    start, end = words.char_span(2, 3)
    assert text[start:end] == "Straße”…😀ПРИВЕТ"


def test_split_batches_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_SIZE", 10)
    texts = ["", "abcd", None, "x" * 95, "ab", "cdef", "ghij", ""]
    chunks = list(batches.split_batches([pa.record_batch({"text": texts})]))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_partial_counts_sum_to_totals_across_flushes(monkeypatch):
    monkeypatch.setattr(batches, "TALLY_SIZE", 4)
    partial_counts = list(
        batches.iter_partial_counts(np.array([1, 2, 1]) for _ in range(5))
    )
    assert len(partial_counts) == 3
    assert sum(counts for _, counts in partial_counts).tolist() == [10, 5]
