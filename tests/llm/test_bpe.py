"""Test BPE encoding with cached chunks against full-text encoding by the `tokenizers` library."""

import json
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from entrymill.llm import bpe
from entrymill.llm.bpe import DEFAULT_TOKENIZER, BpeTokenizer, content_defined_chunks
from entrymill.llm.bpe_codec import Codec, load_vocabulary
from tests.helpers import make_df
from tests.llm.corpora import documents, collect_sorted_by_id, generate_text

EDGE_CASE_TOKENS = [
    "the",
    "ing",
    "aaaa",
    "'",
    "'s",
    "'ll",
    "!",
    "12",
    "é",
    "à",
    "漢字",
    "😀",
    "<|endoftext|>",
]
WHITESPACE = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
]


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER).read_text()


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def codec(definition):
    return Codec(*load_vocabulary(definition))


@settings(database=None, deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TOKENS + WHITESPACE), min_size=1, max_size=60
    ).map("".join),
    st.sets(st.integers(0, 200), max_size=12),
)
def test_splicing_arbitrary_chunks_matches_full_text_encoding(
    codec, library, text, split_offsets
):
    boundaries = sorted(
        {0, len(text), *(offset % len(text) for offset in split_offsets)}
    )
    encoded_chunks = [
        codec.encode(text[start:end].encode()) for start, end in pairwise(boundaries)
    ]
    assert (
        codec.splice(text.encode(), encoded_chunks).tolist() == library.encode(text).ids
    )


def test_unicode_tokenization_matches_reference_tokenizer(codec, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(f"{chr(c)}'s1" for c in code_points[i : i + 999])
        for i in range(0, len(code_points), 999)
    ]
    expected = [encoding.ids for encoding in library.encode_batch_fast(texts)]
    assert [codec.encode(text.encode()).tolist() for text in texts] == expected


def test_encodes_very_long_whitespace_run(codec, library):
    text = " " * 1_100_000 + "end"
    assert codec.encode(text.encode()).tolist() == library.encode(text).ids


def test_content_defined_chunks_are_independent_of_passage_offset():
    passage = generate_text("passage", 900)
    chunks, shifted_chunks = content_defined_chunks(
        pa.array([passage, f"{generate_text(1, 33)} {passage} {generate_text(2)}"]), 64
    )
    assert (
        len({chunk[0] for chunk in chunks} - {chunk[0] for chunk in shifted_chunks})
        <= 4
        < len(chunks) / 10
    )
    assert [start for _, start, _ in chunks] == [0, *(end for _, _, end in chunks[:-1])]


def test_does_not_reuse_chunk_on_fingerprint_collision(codec):
    colliding_chunk = {"start": 4, "end": 9, "ids": codec.encode(b"quack").tobytes()}
    ids, reused_bytes = bpe._encode_with_cached_chunks(
        codec, b"the quick fox", [colliding_chunk]
    )
    assert (ids.tolist(), reused_bytes) == (codec.encode(b"the quick fox").tolist(), 0)


def test_reuses_shared_passages_and_round_trips_exactly(spark, any_join_plan, library):
    passage = " ".join(
        f"{generate_text(n, 3)}{WHITESPACE[n % 12]}{EDGE_CASE_TOKENS[n % 13]}"
        for n in range(150)
    )
    texts = [
        f"{generate_text(n, n * 7)}{passage}{generate_text(-n, n)}" for n in range(12)
    ] + [generate_text("own"), ""]
    tokenizer = BpeTokenizer(spark)
    encoded_df = tokenizer.encode(documents(spark, texts), chunk_bytes=48)
    rows = collect_sorted_by_id(encoded_df)
    assert [row.ids for row in rows] == [library.encode(text).ids for text in texts]
    assert all(row.reused_bytes > 0.8 * len(passage.encode()) for row in rows[:12])
    assert [row.reused_bytes for row in rows[12:]] == [0, 0]
    assert [
        row.text for row in collect_sorted_by_id(tokenizer.decode(encoded_df))
    ] == texts


def test_decoding_edge_case_ids_matches_reference_tokenizer(spark, library):
    partial_char_ids = library.encode("😀").ids[:1]
    id_lists = [partial_char_ids + [50256, 262], [262, 10**6, 262], []]
    df = make_df(
        spark,
        "`a.b` int, ids array<int>",
        enumerate([*id_lists, None, [None, -1, 262]]),
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        " the",
    ]
    assert [
        row.text for row in collect_sorted_by_id(BpeTokenizer(spark).decode(df))
    ] == expected


def test_rejects_tokenizer_that_does_not_support_splicing(definition):
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(
            json.dumps(json.loads(definition) | {"normalizer": {"type": "NFC"}})
        )
