"""Tests for benchmark contamination detection against brute-force all-pairs alignment."""

import re

import pytest

from entrymill.llm.decontamination import LeakSettings, find_leaks
from tests.helpers import make_df
from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_sorted_by_id,
    generate_text,
)
from tests.llm.test_alignment import best_local_alignment_score

BENCHMARK_ITEMS = [
    generate_text("item 0", 30),
    generate_text("item 1", 20),
    generate_text("item 2", 80),
    "three short words",
]


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def brute_force_scores(text):
    def tokenize(value):
        return re.findall(r"\w+", value.lower())

    raw_scores = [
        best_local_alignment_score(tokenize(item), tokenize(text))
        for item in BENCHMARK_ITEMS
    ]
    scores = [
        raw_score / (2 * len(tokenize(item)))
        for raw_score, item in zip(raw_scores, BENCHMARK_ITEMS)
    ]
    return {
        item_id: score
        for item_id, score in enumerate(scores)
        if score >= 0.5 or raw_scores[item_id] >= 26
    }


@pytest.mark.parametrize("filter_bits", [19, 0], ids=["roomy filter", "full filter"])
def test_leaks_match_brute_force_alignment(spark, any_join_plan, filter_bits):
    item_words = BENCHMARK_ITEMS[0].split()
    passages = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[0].title().replace(" ", ",\n"),
        *(
            replace_random_words(BENCHMARK_ITEMS[0], seed, seed)
            for seed in range(1, 14)
        ),
        " ".join(
            [*item_words[:10], "some added words", *item_words[10:20], *item_words[23:]]
        ),
        " ".join(item_words[:5]),
        " ".join(reversed(item_words)),
        " ".join(BENCHMARK_ITEMS[2].split()[30:43]),
        f"{replace_random_words(BENCHMARK_ITEMS[0], 1, 2)} {generate_text(5)} {BENCHMARK_ITEMS[1]} Three short words!",
        "nothing at all",
    ]
    texts = [
        f"😀 {generate_text(n, n)} {passage} {generate_text(-n, 9)}"
        for n, passage in enumerate(passages)
    ]
    settings = LeakSettings(filter_bits=filter_bits)
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, enumerate(BENCHMARK_ITEMS)), settings
    )
    rows = collect_sorted_by_id(leaks_df)
    for text, row in zip(texts, rows, strict=True):
        assert {
            match.item_id: match.score for match in row.matches
        } == brute_force_scores(text)
        assert row.contaminated == bool(row.matches)
    assert texts[0][
        rows[0].matches[0].start : rows[0].matches[0].end
    ] == BENCHMARK_ITEMS[0].rstrip(".")
    assert [match.item_id for match in rows[-2].matches] == [1, 3, 0]


@pytest.mark.parametrize(("n_words", "expected"), [(12, []), (15, [7])])
def test_common_passage_is_flagged_by_length_only(spark, n_words, expected):
    boilerplate = generate_text("instructions", n_words)
    benchmark_df = benchmark(
        spark, [(7, f"{boilerplate} {BENCHMARK_ITEMS[2]}"), (8, BENCHMARK_ITEMS[1])]
    )
    texts = [
        f"{generate_text(n)} {BENCHMARK_ITEMS[1] if n % 3 == 0 else boilerplate}"
        for n in range(90)
    ]
    rows = collect_sorted_by_id(find_leaks(documents(spark, texts), benchmark_df))
    matched_ids = [[match.item_id for match in row.matches] for row in rows]
    assert matched_ids == [[8] if n % 3 == 0 else expected for n in range(90)]


def test_detects_leaked_excerpt_in_duplicated_documents(spark):
    text = " ".join(
        [generate_text(1), *BENCHMARK_ITEMS[2].split()[30:43], generate_text(2)]
    )
    leaks_df = find_leaks(
        documents(spark, [text] * 40), benchmark(spark, enumerate(BENCHMARK_ITEMS))
    )
    scores = [
        {match.item_id: match.score for match in row.matches}
        for row in leaks_df.collect()
    ]
    assert scores == [brute_force_scores(text)] * 40 == [{2: 13 / 80}] * 40


@pytest.mark.parametrize(
    ("items", "expected"),
    [
        ([], []),
        ([(1, None), (2, ""), (3, "two words")], []),
        (
            [
                (None, BENCHMARK_ITEMS[0]),
                (5, BENCHMARK_ITEMS[0]),
                (5, BENCHMARK_ITEMS[0]),
                (4, BENCHMARK_ITEMS[0]),
            ],
            [4, 5, None],
        ),
    ],
)
def test_handles_empty_null_short_and_duplicate_benchmark_items(spark, items, expected):
    docs_df = documents(spark, [f"two words {BENCHMARK_ITEMS[0]}", "two words"])
    long_doc, short_doc = collect_sorted_by_id(
        find_leaks(docs_df, benchmark(spark, items))
    )
    assert [match.item_id for match in long_doc.matches] == expected
    assert not short_doc.contaminated
