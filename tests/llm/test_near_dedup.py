"""Tests for the Jaccard similarity join against brute force, and for its helpers' invariants."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from entrymill.llm import near_dedup
from entrymill.llm.components import connected_components
from entrymill.llm.near_dedup import find_near_duplicates
from entrymill.llm.prefixes import frequency_levels, shingle_sets
from entrymill.llm.staging import staging_area
from entrymill.llm.words import tokenize_whitespace
from tests.helpers import make_df
from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_sorted_by_id,
    generate_text,
    words,
)


def find_connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low < high else roots
        )
    return roots


def build_shingle_sets_and_edges(texts, n, threshold):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in tokenized
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingles), 2)
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right)
    ]
    return shingles, edges


def brute_force_near_dedup(texts, n, threshold):
    shingles, edges = build_shingle_sets_and_edges(texts, n, threshold)
    roots = find_connected_components(len(texts), edges)
    return [
        (i, len(shingles[i]), root, roots.count(root), i == root)
        for i, root in enumerate(roots)
    ]


def make_mixed_corpus():
    rng = random.Random(10)
    window_words = words("drift", 200)
    hot_text = generate_text("hot", 100)
    texts = [
        *(replace_random_words(hot_text, seed, 1 + seed % 4) for seed in range(120)),
        *(
            replace_random_words(generate_text(n // 4, 40 + n // 4 * 9), n, n % 4)
            for n in range(80)
        ),
        *(" ".join(window_words[start : start + 50]) for start in range(0, 150, 3)),
        *(" ".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(80)),
        *(f"{hot_text} {generate_text(-n, n)}" for n in range(1, 40, 2)),
        *(None, "", " \n", "One two", "one\tTWO", "É", "é"),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("n", "threshold", "block_size"), [(4, 0.85, 6), (5, 0.8, 512)]
)
def test_duplicate_groups_match_brute_force(
    spark, any_join_plan, n, threshold, block_size
):
    texts = make_mixed_corpus()
    rows = collect_sorted_by_id(
        find_near_duplicates(documents(spark, texts), n, threshold, block_size)
    )
    assert [row[:5] for row in rows] == brute_force_near_dedup(texts, n, threshold)


def test_link_counts_match_node_degrees(spark, any_join_plan):
    texts = (
        make_mixed_corpus()
        + make_mixed_corpus()[::7]
        + [generate_text("hot", 100)] * 30
    )
    result_df = find_near_duplicates(
        documents(spark, texts), 4, 0.7, block_size=24, count_links=True
    )
    rows = collect_sorted_by_id(result_df)
    degrees = Counter(chain(*build_shingle_sets_and_edges(texts, 4, 0.7)[1]))
    assert [row.n_links for row in rows] == [
        degrees[doc_id] for doc_id in range(len(texts))
    ]
    assert [row[:5] for row in rows] == brute_force_near_dedup(texts, 4, 0.7)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [
                (1, None),
                (2, ""),
                (3, generate_text(3)),
                (3, generate_text(3)),
                (None, generate_text(3, 59)),
                (4, generate_text(4)),
            ],
            [(1, 0), (2, 0), (3, 2), (3, 2), (None, 2), (4, 0)],
        ),
    ],
)
def test_link_counts_handle_nulls_duplicates_and_empty_input(spark, rows, expected):
    result_df = find_near_duplicates(
        make_df(spark, "doc_id bigint, text string", rows), count_links=True
    )
    assert result_df.dtypes[-1] == ("n_links", "bigint")
    assert Counter(result_df.select("doc_id", "n_links").collect()) == Counter(expected)


def test_threshold_is_inclusive_without_shingle_frequencies(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "MAX_RANKED_SHINGLES", 0)
    texts = [
        " ".join(words(seed, n)) for seed, n in [(1, 20), (1, 17), (2, 19), (2, 16)]
    ]
    rows = collect_sorted_by_id(find_near_duplicates(documents(spark, texts), 1, 0.85))
    assert [row.component_id for row in rows] == [0, 0, 2, 3]


def test_large_near_duplicate_group_skips_cross_block_comparison(spark, monkeypatch):
    cross_block_counts = []
    original_fn = near_dedup.seats_across_blocks

    def record_row_count(*args):
        df = original_fn(*args)
        cross_block_counts.append(df.count())
        return df

    monkeypatch.setattr(near_dedup, "seats_across_blocks", record_row_count)
    texts = [
        replace_random_words(generate_text("hot", 200), seed, 1) for seed in range(1500)
    ]
    rows = find_near_duplicates(documents(spark, texts), block_size=16).collect()
    assert {(row.component_id, row.component_size) for row in rows} == {(0, 1500)}
    assert cross_block_counts == [0]


def make_shingle_sets(texts, threshold, frequent_text="", count=1000):
    hashes = np.unique(
        tokenize_whitespace(pa.array([frequent_text])).ngrams(1)[0].view(np.int64)
    )
    levels = frequency_levels(np.full(len(hashes), count))
    return shingle_sets(pa.array(texts), 1, threshold, pd.Index(hashes), levels)


@settings(database=None, deadline=None)
@given(st.tuples(*[st.sets(st.integers(0, 149), max_size=40)] * 3), st.integers(5, 10))
def test_similar_sets_meet_guaranteed_prefix_overlap(excluded_sets, threshold_tenths):
    *texts, frequent_text = (
        " ".join(str(n) for n in range(150) if n not in excluded)
        for excluded in excluded_sets
    )
    left, right = make_shingle_sets(
        texts, Fraction(threshold_tenths, 10), frequent_text
    )
    if 10 * len(set(left.keys) & set(right.keys)) >= threshold_tenths * len(
        set(left.keys) | set(right.keys)
    ):
        overlap = set(left.keys[: left.prefix_size]) & set(
            right.keys[: right.prefix_size]
        )
        assert (
            len(overlap)
            >= min(left.matches, right.matches)
            >= max(left.assured, right.assured)
            > 0
        )


def test_prefix_grows_with_candidate_count_but_stops_at_frequent_shingles():
    all_words = [str(n) for n in range(200)]

    def required_matches(n_rare):
        (shingle_set,) = make_shingle_sets(
            [" ".join(all_words)], Fraction(4, 5), " ".join(all_words[n_rare:])
        )
        return shingle_set.matches

    assert (
        required_matches(n_rare=44)
        == 44 - 40
        < required_matches(n_rare=200)
        < required_matches(n_rare=10)
    )


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[151:190]),
    ]
    edges_df = make_df(
        spark, "root bigint, node bigint", [sorted(edge) for edge in edges] * 2
    )
    with staging_area(spark) as stage:
        root_by_node = dict(connected_components(edges_df, stage).rows.collect())
    assert [
        root_by_node.get(node, node) for node in range(200)
    ] == find_connected_components(200, edges)


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(documents(spark, []), threshold=threshold)
