"""Test Smith-Waterman and patience alignment against their textbook definitions."""

from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from entrymill.llm.alignment import patience_align, smith_waterman

SEQUENCES = st.lists(st.integers(0, 5), max_size=14)


def best_local_alignment_score(query, text):
    scores = [[0] * (len(text) + 1) for _ in range(len(query) + 1)]
    for i, query_word in enumerate(query):
        for j, text_word in enumerate(text):
            diagonal = scores[i][j] + (2 if query_word == text_word else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


@settings(database=None, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_returns_best_score_and_minimal_span(query, text):
    score, start, end = smith_waterman(np.array(query), np.array(text))
    assert (
        score
        == best_local_alignment_score(query, text)
        == best_local_alignment_score(query, text[start:end])
    )
    if score:
        assert best_local_alignment_score(query, text[start + 1 : end]) < score
        assert best_local_alignment_score(query, text[: end - 1]) < score


@settings(database=None, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_patience_align_pairs_equal_words_in_order(left, right):
    pairs = patience_align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(pairs)
    )


@settings(database=None, deadline=None)
@given(st.permutations(range(8)))
def test_unique_words_align_along_longest_increasing_subsequence(shuffled):
    increasing_subseqs = (
        subseq
        for n in range(9)
        for subseq in combinations(shuffled, n)
        if list(subseq) == sorted(subseq)
    )
    assert len(patience_align(range(8), shuffled)) == max(map(len, increasing_subseqs))


def test_repeated_words_align_between_anchors():
    assert patience_align("A.t.B.t.C", "A,t,B,t,C") == [
        (0, 0),
        (2, 2),
        (4, 4),
        (6, 6),
        (8, 8),
    ]
