"""Alignment algorithms for sequences of word hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def smith_waterman(query: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and exclusive end in `text`.

    Ties are broken by earliest end, then shortest length. Memory use is linear because the start
    is found by aligning backwards from the end.
    """
    score, query_end, end = _find_best_cell(query, text)
    _, _, length = _find_best_cell(query[:query_end][::-1], text[:end][::-1])
    return score, end - length, end


def _find_best_cell(query: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    row = np.zeros(len(text) + 1, np.int64)
    gap_penalties = np.arange(len(row)) * GAP
    best = 0, 0, 0
    for i, word in enumerate(query, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(text == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # With a linear gap penalty, scoring gaps along the row reduces to a running maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        j = int(row.argmax())
        if (row[j], -j) > (best[0], -best[2]):
            best = int(row[j]), i, j
    return best


def patience_align(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Return the position pairs of matching words in ascending order, using patience diff.

    Words that occur exactly once on each side are anchors. Their longest common subsequence is
    kept, and each gap between anchors is aligned the same way, as more words become unique within it.
    """
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and a > 0 and left[a] == right[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while (
            a < a_end
            and b < b_end
            and a_end < len(left)
            and left[a_end - 1] == right[b_end - 1]
        ):
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        left_unique, right_unique = _unique_positions(
            left, a, a_end
        ), _unique_positions(right, b, b_end)
        anchors = _longest_increasing_subsequence(
            [(i, right_unique[w]) for w, i in left_unique.items() if w in right_unique]
        )
        if anchors:
            pairs += anchors
            gap_bounds = pairwise([(a - 1, b - 1), *anchors, (a_end, b_end)])
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in gap_bounds
            ]
    return sorted(pairs)


def _unique_positions(words: Sequence[int], start: int, end: int) -> dict[int, int]:
    positions: dict[int, int] = {}
    for position in range(start, end):
        positions[words[position]] = -1 if words[position] in positions else position
    return {word: position for word, position in positions.items() if position >= 0}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
