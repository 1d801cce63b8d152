"""Adaptive prefix filtering of shingle sets.

Under a global ordering, two sets with Jaccard similarity of at least t share at least m elements
among the first n - ceil(t n) + m of each. A larger m means more index entries but fewer candidates,
so each set uses the m with the lowest estimated cost (Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012). A pair is verified only if it has the m matches required by the prefix that ends
first, plus any additional matches required by the size of the other set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from entrymill.llm.batches import distinct, sizes_to_offsets
from entrymill.llm.words import split_by_offsets, tokenize_whitespace

# The 5-bit frequency level above the hash leaves the sign bit clear, so signed and unsigned order agree.
LEVEL_SHIFT = 58

# Cost model: the cost of verifying one shingle, measured in index entries, and the expected number
# of other documents containing a shingle that was not observed to repeat.
_VERIFY_COST = 0.2
_UNSEEN_CANDIDATE_RATE = 0.02

# Every prefix guarantees one match per this many shingles of required overlap. Large sets can then
# require many matches, so a passage shared with unrelated texts is not enough to pass the filter.
_OVERLAP_PER_MATCH = 40


class ShingleSet(NamedTuple):
    """Shingle keys sorted by ascending frequency, with their prefix length.

    `matches` is the match count this prefix guarantees; `assured` is its lower bound for any similar set.
    """

    keys: np.ndarray
    prefix_size: int
    matches: int
    assured: int


class Prefix(NamedTuple):
    """Prefix filter input: a set's `size`, and the `length` and `last` key of its prefix.

    `keys` may omit keys that appear in no other prefix.
    """

    size: int
    length: int
    last: int
    keys: np.ndarray


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Encode the log2 of each count in a key's high bits, appending a default level for unranked shingles."""
    levels = np.minimum(np.log2(np.append(counts, 1)), 31).astype(np.uint64)
    return levels << LEVEL_SHIFT


def shingle_sets(
    texts: pa.Array,
    n_words: int,
    threshold: Fraction,
    frequent_shingles: pd.Index,
    levels: np.ndarray,
) -> list[ShingleSet]:
    """Build the shingle set of each text. A shingle's key is its frequency level followed by its hash."""
    ngrams, offsets = tokenize_whitespace(texts).ngrams(n_words)
    keys = levels[frequent_shingles.get_indexer(ngrams.view(np.int64))] | (
        ngrams >> (64 - LEVEL_SHIFT)
    )
    return [
        _build_shingle_set(distinct(doc_keys), threshold)
        for doc_keys in split_by_offsets(keys, offsets)
    ]


def _build_shingle_set(keys: np.ndarray, threshold: Fraction) -> ShingleSet:
    size = len(keys)
    if not size:
        return ShingleSet(keys, 0, 0, 0)
    min_overlap = math.ceil(threshold * size)
    min_matches = _min_prefix_matches(min_overlap)
    slack = size - min_overlap
    lengths = slack + np.arange(
        min_matches, min(min_overlap, min_matches + slack + 1) + 1
    )
    index_entries = np.cumsum(np.uint64(1) << (keys[: lengths[-1]] >> LEVEL_SHIFT))[
        lengths[0] - 1 :
    ]
    # Estimate candidates as the other documents' index entries divided by the required matches.
    n_candidates = (index_entries - lengths * (1 - _UNSEEN_CANDIDATE_RATE)) / (
        lengths - slack
    )
    best_length = int(
        lengths[np.argmin(index_entries + n_candidates * (size * _VERIFY_COST))]
    )
    return ShingleSet(
        keys,
        best_length,
        best_length - slack,
        _min_prefix_matches(math.ceil(threshold * min_overlap)),
    )


def _min_prefix_matches(overlap: int) -> int:
    return 1 + (overlap - 1) // _OVERLAP_PER_MATCH


def have_candidates(
    prefixes: Sequence[Prefix], sides: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the prefixes that pass the filter against some prefix on a different side."""
    prefix_filter = _PrefixFilter(prefixes, threshold)
    has_candidate = np.zeros(len(prefixes), bool)
    for i in range(len(prefixes)):
        if not has_candidate[i]:
            candidates = prefix_filter.candidates(i, sides != sides[i])
            has_candidate[candidates], has_candidate[i] = True, len(candidates) > 0
    return has_candidate


def link_sets(
    sets: Sequence[ShingleSet], sides: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the smallest index reachable via similar pairs on different `sides`.

    The traversal only tests unvisited sets, so a near-duplicate cluster costs about one comparison
    per member.
    """
    similarity_join = _SetSimilarityJoin(sets, threshold)
    roots = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if roots[root] < 0 else []
        roots[frontier] = root
        while frontier:
            i = frontier.pop()
            neighbors = similarity_join.partners(i, (roots < 0) & (sides != sides[i]))
            roots[neighbors] = root
            frontier += neighbors.tolist()
    return roots


def count_similar_sets(
    sets: Sequence[ShingleSet],
    sides: np.ndarray,
    weights: np.ndarray,
    visited_groups: Sequence[np.ndarray],
    threshold: Fraction,
) -> np.ndarray:
    """For each set, sum the `weights` of the similar sets on other `sides`.

    `visited_groups` lists each set's candidate groups up to and including the current one. Pairs
    that share an earlier group were already counted there and are skipped.
    """
    similarity_join = _SetSimilarityJoin(sets, threshold)
    group_overlap = _OverlapCounter(visited_groups)
    counts = np.zeros(len(sets), np.int64)
    for i in range(len(sets)):
        neighbors = similarity_join.partners(
            i, (sides > sides[i]) & (group_overlap.with_all(i) == 1)
        )
        counts[i] += weights[neighbors].sum()
        counts[neighbors] += weights[i]
    return counts


def _meets_jaccard_threshold(
    overlaps: np.ndarray, total_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator
        >= (total_sizes - overlaps) * threshold.numerator
    )


class _OverlapCounter:
    """Computes intersection sizes between one set and others in a collection of non-empty sets."""

    def __init__(self, sets: Sequence[np.ndarray]):
        offsets = sizes_to_offsets(map(len, sets))
        self.sizes = np.diff(offsets)
        self._codes, unique_keys = pd.factorize(np.concatenate(sets))
        self._members = list(split_by_offsets(self._codes, offsets))
        self._marked = np.zeros(len(unique_keys), bool)

    def with_all(self, i: int) -> np.ndarray:
        return self._count(i, self._codes, self.sizes)

    def with_some(self, i: int, other_indices: np.ndarray) -> np.ndarray:
        codes = np.concatenate([self._members[j] for j in other_indices.tolist()])
        return self._count(i, codes, self.sizes[other_indices])

    def _count(self, i: int, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        self._marked[self._members[i]] = True
        counts = np.add.reduceat(
            self._marked[codes], np.cumsum(sizes) - sizes, dtype=np.int64
        )
        self._marked[self._members[i]] = False
        return counts


class _PrefixFilter:
    def __init__(self, prefixes: Sequence[Prefix], threshold: Fraction):
        sizes, lengths, last_keys, keys = zip(*prefixes)
        self._sizes = np.array(sizes)
        self._lasts = np.array(last_keys)
        self._beyond = self._sizes - lengths
        self._matches = _OverlapCounter(keys)
        self._threshold = threshold

    def candidates(self, i: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices selected by `mask` that pass the size and prefix filters against set `i`.

        Prefix matches give a pair's exact overlap up to the end of whichever prefix ends first.
        """
        total_sizes = self._sizes + self._sizes[i]
        mask = mask & _meets_jaccard_threshold(
            np.minimum(self._sizes, self._sizes[i]), total_sizes, self._threshold
        )
        if mask.any():
            suffix_sizes = np.where(
                self._lasts < self._lasts[i], self._beyond, self._beyond[i]
            )
            mask &= _meets_jaccard_threshold(
                self._matches.with_all(i) + suffix_sizes, total_sizes, self._threshold
            )
        return np.flatnonzero(mask)


class _SetSimilarityJoin:
    def __init__(self, sets: Sequence[ShingleSet], threshold: Fraction):
        prefixes = [
            Prefix(len(keys), n, int(keys[n - 1]), keys[:n]) for keys, n, _, _ in sets
        ]
        self._filter = _PrefixFilter(prefixes, threshold)
        self._threshold = threshold
        self._whole = _OverlapCounter([s.keys for s in sets])

    def partners(self, i: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices selected by `mask` that are similar to set `i`, verifying only filtered candidates."""
        candidates = self._filter.candidates(i, mask)
        if not len(candidates):
            return candidates
        total_sizes = self._whole.sizes[candidates] + self._whole.sizes[i]
        return candidates[
            _meets_jaccard_threshold(
                self._whole.with_some(i, candidates), total_sizes, self._threshold
            )
        ]
