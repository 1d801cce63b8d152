"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

A token is predicted in three steps, P(class | history) P(slot | class, history) P(token | slot).
The most frequent tokens each have a dedicated slot, and all others share slots by suffix. The
first two steps are softmaxes whose logits are the log of the unigram prior plus one hashed row of
weights per feature (Goodman, "Classes for fast maximum entropy training", 2001; Mikolov et al.,
"Strategies for training large scale neural network language models", 2011). The third step predicts
the token id bit by bit, each from its prior and one hashed weight per feature, until the token is
uniquely identified in the vocabulary. Every word is therefore modelled, both as context and as a
prediction target.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from entrymill.llm.batches import to_list_array, sizes_to_offsets
from entrymill.llm.words import GOLDEN_GAMMA, mix, tokenize_whitespace, uint64_windows
from entrymill.session import in_groups

SOFTMAX_WIDTH = 32
N_SLOTS = SOFTMAX_WIDTH * SOFTMAX_WIDTH
SUFFIX_BITS = 8
N_SUFFIXES = 2**SUFFIX_BITS
N_DEDICATED_SLOTS = N_SLOTS - N_SUFFIXES
ROW_BITS = 14

# Tokens whose ids share this many low bits form a bucket. Priors are computed per bucket.
BUCKET_BITS = 18

# Lookback offsets of each feature's context tokens: bigram, trigram and skip-bigram.
FEATURES = ((1,), (1, 2), (2,))
# The softmaxes also use a slot-level version of each feature, still informative after a rare word.
_N_FEATURES = 2 * len(FEATURES)

# The first half of the tables holds the softmax weights, and the second the bit prediction weights.
# Tables are stored in column pairs, so each pair stays in cache while its gradient is accumulated.
WEIGHTS_SHAPE = (2 * _N_FEATURES, SOFTMAX_WIDTH // 2, 2**ROW_BITS, 2)

END_OF_TEXT = 0

_BATCH_TOKENS = 2048
_HASH_TOKENS = 8192
# Process this many tokens against one weight table at a time, for cache locality.
_TOKENS_PER_RUN = 12 * _HASH_TOKENS
_PRIOR_PRECISION = 10.0

PriorOdds = pa.ListArray | pa.ListViewArray


class _BitBatch(NamedTuple):
    """The bit predictions for a batch of tokens.

    `owners` indexes the tokens that have bits to predict, and `starts` is the offset of each one's
    first bit. Per bit, `cells` holds the weight index for each feature, `sides` the bit's value and
    `prior` the prior odds against it.
    """

    owners: np.ndarray
    starts: np.ndarray
    cells: list[np.ndarray]
    sides: np.ndarray
    prior: np.ndarray


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids, with `END_OF_TEXT` after each text, and the text offsets.

    An id is the word's hash, with the lowest byte replaced by a hash of the word's last two bytes.
    """
    words = tokenize_whitespace(texts)
    last_bytes = uint64_windows(words.data)[np.maximum(words.ends - 2, words.starts)]
    last_bytes &= np.where(
        words.ends - words.starts > 1, np.uint64(0xFFFF), np.uint64(0xFF)
    )
    ids = (words.hashes << 8) | ((last_bytes * GOLDEN_GAMMA) >> 56)
    tokens = np.insert(ids.view(np.int64), words.offsets[1:], END_OF_TEXT)
    return tokens, words.offsets + np.arange(len(words.offsets))


def token_histories(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the two tokens preceding each token, padded with `END_OF_TEXT` at a text's start."""
    history = np.full((2, len(tokens)), END_OF_TEXT)
    for lagged, source in zip(history, (tokens, history[0])):
        lagged[1:] = source[:-1]
        lagged[offsets[:-1]] = END_OF_TEXT
    return history


def compute_prior_odds(
    tokens: np.ndarray, smoothed_counts: np.ndarray, bucket_counts: np.ndarray
) -> pa.ListArray:
    """Return the prior odds against each id bit above the suffix, until the token is unique.

    `tokens` must contain complete buckets, and `bucket_counts` must hold the smoothed count of each
    bucket over the whole vocabulary.
    """
    active_idx, levels = np.arange(len(tokens)), []
    depths = np.zeros(len(tokens), np.int64)
    for bit in range(SUFFIX_BITS, 64):
        ids = tokens[active_idx].view(np.uint64)
        bit_values = ((ids >> bit) & 1).view(np.int64)
        nodes = (ids & (2**bit - 1)).view(np.int64)
        if bit < BUCKET_BITS:
            totals = bucket_counts.reshape(-1, 2, 2**bit).sum(axis=0)
            is_ambiguous = slice(None)
        else:
            _, nodes, node_sizes = np.unique(
                nodes, return_inverse=True, return_counts=True
            )
            totals = np.zeros((2, len(node_sizes)))
            np.add.at(totals, (bit_values, nodes), smoothed_counts[active_idx])
            is_ambiguous = node_sizes[nodes] > 1
        odds = totals[1 - bit_values, nodes] / totals[bit_values, nodes]
        levels.append((active_idx[odds > 0], odds[odds > 0]))
        depths[active_idx[odds > 0]] = len(levels)
        active_idx = active_idx[is_ambiguous]

    offsets = sizes_to_offsets(depths)
    values = np.zeros(offsets[-1], np.float32)
    for depth, (token_idx, odds) in enumerate(levels):
        values[offsets[token_idx] + depth] = odds
    return to_list_array(values, offsets)


class MaxEntNetwork:
    """Evaluates the two softmaxes and the bit predictions for a fixed set of weights.

    `own_tokens` occupy the dedicated slots, and `slot_counts` is each slot's smoothed token count.
    """

    def __init__(
        self, own_tokens: np.ndarray, slot_counts: np.ndarray, weights: np.ndarray
    ):
        self._own_tokens = pd.Index(own_tokens)
        self._slot_prior = (slot_counts / slot_counts.sum()).astype(np.float32)
        self._member_prior = self._slot_prior.reshape(SOFTMAX_WIDTH, SOFTMAX_WIDTH)
        self._class_prior = self._member_prior.sum(axis=1)
        softmax_weights, bit_weights = np.split(weights, 2)
        # Precompute exp(weights) to avoid exponentiating every logit of every token.
        self._factors = _to_row_major(softmax_weights)
        np.exp(self._factors, out=self._factors)
        self._bit_weights = bit_weights.reshape(len(FEATURES), -1)

    def log10_gains(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of each token's slot probability given its history to the prior."""
        slots, contexts = self._slots_in_context(tokens, offsets)
        ratios = 1 / self._slot_prior[slots].astype(np.float64)
        for batch, _, targets, scores, totals in self._decisions(slots, contexts):
            ratios[batch] *= (
                scores.take(np.arange(0, scores.size, SOFTMAX_WIDTH) + targets) / totals
            )
        return np.log10(ratios)

    def add_counts(
        self, tokens: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> None:
        """Accumulate each softmax weight's observed and expected counts into `counts`.

        Their difference is the gradient of the log likelihood.
        """
        # Treating two adjacent weights as one complex number halves the scattered writes.
        observed = counts[0]
        expected = counts[1].view(np.complex64)[..., 0]
        slots, contexts = self._slots_in_context(tokens, offsets)
        for chunk in _iter_slices(len(tokens), _TOKENS_PER_RUN):
            rows, targets, prob_pairs = self._predictions(
                slots[chunk], contexts[:, chunk]
            )
            column_offsets = (targets >> 1 << (ROW_BITS + 1)) + (targets & 1)
            for feature, row in enumerate(rows):
                np.add.at(
                    observed[feature].reshape(-1),
                    column_offsets + 2 * row,
                    np.float32(1),
                )
                for sums, probabilities in zip(expected[feature], prob_pairs):
                    np.add.at(sums, row, probabilities)

    def log10_word_gains(
        self, tokens: np.ndarray, history: np.ndarray, prior_odds: PriorOdds
    ) -> np.ndarray:
        """Return the log10 ratio of each token's in-slot probability given its history to the prior.

        `prior_odds` is the output of `compute_prior_odds` for these tokens.
        """
        gains = np.zeros(len(tokens))
        for chunk in self._bit_choices(tokens, history, prior_odds):
            for bits, odds in chunk:
                bit_gains = np.log10((1 + bits.prior) / (1 + odds))
                gains[bits.owners] = np.add.reduceat(
                    bit_gains, bits.starts, dtype=np.float64
                )
        return gains

    def add_word_counts(
        self,
        tokens: np.ndarray,
        history: np.ndarray,
        prior_odds: PriorOdds,
        counts: np.ndarray,
    ) -> None:
        """Add each bit's residual, 1 - P(bit), to the observed counts for a 1, else to the expected.

        As in `add_counts`, their difference is the gradient. Their mean estimates the curvature.
        """
        flat_counts = counts.reshape(-1)
        table_size = self._bit_weights.shape[1]
        for chunk in self._bit_choices(tokens, history, prior_odds):
            for _, odds in chunk:
                odds /= 1 + odds
            for feature in range(len(FEATURES)):
                sums = flat_counts[(len(FEATURES) + feature) * table_size :]
                for bits, residuals in chunk:
                    indices = bits.cells[feature] + ~bits.sides * np.int32(
                        counts[0].size
                    )
                    np.add.at(sums, indices.astype(np.intp), residuals)

    def _slots_in_context(self, tokens: np.ndarray, offsets: np.ndarray) -> tuple:
        """Return each token's slot and its context hash for each softmax feature."""
        dedicated_slots = self._own_tokens.get_indexer(tokens)
        slots = np.where(
            dedicated_slots >= 0,
            dedicated_slots,
            N_DEDICATED_SLOTS + (tokens & (N_SUFFIXES - 1)),
        )
        # Offset slots by 1 so that slot 0 does not collide with the `END_OF_TEXT` padding.
        return slots, np.vstack(
            [
                _hash_contexts(token_histories(ids, offsets))
                for ids in (tokens, slots + 1)
            ]
        )

    def _bit_choices(
        self, tokens: np.ndarray, history: np.ndarray, prior_odds: PriorOdds
    ) -> Iterator[list[tuple[_BitBatch, np.ndarray]]]:
        """For each chunk of tokens, yield its bit batches and the predicted odds against each bit."""
        batches = _iter_bit_batches(
            tokens, history, prior_odds, self._bit_weights.shape[1]
        )
        for group in in_groups(batches, _TOKENS_PER_RUN // _HASH_TOKENS):
            chunk = [(bits, np.zeros_like(bits.prior)) for bits in group]
            for feature, weights in enumerate(self._bit_weights):
                for bits, logits in chunk:
                    logits += weights.take(bits.cells[feature])
            for bits, logits in chunk:
                logits *= 1 - 2 * bits.sides.astype(np.float32)
                np.multiply(bits.prior, np.exp(logits), out=logits)
            yield chunk

    def _predictions(self, slots: np.ndarray, contexts: np.ndarray) -> tuple:
        """Return the weight rows, targets and probabilities (packed in pairs) of both softmaxes."""
        size, end = 2 * len(slots), 0
        all_rows = np.empty((_N_FEATURES, size), np.int64)
        all_targets = np.empty(size, np.int64)
        prob_pairs = np.empty((SOFTMAX_WIDTH // 2, size), np.complex64)
        for _, rows, targets, scores, totals in self._decisions(slots, contexts):
            start, end = end, end + len(targets)
            scores /= totals[:, None]
            all_rows[:, start:end], all_targets[start:end] = rows, targets
            prob_pairs[:, start:end] = scores.view(np.complex64).T
        return all_rows, all_targets, prob_pairs

    def _decisions(self, slots: np.ndarray, contexts: np.ndarray) -> Iterator[tuple]:
        """Yield the slice, weight rows, targets, unnormalised scores and totals per batch and softmax."""
        ones = np.ones(SOFTMAX_WIDTH, np.float32)
        for batch in _iter_slices(len(slots), _BATCH_TOKENS):
            classes, members = np.divmod(slots[batch], SOFTMAX_WIDTH)
            for softmax_id, prior, targets in (
                (SOFTMAX_WIDTH, self._class_prior, classes),
                (classes, self._member_prior.take(classes, axis=0), members),
            ):
                rows = _hash_to_weight_rows(contexts[:, batch], softmax_id)
                scores = self._factors[0].take(rows[0], axis=0)
                scores *= prior
                for factors, row in zip(self._factors[1:], rows[1:]):
                    scores *= factors.take(row, axis=0)
                yield batch, rows, targets, scores, scores @ ones


class Optimizer:
    """Gradient ascent with per-weight step sizes that decay with the accumulated curvature."""

    def __init__(self) -> None:
        self.weights = np.zeros(WEIGHTS_SHAPE, np.float32)
        self._precision = np.full(WEIGHTS_SHAPE, _PRIOR_PRECISION, np.float32)

    def step(self, start: int, observed: np.ndarray, expected: np.ndarray) -> None:
        """Take a diagonal Newton step, damped because all of a token's features update together.

        The counts cover a contiguous range of weights beginning at `start`, which must lie entirely
        within either the softmax weights or the bit weights.
        """
        weight_slice = slice(start, start + len(observed))
        weights = self.weights.reshape(-1)[weight_slice]
        precision = self._precision.reshape(-1)[weight_slice]
        n_other_features = (
            _N_FEATURES if start < self.weights.size // 2 else len(FEATURES)
        ) - 1
        curvature = (observed + expected) / 2
        weights += (observed - expected) / (precision + n_other_features * curvature)
        precision += curvature


def _hash_contexts(history: np.ndarray) -> np.ndarray:
    """Return a hash of the preceding ids for each feature and token."""
    contexts = np.empty((len(FEATURES), history.shape[1]), np.uint64)
    for batch in _iter_slices(history.shape[1], _HASH_TOKENS):
        # A feature that extends an earlier one reuses the hash of that prefix.
        hashes = {(): GOLDEN_GAMMA}
        for context, feature in zip(contexts, FEATURES):
            ids = history[feature[-1] - 1, batch].view(np.uint64)
            context[batch] = hashes[feature] = mix(hashes[feature[:-1]] + ids)
    return contexts


def _iter_bit_batches(
    tokens: np.ndarray, history: np.ndarray, prior_odds: PriorOdds, table_size: int
) -> Iterator[_BitBatch]:
    """Yield the bits of each token batch, hashed to one of `table_size` weights per feature."""
    shift = 65 - table_size.bit_length()
    odds_values = prior_odds.values.to_numpy()
    odds_offsets = prior_odds.offsets.to_numpy().astype(np.int64)
    all_depths = prior_odds.value_lengths().to_numpy().astype(np.int64)
    for batch in _iter_slices(len(tokens), _HASH_TOKENS):
        token_idx = batch.start + np.flatnonzero(all_depths[batch] > 0)
        depths = all_depths[token_idx]
        starts = np.cumsum(depths) - depths
        bit_positions = np.arange(depths.sum())
        bit_positions -= np.repeat(starts, depths)
        prior = odds_values.take(
            np.repeat(odds_offsets[token_idx], depths) + bit_positions
        )
        bit_masks = np.left_shift(N_SUFFIXES, bit_positions, out=bit_positions).view(
            np.uint64
        )
        nodes = np.repeat(tokens[token_idx].view(np.uint64), depths)
        bit_values = (nodes & bit_masks) > 0
        nodes &= bit_masks - 1
        nodes |= bit_masks
        nodes *= GOLDEN_GAMMA
        nodes >>= shift
        nodes = nodes.astype(np.int32)
        contexts = (_hash_contexts(history.take(token_idx, axis=1)) >> shift).astype(
            np.int32
        )
        weight_idx = [np.repeat(context, depths) ^ nodes for context in contexts]
        yield _BitBatch(token_idx, starts, weight_idx, bit_values, prior)


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _to_row_major(tables: np.ndarray) -> np.ndarray:
    """Return a row-major copy of the weight tables, with rows aligned to cache lines."""
    row_bytes = SOFTMAX_WIDTH * tables.itemsize
    buffer = np.empty(tables.nbytes + row_bytes, np.uint8)
    aligned = buffer[-buffer.ctypes.data % row_bytes :][: tables.nbytes]
    pairs = tables.view(np.complex64)[..., 0].swapaxes(1, 2)
    aligned.view(np.complex64).reshape(pairs.shape)[:] = pairs
    return aligned.view(np.float32).reshape(len(tables), -1, SOFTMAX_WIDTH)


def _hash_to_weight_rows(
    contexts: np.ndarray, softmax_id: np.ndarray | int
) -> np.ndarray:
    """Hash each (context, softmax id) pair to a row of the corresponding feature's weight table."""
    keys = (contexts.view(np.int64) + softmax_id).view(np.uint64)
    return ((keys * GOLDEN_GAMMA) >> (64 - ROW_BITS)).view(np.int64)
