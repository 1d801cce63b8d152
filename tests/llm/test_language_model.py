"""Tests for language model token counts, normalization and likelihood gain on unseen text."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from entrymill.llm import language_model, maxent
from entrymill.llm.language_model import score_language, train_language_model
from entrymill.session import overridden
from tests.helpers import make_df
from tests.llm.corpora import documents, collect_sorted_by_id, generate_text, words


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def chain(seed, n=200):
    """Sample `n` words from a 40-word Markov chain in which each word has two successors."""
    vocabulary = words("chain", 40)
    rng = random.Random(seed)
    state = seed
    sequence = []
    for _ in range(n):
        state = (state * 7 + rng.choice([1, 2])) % 40
        sequence.append(vocabulary[state])
    return sequence


@pytest.mark.parametrize("head_size", [0, 5])
def test_counts_and_base_scores_match_unigram_reference(
    spark, any_join_plan, head_size
):
    train_texts = [
        generate_text(1, 900),
        "The the THE É é\x0bend",
        "a a a a a a b b b",
        "",
        None,
    ]
    texts = [*train_texts, "the unseen É unseen", generate_text(2)]
    model = train_language_model(documents(spark, train_texts), steps=1)
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    assert (model.n_tokens, model.vocabulary.count) == (counts.total(), len(counts))
    scored_rows = collect_sorted_by_id(
        score_language(documents(spark, texts), model, head_size)
    )
    for text, row in zip(texts, scored_rows, strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert row.score < 0


def test_learns_word_order_regardless_of_gradient_partitioning(spark, monkeypatch):
    train_texts = [" ".join(chain(seed)) for seed in range(200)]
    unseen = chain(999)
    shuffled = random.Random(1).sample(unseen, len(unseen))
    test_df = documents(spark, [" ".join(unseen), " ".join(shuffled)])
    single_partition_model = train_language_model(
        documents(spark, train_texts, partitions=1)
    )
    ordered_row, shuffled_row = collect_sorted_by_id(
        score_language(test_df, single_partition_model)
    )
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert ordered_row.score > ordered_row.base_score / 2
    assert shuffled_row.score < shuffled_row.base_score

    monkeypatch.setattr(language_model, "_GRADIENTS_PER_SUM", 2)
    multi_partition_model = train_language_model(
        documents(spark, train_texts, partitions=12)
    )
    assert np.allclose(
        multi_partition_model.weights, single_partition_model.weights, atol=1e-3
    )


def test_distinguishes_rare_words_with_same_suffix_regardless_of_broadcast_size(spark):
    frequent_text = " ".join(f"word{n}" for n in range(maxent.N_DEDICATED_SLOTS))
    train_df = documents(
        spark, [frequent_text] * 50 + ["walking talking", "singing dancing"] * 40
    )
    test_df = documents(
        spark, ["walking talking", "walking dancing", "singing talking", "a sling"]
    )
    scores = []
    for head_size in (2**19, 0):
        model = train_language_model(train_df, steps=2, head_size=head_size)
        scores.append(
            [
                row.score
                for row in collect_sorted_by_id(
                    score_language(test_df, model, head_size)
                )
            ]
        )
    seen_score, other_outcome_score, other_history_score, _ = scores[0]
    assert seen_score > max(other_outcome_score, other_history_score) + 0.2
    assert scores[1] == pytest.approx(scores[0], abs=1e-4)


def test_word_gains_preserve_slot_probability_and_pass_gradient_check(
    spark, parameters
):
    rng = np.random.default_rng(7)
    # All tokens share a suffix and fall into a few buckets, each spanning several Arrow batches.
    token_ids = (
        rng.integers(-(2**40), 2**40, 500) << 20 | rng.integers(0, 5, 500) << 8 | 9
    )
    counts_df = make_df(
        spark, "token bigint, count bigint", zip(token_ids.tolist(), range(1, 501))
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        vocabulary_df = language_model._with_prior_odds(
            counts_df, own_tokens=token_ids[:3]
        )
        events = vocabulary_df.filter("token & 255 = 9 AND size(rivals) > 0").toArrow()
    assert sorted(events["count"].to_pylist()) == [0, *range(4, 501)]
    smoothed_counts = events["count"].to_numpy() + 0.5
    history = np.full((2, len(smoothed_counts)), 77)
    word_inputs = events["token"].to_numpy(), history, events["rivals"].combine_chunks()
    priors = [1 / np.prod(np.add(odds, 1)) for odds in events["rivals"].to_pylist()]
    assert priors == pytest.approx(smoothed_counts / smoothed_counts.sum(), rel=1e-5)
    network = maxent.MaxEntNetwork(*parameters)
    assert 10 ** network.log10_word_gains(*word_inputs) @ priors == pytest.approx(
        1, abs=1e-5
    )

    *slot_params, weights = parameters
    totals = np.zeros((2, *weights.shape), np.float32)
    network.add_word_counts(*word_inputs, totals)
    step = rng.normal(0, 0.01, weights.shape).astype(np.float32)
    gains_plus, gains_minus = (
        maxent.MaxEntNetwork(*slot_params, weights + s).log10_word_gains(*word_inputs)
        for s in (step, -step)
    )
    central_difference = (gains_plus - gains_minus).sum() * math.log(10) / 2
    assert ((totals[0] - totals[1]) * step).sum() == pytest.approx(
        central_difference, rel=0.01
    )


@pytest.fixture
def parameters():
    rng = np.random.default_rng(5)
    weights = rng.normal(size=maxent.WEIGHTS_SHAPE).astype(np.float32)
    return (
        np.arange(maxent.N_DEDICATED_SLOTS) + 2**20,
        rng.uniform(1, 50, maxent.N_SLOTS),
        weights,
    )


def test_conditional_probabilities_sum_to_one(parameters):
    dedicated_tokens, slot_counts, _ = parameters
    slot_tokens = [*dedicated_tokens, *range(maxent.N_SUFFIXES)]
    token_ids = np.array(
        [[dedicated_tokens[3], 17, next_token] for next_token in slot_tokens]
    ).reshape(-1)
    gains = maxent.MaxEntNetwork(*parameters).log10_gains(
        token_ids, np.arange(0, len(token_ids) + 1, 3)
    )
    assert 10 ** gains[2::3] @ slot_counts / slot_counts.sum() == pytest.approx(
        1, abs=1e-5
    )


def test_log_likelihood_gradient_matches_finite_difference(parameters):
    *slot_params, weights = parameters
    token_ids = np.array([5, 2**20, 5, 2**20 + 40, 9])
    offsets = np.array([0, 5])
    counts = np.zeros((2, *weights.shape), np.float32)
    maxent.MaxEntNetwork(*parameters).add_counts(token_ids, offsets, counts)
    direction = np.random.default_rng(6).normal(size=weights.shape).astype(np.float32)

    def log_likelihood(step):
        network = maxent.MaxEntNetwork(*slot_params, weights + step * direction)
        return network.log10_gains(token_ids, offsets).sum() * math.log(10)

    slope = (log_likelihood(0.01) - log_likelihood(-0.01)) / 0.02
    assert ((counts[0] - counts[1]) * direction).sum() == pytest.approx(slope, rel=0.01)


def measure_peak_memory(rows):
    tracemalloc.start()
    try:
        return list(rows), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def sum_blocks(blocks):
    block_sums = np.zeros(
        (language_model._GRADIENT_BLOCKS, language_model._BLOCK_SIZE), np.float32
    )
    for row in pa.Table.from_batches(blocks).to_pylist():
        language_model._accumulate_block(
            block_sums[row["block"]], row["present"], row["counts"]
        )
    return (
        block_sums.reshape(len(block_sums), 2, -1)
        .swapaxes(0, 1)
        .reshape(2, *maxent.WEIGHTS_SHAPE)
    )


def test_small_task_allocates_one_gradient_and_emits_sparse_blocks(parameters):
    network = maxent.MaxEntNetwork(*parameters)
    batch = pa.record_batch({"text": [generate_text(1, 500)]})

    def add_counts(text_batch, counts):
        network.add_counts(*maxent.tokenize(text_batch["text"]), counts)

    dense_gradient = np.zeros((2, *maxent.WEIGHTS_SHAPE), np.float32)
    add_counts(batch, dense_gradient)
    blocks, peak_bytes = measure_peak_memory(
        language_model._compute_task_gradient([batch], add_counts)
    )
    assert np.array_equal(sum_blocks(blocks), dense_gradient)
    assert sum(block.nbytes for block in blocks) < dense_gradient.nbytes / 20
    assert peak_bytes < 1.2 * dense_gradient.nbytes


def test_gradient_aggregation_uses_bounded_memory():
    counts = np.arange(language_model._BLOCK_SIZE, dtype=np.float32) % 5
    keys = [(0, 3), (0, 4), (1, 4)]
    rows = (
        language_model._encode_sparse_block(*key, counts > 0, counts)
        for key in keys
        for _ in range(128)
    )
    blocks, peak_bytes = measure_peak_memory(language_model._sum_blocks(rows))
    assert blocks == [
        language_model._encode_sparse_block(*key, counts > 0, 128 * counts)
        for key in keys
    ]
    assert peak_bytes < 16 * counts.nbytes


def test_large_task_does_not_lose_counts_to_float32_rounding(monkeypatch):
    def add_counts(batch, counts):
        counts.flat[:2] += np.float32([batch["n"][0].as_py(), 1])

    monkeypatch.setattr(language_model, "_BYTES_PER_SUM", 1)
    batches = [pa.record_batch({"n": [n]}) for n in (2**24, 1, 1, 1, 1)]
    total = sum_blocks(list(language_model._compute_task_gradient(batches, add_counts)))
    assert total.flat[:3].tolist() == [2**24 + 4, 5, 0]


def test_large_batch_matches_processing_documents_separately(parameters):
    rng = np.random.default_rng(8)
    network = maxent.MaxEntNetwork(*parameters)
    n_tokens = 120_000
    token_ids = rng.integers(-(2**63), 2**63, n_tokens)
    offsets = np.array([0, 50_000, n_tokens])
    history = maxent.token_histories(token_ids, offsets)
    odds_offsets = np.cumsum([0, *rng.integers(0, 4, n_tokens)])
    prior_odds = pa.ListArray.from_arrays(
        odds_offsets.astype(np.int32), rng.random(odds_offsets[-1], np.float32)
    )

    def accumulate_and_score(token_slice, doc_offsets, counts):
        word_inputs = (
            token_ids[token_slice],
            history[:, token_slice],
            prior_odds[token_slice],
        )
        network.add_counts(token_ids[token_slice], doc_offsets, counts)
        network.add_word_counts(*word_inputs, counts)
        return network.log10_gains(
            token_ids[token_slice], doc_offsets
        ) + network.log10_word_gains(*word_inputs)

    batch_counts, per_doc_counts = np.zeros((2, 2, *maxent.WEIGHTS_SHAPE), np.float32)
    per_doc_gains = [
        accumulate_and_score(slice(a, b), np.array([0, b - a]), per_doc_counts)
        for a, b in zip(offsets, offsets[1:])
    ]
    assert np.allclose(
        accumulate_and_score(slice(None), offsets, batch_counts),
        np.concatenate(per_doc_gains),
        atol=1e-5,
    )
    assert np.allclose(batch_counts, per_doc_counts, atol=1e-5)


@pytest.mark.parametrize("odds", [[[0.5], [], [1.0, 2.0], [4.0]], [[], [], [], []]])
def test_packed_odds_round_trip_for_sliced_arrays(odds):
    packed = language_model._pack_odds(pa.array(odds, pa.list_(pa.float32()))[1:])
    for column in (packed, packed.cast(pa.large_binary())):
        assert language_model._unpack_odds(column).to_pylist() == odds[1:]
        assert language_model._unpack_odds(column[1:2]).to_pylist() == odds[2:3]
