"""Train a maximum-entropy language model on a corpus and score documents with it.

The weights have a fixed size and are broadcast. The vocabulary grows with the corpus, so it stays
distributed: only the most frequent tokens (the head) are broadcast. In both training and scoring,
the remaining tokens (the tail) are joined to the vocabulary, carrying their histories with them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from entrymill.llm.batches import (
    to_list_array,
    map_arrow_batches,
    split_batches,
    iter_partial_counts,
)
from entrymill.llm.corpus import ROW_KEY, select_texts
from entrymill.llm.maxent import (
    BUCKET_BITS,
    N_SUFFIXES,
    N_DEDICATED_SLOTS,
    N_SLOTS,
    WEIGHTS_SHAPE,
    MaxEntNetwork,
    Optimizer,
    token_histories,
    compute_prior_odds,
    tokenize,
)
from entrymill.llm.staging import StageFn, StagedTable, most_frequent, staging_area
from entrymill.operators.skew import skew_aware_join
from entrymill.session import overridden, get_parallelism
from entrymill.storage import checkpoint_dataframe

SMOOTHING = 0.5

_FLOAT_BYTES = 4
_HEAD_PARTS = 8
# A block holds the observed counts, then the expected counts, for a contiguous range of weights.
_GRADIENT_BLOCKS = 256
_BLOCK_SIZE = 2 * math.prod(WEIGHTS_SHAPE) // _GRADIENT_BLOCKS
_GRADIENTS_PER_SUM = 128
_BYTES_PER_SUM = 2**23
_LARGE_COUNT = 2**10
_TOKENS_PER_GRADIENT = 2**21
_GRADIENT_SCHEMA = "source INT, block INT, present BINARY, counts BINARY"
_TAIL = "tail ARRAY<STRUCT<token: BIGINT, last: BIGINT, second_last: BIGINT>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the full vocabulary and the softmax parameters.

    `vocabulary` has the columns `token`, `count` and `rivals` (the token's per-bit prior odds).
    `unknown_rivals` holds the prior odds of each suffix's out-of-vocabulary (OOV) token, which
    represents all unknown words with that suffix.
    """

    vocabulary: StagedTable
    n_tokens: int
    own_tokens: np.ndarray
    slot_counts: np.ndarray
    weights: np.ndarray
    unknown_rivals: pa.ListArray


def train_language_model(
    docs: DataFrame, steps: int = 4, head_size: int = 2**19
) -> LanguageModel:
    """Count the tokens in all documents, then fit the weights in one epoch of `steps` updates.

    Tokens are whitespace-delimited words with A-Z lowercased, plus one end-of-text token per text.
    Each update aggregates the gradient of its own shard of the documents across all tasks. Duplicate
    rows are not removed, an empty text contributes only its end-of-text token, and empty input
    leaves the weights at zero. `head_size` limits how many vocabulary rows are broadcast and does
    not affect the result.
    """
    texts = select_texts(docs).select(
        pmod(xxhash64("doc_id"), lit(steps)).alias("step"), "text"
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token BIGINT, count BIGINT"
    )
    with _staging_area(docs.sparkSession) as stage:
        counts = stage(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        n_tokens, own_tokens, slot_counts = _assign_slots(counts.rows)
        token_stats = checkpoint_dataframe(_with_prior_odds(counts.rows, own_tokens))
        vocabulary = StagedTable(token_stats.where(col("count") > 0), counts.count)
        oov_stats = token_stats.where(col("count") == 0).toArrow().sort_by("token")

        head = _broadcast_head(vocabulary, head_size)
        doc_tails = map_arrow_batches(
            texts,
            lambda batch: _split_head_tail(*tokenize(batch["text"]), head)[2:],
            _TAIL,
        )
        with_row_ids = doc_tails.withColumn("row", monotonically_increasing_id())
        tail_tokens = stage(with_row_ids.select("step", "row", inline("tail")))
        joined = skew_aware_join(
            tail_tokens.rows, vocabulary.rows, ["token"], "row", "inner"
        ).drop("row", "count")
        tail = stage(
            map_arrow_batches(
                joined,
                lambda batch: [_pack_odds(batch["rivals"])],
                "rivals BINARY",
                ["rivals"],
            )
        )

        optimizer = Optimizer()
        # No task reads more text than it would in a full scan. Use idle cores only if each gets
        # enough tokens to justify the cost of another partial gradient.
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_useful_cores = min(n_cores, n_tokens // (steps * _TOKENS_PER_GRADIENT))
        n_tasks = max(
            math.ceil(texts.rdd.getNumPartitions() / steps), n_useful_cores, 1
        )
        n_tail_tasks = max(math.ceil(n_tasks * tail.count / max(n_tokens, 1)), 1)
        for step in range(steps):
            is_current_step = col("step") == step
            inputs = [
                (
                    texts.where(is_current_step).coalesce(n_tasks),
                    partial(_accumulate_head_counts, head=head),
                ),
                (
                    tail.rows.where(is_current_step).coalesce(n_tail_tasks),
                    _accumulate_tail_counts,
                ),
            ]
            parameters = own_tokens, slot_counts, optimizer.weights
            for block_id, block in _aggregate_gradient(inputs, n_tasks, parameters):
                optimizer.step(block_id * block.shape[1], *block)
        head.destroy()
    oov_odds = oov_stats["rivals"].combine_chunks()
    return LanguageModel(
        vocabulary, n_tokens, own_tokens, slot_counts, optimizer.weights, oov_odds
    )


def score_language(
    docs: DataFrame, model: LanguageModel, head_size: int = 2**19
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `row_key` per document.

    `score` is the log10 probability of the text under the model, which treats all unknown words
    with the same suffix as one token. `base_score` is the log10 probability under a unigram model
    with add-half smoothing, and `n_known` counts the tokens seen in training. A null or empty text
    has only the end-of-text token, and long texts are not truncated. Every input row produces one
    output row, including duplicates and rows with a null id; other columns are ignored. `head_size`
    limits how many vocabulary rows are broadcast and does not affect the result.
    """
    head = _broadcast_head(model.vocabulary, head_size)
    parameters = model.own_tokens, model.slot_counts, model.weights
    parameters_bc = docs.sparkSession.sparkContext.broadcast(parameters)
    network_cache: list[MaxEntNetwork] = []

    def get_network() -> MaxEntNetwork:
        if not network_cache:
            network_cache.append(MaxEntNetwork(*parameters_bc.value))
        return network_cache[0]

    def score_head(batch: pa.RecordBatch) -> list:
        tokens, offsets = tokenize(batch["text"])
        head_idx, history, tail = _split_head_tail(tokens, offsets, head)
        _, log_counts, _ = head.value
        token_log_counts = np.zeros(len(tokens))
        token_log_counts[head_idx >= 0] = log_counts[head_idx[head_idx >= 0]]
        gains = get_network().log10_gains(tokens, offsets)
        gains[head_idx >= 0] += get_network().log10_word_gains(
            *_get_head_tokens(tokens, head_idx, history, head)
        )
        return [
            np.diff(offsets),
            np.add.reduceat(token_log_counts, offsets[:-1]),
            np.add.reduceat(gains, offsets[:-1]),
            tail,
        ]

    schema = f"n_tokens BIGINT, head_sum DOUBLE, gain DOUBLE, {_TAIL}"
    with _staging_area(docs.sparkSession) as stage:
        head_scores = stage(
            map_arrow_batches(select_texts(docs), score_head, schema).withColumns(
                {"row": monotonically_increasing_id(), "n_tail": F.size("tail")}
            )
        ).rows
        head.destroy()
        scores = checkpoint_dataframe(
            _score_tail_tokens(head_scores, model, get_network)
        )
    parameters_bc.destroy()
    return scores


def _score_tail_tokens(
    head_scores: DataFrame,
    model: LanguageModel,
    get_network: Callable[[], MaxEntNetwork],
) -> DataFrame:
    """Score the tokens missing from the broadcast head and normalise the summed log counts."""
    oov_odds = model.unknown_rivals

    def score_tail(batch: pa.RecordBatch) -> list:
        (tokens, history), prior_odds = _get_tail_tokens(batch), batch["rivals"]
        is_known = prior_odds.is_valid().to_numpy(False)
        suffixes = tokens & (N_SUFFIXES - 1)
        indices = np.where(is_known, N_SUFFIXES + np.arange(len(tokens)), suffixes)
        prior_odds = pa.concat_arrays(
            [oov_odds.cast(prior_odds.type), prior_odds]
        ).take(indices)
        tokens = np.where(is_known, tokens, N_SUFFIXES + suffixes)
        return [get_network().log10_word_gains(tokens, history, prior_odds)]

    tokens = skew_aware_join(
        head_scores.select("row", inline("tail")),
        model.vocabulary.rows,
        ["token"],
        "row",
    )
    tail_scores = (
        map_arrow_batches(
            tokens,
            score_tail,
            "gain DOUBLE",
            ("rivals", "token", "last", "second_last"),
        )
        .groupBy("row")
        .agg(
            F.count("count").alias("n_found"),
            F.sum(log10(col("count") + SMOOTHING)).alias("sum"),
            F.sum("gain").alias("tail_gain"),
        )
    )
    gain = col("gain") + coalesce("tail_gain", lit(0.0))
    n_tokens = col("n_tokens")
    n_unknown = col("n_tail") - coalesce("n_found", lit(0))
    log_count_sum = (
        col("head_sum") + coalesce("sum", lit(0.0)) + n_unknown * math.log10(SMOOTHING)
    )
    unigram_mass = model.n_tokens + SMOOTHING * (model.vocabulary.count + 1)
    return head_scores.join(tail_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (n_tokens - n_unknown).alias("n_known"),
        (log_count_sum - n_tokens * math.log10(unigram_mass)).alias("base_score"),
        (log_count_sum - n_tokens * math.log10(model.slot_counts.sum()) + gain).alias(
            "score"
        ),
        ROW_KEY,
    )


@contextmanager
def _staging_area(spark: SparkSession) -> Iterator[StageFn]:
    """Open a staging area without Parquet dictionary encoding, which only slows hashes and counts."""
    with overridden(spark, {"parquet.enable.dictionary": "false"}), staging_area(
        spark
    ) as stage:
        yield stage


def _broadcast_head(vocabulary: StagedTable, size: int) -> Broadcast:
    """Broadcast an index of the most frequent tokens, their log10 smoothed counts and prior odds."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prior_odds = batch["rivals"]
            values = (
                batch["token"],
                batch["count"],
                prior_odds.value_lengths(),
                prior_odds.flatten(),
            )
            yield pa.record_batch(
                [[column.to_numpy().tobytes()] for column in values], column_names
            )

    # Fetch one partition at a time to avoid holding a second copy of the head in driver memory.
    column_names = ["tokens", "counts", "depths", "odds"]
    head = most_frequent(vocabulary.rows, size).repartition(_HEAD_PARTS)
    serialized = head.mapInArrow(
        serialize_batches, ", ".join(f"{name} BINARY" for name in column_names)
    )
    buffers = [bytearray() for _ in column_names]
    for row in serialized.toLocalIterator():
        for buffer, values in zip(buffers, row):
            buffer += values
    dtypes = np.int64, np.int64, np.int32, np.float32
    tokens, counts, depths, odds = map(np.frombuffer, buffers, dtypes)
    # `take` on a ListViewArray does not copy the underlying list values.
    prior_odds = pa.ListViewArray.from_arrays(
        np.cumsum(depths, dtype=np.int32) - depths, depths, odds
    )
    sc = vocabulary.rows.sparkSession.sparkContext
    return sc.broadcast((pd.Index(tokens), np.log10(counts + SMOOTHING), prior_odds))


def _split_head_tail(tokens: np.ndarray, offsets: np.ndarray, head: Broadcast) -> tuple:
    """Return each token's head index (-1 if absent), its history, and each text's tail tokens."""
    head_idx = head.value[0].get_indexer(tokens)
    history = token_histories(tokens, offsets)
    tail_positions = np.flatnonzero(head_idx < 0)
    tail_tokens = pa.StructArray.from_arrays(
        [tokens[tail_positions], *history.take(tail_positions, axis=1)],
        ["token", "last", "second_last"],
    )
    return (
        head_idx,
        history,
        to_list_array(tail_tokens, np.searchsorted(tail_positions, offsets)),
    )


def _get_head_tokens(
    tokens: np.ndarray, head_idx: np.ndarray, history: np.ndarray, head: Broadcast
) -> tuple[np.ndarray, np.ndarray, pa.ListViewArray]:
    positions = np.flatnonzero(head_idx >= 0)
    return (
        tokens[positions],
        history.take(positions, axis=1),
        head.value[2].take(head_idx[positions]),
    )


def _get_tail_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    history = np.stack([batch["last"].to_numpy(), batch["second_last"].to_numpy()])
    return batch["token"].to_numpy(), history


def _pack_odds(prior_odds: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of floats into bytes, which Spark writes in bulk rather than per element."""
    buffers = prior_odds.offsets.to_numpy() * _FLOAT_BYTES, prior_odds.values.to_numpy()
    return pa.Array.from_buffers(
        pa.binary(), len(prior_odds), [None, *map(pa.py_buffer, buffers)]
    )


def _unpack_odds(packed_odds: pa.BinaryArray) -> pa.ListArray:
    large_binary = packed_odds.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = (
        np.frombuffer(offsets_buffer, np.int64)[large_binary.offset :][
            : len(large_binary) + 1
        ]
        // _FLOAT_BYTES
    )
    return to_list_array(np.frombuffer(data or b"", np.float32, offsets[-1]), offsets)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens, counts in iter_partial_counts(
        tokenize(chunk["text"])[0] for chunk in split_batches(batches)
    ):
        yield pa.record_batch({"token": tokens, "count": counts})


def _assign_slots(vocabulary: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the total token count, the tokens with dedicated slots, and smoothed slot counts."""
    top_tokens = (
        vocabulary.orderBy(desc("count"), "token").limit(N_DEDICATED_SLOTS).collect()
    )
    suffix_col = col("token").bitwiseAND(N_SUFFIXES - 1)
    suffix_stats = (
        vocabulary.groupBy(suffix_col).agg(F.sum("count"), F.count("*")).collect()
    )

    slot_counts = np.zeros(N_SLOTS)
    slot_counts[N_DEDICATED_SLOTS:] = SMOOTHING
    for suffix, n_tokens, n_distinct in suffix_stats:
        slot_counts[N_DEDICATED_SLOTS + suffix] += n_tokens + SMOOTHING * n_distinct
    for slot, (token, count) in enumerate(top_tokens):
        slot_counts[slot] = count + SMOOTHING
        slot_counts[N_DEDICATED_SLOTS + token % N_SUFFIXES] -= count + SMOOTHING
    own_tokens = np.array([token for token, _ in top_tokens], np.int64)
    return sum(n_tokens for _, n_tokens, _ in suffix_stats), own_tokens, slot_counts


def _with_prior_odds(counts: DataFrame, own_tokens: np.ndarray) -> DataFrame:
    """Add a `rivals` column with each token's prior odds, empty for tokens with a dedicated slot.

    Also appends one OOV token per suffix, with the id `N_SUFFIXES` + suffix and a count of 0.
    """
    spark = counts.sparkSession
    mask = 2**BUCKET_BITS - 1
    has_dedicated_slot = col("token").isin(own_tokens.tolist())
    oov_tokens = spark.range(N_SUFFIXES, 2 * N_SUFFIXES, numPartitions=1).select(
        "id", lit(0)
    )
    shared_slot_tokens = counts.where(~has_dedicated_slot).unionAll(oov_tokens)
    bucket = col("token").bitwiseAND(mask)
    bucket_sums = (
        shared_slot_tokens.groupBy(bucket)
        .agg(F.sum(col("count") + SMOOTHING))
        .toArrow()
    )
    bucket_counts_bc = spark.sparkContext.broadcast(
        np.bincount(bucket_sums[0], bucket_sums[1], mask + 1)
    )

    def append_odds(rows: pa.RecordBatch) -> pa.RecordBatch:
        tokens = rows["token"].to_numpy()
        smoothed_counts = rows["count"].to_numpy() + SMOOTHING
        return rows.append_column(
            "rivals",
            compute_prior_odds(tokens, smoothed_counts, bucket_counts_bc.value),
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Carry over each batch's last bucket, since it may continue in the next batch.
        carryover = []
        for batch in batches:
            rows = (
                pa.Table.from_batches([*carryover, batch])
                .combine_chunks()
                .to_batches()[0]
            )
            buckets = rows["token"].to_numpy() & mask
            last_bucket_start = np.searchsorted(buckets, buckets[-1])
            yield append_odds(rows[:last_bucket_start])
            carryover = [rows[last_bucket_start:]]
        yield from map(append_odds, carryover)

    sorted_by_bucket = shared_slot_tokens.repartition(
        get_parallelism(spark), bucket
    ).sortWithinPartitions(bucket)
    with_odds = sorted_by_bucket.mapInArrow(
        process_partition, "token BIGINT, count BIGINT, rivals ARRAY<FLOAT>"
    )
    return with_odds.unionAll(
        counts.where(has_dedicated_slot).withColumn("rivals", array())
    )


def _accumulate_head_counts(
    network: MaxEntNetwork, batch: pa.RecordBatch, counts: np.ndarray, head: Broadcast
) -> None:
    for chunk in split_batches([batch]):
        tokens, offsets = tokenize(chunk["text"])
        head_idx, history, _ = _split_head_tail(tokens, offsets, head)
        network.add_counts(tokens, offsets, counts)
        network.add_word_counts(
            *_get_head_tokens(tokens, head_idx, history, head), counts
        )


def _accumulate_tail_counts(
    network: MaxEntNetwork, batch: pa.RecordBatch, counts: np.ndarray
) -> None:
    network.add_word_counts(
        *_get_tail_tokens(batch), _unpack_odds(batch["rivals"]), counts
    )


def _aggregate_gradient(
    inputs: list[tuple[DataFrame, Callable]], n_tasks: int, parameters: tuple
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's id and its observed and expected counts, tree-aggregated across tasks.

    Each input pairs a DataFrame with the function that accumulates counts from one of its batches.
    """
    parameters_bc = inputs[0][0].sparkSession.sparkContext.broadcast(parameters)

    def process_partition(
        batches: Iterator[pa.RecordBatch], add: Callable
    ) -> Iterator[pa.RecordBatch]:
        return _compute_task_gradient(
            batches, partial(add, MaxEntNetwork(*parameters_bc.value))
        )

    partial_gradients = [
        df.mapInArrow(partial(process_partition, add=add), _GRADIENT_SCHEMA)
        for df, add in inputs
    ]
    blocks = reduce(DataFrame.unionAll, partial_gradients).withColumn(
        "source", spark_partition_id()
    )
    # Aggregate at least once, since even a single task may emit the same block several times.
    n_tasks = max(n_tasks, 2)
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _GRADIENTS_PER_SUM)
        blocks = (
            blocks.withColumn("source", col("source") % n_tasks)
            .repartition("source", "block")
            .sortWithinPartitions("source", "block")
            .mapInArrow(_sum_blocks, _GRADIENT_SCHEMA)
        )

    # Staging releases the per-task gradients, which would otherwise accumulate across steps.
    with staging_area(blocks.sparkSession) as stage:
        for _, block_id, present, counts in stage(blocks).rows.toLocalIterator():
            total = np.zeros(_BLOCK_SIZE, np.float32)
            _accumulate_block(total, present, counts)
            yield block_id, total.reshape(2, -1)
    parameters_bc.destroy()


def _compute_task_gradient(
    batches: Iterator[pa.RecordBatch], add: Callable
) -> Iterator[pa.RecordBatch]:
    """Accumulate counts over all batches with `add` and yield the partial sums as sparse blocks."""
    counts = np.zeros((2, *WEIGHTS_SHAPE), np.float32)
    n_bytes = 0
    for batch in batches:
        add(batch, counts)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_PER_SUM:
            # Flush large counts early so long tasks don't lose small increments to float32 rounding.
            yield from _flush_counts(counts, _LARGE_COUNT)
            n_bytes = 0
    yield from _flush_counts(counts, 0)


def _flush_counts(counts: np.ndarray, threshold: int) -> Iterator[pa.RecordBatch]:
    """Yield the counts above `threshold` as sparse blocks and zero them in place."""
    for block_id, block in enumerate(
        counts.reshape(2, _GRADIENT_BLOCKS, -1).swapaxes(0, 1)
    ):
        present = block > threshold
        if present.any():
            yield _encode_sparse_block(0, block_id, present.ravel(), block.ravel())
            block *= ~present


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum consecutive rows with the same source and block, keeping at most one batch in memory."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (source, block_id), group in groupby(rows, lambda row: row[:2]):
        total = np.zeros(_BLOCK_SIZE, np.float32)
        for _, _, present, counts in group:
            _accumulate_block(total, present, counts)
        yield _encode_sparse_block(source, block_id, total > 0, total)


def _accumulate_block(total: np.ndarray, present: bytes, counts: bytes) -> None:
    indices = np.flatnonzero(np.unpackbits(np.frombuffer(present, np.uint8)).view(bool))
    np.add.at(total, indices, np.frombuffer(counts, np.float32))


def _encode_sparse_block(
    source: int, block: int, present: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Encode a block as a bitmap plus the counts it selects, so small tasks shuffle little data."""
    return pa.record_batch(
        {
            "source": np.int32([source]),
            "block": np.int32([block]),
            "present": [np.packbits(present).tobytes()],
            "counts": [counts.compress(present).tobytes()],
        }
    )
