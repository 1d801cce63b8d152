"""Detect benchmark contamination in training documents, including edited and reworded copies.

Documents are joined to benchmark items on short word n-grams ("seeds"), and only the passages
around seed hits are aligned. The full corpus is tokenized once, and only candidate texts are
shuffled. The benchmark can be any size, since the scan only needs a Bloom filter of its seeds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)

from entrymill.llm.alignment import GAP, MATCH, MISMATCH, smith_waterman
from entrymill.llm.batches import to_list_array, map_arrow_batches
from entrymill.llm.corpus import ROW_KEY, filter_documents, text_or_empty, select_texts
from entrymill.llm.staging import (
    StageFn,
    StagedTable,
    join_sparse,
    join_staged,
    staging_area,
)
from entrymill.llm.words import TokenizedTexts, tokenize_alphanumeric
from entrymill.operators.skew import skew_aware_join
from entrymill.storage import checkpoint_dataframe

_MATCHES_SCHEMA = (
    "matches ARRAY<STRUCT<item_id: BIGINT, score: DOUBLE, start: INT, end: INT>>"
)

# Size of the per-task LRU caches for items and alignments. Evicted entries are recomputed.
_CACHE_SIZE = 4096


@dataclass(frozen=True)
class LeakSettings:
    """Seed length and score thresholds for leak detection.

    An alignment scores +2 per matching word and -1 per substitution, deletion or insertion. It is a
    leak if it reaches `min_score` times the score of an exact copy, or the score of `excerpt_words`
    matching words.

    A passage's document frequency does not affect the result. The Bloom filter has 2^`filter_bits`
    64-bit words, each sized for about five seeds; saturating it only affects performance.
    """

    seed_words: int = 3
    min_score: float = 0.5
    excerpt_words: int = 13
    filter_bits: int = 19


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return each document's `doc_id`, `row_key`, `contaminated` flag and benchmark `matches`.

    `benchmark` must have an integer `item_id` and a `text`. Each match has the `item_id`, a `score`
    from 0 to 1, and the `start` and `end` of the best passage in code points. Matches are sorted by
    descending score, then ascending id. Case and punctuation are ignored.

    A document needs two seed hits for an item, or one if the item has a single distinct seed. Texts
    shorter than a seed, including null and empty ones, never match; long texts are searched in
    full. Returns one row per input row, including duplicates and rows with a null id. Duplicate
    items count once, and items without an id are reported with a null `item_id`. Other columns are
    ignored, and either input may be empty.
    """
    texts = select_texts(docs)
    with staging_area(docs.sparkSession) as stage:
        items = _stage_benchmark_items(benchmark, settings, stage)
        hits = stage(
            _scan_for_seeds(
                texts, _build_bloom_filter(items, settings.filter_bits), settings
            )
        )
        candidates = _find_candidates(
            hits, stage(_explode_item_seeds(items)), items, stage
        )
        aligned = map_arrow_batches(
            join_sparse(texts.drop("doc_id"), candidates, ROW_KEY),
            partial(_align, settings=settings, caches=[]),
            _MATCHES_SCHEMA,
            consumed=("text", "candidates"),
        )
        leaks = aligned.filter(size("matches") > 0).dropDuplicates([ROW_KEY])
        return checkpoint_dataframe(
            hits.rows.join(leaks, ROW_KEY, "left").select(
                "doc_id",
                ROW_KEY,
                col("matches").isNotNull().alias("contaminated"),
                coalesce("matches", array()).alias("matches"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return filter_documents(
        docs, find_leaks(docs, benchmark, settings), ~col("contaminated")
    )


def _stage_benchmark_items(
    benchmark: DataFrame, settings: LeakSettings, stage: StageFn
) -> DataFrame:
    def extract_seeds(batch: pa.RecordBatch) -> list:
        words = tokenize_alphanumeric(batch["text"])
        ngrams, offsets = words.ngrams(settings.seed_words)
        return [
            batch["text"],
            words.counts,
            to_list_array(ngrams.view(np.int64), offsets),
        ]

    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    items_with_seeds = map_arrow_batches(
        items.distinct(),
        extract_seeds,
        "item_text STRING, n BIGINT, seeds ARRAY<BIGINT>",
    )
    eligible_items = items_with_seeds.filter(col("n") >= settings.seed_words)
    return stage(eligible_items.withColumn("item", monotonically_increasing_id())).rows


def _bloom_positions(seeds: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter word index and a mask of its three bits in that word."""
    one = np.uint64(1)
    masks = (
        (one << (seeds & 63))
        | (one << ((seeds >> 6) & 63))
        | (one << ((seeds >> 12) & 63))
    )
    return ((seeds >> 18) & (n_words - 1)).view(np.int64), masks


def _build_bloom_filter(items: DataFrame, filter_bits: int) -> np.ndarray:
    def compute_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = _bloom_positions(
                batch["seed"].to_numpy().view(np.uint64), 2**filter_bits
            )
            yield pa.record_batch({"word": word_indices, "bits": masks.view(np.int64)})

    seeds = items.select(explode("seeds").alias("seed"))
    positions = seeds.mapInArrow(compute_positions, "word BIGINT, bits BIGINT")
    filter_words = positions.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bloom = np.zeros(2**filter_bits, np.uint64)
    bloom[filter_words["word"].to_numpy()] = (
        filter_words["bits"].to_numpy().view(np.uint64)
    )
    return bloom


def _scan_for_seeds(
    texts: DataFrame, bloom: np.ndarray, settings: LeakSettings
) -> DataFrame:
    """Return each document's `seeds` that pass the Bloom filter and their word `positions`."""
    broadcast_bloom = texts.sparkSession.sparkContext.broadcast(bloom)

    def probe_filter(batch: pa.RecordBatch) -> list:
        ngrams, offsets = tokenize_alphanumeric(batch["text"]).ngrams(
            settings.seed_words
        )
        word_indices, masks = _bloom_positions(ngrams, len(broadcast_bloom.value))
        hit_indices = np.flatnonzero(
            (broadcast_bloom.value[word_indices] & masks) == masks
        )
        hit_offsets = np.searchsorted(hit_indices, offsets)
        positions = hit_indices - np.repeat(offsets[:-1], np.diff(hit_offsets))
        return [
            to_list_array(ngrams[hit_indices].view(np.int64), hit_offsets),
            to_list_array(positions, hit_offsets),
        ]

    return map_arrow_batches(
        texts, probe_filter, "seeds ARRAY<BIGINT>, positions ARRAY<BIGINT>"
    )


def _explode_item_seeds(items: DataFrame) -> DataFrame:
    """Return each item's seeds with their first `offset` and the minimum hit count (`needs`)."""
    min_hits = least(size(array_distinct("seeds")), lit(2))
    return (
        items.withColumn("needs", min_hits)
        .select("item", "needs", posexplode("seeds").alias("offset", "seed"))
        .groupBy("item", "needs", "seed")
        .agg(F.min("offset").alias("offset"))
    )


def _find_candidates(
    hits: StagedTable, seeds: StagedTable, items: DataFrame, stage: StageFn
) -> StagedTable:
    """Return each document's candidate items and the word offsets where their copies may start."""
    exploded_hits = hits.rows.select(
        ROW_KEY, inline(arrays_zip("seeds", "positions")).alias("seed", "position")
    )
    pairs = stage(
        join_staged(exploded_hits, seeds, ["seed"], spread_by=ROW_KEY)
        .groupBy(ROW_KEY, "item", "needs")
        .agg(
            count("*").alias("n_hits"),
            collect_set(col("position") - col("offset")).alias("origins"),
        )
        .filter(col("n_hits") >= col("needs"))
    ).rows
    enriched_pairs = skew_aware_join(
        pairs, items.select("item", "item_id", "item_text"), ["item"], ROW_KEY
    )
    candidate_list = collect_list(struct("item_id", "item_text", "origins")).alias(
        "candidates"
    )
    return stage(enriched_pairs.groupBy(ROW_KEY).agg(candidate_list))


def _align(
    batch: pa.RecordBatch, settings: LeakSettings, caches: list[Callable]
) -> list:
    if not caches:
        caches += [
            lru_cache(_CACHE_SIZE)(fn) for fn in (_hash_item_words, _align_passage)
        ]
    words = tokenize_alphanumeric(batch["text"])
    matches = []
    for row_index, candidates in enumerate(batch["candidates"].to_pylist()):
        leaks = _find_leaks_in_text(words, row_index, candidates, settings, *caches)
        matches.append(
            sorted(leaks, key=lambda m: (-m[1], m[0] is None, m[0] or 0, m[2:]))
        )
    return [matches]


def _hash_item_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return an item's word hashes in both original and sorted order."""
    hashes = tokenize_alphanumeric([text]).hashes
    return hashes, np.sort(hashes)


def _align_passage(item: bytes, passage: bytes) -> tuple[int, int, int]:
    return smith_waterman(
        np.frombuffer(item, np.uint64), np.frombuffer(passage, np.uint64)
    )


def _find_leaks_in_text(
    words: TokenizedTexts,
    row_index: int,
    candidates: list[dict],
    settings: LeakSettings,
    hash_fn: Callable,
    align_fn: Callable,
) -> Iterator[tuple]:
    doc_start = words.offsets[row_index]
    doc_hashes = words.hashes[doc_start : words.offsets[row_index + 1]]
    for candidate in candidates:
        item_hashes, sorted_hashes = hash_fn(candidate["item_text"])
        min_raw_score = int(
            MATCH * min(settings.min_score * len(item_hashes), settings.excerpt_words)
        )
        best_raw_score, span = 0, (0, 0)
        for low, high in _candidate_ranges(candidate["origins"], len(item_hashes)):
            positions = low + _trim_to_alignable(
                sorted_hashes, doc_hashes[low:high], min_raw_score
            )
            if not len(positions):
                continue
            low, high = positions[0], positions[-1] + 1
            raw_score, start, end = align_fn(
                item_hashes.tobytes(), doc_hashes[low:high].tobytes()
            )
            if raw_score > best_raw_score:
                best_raw_score = raw_score
                span = (doc_start + low + start, doc_start + low + end - 1)
        score = best_raw_score / (MATCH * len(item_hashes))
        if best_raw_score and (
            score >= settings.min_score
            or best_raw_score >= MATCH * settings.excerpt_words
        ):
            yield candidate["item_id"], score, *words.char_span(*span)


def _trim_to_alignable(
    sorted_hashes: np.ndarray, passage: np.ndarray, min_raw_score: int
) -> np.ndarray:
    """Return the positions of passage words that could match in an alignment of `min_raw_score`.

    A span's score is bounded above by treating every word that occurs in the item as a match.
    """
    is_shared = (
        sorted_hashes.take(sorted_hashes.searchsorted(passage), mode="clip") == passage
    )
    scores = np.where(is_shared, MATCH, max(MISMATCH, GAP))
    prefix_sums = scores.cumsum()
    upper_bounds = np.maximum.accumulate(prefix_sums[::-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums - scores)
    return np.flatnonzero(is_shared & (upper_bounds >= min_raw_score))


def _candidate_ranges(start_offsets: list[int], item_length: int) -> list[list[int]]:
    """Return merged word ranges covering copies at these offsets, up to twice the item length."""
    ranges: list[list[int]] = []
    for offset in sorted(start_offsets):
        low = max(offset - item_length, 0)
        high = offset + 2 * item_length
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = high
        else:
            ranges.append([low, high])
    return ranges
