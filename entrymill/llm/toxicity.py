"""Document toxicity scoring based on matching clauses against an abusive-language grammar.

The insult lexicon is learned from labelled documents, starting from a small built-in list, so it
adapts to the languages and slang of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, xxhash64

from entrymill.llm.abuse_grammar import (
    INSULT,
    OFFENCES,
    OTHER,
    VIOLENCE,
    WORDS_BY_TAG,
    build_abuse_transducer,
)
from entrymill.llm.batches import (
    distinct,
    to_list_array,
    map_arrow_batches,
    split_batches,
    iter_partial_counts,
)
from entrymill.llm.corpus import ROW_KEY, filter_documents, select_texts
from entrymill.llm.staging import StageFn, StagedTable, join_staged, staging_area
from entrymill.llm.transducers import CompiledTransducer
from entrymill.llm.words import (
    TokenizedTexts,
    split_by_offsets,
    mix,
    tokenize_alphanumeric,
)

# Maps a word hash to the confidence, from 0 to 1, that the word is an insult.
Lexicon = Mapping[int, float]

BUILT_IN_CONFIDENCE = 0.95
MIN_CONFIDENCE = 0.1
PASSAGE_WORDS = 200
DECISIVE_WEIGHT = 0.7

# Priors: the expected number of insults in a vocabulary, and the beta distribution parameters for
# the toxic rate among documents that contain an insult.
_EXPECTED_INSULTS = 200
_TOXIC_RATE_PRIOR = 9.5, 0.5

_LSH_BANDS = 6
_IS_CLAUSE_DELIMITER = bytes(byte in b".!?;\n" for byte in range(256))


def built_in_lexicon() -> dict[int, float]:
    """Return the default insult lexicon, which requires no labelled data."""
    return dict.fromkeys(
        _word_ids(tokenize_alphanumeric([WORDS_BY_TAG[INSULT]])).tolist(),
        BUILT_IN_CONFIDENCE,
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 1_000_000,
    max_words: int = 50_000,
) -> dict[int, float]:
    """Learn the words that occur in multiple toxic documents at a rate far above the base rate.

    `labels` has `doc_id` and `toxic` columns. Rows with a null in either are ignored, and
    conflicting labels resolve to toxic. If there are more than `max_labels` labels, a hash-based
    sample of about that size is used. Near-duplicates are counted once, so that rare words in a
    widely copied toxic document are not mistaken for insults. At most `max_words` words are
    learned. Falls back to the built-in lexicon unless there are both toxic and clean examples.
    """
    lexicon = built_in_lexicon()
    with staging_area(docs.sparkSession) as stage:
        sample = _sample_labels(labels, max_labels, stage)
        labelled = join_staged(select_texts(docs), sample, ["doc_id"], row_bytes=16)
        duplicates = _find_near_duplicates(labelled, stage)
        examples = join_staged(labelled, duplicates, ["doc_id"], "anti", row_bytes=16)
        counts = stage(
            examples.select("text", "toxic")
            .mapInArrow(_count_words, "word BIGINT, toxic BIGINT, clean BIGINT")
            .groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        )
        total_toxic, total_clean = counts.rows.agg(
            F.sum("toxic"), F.sum("clean")
        ).first()
        if not (total_toxic and total_clean):
            return lexicon
        base_rate = total_toxic / (total_toxic + total_clean)
        excess = col("toxic") * (1 - base_rate) - col("clean") * (1 + base_rate)
        candidates = counts.rows.where((excess > 0) & (col("toxic") > 1))
        word_counts = (
            candidates.orderBy(excess.desc(), "word").limit(max_words).collect()
        )
        word_counts += counts.rows.where(col("word").isin(*lexicon)).collect()

    prior = _EXPECTED_INSULTS / max(counts.count, 50 * _EXPECTED_INSULTS)
    lexicon |= {
        word: _insult_confidence(n_toxic, n_clean, base_rate, lexicon.get(word, prior))
        for word, n_toxic, n_clean in word_counts
    }
    return {
        word: confidence
        for word, confidence in lexicon.items()
        if confidence >= MIN_CONFIDENCE
    }


def score_toxicity(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Return each document's `doc_id`, `row_key`, `score` (0 to 1) and `abusive_clauses` count.

    The score combines all clause weights, normalized per `PASSAGE_WORDS` words, so low-confidence
    matches do not accumulate into a high score in a long text. A passage that reaches
    `DECISIVE_WEIGHT` counts in full regardless of the surrounding text; weaker ones are diluted.
    The score depends only on the text. Texts with no match, including null and empty ones, score 0.
    Every input row, including duplicates and rows without an ID, produces one output row.
    """
    vocabulary = {
        word: (tag, BUILT_IN_CONFIDENCE)
        for tag, words in WORDS_BY_TAG.items()
        if tag != INSULT
        for word in _word_ids(tokenize_alphanumeric([words])).tolist()
    }
    for word, confidence in (
        built_in_lexicon() if lexicon is None else lexicon
    ).items():
        vocabulary.setdefault(word, (INSULT, confidence))
    # The index returns -1 for out-of-vocabulary words, which selects the trailing sentinel entry.
    tags, confidences = map(np.array, zip(*vocabulary.values(), (OTHER, 0.0)))
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(vocabulary), tags, confidences)
    )
    transducer = build_abuse_transducer()

    def score_batch(batch: pa.RecordBatch) -> list:
        tokens = tokenize_alphanumeric(batch["text"])
        starts, weights = _match_clauses(tokens, transducer, *vocab_broadcast.value)
        n_abusive = np.bincount(
            tokens.text_of(starts[weights >= 0.5]), minlength=len(batch)
        )
        return [_combine_clause_weights(tokens, starts, weights), n_abusive]

    return map_arrow_batches(
        select_texts(docs), score_batch, "score DOUBLE, abusive_clauses BIGINT"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns."""
    return filter_documents(
        docs, score_toxicity(docs, lexicon), col("score") < threshold
    )


def _word_ids(tokens: TokenizedTexts) -> np.ndarray:
    """Return 63-bit word hashes, leaving one bit to encode the label during counting."""
    return (tokens.hashes >> 1).view(np.int64)


def _match_clauses(
    tokens: TokenizedTexts,
    transducer: CompiledTransducer,
    vocab: pd.Index,
    tags: np.ndarray,
    confidences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first token index and weight of each clause with an insult or a violent verb."""
    vocab_indices = vocab.get_indexer(_word_ids(tokens))
    token_tags = tags[vocab_indices]
    delimiters = np.flatnonzero(
        np.frombuffer(tokens.data.translate(_IS_CLAUSE_DELIMITER), bool)
    )
    bounds = np.searchsorted(tokens.starts, delimiters)
    triggers = np.flatnonzero((token_tags == INSULT) | (token_tags == VIOLENCE))
    clauses = distinct(np.searchsorted(bounds, triggers, "right") - 1)
    weights = [
        transducer.best_path(
            token_tags[a:b].tolist(), confidences[vocab_indices[a:b]].tolist(), OFFENCES
        )
        for a, b in zip(bounds[clauses], bounds[clauses + 1])
    ]
    return bounds[clauses], np.array(weights)


def _combine_clause_weights(
    tokens: TokenizedTexts, starts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Combine clause weights as independent probabilities (noisy-OR), summing -log(1 - weight)."""
    text_indices = tokens.text_of(starts)
    evidence = -np.log1p(-np.minimum(weights, 0.999))
    n_passages = np.maximum(tokens.counts / PASSAGE_WORDS, 1)
    scores = 1 - np.exp(
        -np.bincount(text_indices, evidence, len(n_passages)) / n_passages
    )

    ends = np.searchsorted(
        starts, np.minimum(starts + PASSAGE_WORDS, tokens.offsets[text_indices + 1])
    )
    passage_scores = 1 - np.exp(
        [-evidence[first:end].sum() for first, end in enumerate(ends)]
    )
    np.maximum.at(
        scores, text_indices, passage_scores * (passage_scores >= DECISIVE_WEIGHT)
    )
    return scores


def _sample_labels(labels: DataFrame, max_labels: int, stage: StageFn) -> StagedTable:
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("boolean")
    ).dropna()
    fraction = max_labels / max(valid_labels.count(), 1)
    sampled = valid_labels.where(
        pmod(xxhash64("doc_id"), lit(2**40)) < fraction * 2**40
    )
    return stage(sampled.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))


def _find_near_duplicates(labelled: DataFrame, stage: StageFn) -> StagedTable:
    """Find documents that share a label and an LSH band (two MinHashes) with a lower `doc_id`."""
    sketches = stage(
        map_arrow_batches(labelled.drop(ROW_KEY), _minhash_bands, "bands ARRAY<BIGINT>")
    ).rows
    bands = sketches.select("doc_id", "toxic", explode("bands").alias("band"))
    bucket_key = ["toxic", "band"]
    buckets = bands.groupBy(bucket_key).agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    members = join_staged(
        bands, stage(buckets.where("n > 1")), bucket_key, spread_by="doc_id"
    )
    return stage(members.where("doc_id > first").select("doc_id").distinct())


def _minhash_bands(batch: pa.RecordBatch) -> list:
    shingles, offsets = tokenize_alphanumeric(batch["text"]).ngrams(3)
    has_words = np.diff(offsets) > 0
    multipliers = mix(np.arange(1, 2 * _LSH_BANDS + 1, dtype=np.uint64)) | 1
    minhashes = np.stack(
        [
            np.minimum.reduceat(shingles * m, offsets[:-1][has_words])
            for m in multipliers
        ],
        1,
    )
    bands = mix(minhashes[:, :_LSH_BANDS]) + minhashes[:, _LSH_BANDS:]
    return [
        to_list_array(
            bands.reshape(-1).view(np.int64), np.cumsum([0, *has_words]) * _LSH_BANDS
        )
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_labelled_words() -> Iterator[np.ndarray]:
        for batch in split_batches(batches):
            tokens = tokenize_alphanumeric(batch["text"])
            ids_per_text = split_by_offsets(
                _word_ids(tokens).view(np.uint64), tokens.offsets
            )
            for ids, is_toxic in zip(ids_per_text, batch["toxic"].to_pylist()):
                yield (distinct(ids) << 1) | is_toxic

    for keys, counts in iter_partial_counts(iter_labelled_words()):
        toxic_counts = counts * (keys & 1).view(np.int64)
        word_ids = (keys >> 1).view(np.int64)
        yield pa.record_batch(
            {"word": word_ids, "toxic": toxic_counts, "clean": counts - toxic_counts}
        )


def _insult_confidence(
    n_toxic: int, n_clean: int, base_rate: float, prior: float
) -> float:
    """Return the posterior that a word is an insult, scaled by how reliably it predicts toxicity."""

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    a = _TOXIC_RATE_PRIOR[0] + n_toxic
    b = _TOXIC_RATE_PRIOR[1] + n_clean
    log_p_insult = math.log(prior) + log_beta(a, b) - log_beta(*_TOXIC_RATE_PRIOR)
    log_p_neutral = (
        math.log1p(-prior)
        + n_toxic * math.log(base_rate)
        + n_clean * math.log1p(-base_rate)
    )
    posterior = math.exp(log_p_insult - np.logaddexp(log_p_insult, log_p_neutral))
    return posterior * (a / (a + b) - base_rate) / (1 - base_rate)
