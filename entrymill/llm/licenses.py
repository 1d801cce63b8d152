"""Detect license texts and notices in documents by patience alignment against templates.

The scan is a single pass with no shuffle. A vectorised prefilter finds the few windows that contain
enough of a template's words to reach the minimum coverage, and only those are aligned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, get, lit

from entrymill.llm.alignment import patience_align
from entrymill.llm.batches import distinct, map_arrow_batches
from entrymill.llm.corpus import select_texts
from entrymill.llm.license_texts import CATEGORIES, TEMPLATES, LicenseTemplate
from entrymill.llm.words import TokenizedTexts, tokenize_alphanumeric

# Maximum match length relative to the template, to allow for inserted names, dates and addresses.
MAX_LENGTH_RATIO = 1.5

_MATCHES_SCHEMA = (
    "matches ARRAY<STRUCT<license: STRING, category: STRING, coverage: DOUBLE,"
    " start: INT, end: INT>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each document's `doc_id`, `row_key`, license `matches` and most restrictive `category`.

    Each match has a `license`, `category`, `coverage` (the fraction of template words aligned), and
    `start` and `end` offsets in code points. Matches are sorted by position. Case, punctuation and
    line breaks are ignored. Overlapping matches are resolved by most aligned words, then highest
    coverage, then template order.

    Texts with no license, including null and empty ones, have no matches and a null category. Long
    texts are not truncated. Every input row produces one output row, including duplicates and rows
    with a null id. Other columns are ignored.
    """
    scanner = _LicenseScanner(templates, min_coverage)
    with_matches = map_arrow_batches(select_texts(docs), scanner.scan, _MATCHES_SCHEMA)
    matched_categories = array_intersect(lit(list(CATEGORIES)), col("matches.category"))
    return with_matches.withColumn("category", get(matched_categories, 0))


class _LicenseMatch(NamedTuple):
    n_aligned: int
    coverage: float
    template: LicenseTemplate
    first: int
    last: int


class _CompiledTemplate:
    """A template encoded as word ids from the vocabulary shared by all templates."""

    def __init__(
        self, template: LicenseTemplate, vocabulary: pd.Index, min_coverage: float
    ):
        self.template = template
        self.words = vocabulary.get_indexer(
            tokenize_alphanumeric([template.text]).hashes
        ).tolist()
        self.key = set(
            vocabulary.get_indexer(
                tokenize_alphanumeric([template.key]).hashes
            ).tolist()
        )
        if not self.words or not self.key <= set(self.words):
            raise ValueError(
                f"The template of {template.license} lacks words or its key words"
            )
        self.uses = np.bincount(self.words, minlength=len(vocabulary))
        self.needed = max(math.ceil(round(min_coverage * len(self.words), 9)), 1)
        self.reach = int(MAX_LENGTH_RATIO * len(self.words))

    def find(
        self, words: TokenizedTexts, word_ids: np.ndarray, known_positions: np.ndarray
    ) -> Iterator[_LicenseMatch]:
        """Yield this template's matches in `words`.

        `word_ids` holds each word's vocabulary id, and `known_positions` indexes the words that
        are in the vocabulary.
        """
        hit_positions = known_positions[self.uses[word_ids[known_positions]] > 0]
        window_ends = hit_positions[self.needed - 1 :]
        window_starts = hit_positions[: len(window_ends)]
        next_start = 0
        for start in window_starts[window_ends - window_starts < self.reach].tolist():
            if start >= next_start:
                end = min(start + self.reach, words.offsets[words.text_of(start) + 1])
                if match := self._align(word_ids[start:end], start):
                    next_start = match.last + 1 if match.coverage == 1 else next_start
                    yield match

    def _align(self, window: np.ndarray, start: int) -> _LicenseMatch | None:
        word_counts = np.bincount(window[window >= 0], minlength=len(self.uses))
        if np.minimum(word_counts, self.uses).sum() < self.needed:
            return None
        # If the license text repeats back to back, only a template-length window has unique words.
        window_sizes = len(self.words), len(window)
        pairs = max(
            (patience_align(self.words, window[:n].tolist()) for n in window_sizes),
            key=len,
        )
        if len(pairs) < self.needed or not self.key <= {
            self.words[i] for i, _ in pairs
        }:
            return None
        span = start + pairs[0][1], start + pairs[-1][1]
        return _LicenseMatch(
            len(pairs), len(pairs) / len(self.words), self.template, *span
        )


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._vocabulary = pd.Index(
            distinct(tokenize_alphanumeric([t.text for t in templates]).hashes)
        )
        self._patterns = [
            _CompiledTemplate(t, self._vocabulary, min_coverage) for t in templates
        ]

    def scan(self, batch: pa.RecordBatch) -> list:
        words = tokenize_alphanumeric(batch["text"])
        word_ids = self._vocabulary.get_indexer(words.hashes)
        known_positions = np.flatnonzero(word_ids >= 0)
        in_batch = (
            np.bincount(word_ids[known_positions], minlength=len(self._vocabulary)) > 0
        )
        eligible_patterns = (
            pattern for pattern in self._patterns if in_batch[list(pattern.key)].all()
        )
        candidates = [
            match
            for pattern in eligible_patterns
            for match in pattern.find(words, word_ids, known_positions)
        ]

        is_matched = np.zeros(len(word_ids), bool)
        matches: list[list[tuple]] = [[] for _ in range(len(batch))]
        candidates.sort(key=lambda match: (-match.n_aligned, -match.coverage))
        for _, coverage, template, first, last in candidates:
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                match_fields = template.license, template.category, coverage
                matches[words.text_of(first)].append(
                    (*match_fields, *words.char_span(first, last))
                )
        return [
            [sorted(doc_matches, key=lambda match: match[3]) for doc_matches in matches]
        ]
