"""Vectorized tokenization of text batches, with 64-bit hashing of words and n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from entrymill.llm.batches import sizes_to_offsets

# The odd-valued constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_IS_NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# UTF-8 prefix and encoded length in bytes for the non-ASCII punctuation and symbol ranges:
# U+0080 to U+00BF, U+2000 to U+2FFF, U+3000 to U+303F and U+1F000 to U+1FFFF.
_SYMBOL_BLOCKS = ((b"\xc2", 2), (b"\xe2", 3), (b"\xe3\x80", 3), (b"\xf0\x9f", 4))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays.

    `data` holds the lowercased texts as UTF-8. Text i starts at byte `text_starts[i]` and contains
    the words in the range `offsets[i]:offsets[i + 1]`.
    """

    data: bytes
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def char_span(self, first: int, last: int) -> tuple[int, int]:
        """Return the end-exclusive code point range of words `first` to `last` in their text."""
        prefix = self.data[self.text_starts[self.text_of(first)] : self.starts[first]]
        start = len(prefix.decode())
        return start, start + len(
            self.data[self.starts[first] : self.ends[last]].decode()
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams and each text's offset into them.

        A text with at least one but fewer than n words yields a single n-gram of all its words.
        """
        words_remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.hashes)
        )
        grams = self.hashes.copy()
        for k in range(1, n):
            grams *= GOLDEN_GAMMA
            np.add(
                grams[:-k],
                self.hashes[k:],
                out=grams[:-k],
                where=words_remaining[:-k] > k,
            )
        is_ngram_start = words_remaining >= n
        is_ngram_start[self.offsets[:-1][self.counts > 0]] = True
        sizes = np.maximum(self.counts - n + 1, np.minimum(self.counts, 1))
        return mix(grams[is_ngram_start]), sizes_to_offsets(sizes)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, text_starts = pack_texts(texts)
    return _tokenize(
        data.lower(), text_starts, np.frombuffer(data.translate(_IS_NOT_SPACE), bool)
    )


def tokenize_alphanumeric(texts: pa.Array | Sequence[str]) -> TokenizedTexts:
    """Split texts into lowercased runs of letters and digits in any script."""
    data, text_starts = pack_texts(pc.utf8_lower(pa.array(texts, pa.large_string())))
    in_word = np.frombuffer(data.translate(_IS_ALPHANUMERIC), bool).copy()
    octets = np.frombuffer(data, np.uint8)
    for prefix, size in _SYMBOL_BLOCKS:
        if prefix in data:
            positions = np.flatnonzero(octets == prefix[0])
            positions = positions[octets[positions + len(prefix) - 1] == prefix[-1]]
            in_word[positions[:, None] + np.arange(size)] = False
    return _tokenize(data, text_starts, in_word)


def pack_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one padded, newline-delimited UTF-8 buffer, with their start offsets."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    return (
        b"\n".join([b"", *parts, b"\n" * 16]),
        sizes_to_offsets(len(part) + 1 for part in parts) + 1,
    )


def uint64_windows(data: bytes) -> np.ndarray:
    """Return a zero-copy view of every 8-byte sliding window as a uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Split a flat array into one slice per text."""
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def _tokenize(
    data: bytes, text_starts: np.ndarray, in_word: np.ndarray
) -> TokenizedTexts:
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    offsets = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        data, text_starts, offsets, starts, ends, _hash_spans(data, starts, ends)
    )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte steps, falling back to per-word xxHash for rare long words."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        hashes[pending] = mix(
            hashes[pending] ^ (windows[starts[pending] + offset] & mask)
        )
        pending = np.flatnonzero(lengths > offset + 8)
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes
