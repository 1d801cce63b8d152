"""Byte-level BPE codec with exact splicing of separately encoded parts of a text."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Final UTF-8 bytes of the non-ASCII whitespace characters.
_WHITESPACE_LAST_BYTES = (*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)
_IS_NON_SPACE_LAST_BYTE = np.array(
    [byte > 0x20 and byte not in _WHITESPACE_LAST_BYTES for byte in range(256)]
)
_IS_SPACE = np.array([byte in b" \t\n\r" for byte in range(256)])

# tiktoken's regex engine overflows its stack on a run of about a million whitespace characters.
_FAST_ENCODER_BYTES = 2**19
_INITIAL_MARGIN = 8


def load_vocabulary(tokenizer_json: str) -> tuple[str, tiktoken.Encoding, pa.Array]:
    """Build the `Codec` constructor arguments from a `tokenizers` byte-level BPE JSON definition.

    Raises ValueError if the tokenizer uses features that are incompatible with splicing.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    is_unsupported = (
        model["type"] != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
        or any(text.split() != [text] for text in special_tokens)
    )
    if is_unsupported:
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError("The ids of merged tokens must follow the order of the merges")

    # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    id_to_token = {n: token for token, n in ranks.items()} | {
        n: t.encode() for t, n in special_tokens.items()
    }
    tokens = pa.array(
        [id_to_token.get(n, b"") for n in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )
    encoder = tiktoken.Encoding(
        "byte_bpe",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return tokenizer_json, encoder, tokens


class Codec:
    """Encoder and decoder that matches the `tokenizers` library, without truncation or padding."""

    def __init__(
        self, tokenizer_json: str, encoder: tiktoken.Encoding, tokens: pa.Array
    ):
        self._definition = tokenizer_json
        self._encoder = encoder
        self._tokens = tokens
        self._sizes = pc.binary_length(tokens).to_numpy()
        self.id_type = np.min_scalar_type(len(tokens))

    def encode(self, data: bytes) -> np.ndarray:
        """Encode UTF-8 bytes to token ids, recognizing special tokens in the text."""
        text = data.decode()
        if len(data) > _FAST_ENCODER_BYTES:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            return np.array(encoding.ids, self.id_type)
        return self._encoder.encode_to_numpy(text, allowed_special="all").astype(
            self.id_type
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        return [data.decode(errors="replace") for data in self.spell(ids).to_pylist()]

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to raw bytes, skipping nulls and unknown ids."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        token_bytes = self._tokens.take(pc.if_else(in_vocab, flat_ids, None)).fill_null(
            b""
        )
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        token_lists = pa.LargeListArray.from_arrays(offsets, token_bytes)
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary()))

    def splice(self, data: bytes, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Combine the ids of separately encoded consecutive parts into the ids of the whole text.

        Tokens around each part boundary are re-encoded in a window that doubles until the old and
        new ids match on both sides up to the start of a word. No token or pre-tokenization rule
        crosses the start of a word, so this guarantees an exact result.
        """
        ids = np.concatenate(parts)
        byte_values = np.frombuffer(data + b" ", np.uint8)
        starts = np.concatenate([[0], np.cumsum(self._sizes[ids])])
        is_word_start = (
            _IS_SPACE[byte_values[starts]]
            & _IS_NON_SPACE_LAST_BYTE[byte_values[starts - 1]]
        )
        is_word_start[[0, -1]] = True
        char_boundaries = np.flatnonzero((byte_values[starts] & 0xC0) != 0x80)

        spliced, cursor = [], 0
        for boundary in np.cumsum([len(part) for part in parts[:-1]]).tolist():
            margin = _INITIAL_MARGIN
            center = char_boundaries.searchsorted(boundary)
            while cursor < boundary:
                low = max(char_boundaries[max(center - margin, 0)], cursor)
                high = char_boundaries[min(center + margin, len(char_boundaries) - 1)]
                old = ids[low:high]
                new = self.encode(data[starts[low] : starts[high]])
                prefix_end = min(low + _common_prefix_length(old, new), boundary)
                suffix_start = max(
                    high - _common_prefix_length(old[::-1], new[::-1]), boundary
                )
                resync_points = suffix_start + np.flatnonzero(
                    is_word_start[suffix_start : high + 1]
                )
                if len(resync_points) and is_word_start[low : prefix_end + 1].any():
                    spliced += [
                        ids[cursor:low],
                        new[: len(new) - (high - resync_points[0])],
                    ]
                    cursor = resync_points[0]
                margin *= 2
        return np.concatenate([*spliced, ids[cursor:]])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:size] != right[:size])
    return mismatches[0] if len(mismatches) else size
