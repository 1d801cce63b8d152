"""A Bloom filter in plain Spark SQL that prunes unmatched rows before a join's shuffle.

The filter is a table of 64-bit words. A key's hash selects one word and four bits in it, so
building the filter takes one aggregation and probing it takes one broadcast lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Size of one filter row: a 64-bit word and its index.
_ROW_BYTES = 16

# These loads give false positive rates of about 0.5% and 17%, respectively.
_IDEAL_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16

# Offsets of the 6-bit hash fields that each select one bit in the word.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def bloom_filter_size(n_keys: int, max_bytes: int) -> int | None:
    """Return the filter's word count, or None if `max_bytes` forces too many false positives."""
    n_words = min(n_keys // _IDEAL_KEYS_PER_WORD + 1, max_bytes // _ROW_BYTES)
    return n_words if n_keys < n_words * _MAX_KEYS_PER_WORD else None


def sift(
    probe_df: DataFrame, build_df: DataFrame, on: Sequence[str], n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `probe_df` into rows whose join key may be in `build_df` and definite non-matches."""
    key_hash = xxhash64(*on)
    word_index = pmod(key_hash, lit(n_words))
    mask = _bloom_mask(key_hash)
    # Cast to the probe side's types, since equal keys of different types can hash differently.
    key_schema = probe_df.select(*on).schema.toNullable()
    keys = build_df.select(
        [col(key.name).try_cast(key.dataType).alias(key.name) for key in key_schema]
    )
    bloom = keys.groupBy(word_index.alias("word_number")).agg(
        bit_or(mask).alias("word_bits")
    )
    might_contain = (bloom["word_number"] == word_index) & (
        bloom["word_bits"].bitwiseAND(mask) == mask
    )
    broadcast_bloom = broadcast(bloom)
    return probe_df.join(broadcast_bloom, might_contain, "semi"), probe_df.join(
        broadcast_bloom, might_contain, "anti"
    )


def _bloom_mask(key_hash: Column) -> Column:
    positions = (
        shiftrightunsigned(key_hash, offset).bitwiseAND(63)
        for offset in _HASH_BIT_OFFSETS
    )
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
