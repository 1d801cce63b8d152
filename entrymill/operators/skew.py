"""A lookup join that salts hot keys to mitigate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from entrymill.session import get_parallelism

HOT_KEY_SHARE = 0.005

_SALT_COLUMN = "_salt"


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key; `how` is left, inner, semi or anti.

    A frequent-items sketch finds up to 200 keys that may account for more than `HOT_KEY_SHARE` of
    the rows. Their rows are salted by the `spread_by` column, and only their lookup rows are
    replicated per salt. If `df` is expensive to compute, pass a DataFrame with a similar key
    distribution as `keys_like` to sketch that instead.
    """
    key_hash = xxhash64(*join_keys)
    key_hashes_df = (df if keys_like is None else keys_like).select(
        key_hash.alias("key")
    )
    (hot_keys,) = key_hashes_df.freqItems(["key"], HOT_KEY_SHARE).first()
    n_salts = when(key_hash.isin(hot_keys), get_parallelism(df.sparkSession)).otherwise(
        1
    )
    salted_df = df.withColumn(_SALT_COLUMN, pmod(F.hash(spread_by), n_salts))
    # Cast the join keys, since equal values only hash the same if their types match.
    cast_lookup_df = lookup_df.withColumns(
        {name: col(name).try_cast(df.schema[name].dataType) for name in join_keys}
    )
    replicated_df = cast_lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )
