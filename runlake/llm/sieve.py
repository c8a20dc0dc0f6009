"""A blocked Bloom filter built from DataFrame functions, to filter out most non-matching rows before a join shuffle.

The filter has a fixed maximum size, so it can always be broadcast. Its false positive rate is 4% at 15 million
hashes and rises beyond that, which slows the join but never drops a match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.operators.joins import can_broadcast, null_safe_join

_BLOOM_FILTER_WORDS = 1 << 21
_BITS_PER_HASH = 3


def bloom_filter_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    row_bytes: Column | int,
    how: str,
) -> DataFrame:
    """Run a null-safe inner, left, left semi or left anti join, shuffling as little of the large ``df`` as possible.

    A small lookup, measured at ``row_bytes`` per row, is broadcast. Otherwise a Bloom filter is built from it, and
    only the rows that pass are shuffled. Adaptive query execution splits any partition skewed by a hot key.
    """
    if can_broadcast(lookup_df, row_bytes):
        return null_safe_join(df, F.broadcast(lookup_df), join_keys, how)
    key_hash = F.xxhash64(*join_keys)
    probed_df = probe_bloom_filter(
        df, build_bloom_filter(lookup_df, key_hash), key_hash
    )
    joined_df = null_safe_join(probed_df.filter("passes"), lookup_df, join_keys, how)
    if how in ("left", "left_anti"):
        joined_df = joined_df.unionByName(
            probed_df.filter("NOT passes"), allowMissingColumns=True
        )
    return joined_df.drop("passes")


def build_bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from the rows' 64-bit hashes, as at most ``_BLOOM_FILTER_WORDS`` rows of two longs."""
    return df.groupBy(F.pmod(key_hash, _BLOOM_FILTER_WORDS).alias("slot")).agg(
        F.bit_or(_bit_mask(key_hash)).alias("bits")
    )


def probe_bloom_filter(
    df: DataFrame, bloom_filter_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Add ``passes``, which is true for every hash in the Bloom filter and for occasional false positives."""
    joined_df = df.join(
        F.broadcast(bloom_filter_df),
        F.pmod(key_hash, _BLOOM_FILTER_WORDS) == F.col("slot"),
        "left",
    )
    might_contain = F.bitwise_not("bits").bitwiseAND(_bit_mask(key_hash)).eqNullSafe(0)
    return joined_df.withColumn("passes", might_contain).drop("slot", "bits")


def _bit_mask(key_hash: Column) -> Column:
    mask = F.lit(0)
    for i in range(_BITS_PER_HASH):
        bit_index = F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return mask
