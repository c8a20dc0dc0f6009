"""Joins for skewed keys and for inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.session import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

# Caps both the number of salted keys and the salts per key. Adaptive query execution handles any remaining skew.
_MAX_SALTS = 1024
_SAMPLES_PER_HOT_KEY = 100
# At 8 bytes per hash, this is 32 MB before Spark builds its hash table.
_MOST_BROADCAST_KEYS = 4_000_000
# Per-row overhead in a broadcast hash table, excluding the values.
_BYTES_PER_ENTRY = 48


class SaltedRows:
    """The skewed side of a salted join, for joining to lookup tables that have few rows per key.

    Rows with a hot key (including null) are salted with the hash of ``spread_by``, and the lookup rows for
    those keys are replicated once per salt. Neither side has to be small. If there are no hot keys, a regular
    join is used. Hot keys are detected in one pass over the key columns of ``rows``, or of ``keys_from``, an
    optional DataFrame that has the same keys and is cheaper to scan. The choice of hot keys only affects
    partition balance, never the result.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        spread_by: str,
        keys_from: DataFrame | None = None,
    ) -> None:
        self._rows = rows
        self._key = list(key)
        self._spread_by = spread_by
        self._hot_hashes = _sample_hot_key_hashes(
            rows if keys_from is None else keys_from, key
        )

    def join(
        self, lookup_df: DataFrame, how: str = "left", *, nulls_match: bool = False
    ) -> DataFrame:
        df, join_key = self._rows, self._key
        if self._hot_hashes:
            num_salts = min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
            is_hot_key = key_hash_in(join_key, self._hot_hashes)
            df = df.withColumn(
                "_salt",
                F.when(
                    is_hot_key, F.pmod(F.hash(self._spread_by), num_salts)
                ).otherwise(0),
            )
            lookup_df = lookup_df.withColumn(
                "_salt",
                F.explode(
                    F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
                ),
            )
            join_key = [*join_key, "_salt"]
        joined_df = (
            null_safe_join(df, lookup_df, join_key, how)
            if nulls_match
            else df.join(lookup_df, join_key, how)
        )
        return joined_df.drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a single lookup table, salting hot keys with ``SaltedRows``."""
    salted_rows = SaltedRows(rows, key, spread_by=spread_by, keys_from=keys_from)
    return salted_rows.join(lookup_df, how, nulls_match=nulls_match)


def adaptive_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    row_bytes: Column | int,
    spread_by: str,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table, using a broadcast join if it is small enough and ``salted_join`` otherwise.

    ``row_bytes`` is the size of the values in one row of ``lookup_df``. The size check scans ``lookup_df``,
    so checkpoint it first if it is expensive to compute.
    """
    if not can_broadcast(lookup_df, row_bytes):
        return salted_join(
            rows, lookup_df, key, spread_by=spread_by, how=how, nulls_match=nulls_match
        )
    lookup_df = F.broadcast(lookup_df)
    return (
        null_safe_join(rows, lookup_df, key, how)
        if nulls_match
        else rows.join(lookup_df, list(key), how)
    )


def can_broadcast(lookup_df: DataFrame, row_bytes: Column | int) -> bool:
    """Check whether ``lookup_df`` fits the broadcast threshold, at ``row_bytes`` per row plus hash table overhead."""
    size_bytes = (
        lookup_df.agg(F.sum(F.lit(row_bytes).cast("long") + _BYTES_PER_ENTRY)).first()[
            0
        ]
        or 0
    )
    return size_bytes <= get_broadcast_threshold(lookup_df.sparkSession)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality, so null keys match each other."""
    aliases = {column: f"_right_{column}" for column in key}
    join_conditions = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, *columns: str) -> DataFrame:
    """Prefilter a large table to the rows that may match ``keys_df``, to reduce the shuffle in a later join.

    The keys are counted first. If there are few enough, their hashes are broadcast to filter the scan;
    otherwise the table is returned unfiltered. Either way, the caller's join determines the exact matches.
    The key ``columns`` must have the same types on both sides.
    """
    if keys_df.count() > _MOST_BROADCAST_KEYS:
        return table
    hashes_df = keys_df.select(F.xxhash64(*columns).alias("_key_hash"))
    return table.join(
        F.broadcast(hashes_df), F.xxhash64(*columns) == F.col("_key_hash"), "left_semi"
    )


def key_hash_in(key: Sequence[str], hashes: Collection[int]) -> Column:
    """Check whether the key's ``xxhash64`` is in ``hashes``. Unlike ``isin``, this avoids a JVM call per value."""
    columns = ", ".join(f"`{column}`" for column in key)
    return (
        F.expr(f"xxhash64({columns}) IN ({', '.join(map(str, sorted(hashes)))})")
        if hashes
        else F.lit(False)
    )


def _sample_hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent keys that are estimated, from a sample, to reach the hot key threshold."""
    threshold = get_hot_key_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    counts_df = (
        rows.select(*key)
        .sample(fraction=fraction, seed=0)
        .groupBy(F.xxhash64(*key).alias("hash"))
        .count()
    )
    hot_keys = (
        counts_df.filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_SALTS)
    )
    return [row.hash for row in hot_keys]
