"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using only DataFrame functions.

Range partitioning estimates its boundaries from a row sample, which causes skew when row sizes vary widely. This
module probes candidate boundaries instead: each partition counts its exact bytes between the probes, and probes
are added wherever a boundary is still out of tolerance. Probing reads only keys and sizes. Full rows are shuffled once.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.session import reliable_checkpoint, get_shuffle_partitions

SortKey = tuple[int, ...]

_MIN_LONG = -(2**63)
# These limit the size of the histogram collected on the driver and of the boundary list sent to each task.
_MAX_RANGES = 32_768
_PROBES_PER_PASS = 131_072
_PROBES_PER_SPLITTER = 32
_RANGE_BYTES = 256 << 20


class _Boundary(NamedTuple):
    """Cumulative byte and row counts below ``key``. The key is None for the boundary above all rows."""

    key: SortKey | None
    bytes: int
    rows: int


class _Bucket(NamedTuple):
    """A histogram bucket between two boundaries, with the minimum and maximum of each sort key column."""

    start: _Boundary
    end: _Boundary
    least: SortKey
    greatest: SortKey

    def nearest(self, target_bytes: float) -> _Boundary:
        return (
            self.start
            if target_bytes - self.start.bytes <= self.end.bytes - target_bytes
            else self.end
        )

    def probes(self, num_probes: int) -> set[SortKey]:
        """Return keys evenly spaced over the first key column that varies. At least one of them splits the bucket."""
        key_index = next(
            i
            for i, (low, high) in enumerate(zip(self.least, self.greatest))
            if low != high
        )
        low = self.least[key_index]
        high = self.greatest[key_index]
        padding = (_MIN_LONG,) * (len(self.least) - key_index - 1)
        return {
            (
                *self.least[:key_index],
                high - (high - low) * step // num_probes,
                *padding,
            )
            for step in range(num_probes)
        }


def write_shards(rows: DataFrame, folder: str, shards: int, **shard_options) -> None:
    """Write the result of ``assign_shards`` to a new Parquet folder, with one ``shard=<n>`` partition per non-empty shard."""
    sharded_df = assign_shards(rows, shards, **shard_options)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def assign_shards(
    rows: DataFrame,
    shards: int,
    *,
    key: Sequence[Column],
    size: Column,
    tolerance: float = 0.001,
) -> DataFrame:
    """Sort ``rows`` by ``key`` and split them into ``shards`` of equal total ``size``, adding ``shard`` and ``slot``.

    ``key`` is a list of integer expressions; put a hash first to randomize the row order. Shards and the slots in
    each shard are zero-based. Each boundary is within ``tolerance`` times the shard size of its ideal position, or
    else at the nearest key change. Rows that share the first key column are co-located unless that would exceed
    the tolerance. A large shard is sorted as several ranges, so there may be more tasks than shards.

    Rows with the same full key, such as duplicates, share a shard and get adjacent slots. Nulls in the key sort
    first, and a null or negative size counts as 0. A row larger than a shard is never split, so adjacent shards may be
    empty. Existing ``shard`` and ``slot`` columns are replaced and all others are kept. Empty input gives empty output.
    """
    if not 1 <= shards <= _MAX_RANGES:
        raise ValueError(f"shards must be from 1 to {_MAX_RANGES}, not {shards}")
    sort_key = F.array(
        *(F.coalesce(key_col.cast("long"), F.lit(_MIN_LONG)) for key_col in key)
    ).alias("key")
    key_sizes_df = reliable_checkpoint(
        rows.select(sort_key, F.greatest(size.cast("long"), F.lit(0)).alias("bytes"))
    )
    buckets = _compute_histogram(key_sizes_df, [], len(key))
    total_bytes = buckets[0].end.bytes if buckets else 0

    num_tasks = max(
        get_shuffle_partitions(rows.sparkSession), total_bytes / _RANGE_BYTES
    )
    ranges_per_shard = min(math.ceil(num_tasks / shards), _MAX_RANGES // shards)
    num_ranges = shards * ranges_per_shard
    target_offsets = (
        [total_bytes * i / num_ranges for i in range(1, num_ranges)]
        if total_bytes
        else []
    )
    tolerance_bytes = total_bytes * min(tolerance / shards, 0.1 / num_ranges)
    splitters = _refine_boundaries(
        key_sizes_df, buckets, target_offsets, tolerance_bytes
    )

    row_offsets = [0, *(splitter.rows for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    keyed_df = rows.select(sort_key, F.struct("*").alias("row"))
    bucketed_df = _with_bucket(
        keyed_df, [splitter.key for splitter in splitters if splitter.key]
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy(
            *(F.col("key")[i] for i in range(len(key)))
        )
    )
    return bucketed_df.repartitionById(num_ranges, "bucket").select(
        *(
            F.col("row")[name].alias(name)
            for name in rows.columns
            if name.lower() not in ("shard", "slot")
        ),
        F.floor(F.col("bucket") / ranges_per_shard).cast("int").alias("shard"),
        (
            F.get(_array_literal(slot_offsets, "array<long>"), "bucket")
            + row_number
            - 1
        ).alias("slot"),
    )


def _refine_boundaries(
    key_sizes_df: DataFrame,
    buckets: list[_Bucket],
    target_offsets: list[float],
    tolerance_bytes: float,
) -> list[_Boundary]:
    """Find a boundary for each target byte offset, within ``tolerance_bytes`` where the keys allow."""
    while True:
        end_offsets = [bucket.end.bytes for bucket in buckets]
        target_buckets = [
            buckets[bisect_left(end_offsets, target)] for target in target_offsets
        ]
        splitters = [
            bucket.nearest(target)
            for bucket, target in zip(target_buckets, target_offsets)
        ]
        unresolved_counts = Counter(
            bucket
            for bucket, splitter, target in zip(
                target_buckets, splitters, target_offsets
            )
            if abs(splitter.bytes - target) > tolerance_bytes
            and bucket.least != bucket.greatest
        )
        if not unresolved_counts:
            return splitters
        probes = {
            boundary.key
            for bucket in target_buckets
            for boundary in (bucket.start, bucket.end)
            if boundary.key
        }
        probes_per_splitter = min(
            _PROBES_PER_SPLITTER, _PROBES_PER_PASS // unresolved_counts.total()
        )
        for bucket, count in unresolved_counts.items():
            probes |= bucket.probes(count * probes_per_splitter)
        buckets = _compute_histogram(
            key_sizes_df, sorted(probes), len(target_buckets[0].least)
        )


def _compute_histogram(
    key_sizes_df: DataFrame, probes: list[SortKey], num_key_cols: int
) -> list[_Bucket]:
    """Return the non-empty buckets between the probes, in key order. Each task emits at most one row per bucket."""
    key_cols = [F.col("key")[i] for i in range(num_key_cols)]
    key_mins = F.array(*map(F.min, key_cols))
    key_maxes = F.array(*map(F.max, key_cols))
    histogram_df = (
        _with_bucket(key_sizes_df, probes)
        .groupBy("bucket")
        .agg(F.sum("bytes"), F.count("*"), key_mins, key_maxes)
    )
    boundary_keys = [(_MIN_LONG,) * num_key_cols, *probes, None]
    buckets = []
    end = _Boundary(None, 0, 0)
    for bucket_id, num_bytes, num_rows, low, high in sorted(histogram_df.collect()):
        start = end._replace(key=boundary_keys[bucket_id])
        end = _Boundary(
            boundary_keys[bucket_id + 1], start.bytes + num_bytes, start.rows + num_rows
        )
        buckets.append(_Bucket(start, end, tuple(low), tuple(high)))
    return buckets


def _with_bucket(rows: DataFrame, boundaries: list[SortKey]) -> DataFrame:
    """Add ``bucket``, the number of boundaries at or below ``key``, using a binary search in generated code."""
    rows = rows.withColumn("bucket", F.lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        midpoints = _array_literal(
            boundaries[(1 << level) - 1 :: 2 << level], "array<array<long>>"
        )
        is_above = F.when(F.get(midpoints, "bucket") <= F.col("key"), 1).otherwise(0)
        rows = rows.withColumn("bucket", F.col("bucket") * 2 + is_above)
    return rows


def _array_literal(values: list, data_type: str) -> Column:
    """Encode a large list as a single literal, which the optimizer constant-folds once."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
