"""Window functions for groups that are too large for one task.

A standard window sorts an entire group in one task. This module range-partitions the rows into blocks of
roughly equal size, regardless of group boundaries: a hot group spans many blocks, and a block can hold many
small groups. The window is evaluated within each block. Only the first and last group of a block can extend
into other blocks, so two summary rows per block provide all the state the other blocks need. The result is exact.

As in any range partitioning, the bounds are chosen by sampling the keys. Sampling only affects partition
balance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from runlake.operators.joins import null_safe_join, key_hash_in
from runlake.session import get_hot_key_threshold

# Limits the number of range bounds and block summaries, both of which are sent to every task.
_MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 16
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed over a range of rows by merging the partial results of its subranges."""

    value: Column
    in_order: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    unordered: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Build an aggregate for the sum of the values, which is 0 for an empty frame."""
    return MergeableAggregate(
        value,
        in_order=F.sum,
        combine=lambda carry_in, local: F.coalesce(carry_in, F.lit(0))
        + F.coalesce(local, F.lit(0)),
        unordered=lambda values, _: F.sum(values),
    )


def greatest(value: Column) -> MergeableAggregate:
    """Build an aggregate for the maximum non-null value."""
    return MergeableAggregate(
        value,
        in_order=F.max,
        combine=F.greatest,
        unordered=lambda values, _: F.max(values),
    )


def last_non_null(value: Column) -> MergeableAggregate:
    """Build an aggregate for the last non-null value. With a struct value over the preceding rows, this is ``lag``."""
    return MergeableAggregate(
        value,
        in_order=lambda values: F.last(values, ignorenulls=True),
        combine=lambda carry_in, local: F.coalesce(local, carry_in),
        unordered=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window columns over ordered groups. Create it with ``in_order``, add columns, then read ``rows``.

    ``is_cut`` is true for groups that contain a range bound. Only those groups can span multiple blocks.
    """

    blocked: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: Column
    blocks: int

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(_BLOCK_COLUMN)

    def before(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add each running aggregate over the group's preceding rows, excluding the current row."""
        return self._fold(
            aggregates,
            self._within().rowsBetween(Window.unboundedPreceding, -1),
            self._earlier(),
        )

    def through(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add each running aggregate over the group's preceding rows and the current row."""
        return self._fold(
            aggregates,
            self._within().rowsBetween(Window.unboundedPreceding, 0),
            self._earlier(),
        )

    def numbered(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within the group."""
        return self.through(**{name: total(F.lit(1))})

    def sized(self, name: str) -> OrderedGroups:
        """Add the group's row count."""
        group_size = F.count("*").over(Window.partitionBy(_BLOCK_COLUMN, *self.group))
        if self.blocks == 1:
            return replace(self, blocked=self.blocked.withColumn(name, group_size))
        other_blocks_count = F.sum("count").over(
            Window.partitionBy(*self.group)
        ) - F.col("count")
        counts_df = self._block_ends().groupBy(_BLOCK_COLUMN, *self.group).count()
        group_size += F.coalesce(_carry_in_value(name), F.lit(0))
        return self._with_carried(
            counts_df, {name: other_blocks_count}, {name: group_size}
        )

    def recent(self, name: str, column: str, num_rows: int) -> OrderedGroups:
        """Add an array of ``column`` values from up to ``num_rows`` preceding rows. ``column`` must have no nulls."""
        local_values = F.collect_list(column).over(
            self._within().rowsBetween(-num_rows, -1)
        )
        if self.blocks == 1:
            return replace(self, blocked=self.blocked.withColumn(name, local_values))

        def take_last_n(values: Column) -> Column:
            return F.reverse(F.slice(F.reverse(values), 1, num_rows))

        desc_window = Window.partitionBy(_BLOCK_COLUMN, *self.group).orderBy(
            *map(F.desc, self.order)
        )
        sorted_entries = F.sort_array(
            F.collect_list(F.struct(*self.order, F.col(column).alias("_value")))
        )
        tails_df = (
            self._block_ends()
            .withColumn("_from_end", F.row_number().over(desc_window))
            .filter(F.col("_from_end") <= num_rows)
            .groupBy(_BLOCK_COLUMN, *self.group)
            .agg(sorted_entries["_value"].alias("_tail"))
        )
        carry_in = take_last_n(
            F.flatten(
                F.collect_list("_tail").over(self._earlier().rowsBetween(-num_rows, -1))
            )
        )
        merged_values = take_last_n(
            F.concat(F.coalesce(_carry_in_value(name), F.array()), local_values)
        )
        values = F.when(F.size(local_values) == num_rows, local_values).otherwise(
            merged_values
        )
        return self._with_carried(tails_df, {name: carry_in}, {name: values})

    def one_block_per_partition(self) -> OrderedGroups:
        """Repartition block n to partition n. Columns added next need no further shuffle and give sorted output."""
        return replace(
            self, blocked=self.blocked.repartitionById(self.blocks, _BLOCK_COLUMN)
        )

    def _fold(
        self,
        aggregates: dict[str, MergeableAggregate],
        local_window: WindowSpec,
        carry_window: WindowSpec,
    ) -> OrderedGroups:
        def merge_aggregates(
            get_carry_in: Callable[[str], Column],
        ) -> dict[str, Column]:
            return {
                name: agg.combine(
                    get_carry_in(name), agg.in_order(agg.value).over(local_window)
                )
                for name, agg in aggregates.items()
            }

        if self.blocks == 1:
            return replace(
                self,
                blocked=self.blocked.withColumns(
                    merge_aggregates(lambda _: F.lit(None))
                ),
            )
        sort_key = F.struct(*self.order)
        summaries_df = (
            self._block_ends()
            .groupBy(_BLOCK_COLUMN, *self.group)
            .agg(
                *(
                    agg.unordered(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_ins = {
            name: agg.in_order(F.col(name)).over(carry_window)
            for name, agg in aggregates.items()
        }
        return self._with_carried(
            summaries_df, carry_ins, merge_aggregates(_carry_in_value)
        )

    def _with_carried(
        self,
        summaries_df: DataFrame,
        carry_ins: dict[str, Column],
        columns: dict[str, Column],
    ) -> OrderedGroups:
        """Broadcast-join the carry-in values to each block, then add ``columns``.

        The values are computed from ``summaries_df``, which has at most ``2 * _MAX_BLOCKS`` rows.
        """
        carry_in_df = summaries_df.select(
            _BLOCK_COLUMN,
            *self.group,
            F.struct(*(v.alias(name) for name, v in carry_ins.items())).alias(
                "_carried"
            ),
        )
        joined_df = null_safe_join(
            self.blocked, F.broadcast(carry_in_df), [_BLOCK_COLUMN, *self.group], "left"
        )
        return replace(self, blocked=joined_df.withColumns(columns).drop("_carried"))

    def _within(self) -> WindowSpec:
        return Window.partitionBy(_BLOCK_COLUMN, *self.group).orderBy(*self.order)

    def _earlier(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.group)
            .orderBy(_BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _block_ends(self) -> DataFrame:
        return self.blocked.filter(self.is_cut)


def in_order(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    spread: bool = True,
) -> OrderedGroups:
    """Prepare windows partitioned by ``group_by`` and sorted by ``order_by``, ascending with nulls first.

    ``order_by`` must uniquely identify the rows within a group. ``df`` is scanned more than once, so checkpoint
    it first if it is expensive to compute. With ``spread``, even a small ungrouped input is split to use all cores.
    """
    key = [*group_by, *order_by]
    bounds = _sample_range_bounds(df, key, group_by, spread)
    blocked_df = _with_block_id(df, key, [bound.key for bound in bounds])
    is_boundary_group = (
        key_hash_in(group_by, {bound.group_hash for bound in bounds})
        if group_by
        else F.lit(True)
    )
    return OrderedGroups(
        blocked_df, tuple(group_by), tuple(order_by), is_boundary_group, len(bounds) + 1
    )


def _sample_range_bounds(
    df: DataFrame, key: Sequence[str], group_by: Sequence[str], spread: bool
) -> list[Row]:
    """Sample fewer than ``_MAX_BLOCKS`` sorted, evenly spaced keys, each as a JSON string with its group hash."""
    spark, row_count = df.sparkSession, df.count()
    # Grouped input is already distributed across cores. Ungrouped input has to be split to run in parallel.
    min_blocks = 1 if group_by or not spread else spark.sparkContext.defaultParallelism
    num_blocks = min(
        max(math.ceil(row_count / get_hot_key_threshold(spark)), min_blocks),
        row_count,
        _MAX_BLOCKS,
    )
    if num_blocks <= 1:
        return []

    def serialize_bound(bound: Column) -> Column:
        group_hash = (
            F.xxhash64(*(bound[column] for column in group_by))
            if group_by
            else F.lit(0)
        )
        return F.struct(
            F.to_json(bound, _JSON_TIMESTAMP_OPTIONS).alias("key"),
            group_hash.alias("group_hash"),
        )

    sample_df = df.select(*key).sample(
        fraction=min(1.0, num_blocks * _SAMPLES_PER_BLOCK / row_count), seed=0
    )
    sorted_keys_df = sample_df.agg(
        F.sort_array(F.collect_list(F.struct(*key))).alias("keys")
    )
    stride = F.floor(F.size("keys") / num_blocks) + 1
    bounds = F.filter("keys", lambda _, index: (index + 1) % stride == 0)
    return sorted_keys_df.select(F.transform(bounds, serialize_bound)).first()[0]


def _with_block_id(
    df: DataFrame, key: Sequence[str], bounds: Sequence[str]
) -> DataFrame:
    """Add the block id (the number of bounds below the row's key) by binary search, with one projection per level.

    The bounds are literals, so block assignment is deterministic across stages and task retries.
    """
    bounds_type = ArrayType(df.select(*key).schema)
    df = df.withColumn(_BLOCK_COLUMN, F.lit(0))
    for level in reversed(range(len(bounds).bit_length())):
        stride = 1 << level
        pivots = F.from_json(
            F.lit(f"[{','.join(bounds[stride - 1 :: 2 * stride])}]"),
            bounds_type,
            _JSON_TIMESTAMP_OPTIONS,
        )
        is_above_pivot = F.when(
            F.get(pivots, _BLOCK_COLUMN) < F.struct(*key), 1
        ).otherwise(0)
        df = df.withColumn(_BLOCK_COLUMN, F.col(_BLOCK_COLUMN) * 2 + is_above_pivot)
    return df


def _carry_in_value(name: str) -> Column:
    return F.col("_carried")[name]
