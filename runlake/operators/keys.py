"""Helpers for deduplicating by key, validating ids and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ERROR_EXAMPLES = 5


class KeyViolationError(ValueError):
    """Raised when a write would produce a null or duplicate id. Nothing is published."""


def keep_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, keeping the last row per key according to ``order_by``.

    This uses an aggregation, so each task shuffles at most one row per key regardless of the number of duplicates.
    """
    value_columns = [column for column in df.columns if column not in key]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*key).agg(last_row.alias("_last")).select(*key, "_last.*")


def require_unique_ids(df: DataFrame) -> None:
    """Raise ``KeyViolationError`` if any id is null or duplicated."""
    counts_df = df.groupBy("id").count()
    violations = counts_df.filter(F.col("id").isNull() | (F.col("count") > 1)).take(
        _MAX_ERROR_EXAMPLES
    )
    if violations:
        raise KeyViolationError(
            f"Null or repeated ids, such as {[row.id for row in violations]}"
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
