"""Helpers for inspecting row distribution across files and partitions."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F


def count_rows_per_file(warehouse, entity):
    """Return the row count of each file in the latest snapshot."""
    latest_snapshot = max(
        Path(warehouse.table(entity).versions.folder).glob("*-snapshot")
    )
    return [
        pq.read_metadata(file).num_rows for file in latest_snapshot.glob("*.parquet")
    ]


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
