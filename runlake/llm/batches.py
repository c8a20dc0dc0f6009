"""Helpers for processing a partition in Arrow batches of bounded size, however large the partition is."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 1 << 20
# Added to each row's size, so that the row count of a slice stays bounded even when the texts are empty.
_ROW_OVERHEAD_BYTES = 1024


def map_batch_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    payload_column: str = "text",
) -> DataFrame:
    """Apply ``func``, which returns columns by name, to slices of about 1M bytes or elements of ``payload_column``."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch[payload_column].type)
                else pc.binary_length
            )
            cumulative_sizes = np.cumsum(
                length_func(batch[payload_column]).fill_null(0).to_numpy()
                + _ROW_OVERHEAD_BYTES
            )
            slice_starts = np.unique(
                cumulative_sizes // _SLICE_BYTES, return_index=True
            )[1]
            for start, end in pairwise([*slice_starts, batch.num_rows]):
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(start, end - start)), arrow_schema
                )

    return df.mapInArrow(process_partition, schema)


def map_adjacent_groups(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], Mapping],
    schema: str,
    key: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Apply ``func`` to many groups of adjacent rows with the same ``key`` at once, passing the group offsets.

    Groups larger than ``max_group_size`` rows are split. Unlike a grouped map, this has no per-group call overhead.
    """
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        carryover = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*carryover, batch])
            offsets = _group_start_offsets(batch[key].to_numpy(), max_group_size)
            carryover = [batch.slice(offsets[-1])]
            if offsets[-1]:
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(0, offsets[-1]), offsets), arrow_schema
                )
        for batch in carryover:
            yield pa.RecordBatch.from_pydict(
                func(batch, np.array([0, batch.num_rows])), arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def broadcast_per_worker(spark: SparkSession, obj: object) -> Broadcast:
    """Broadcast an object that each Python worker deserializes once and reuses, with its caches, across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(obj),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _group_start_offsets(keys: np.ndarray, max_group_size: int | None) -> np.ndarray:
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    if max_group_size is None:
        return starts
    index_in_group = np.arange(len(keys)) - np.repeat(
        starts, np.diff(starts, append=len(keys))
    )
    return np.flatnonzero(index_in_group % max_group_size == 0)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
