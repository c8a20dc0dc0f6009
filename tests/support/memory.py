"""Helpers for measuring the memory usage of a task's Python code."""

import gc
import tracemalloc

import pyarrow as pa


def measure_peak_bytes_per_row(map_batches, table):
    """Return the peak bytes per row that ``map_batches`` allocates to process ``table``, excluding the input."""
    # Warm up first so that lazy imports are excluded from the measurement.
    list(map_batches(iter(table.to_batches())))
    gc.collect()
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        peak_arrow_bytes = max(
            pa.total_allocated_bytes()
            for _ in map_batches(iter(table.to_batches(1000)))
        )
        return (
            tracemalloc.get_traced_memory()[1] + peak_arrow_bytes - baseline_arrow_bytes
        ) / len(table)
    finally:
        tracemalloc.stop()
