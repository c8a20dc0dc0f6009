"""Batch and streaming file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runlake.storage import files

# Spark's minimum file split size per task.
_MIN_SPLIT_BYTES = 4 << 20
# Approximate micro-batch size per core, so that a large backlog is committed incrementally.
_BATCH_BYTES_PER_CORE = 512 << 20


def read_files(
    spark: SparkSession,
    location: str,
    file_format: str,
    schema: StructType | str | None = None,
    *,
    spread_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a file or directory.

    Pass ``spread_by`` when per-row processing is expensive. Input that is too small to use all cores
    is then repartitioned by that column; larger input is never shuffled.
    """
    df = spark.read.load(location, file_format, schema, **options)
    if spread_by is None:
        return df
    # Spark has already listed the files, so take their size from the plan statistics to avoid a second listing.
    return _repartition_if_small(
        df, df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes(), spread_by
    )


def stream_files(
    spark: SparkSession,
    location: str,
    file_format: str,
    schema: StructType | str,
    *,
    spread_by: str | None = None,
    **options: int | str,
) -> DataFrame:
    """Stream files from a directory as they arrive, or read a single file as a stream of one micro-batch."""
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
        )
    parent_dir, separator, file_name = location.rpartition("/")
    # The streaming file source rejects a plain file path, but accepts a glob that matches only that file.
    source_path = (
        f"{parent_dir}{separator}{{{file_name}}}"
        if files.is_file(spark, location)
        else location
    )
    # Override maxFileAge: by default, Spark skips files more than a week older than the newest one it has seen.
    df = spark.readStream.load(
        source_path, file_format, schema, maxFileAge="36500d", **options
    )
    return (
        df
        if spread_by is None
        else _repartition_if_small(df, files.size_in_bytes(spark, location), spread_by)
    )


def _repartition_if_small(df: DataFrame, size_in_bytes: int, column: str) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, column)
        if size_in_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )
