"""Parquet directories bucketed by key, so joins on that key can read them without a shuffle.

Spark only reads bucketing metadata from its catalog, so each directory stores its own bucket layout, which any
session can use to register it. Directories are registered as external tables: dropping one does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runlake.storage import files

_DATABASE = "runlake_buckets"
_LAYOUT = "_layout"


def write_bucketed(
    rows: DataFrame,
    folder: str,
    key: Sequence[str],
    buckets: int,
    options: Mapping[str, str],
) -> None:
    """Write ``rows`` to a new directory, with one file per bucket."""
    spark = rows.sparkSession
    table_name = f"files_{uuid.uuid4().hex}_{buckets}"
    _create_database(spark, folder)
    writer = (
        rows.repartition(buckets, *key).write.options(**options).bucketBy(buckets, *key)
    )
    writer.saveAsTable(
        f"{_DATABASE}.{table_name}", "parquet", path=files.qualify_path(spark, folder)
    )
    files.create_marker(spark, f"{folder}/{_LAYOUT}/{table_name}")
    unregister(spark, folder)


def register(
    spark: SparkSession, folder: str, schema: StructType, key: Sequence[str]
) -> str | None:
    """Register the directory as a bucketed table and return the table name, or None if it is not bucketed."""
    for table_name in files.list_names(spark, f"{folder}/{_LAYOUT}"):
        _create_database(spark, folder)
        bucket_columns = ", ".join(f"`{column}`" for column in key)
        num_buckets = table_name.rpartition("_")[2]
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {_DATABASE}.{table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({bucket_columns}) INTO {num_buckets} BUCKETS LOCATION {{address}}""",
            address=files.qualify_path(spark, folder),
        )
        return f"{_DATABASE}.{table_name}"
    return None


def unregister(spark: SparkSession, folder: str) -> None:
    """Drop the directory's catalog table, if any. DataFrames already created from it remain valid."""
    for table_name in files.list_names(spark, f"{folder}/{_LAYOUT}"):
        spark.sql(f"DROP TABLE IF EXISTS {_DATABASE}.{table_name}")


def _create_database(spark: SparkSession, near: str) -> None:
    # The database holds no data, but Spark still creates a directory for it, on local disk by default.
    if not spark.catalog.databaseExists(_DATABASE):
        database_path = files.qualify_path(spark, f"{near}/../_database")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_DATABASE} LOCATION {{unused}}",
            unused=database_path,
        )
