"""Builders for small test inputs in the same format as production data."""

import json
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from runlake.entities import ENTITIES, PIPELINE_RUNS
from runlake.operators.graph.blocks import BLOCK_LINKS_SETTING
from runlake.session import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING

START_TIME = datetime(2025, 3, 1)
# Force small inputs through the large-scale code paths: many blocks, salted keys, and no automatic broadcast.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "9",
    BLOCK_LINKS_SETTING: "200",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_REQUEST_FIELDS = {
    "account_id": pa.string(),
    "entity": pa.string(),
    "page": pa.int32(),
    "per_page": pa.int32(),
}
SCHEMAS = {
    **{entity.name: to_arrow_schema(entity.schema) for entity in ENTITIES},
    "run_imports": to_arrow_schema(PIPELINE_RUNS.schema),
    "api_pages": pa.schema(
        {"response_id": pa.int64(), "refresh_id": pa.int64()}
        | _REQUEST_FIELDS
        | {"fetched_at": pa.timestamp("us"), "body": pa.string()}
    ),
    "service_replies": pa.schema(
        {"reply_id": pa.int64()}
        | _REQUEST_FIELDS
        | {"status_code": pa.int32(), "reason": pa.string(), "payload": pa.string()}
    ),
}
_DEFAULT_REQUEST = {
    "account_id": "acc",
    "entity": "pipeline_runs",
    "page": 1,
    "per_page": 100,
}


def timestamp_at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def body(records):
    return json.dumps({"results": records})


def page(response_id, records=(), **columns):
    """Build an ``api_pages`` row. ``fetched_at`` defaults to ``response_id`` minutes after ``START_TIME``."""
    defaults = {
        "response_id": response_id,
        "refresh_id": 1,
        "fetched_at": timestamp_at(response_id),
        "body": body(records),
    }
    return _DEFAULT_REQUEST | defaults | columns


def reply(reply_id, records=(), **columns):
    defaults = {
        "reply_id": reply_id,
        "status_code": 200,
        "reason": "OK",
        "payload": body(records),
    }
    return _DEFAULT_REQUEST | defaults | columns


def make_df(spark, table_name, rows):
    """Create a DataFrame with the table's schema from dicts. Omitted columns are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def write_rows(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write_exports(folder, **rows):
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def read_export(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
