"""Parse and inspect pages without loading them into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.entities import ENTITIES, Entity, Field
from runlake.functions.documents import VARIANT_ARRAY_TYPE
from runlake.functions.text import load_message
from runlake.functions.times import timestamp_ntz_literal, utc_now
from runlake.operators.records import (
    validate_pages,
    deduplicate_pages_with_body,
    deduplicate_pages,
    explode_with_position,
    explode_records,
    parse_pages,
    filter_pages_by_entity,
    parse_typed_pages,
)
from runlake.sources.service import REQUEST_COLUMNS


def extract_fields(pages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Extract ``fields`` from every record, keyed by response_id and pos. Invalid values become null; no page is rejected."""
    return explode_records(
        deduplicate_pages(parse_typed_pages(pages, fields), "records"), "response_id"
    )


def project_records(
    pages: DataFrame, entity: Entity, loaded_at: datetime | None = None
) -> DataFrame:
    """Project an entity's records onto its table schema with ``loaded_at``, keyed by response_id and pos, without merging."""
    rows = extract_fields(filter_pages_by_entity(pages, entity), entity.fields)
    return rows.withColumn("loaded_at", timestamp_ntz_literal(loaded_at or utc_now()))


def raw_records(pages: DataFrame) -> DataFrame:
    """Return every record as a raw JSON string, with its id and top-level key count."""
    page_columns = ("entity", "page", "fetched_at")
    parsed_pages = parse_pages(deduplicate_pages_with_body(pages), "variant")
    keys = F.map_keys(
        F.try_variant_get("record", "$", f"map<string, {VARIANT_ARRAY_TYPE}>")
    )
    return explode_with_position(
        parsed_pages, "results", "response_id", *page_columns
    ).select(
        "response_id",
        "pos",
        *page_columns,
        F.try_variant_get("record", "$.id", "string").alias("id"),
        F.array_size(keys).alias("key_count"),
        F.to_json("record").alias("record"),
    )


def response_status(pages: DataFrame) -> DataFrame:
    """Label each response 'Success' or 'Error: <text>'. The status is null if the error field is a JSON null."""
    status = (
        F.when(~F.col("valid_json"), "Error: invalid JSON")
        .when(F.col("error").isNull(), "Success")
        .otherwise(F.concat(F.lit("Error: "), F.col("error").cast("string")))
    )
    labelled_pages = deduplicate_pages(parse_pages(pages), status.alias("status"))
    return labelled_pages.select(
        "response_id", "entity", "page", "fetched_at", "status"
    )


def processed_count(pages: DataFrame) -> DataFrame:
    """Return the record count, processed count and load message for each response of the three entities.

    A load processes all the records of a page, or none if it rejects the page.
    """
    record_count = F.col("record_count").cast("long")
    processed = F.when(F.col("rejected"), 0).otherwise(record_count).alias("processed")
    page_counts = deduplicate_pages(
        validate_pages(pages, ENTITIES, columns=()),
        record_count.alias("records"),
        processed,
    )
    message = load_message(F.col("processed"), F.col("entity"))
    return page_counts.select(
        "response_id", "entity", "records", "processed", message.alias("message")
    )


def summarize_pages(fetched_pages: DataFrame) -> DataFrame:
    """Summarize each fetched page with a failure flag, its record count and its first and last id."""

    def get_id_at(index: int) -> Column:
        return F.try_element_at("records", F.lit(index))["id"]

    return parse_typed_pages(fetched_pages, [Field("id")]).select(
        "account_id",
        "entity",
        "page",
        F.col("cause").isNotNull().alias("failed"),
        F.col("record_count").alias("records"),
        get_id_at(1).alias("first_id"),
        get_id_at(-1).alias("last_id"),
        "body",
    )


def extract_error_bodies(fetched_pages: DataFrame) -> DataFrame:
    """Return the failed requests, with the error fields of each response body extracted into columns."""
    failed_pages = fetched_pages.filter(F.col("cause").isNotNull())
    error_fields = F.json_tuple("body", "error_code", "error").alias(
        "error_code", "error"
    )
    return failed_pages.select(
        *REQUEST_COLUMNS, "cause", "status_code", error_fields, "body"
    )
