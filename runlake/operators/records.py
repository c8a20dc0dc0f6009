"""Parse page bodies into typed records.

Each page is parsed, cast and validated as a single row, before it is exploded. Validation therefore needs
no shuffle, and a job that has to deduplicate pages shuffles only the fields it uses.

When Spark pushes down a filter on a derived column, it inlines the column's expression, which would parse
the body again. To avoid that, these functions explode conditionally instead of filtering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.entities import Entity, Field, distinct_fields
from runlake.functions.casts import raw_type, cast_to_kind
from runlake.functions.documents import (
    VARIANT_ARRAY_TYPE,
    is_valid,
    parse_document,
    value_at,
)
from runlake.operators.joins import adaptive_join
from runlake.session import reliable_checkpoint

# Columns that identify a response. Rows that match on all of them are duplicates.
PAGE_COLUMNS = (
    "response_id",
    "refresh_id",
    "account_id",
    "entity",
    "page",
    "per_page",
    "fetched_at",
)
# The order in which records were fetched.
FETCH_ORDER = ("fetched_at", "page", "response_id", "pos")

NULL_ID = "null_id"
BAD_VALUE = "bad_value"


def parse_pages(
    pages_df: DataFrame, record_type: str = VARIANT_ARRAY_TYPE
) -> DataFrame:
    """Parse ``body`` and add the following columns.

    - ``valid_json``: whether the body is valid JSON
    - ``error``: the top-level ``error`` value, as VARIANT
    - ``is_error``: whether the body is missing, is not JSON, or has an error other than JSON null
    - ``results``: the top-level ``results`` array (empty if there is none), with elements read as
      ``record_type``. The default type is the cheapest option when only the count is needed.
    - ``has_results``: whether the body has a ``results`` array
    - ``record_count``: the number of elements in ``results``
    """
    results = value_at("_document", "$.results", f"array<{record_type}>")
    has_error = F.col("error").isNotNull() & ~F.is_variant_null("error")
    return (
        pages_df.withColumn("_document", parse_document("body"))
        .withColumns(
            {
                "valid_json": is_valid("_document"),
                "error": value_at("_document", "$.error", "variant"),
                "results": results,
            }
        )
        .withColumns(
            {
                "has_results": F.isnotnull("results"),
                "results": F.coalesce("results", F.array()),
            }
        )
        .withColumns(
            {
                "is_error": ~F.col("valid_json") | has_error,
                "record_count": F.size("results"),
            }
        )
        .drop("_document")
    )


def parse_typed_pages(pages_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Apply ``parse_pages`` and add ``records``, an array with one struct of typed fields per result.

    Missing keys, JSON nulls and invalid values become null. ``results`` keeps the raw values from before the cast.
    """
    raw_types = {field.key: raw_type(field.kind) for field in fields}
    record_type = ", ".join(
        f"`{key.replace('`', '``')}`: {data_type}"
        for key, data_type in raw_types.items()
    )

    def cast_record(raw_record: Column) -> Column:
        return F.struct(
            *(
                cast_to_kind(raw_record[field.key], field.kind).alias(field.column)
                for field in fields
            )
        )

    return parse_pages(pages_df, f"struct<{record_type}>").withColumn(
        "records", F.transform("results", cast_record)
    )


def validate_pages(
    pages_df: DataFrame,
    entities: Sequence[Entity],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``parse_typed_pages`` to the pages of ``entities`` in one pass, adding ``faults`` and ``rejected``.

    ``faults`` lists (pos, column_name, problem, raw_value) for every null id and invalid value. A page with
    any fault is rejected. All fields of the page's entity are validated, but ``records`` keeps only ``id`` and
    ``columns``, which defaults to the columns of all the entities.
    """
    fields = distinct_fields(entities)
    output_fields = [
        field for field in fields if columns is None or field.column in ("id", *columns)
    ]
    validated_fields = [
        field for field in fields if field.column == "id" or field.kind.can_be_bad
    ]
    parsed_fields = [
        field for field in fields if field in output_fields or field in validated_fields
    ]

    def validate_record(record: Column, pos: Column) -> Column:
        raw_record = F.get("results", pos)
        return F.array_compact(
            F.array(
                *(
                    _field_validation_error(field, entities, raw_record, record, pos)
                    for field in validated_fields
                )
            )
        )

    def project_record(record: Column) -> Column:
        return F.struct(
            *(record[field.column].alias(field.column) for field in output_fields)
        )

    validated_df = (
        parse_typed_pages(filter_pages_by_entity(pages_df, *entities), parsed_fields)
        .withColumn("faults", F.flatten(F.transform("records", validate_record)))
        .withColumn("rejected", F.size("faults") > 0)
        .drop("results")
    )
    return (
        validated_df
        if output_fields == parsed_fields
        else validated_df.withColumn("records", F.transform("records", project_record))
    )


def filter_pages_by_entity(pages_df: DataFrame, *entities: Entity) -> DataFrame:
    return pages_df.filter(F.col("entity").isin([entity.name for entity in entities]))


def entity_has_field(field: Field, entities: Sequence[Entity]) -> Column:
    """Check whether each row's entity has ``field``, in a DataFrame that holds multiple entities."""
    entity_names = [entity.name for entity in entities if field in entity.fields]
    return (
        F.lit(True)
        if len(entity_names) == len(entities)
        else F.col("entity").isin(entity_names)
    )


def entity_status(entities: Sequence[Entity]) -> Column:
    """Return each row's status from its entity's status column, in a DataFrame that holds multiple entities."""
    return F.coalesce(
        *(F.when(F.col("entity") == e.name, F.col(e.status_column)) for e in entities)
    )


def deduplicate_pages(pages_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per response, with ``PAGE_COLUMNS`` and ``columns``. No other columns are shuffled."""
    return pages_df.select(*PAGE_COLUMNS, *columns).dropDuplicates(list(PAGE_COLUMNS))


def deduplicate_pages_with_body(pages_df: DataFrame) -> DataFrame:
    """Deduplicate pages, keeping ``body``. Only rows with a duplicate response id go through ``deduplicate_pages``."""
    duplicate_ids_df = reliable_checkpoint(
        pages_df.groupBy("response_id").count().filter(F.col("count") > 1).drop("count")
    )
    unique_df, duplicates_df = (
        adaptive_join(
            pages_df,
            duplicate_ids_df,
            ["response_id"],
            row_bytes=8,
            spread_by="response_id",
            how=how,
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_df.select(*PAGE_COLUMNS, "body").union(
        deduplicate_pages(duplicates_df, "body")
    )


def explode_with_position(
    pages_df: DataFrame, array_column: Column | str, *page_columns: str
) -> DataFrame:
    """Explode an array into ``pos`` and ``record``, avoiding the array filter that Spark infers for ``posexplode``."""
    exploded_df = pages_df.select(
        *page_columns, F.posexplode_outer(array_column).alias("pos", "record")
    )
    return exploded_df.filter(F.col("pos").isNotNull())


def explode_records(
    pages_df: DataFrame, *page_columns: str, only: Column | None = None
) -> DataFrame:
    """Explode ``records`` for the pages matching ``only``, returning ``page_columns``, ``pos`` and the fields."""
    records = F.col("records") if only is None else F.when(only, F.col("records"))
    return explode_with_position(pages_df, records, *page_columns).select(
        *page_columns, "pos", "record.*"
    )


def extract_accepted_records(
    pages_df: DataFrame,
    entities: Sequence[Entity],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the typed records of the pages that pass validation, with ``entity`` and the ``FETCH_ORDER`` columns."""
    validated_df = validate_pages(pages_df, entities, columns)
    return explode_records(
        validated_df,
        "entity",
        "fetched_at",
        "page",
        "response_id",
        only=~F.col("rejected"),
    )


def _field_validation_error(
    field: Field,
    entities: Sequence[Entity],
    raw_record: Column,
    record: Column,
    pos: Column,
) -> Column:
    raw_value = raw_record[field.key]
    is_null = record[field.column].isNull()
    is_id = field.column == "id"
    return F.when(
        (
            is_null
            if is_id
            else is_null & raw_value.isNotNull() & entity_has_field(field, entities)
        ),
        F.struct(
            pos.alias("pos"),
            F.lit(field.column).alias("column_name"),
            F.lit(NULL_ID if is_id else BAD_VALUE).alias("problem"),
            raw_value.alias("raw_value"),
        ),
    )
