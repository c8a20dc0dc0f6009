"""Data quality and completeness checks for landed pages. Duplicate pages are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.entities import ENTITIES, ENTITY_NAMES, Field, FieldKind, distinct_fields
from runlake.functions.documents import json_type
from runlake.functions.times import seconds_between
from runlake.operators.ordered import greatest, in_order
from runlake.operators.records import (
    NULL_ID,
    validate_pages,
    deduplicate_pages,
    explode_with_position,
    explode_records,
    entity_has_field,
    parse_pages,
    filter_pages_by_entity,
    parse_typed_pages,
)
from runlake.session import reliable_checkpoint

# Regexes that match valid raw values which lose information when cast to their column type.
_LOSSY_CONVERSION_PATTERNS = {
    FieldKind.TIMESTAMP: {
        "offset_dropped": r"[+-](?!00:00)\d\d:\d\d\z",
        "fraction_cut": r"\.\d{6}0*+[1-9]",
    },
    FieldKind.NUMBER: {"fraction_rounded": r"\.0*+[1-9]\d*+\z"},
}


def key_violations(pages: DataFrame) -> DataFrame:
    """Return the null and duplicate ids in each batch, where a batch is one entity's records in one refresh."""
    page_ids = deduplicate_pages(parse_typed_pages(pages, [Field("id")]), "records")
    problem = F.when(F.col("id").isNull(), NULL_ID).when(
        F.col("occurrences") > 1, "repeated_id"
    )
    return (
        explode_records(page_ids, "refresh_id", "entity", "response_id")
        .groupBy("refresh_id", "entity", "id")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("response_id").alias("responses"),
        )
        .select(
            "refresh_id",
            "entity",
            "id",
            problem.alias("problem"),
            "occurrences",
            "responses",
        )
        .filter(F.col("problem").isNotNull())
    )


def invalid_values(pages: DataFrame) -> DataFrame:
    """Return each record field that would cause a load to reject its page, along with the raw value."""
    validation_errors = explode_with_position(
        validate_pages(pages, ENTITIES, columns=()), "faults", "response_id", "entity"
    )
    return validation_errors.select(
        "response_id",
        "record.pos",
        "record.column_name",
        "entity",
        "record.problem",
        "record.raw_value",
    ).distinct()


def lossy_conversions(pages: DataFrame) -> DataFrame:
    """Count the values that casting silently alters, per entity and column, with the minimum value as an example.

    Dropping a UTC offset shifts a timestamp by hours, so a column reported here may not be comparable across rows.
    """
    fields = [
        field
        for field in distinct_fields(ENTITIES)
        if field.kind in _LOSSY_CONVERSION_PATTERNS
    ]

    def detect_losses(raw_record: Column, typed_record: Column) -> Column:
        loss_checks = (
            F.when(
                entity_has_field(field, ENTITIES)
                & typed_record[field.column].isNotNull()
                & raw_record[field.key].rlike(pattern),
                F.struct(
                    F.lit(field.column).alias("column_name"),
                    F.lit(loss_type).alias("loss"),
                    raw_record[field.key].alias("sent"),
                ),
            )
            for field in fields
            for loss_type, pattern in _LOSSY_CONVERSION_PATTERNS[field.kind].items()
        )
        return F.array_compact(F.array(*loss_checks))

    typed_pages = parse_typed_pages(filter_pages_by_entity(pages, *ENTITIES), fields)
    page_losses = deduplicate_pages(
        typed_pages,
        F.flatten(F.zip_with("results", "records", detect_losses)).alias("losses"),
    )
    return (
        explode_with_position(page_losses, "losses", "entity")
        .groupBy("entity", "record.column_name", "record.loss")
        .agg(F.count("*").alias("records"), F.min("record.sent").alias("example"))
    )


def refresh_gate(pages: DataFrame) -> DataFrame:
    """Check each refresh for an all-or-nothing load: it must have every entity and no error or rejected pages."""
    failure_count = (
        F.col("error_pages") + F.col("rejected_pages") + F.col("missing_entities")
    )
    totals = (
        _validate_and_deduplicate(pages)
        .groupBy("refresh_id")
        .agg(
            F.count("*").alias("pages"),
            F.sum("record_count").alias("records"),
            F.count_if("is_error").alias("error_pages"),
            F.count_if("rejected").alias("rejected_pages"),
            sum(
                (~F.bool_or(F.col("entity") == name)).cast("int")
                for name in ENTITY_NAMES
            ).alias("missing_entities"),
            F.max("fetched_at").alias("finished_at"),
        )
    )
    return totals.select(
        *totals.columns[:-1], (failure_count == 0).alias("passed"), "finished_at"
    )


def pages_to_refetch(pages: DataFrame) -> DataFrame:
    """Return the page ranges with no usable response, between page 1 and the highest landed page.

    Gaps are derived from the landed page numbers, so an outlier such as page one billion adds only one row.
    """
    listing_keys = ["refresh_id", "entity"]
    landed_pages = _validate_and_deduplicate(pages).filter(F.col("page") > 0)
    responses = landed_pages.select(
        *listing_keys, "page", (~F.col("is_error") & ~F.col("rejected")).alias("usable")
    )
    expected_first_pages = (
        pages.select("refresh_id")
        .distinct()
        .select(
            "refresh_id",
            F.explode(F.lit(list(ENTITY_NAMES))).alias("entity"),
            F.lit(1).alias("page"),
        )
    )
    page_coverage = reliable_checkpoint(
        responses.unionByName(expected_first_pages, allowMissingColumns=True)
        .groupBy(*listing_keys, "page")
        .agg(
            (F.count_if("usable") > 0).alias("covered"),
            F.count("usable").alias("attempts"),
        )
    )
    is_covered, page = F.col("covered"), F.col("page")
    return (
        in_order(page_coverage, listing_keys, ["page"])
        .before(last_covered=greatest(F.when(is_covered, page)))
        .rows.groupBy(
            *listing_keys,
            (F.coalesce("last_covered", F.lit(0)) + 1).alias("first_page"),
        )
        .agg(
            F.max(F.when(is_covered, page - 1).otherwise(page)).alias("last_page"),
            F.sum(F.when(is_covered, 0).otherwise(F.col("attempts"))).alias("attempts"),
        )
        .filter(F.col("first_page") <= F.col("last_page"))
    )


def schema_drift(pages: DataFrame) -> DataFrame:
    """Return every top-level key and JSON type in the records. Loads drop keys that are not ``known``."""

    def get_key_types(record: Column) -> Column:
        return F.map_entries(
            F.transform_values(record, lambda _, value: json_type(value))
        )

    parsed_pages = parse_pages(
        filter_pages_by_entity(pages, *ENTITIES), "map<string,variant>"
    )
    page_keys = deduplicate_pages(
        parsed_pages,
        F.flatten(F.transform(F.array_compact("results"), get_key_types)).alias("keys"),
    )
    is_known = F.coalesce(
        *(
            F.when(
                F.col("entity") == entity.name,
                F.col("json_key").isin([f.key for f in entity.fields]),
            )
            for entity in ENTITIES
        )
    )
    return (
        explode_with_position(page_keys, "keys", "entity", "fetched_at")
        .groupBy(
            "entity",
            F.col("record.key").alias("json_key"),
            F.col("record.value").alias("json_type"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .withColumn("known", is_known)
        .select(
            "entity",
            "json_key",
            "json_type",
            "known",
            "records",
            "first_seen_at",
            "last_seen_at",
        )
    )


def sync_freshness(pages: DataFrame) -> DataFrame:
    """Return the last successful fetch, errors since then and longest gap between successes, per account and entity.

    Age is relative to the latest fetch across all accounts, not to the current time.
    """
    group_keys = ["account_id", "entity"]
    fetch_events = reliable_checkpoint(
        deduplicate_pages(parse_pages(pages), "is_error")
        .groupBy(*group_keys, "fetched_at")
        .agg(
            F.bool_or(~F.col("is_error")).alias("good"), F.count("*").alias("responses")
        )
    )
    is_success = F.col("good")
    fetched_at = F.col("fetched_at")
    success_intervals = (
        in_order(fetch_events, group_keys, ["fetched_at"])
        .before(previous_good=greatest(F.when(is_success, fetched_at)))
        .rows.groupBy(
            *group_keys,
            F.when(is_success, fetched_at)
            .otherwise(F.col("previous_good"))
            .alias("good_at"),
        )
        .agg(
            F.max(fetched_at).alias("until"),
            F.sum(F.when(is_success, 0).otherwise(F.col("responses"))).alias("errors"),
            F.max(
                F.when(is_success, seconds_between("previous_good", fetched_at))
            ).alias("gap"),
        )
    )
    freshness = success_intervals.groupBy(*group_keys).agg(
        F.max("until").alias("last_fetched_at"),
        F.max("good_at").alias("last_good_at"),
        F.max_by("errors", "until").alias("errors_since"),
        F.max("gap").cast("double").alias("longest_gap_seconds"),
    )
    age = seconds_between("last_good_at", pages.agg(F.max("fetched_at")).scalar()).cast(
        "double"
    )
    return freshness.select(
        *freshness.columns[:-1], age.alias("age_seconds"), "longest_gap_seconds"
    )


def _validate_and_deduplicate(pages: DataFrame) -> DataFrame:
    return deduplicate_pages(
        validate_pages(pages, ENTITIES, columns=()),
        "record_count",
        "is_error",
        "rejected",
    )
