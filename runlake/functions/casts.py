"""Cast raw record values to typed columns. Values that cannot be cast become null.

Spark's built-in casts are too lenient for ingestion: they read ``2025`` as a date and ``true`` as the
number 1. Each cast here therefore validates the format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlake.entities import FieldKind
from runlake.functions.documents import json_text

# An ISO 8601 date with an optional time. The capture group holds the local date and time, without the UTC offset.
_ISO_TIMESTAMP = r"\A(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d+)?))(?:Z|[+-]\d\d:\d\d)?\z"
# A JSON number literal.
_JSON_NUMBER = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def as_timestamp(text: Column) -> Column:
    """Cast to ``timestamp_ntz``, keeping the wall-clock time, dropping any offset and truncating to microseconds."""
    return F.regexp_extract(text, _ISO_TIMESTAMP, 1).try_cast("timestamp_ntz")


def as_number(text: Column) -> Column:
    """Cast to an integer of up to 38 digits, rounding half away from zero."""
    # Rescaling a decimal such as 1e-999999999 would stall the task, so near-zero values are replaced with 0 first.
    is_near_zero = F.abs(text.try_cast("double")) < 0.25
    return F.when(
        text.rlike(_JSON_NUMBER),
        F.when(is_near_zero, "0").otherwise(text).try_cast("decimal(38,0)"),
    )


def as_float(text: Column) -> Column:
    """Cast to a finite double."""
    value = text.try_cast("double")
    return F.when(text.rlike(_JSON_NUMBER) & (F.abs(value) < float("inf")), value)


def raw_type(kind: FieldKind) -> str:
    """Return the input type that ``cast_to_kind`` expects for a JSON value of this kind."""
    return "variant" if kind is FieldKind.JSON else "string"


def cast_to_kind(raw_value: Column, kind: FieldKind) -> Column:
    """Cast a value of ``raw_type(kind)`` to the kind's column type."""
    return _CASTS[kind](raw_value)


_CASTS = {
    FieldKind.TEXT: lambda text: text,
    FieldKind.TIMESTAMP: as_timestamp,
    FieldKind.NUMBER: as_number,
    FieldKind.FLOAT: as_float,
    FieldKind.JSON: json_text,
}
