"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and datetime literals convert through the session time zone, which shifts
times near daylight saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, as a decimal so that sums and comparisons are exact."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def truncate_to_date(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return truncate_to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
