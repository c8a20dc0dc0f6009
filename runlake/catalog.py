"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runlake.plans.audit import queries as audit
from runlake.plans.ingest import queries as ingest
from runlake.plans.lineage import queries as lineage
from runlake.plans.models import queries as models
from runlake.plans.reports import queries as reports
from runlake.plans.tables import queries as tables
from runlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and an exports folder."""
    return {
        name: member
        for module in (ingest, tables, audit, reports, lineage, models, streaming)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
