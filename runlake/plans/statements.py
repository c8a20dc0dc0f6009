"""Reference SQL that defines each query's expected result, in the DuckDB dialect.

The statements are written for clarity rather than scale, and share no logic with the Spark jobs. The tests run
both on the same tables and compare results. Each statement is in the ``sql`` directory next to its query. A
``-- with: a, b`` header on the first line includes the CTEs from ``plans/sql/a.sql`` and ``b.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def get_sql_statement(query: Callable) -> str | None:
    """Return the reference SQL for a built-in query, or None if its result has no exact SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := files(package) / "sql" / f"{query.__name__}.sql").is_file()
    ):
        return None
    statement = sql_file.read_text(encoding="utf-8")
    header = re.match(r"-- with: (.+)", statement)
    if not header:
        return statement
    cte_files = (
        files(__package__) / "sql" / f"{name}.sql" for name in header[1].split(", ")
    )
    ctes = ",\n".join(
        cte_file.read_text(encoding="utf-8").strip() for cte_file in cte_files
    )
    return f"WITH RECURSIVE\n{ctes}\nSELECT * FROM (\n{statement})"
