"""Load the DuckDB SQL reference implementations used to document and test the reports."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def load_sql_statement(report: Callable) -> str | None:
    """Return a self-contained SQL query over the raw tables that is equivalent to ``report``, or None if none exists.

    The query is loaded from the file named after the report, in the ``sql`` directory next to the report's module.
    """
    package = report.__module__.rpartition(".")[0]
    sql_file = package and files(package) / "sql" / f"{report.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text("utf-8"))
        if sql_file and sql_file.is_file()
        else None
    )


def with_shared_ctes(query: str) -> str:
    """Prepend the definitions of the shared CTEs that ``query`` references."""
    ctes: dict[str, str] = {}
    _collect_ctes(query, ctes)
    cte_clause = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_clause}\nSELECT * FROM (\n{query})" if ctes else query


def _collect_ctes(query: str, ctes: dict[str, str]) -> None:
    """Recursively add the shared CTEs in ``plans/sql`` that ``query`` references to ``ctes``, in dependency order."""
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        sql_file = files("tallyhouse.plans") / "sql" / f"{name}.sql"
        if name not in ctes and sql_file.is_file():
            cte_sql = sql_file.read_text("utf-8")
            _collect_ctes(cte_sql, ctes)
            ctes[name] = cte_sql
