"""Simple DuckDB SQL reference implementations of the queries, used to verify the Spark results.

Each ``<query>.sql`` file defines one query. It may select from the raw tables, other queries and the shared
``steps/``, and may reference the constants below as ``$NAME``. The Spark code never reads these files.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent
_CONSTANTS = {
    "PADDING": r"'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$'",
    "NUMBER": r"'^[\t-\r\x{85}\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\p{Z}]*$', 1",
    "CURRENCY": "'[£$€¥ ,USDGBPER]'",
    # Tolerance for floating-point equality comparisons.
    "TINY": "1e-11",
}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_query_sql(query_name: str) -> str:
    """Build a single SQL statement for a query, including its dependencies as common table expressions."""
    sql_paths = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}
    ordered_ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        if name in sql_paths and name not in ordered_ctes:
            sql = Template(sql_paths[name].read_text(encoding="utf-8")).safe_substitute(
                _CONSTANTS
            )
            for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
                add_cte(dependency)
            ordered_ctes[name] = sql

    add_cte(query_name)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ordered_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {query_name}"
