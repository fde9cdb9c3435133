"""Reference implementations of the queries in DuckDB SQL, used for testing.

The statements in `sql/` favour obvious correctness over performance: they generate every pair and
sort every group. A statement can reference another by name, as if it were a table.
"""

from __future__ import annotations

import re
from importlib.resources import files

STATEMENTS = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
    for entry in (files(__package__) / "sql").iterdir()
    if entry.name.endswith(".sql")
}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table_name
        for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", STATEMENTS[name])
        if table_name in STATEMENTS
    ]
    return [
        *dict.fromkeys(
            cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)
        ),
        name,
    ]


def build_query_sql(name: str) -> str:
    """Build self-contained reference SQL for query `name` over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{STATEMENTS[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
