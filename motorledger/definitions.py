"""Reference SQL definitions of the jobs, used to validate their output on a sample with DuckDB.

Each package stores its queries in a ``sql`` directory next to the code. A query references input
tables by name and can reference any other query by its file name.
"""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_definition_files(*extra_roots: Path) -> dict[str, Path]:
    """Map query names to SQL files in the library and in any extra roots with the same layout."""
    roots = (Path(__file__).parent, *extra_roots)
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def load_definition(name: str, *extra_roots: Path) -> str:
    """Return the named query as self-contained SQL, with its dependencies prepended as CTEs."""
    files = find_definition_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        sql = files[query_name].read_text(encoding="utf-8")
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if table in files and table not in ctes:
                add_cte(table)
        ctes[query_name] = sql

    add_cte(name)
    clauses = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
