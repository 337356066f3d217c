"""Load the SQL definitions in ``sql/``, written for DuckDB over the landing tables.

A file declares its dependencies in a comment such as ``-- uses: stg_orders, hub_order``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def sql_definition(name: str, *extra_folders: Path) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    folders = (SQL_FOLDER, *extra_folders)
    files = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text().strip()
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
