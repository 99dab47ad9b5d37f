"""Reference DuckDB queries for cross-checking job output against a second engine.

Each statement is stored in `sql/<name>.sql` next to the code it checks, and references the raw tables and other
statements by name.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def build_expected_sql(name: str, files: dict[str, Path] | None = None) -> str:
    """Build a query with the statement's dependencies inlined as CTEs, so it needs only the raw tables."""
    files = files or find_statement_files()
    ctes: dict[str, str] = {}

    def add_cte(statement: str) -> None:
        sql = files[statement].read_text(encoding="utf-8").strip()
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in files and table not in ctes:
                add_cte(table)
        ctes[statement] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{statement} AS (\n{sql}\n)" for statement, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
