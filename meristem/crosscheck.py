"""DuckDB reference SQL for validating each exact query independently of Spark.

Statements live next to the code they validate, in ``<package>/sql/<name>.sql``. They read the raw
tables as views, reference each other by name, and favour readability over performance.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(root: Path = Path(__file__).parent) -> dict[str, str]:
    """Load the SQL statements under ``root``, keyed by file stem."""
    return {
        file.stem: file.read_text(encoding="utf-8") for file in root.glob("*/sql/*.sql")
    }


def statement(name: str, statements: Mapping[str, str] | None = None) -> str:
    """Build a runnable statement with its dependencies prepended as common table expressions."""
    statements = statements or load_statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(statements[cte_name]):
            if (
                dependency in statements
                and dependency not in ctes
                and dependency != cte_name
            ):
                add_cte(dependency)
        ctes[cte_name] = statements[cte_name]

    add_cte(name)
    cte_sql = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
