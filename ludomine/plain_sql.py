"""DuckDB reference implementations of the queries expressible in SQL, for documentation and independent validation.

Each statement is stored in the `sql` directory next to its query's code. A `-- uses: a, b` line declares
dependencies on other statements, which it references as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def build_statement(name: str) -> str:
    """Build the named statement with its dependencies inlined as CTEs, so it needs only the input tables."""
    ctes = {}

    def add_cte(cte_name: str) -> None:
        (path,) = _PACKAGE.glob(f"*/sql/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
