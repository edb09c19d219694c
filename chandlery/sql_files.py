"""Load the DuckDB reference SQL that tests compare query results against.

The files live in each package's ``sql`` directory and reference input tables by name. A statement
declares its dependencies in a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql`` and its dependencies as CTEs from the package and ``extra_dirs``."""
    statements: dict[str, str] = {}

    def add_statement(statement_name: str) -> None:
        matches = [
            path
            for root in (_PACKAGE, *extra_dirs)
            for path in root.rglob(f"{statement_name}.sql")
        ]
        if len(matches) != 1:
            raise FileNotFoundError(
                f"expected one file {statement_name}.sql, but found {len(matches)}"
            )
        sql = matches[0].read_text(encoding="utf-8")
        for dependency in ", ".join(_USES_PATTERN.findall(sql)).split(", "):
            if dependency and dependency not in statements:
                add_statement(dependency)
        statements[statement_name] = sql

    add_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
