"""Reference implementations of the built-in queries, in plain DuckDB SQL over the dataset's tables.

The statements are written for clarity, with self-joins and unpartitioned windows, and share no code
with the Spark plans. Tests compare the two. Each statement is in ``<query name>.sql``; ``shared/``
contains the common table expressions (CTEs) used by multiple queries.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FOLDER = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL and prepend the shared CTEs it depends on. The statement must run in a UTC session."""
    shared_ctes = {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in (_FOLDER / "shared").iterdir()
    }
    required_ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table in shared_ctes and table not in required_ctes:
                collect_ctes(shared_ctes[table])
                required_ctes[table] = shared_ctes[table]

    body = (_FOLDER / f"{name}.sql").read_text()
    collect_ctes(body)
    if not required_ctes:
        return body
    cte_definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in required_ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"
