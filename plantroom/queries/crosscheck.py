"""Independent reference implementations of the queries in DuckDB SQL, written for readability rather than scale.

``sql/<name>.sql`` implements the query of that name over views of the raw tables. Each query can
reference any other by name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def crosscheck_sql(name: str) -> str:
    """Return self-contained reference SQL for the named query."""
    return build_sql_with_ctes(name, _read_sql(name))


def build_sql_with_ctes(name: str, sql: str) -> str:
    """Build a query that selects from ``sql`` as a CTE called ``name``, with its dependencies as preceding CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, cte_sql: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", cte_sql):
            if dependency not in ctes and has_sql(dependency):
                add_cte(dependency, _read_sql(dependency))
        ctes[cte_name] = cte_sql

    add_cte(name, sql)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
