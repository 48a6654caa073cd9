"""Loader for the DuckDB statements in `sql/` that define each query's expected result.

A statement can depend on the named subqueries in `sql/shared/` by listing them in a comment of the
form `-- uses: name, name`.
"""

import re
from importlib.resources import files

SQL_FOLDER = files("poolflow.plans") / "sql"
USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    file_names = (entry.name for entry in SQL_FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def _collect_shared_subqueries(
    statement: str, subqueries: dict[str, str]
) -> dict[str, str]:
    for name in (
        name
        for directive in USES_DIRECTIVE_PATTERN.findall(statement)
        for name in directive.split(", ")
    ):
        if name not in subqueries:
            sql = (SQL_FOLDER / "shared" / f"{name}.sql").read_text()
            _collect_shared_subqueries(sql, subqueries)[name] = sql
    return subqueries


def load_expected_sql(query_name: str) -> str:
    """Load a query's SQL over the input table views, prepending its shared subqueries as CTEs."""
    statement = (SQL_FOLDER / f"{query_name}.sql").read_text()
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in _collect_shared_subqueries(statement, {}).items()
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
