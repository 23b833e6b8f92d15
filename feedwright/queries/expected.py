"""Reference DuckDB SQL that defines each query's expected result over the input tables.

The statements in ``sql/`` share no code with the Spark plans. The tests compare the results of the two.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_SHARED_VIEWS_FOLDER = _SQL_FOLDER / "shared"


def load_expected_sql(query_name: str) -> str | None:
    """Load the reference SQL for a query, or return None if the query has no exact expected result."""
    sql_file = _SQL_FOLDER / f"{query_name}.sql"
    return (
        with_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_views(statement: str) -> str:
    """Prepend the ``sql/shared`` views that the statement references, directly or transitively, as CTEs."""
    view_sql = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in _SHARED_VIEWS_FOLDER.iterdir()
    }
    ctes: dict[str, str] = {}

    def add_referenced_views(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in view_sql and name not in ctes:
                add_referenced_views(view_sql[name])
                ctes[name] = f"{name} AS (\n{view_sql[name]})"

    add_referenced_views(statement)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
