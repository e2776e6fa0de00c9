"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

They are written for clarity rather than speed, and the tests compare each query with its reference SQL.
Queries that parse XML have no reference implementation because SQL cannot validate XML.
"""

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in file_names
        if name.endswith(".sql") and name != "shared_steps.sql"
    )


def build_statement(query_name: str) -> str:
    """Return the complete SQL statement for a query, including the shared CTEs."""
    return with_shared_ctes(files(__name__).joinpath(f"{query_name}.sql").read_text())


def with_shared_ctes(select_sql: str) -> str:
    """Wrap a SELECT in a subquery and prepend the CTEs from ``shared_steps.sql``."""
    return f"{files(__name__).joinpath('shared_steps.sql').read_text()}SELECT * FROM (\n{select_sql})"
