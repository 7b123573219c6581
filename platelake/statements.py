"""Reference DuckDB SQL that the tests compare query results against.

Each package keeps its statements in `sql/<query>.sql`. They are written for clarity, not speed,
read from views named after a dataset's tables, and share the CTEs in `sql/shared_terms.sql`.
"""

from importlib.resources import files


def _read(*path_parts: str) -> str:
    return files("platelake").joinpath(*path_parts).read_text(encoding="utf-8")


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a SELECT to form a complete statement."""
    return f"{_read('sql', 'shared_terms.sql')}\nSELECT * FROM (\n{select_sql})"


def load_statement(package: str, query: str) -> str:
    """Load the complete SQL for one query in a package such as 'analytics'."""
    return with_shared_ctes(_read(package, "sql", f"{query}.sql"))
