"""Reference queries in plain DuckDB SQL that the tests compare the reports against.

The queries favour clarity over speed and read from views named after the corpus tables. They omit
columns that depend on a model or on the choice of rules.
"""

from importlib.resources import files


def get_query_sql(query_name: str) -> str:
    """Load the reference SQL for the named function in `queries`."""
    return (
        files(__package__)
        .joinpath("sql", f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
