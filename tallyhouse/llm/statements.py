"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statements keyed by query name. They read from views named after the tables."""
    sql_dir = files(__package__) / "sql"
    return {
        path.name.removesuffix(".sql"): path.read_text() for path in sql_dir.iterdir()
    }
