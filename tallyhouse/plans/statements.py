"""Reference DuckDB SQL statements that define the expected results of the named queries."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def add_current_row_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs from ``_current_rows.sql`` to a SELECT statement."""
    return (
        f"{(_SQL_DIR / '_current_rows.sql').read_text()}SELECT * FROM (\n{select_sql})"
    )


def statement(query_name: str) -> str:
    """Load the SQL for the named query, which expects views named after the source tables."""
    return add_current_row_ctes((_SQL_DIR / f"{query_name}.sql").read_text())


def load_statements() -> dict[str, str]:
    """Load all available SQL statements, keyed by query name."""
    names = sorted(path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir())
    return {name: statement(name) for name in names if not name.startswith("_")}
