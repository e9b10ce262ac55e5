"""Reference queries in DuckDB SQL for the results that can be expressed in SQL."""

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load a SQL query that expects views named after the tables in a corpus directory."""
    return (files("ratebook.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
