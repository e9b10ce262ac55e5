"""Reference SQL definitions of the jobs, used to validate their results on a second engine.

Each package stores its statements in a `sql` directory, in the DuckDB dialect. A statement declares
its dependencies on other statements in `-- uses:` comments.
"""

import re
from functools import cache
from importlib.resources import files

from ratebook.catalog import JOB_PACKAGES

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name."""
    sql_dirs = [files(package) / "sql" for package in JOB_PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def load_sql_definition(name: str) -> str:
    """Return the named statement as a self-contained query over the source tables."""
    return with_dependencies(statements()[name])


def with_dependencies(statement: str) -> str:
    """Prepend the dependencies of `statement` as common table expressions."""
    ctes = [
        f"{name} AS (\n{statements()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> list[str]:
    dependencies = []
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            dependencies += [*_resolve_dependencies(statements()[name]), name]
    return list(dict.fromkeys(dependencies))
