"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ratebook.sources.schemas import INPUT_TABLES


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in INPUT_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query.

    Only floating-point values are compared with a tolerance.
    """
    actual = df.toArrow()
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows, folder
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    if actual.columns != expected.columns:
        for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
            assert all(
                map(_values_match, actual_row.values(), expected_row.values())
            ), f"{folder}: {actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
