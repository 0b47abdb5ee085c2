"""Helpers for querying a data directory with DuckDB and comparing tables, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _strip_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not affect the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps converted to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (column.to_pylist() for column in _strip_time_zones(table).columns)
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in _strip_time_zones(table).schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns, types and rows, within float tolerance."""
    types = _column_types(actual), _column_types(expected)
    assert types[0] == types[1], types
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    pairs = zip(sorted_rows(actual), sorted_rows(expected), strict=True)
    mismatches = [pair for pair in pairs if not _is_close(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"
