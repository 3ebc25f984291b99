"""Compare Spark results with DuckDB queries over the same Parquet files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def type_name(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, type_name(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: repr([row[i] for i in non_float_indices]))


def _close(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(map(_close, row, expected_row)), (
            row,
            expected_row,
        )
