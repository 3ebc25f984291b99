"""Build small test DataFrames from partial rows, using defaults for unspecified columns."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)

from starkeep.model.table import Field, Table
from starkeep.sources.scratch import create_small_df

_DEFAULT_VALUES = {
    StringType: "x",
    BooleanType: False,
    DecimalType: Decimal(1),
    TimestampNTZType: datetime(2020, 1, 1),
}


def _default_value(field: Field):
    return _DEFAULT_VALUES.get(type(field.data_type), 1) if field.required else None


def fill_defaults(table: Table, row: dict) -> dict:
    """Return a complete row, filling missing columns with a default if required, else None."""
    return {
        field.name: row.get(field.name, _default_value(field)) for field in table.fields
    }


def make_table_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, applying ``fill_defaults`` to each row."""
    rows = list(rows)
    assert all(set(row) <= set(table.columns) for row in rows)
    return create_small_df(
        spark, [list(fill_defaults(table, row).values()) for row in rows], table.schema
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, list(rows), StructType.fromDDL(schema_ddl))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    return Counter(map(repr, left_df.collect())) == Counter(
        map(repr, right_df.collect())
    )
