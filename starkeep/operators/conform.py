"""Conform DataFrames to a declared table schema: column names, types and string lengths."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DataType, NumericType

from starkeep.errors import SchemaMismatchError
from starkeep.functions.labels import matching_labels
from starkeep.model.table import Field, Table


def _cast_expression(
    field: Field, source_column: str, source_type: DataType | None
) -> str:
    """Return the SQL expression that casts a source column to the target field."""
    if source_type is None and field.may_be_absent:
        return f"CAST(NULL AS {field.data_type.simpleString()}) AS `{field.name}`"
    if source_type is None:
        raise SchemaMismatchError(
            f"no column {source_column!r} to fill {field.name!r} from"
        )
    types = (source_type, field.data_type)
    if BooleanType() in types and any(
        isinstance(dtype, NumericType) for dtype in types
    ):
        raise SchemaMismatchError(
            f"{field.name!r}: flags and numbers are not converted"
        )
    return (
        f"CAST(`{source_column}` AS {field.data_type.simpleString()}) AS `{field.name}`"
    )


def cast_to_schema(
    df: DataFrame, table: Table, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select exactly the table's columns, in schema order and cast to their declared types.

    ``column_mapping`` maps target to source columns; the rest match by name, case-insensitively.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    sources = [
        (field, (column_mapping or {}).get(field.name, field.name))
        for field in table.fields
    ]
    return df.selectExpr(
        *(
            _cast_expression(field, source, source_types.get(source.lower()))
            for field, source in sources
        )
    )


def exceeds_max_length(table: Table) -> dict[str, Column]:
    """Return a "value is too long" predicate per length-limited column, sorted by column name."""
    limits = sorted(table.length_limits.items())
    return {name: expr(f"length(`{name}`) > {limit}") for name, limit in limits}


def truncate_text(df: DataFrame, table: Table) -> DataFrame:
    """Truncate length-limited columns to the maximum lengths declared by the table."""
    limits = table.length_limits
    return df.selectExpr(
        *(
            (
                f"substring(`{name}`, 1, {limits[name]}) AS `{name}`"
                if name in limits
                else f"`{name}`"
            )
            for name in df.columns
        )
    )


def conform(
    df: DataFrame,
    table: Table,
    column_mapping: Mapping[str, str] | None = None,
    truncate: bool = False,
) -> DataFrame:
    """Cast rows to the table's schema and optionally truncate strings that are too long.

    Adds a ``truncated_columns`` column listing the columns truncated in each row.
    """
    cast_df = cast_to_schema(df, table, column_mapping)
    if not truncate:
        return cast_df.withColumn("truncated_columns", matching_labels({}))
    return truncate_text(
        cast_df.withColumn(
            "truncated_columns", matching_labels(exceeds_max_length(table))
        ),
        table,
    )
