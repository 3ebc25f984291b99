"""Bulk update, delete and insert operations, each returning the resulting table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from starkeep.operators.numbering import assign_keys
from starkeep.sources.scratch import materialize


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update matching rows, evaluating the condition and assignments on pre-update values."""
    schema = df.schema
    return df.withColumns(
        {
            name: when(condition, value.cast(schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete matching rows. Rows where the condition evaluates to null are kept."""
    return df.where(~coalesce(condition, lit(False)))


def remap_keys(
    df: DataFrame,
    mapping_df: DataFrame,
    join_keys: Sequence[str],
    foreign_key: str,
    where: Column | None = None,
) -> DataFrame:
    """Remap a foreign key in rows that have a mapping, optionally only those matching ``where``.

    ``mapping_df`` must be unique on ``join_keys`` and hold the replacement value in ``new_id``.
    """
    should_remap = isnotnull("new_id") if where is None else where & isnotnull("new_id")
    joined_df = df.join(
        mapping_df.select(*join_keys, "new_id"), list(join_keys), "left"
    )
    return update_where(joined_df, should_remap, {foreign_key: col("new_id")}).select(
        df.columns
    )


def with_generated_ids(
    df: DataFrame, identity: Sequence[str], after: Mapping[str, int]
) -> DataFrame:
    """Generate ids for new rows: one column per entry in ``after``, starting above its value.

    Parent and child records are derived from the same row, so the child has its parent's id. The
    result is materialized so that every table populated from it sees the same ids.
    """
    numbered_df = assign_keys(df, "_number", identity, after=0).rows
    id_columns = {name: col("_number") + last_id for name, last_id in after.items()}
    return materialize(numbered_df.withColumns(id_columns).drop("_number"))
