"""Column expressions for change-log rows and change extracts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    coalesce,
    col,
    isnull,
    lit,
    size,
    when,
)

INSERT, UPDATE, DELETE = "I", "U", "D"


def column_changed(mask_col: str, name: str) -> Column:
    """Return whether the change mask includes ``name``. A null mask means all columns changed."""
    return isnull(mask_col) | coalesce(array_contains(mask_col, name), lit(False))


def changed_column_count(mask_col: str, tracked_cols: Sequence[str]) -> Column:
    """Count how many of ``tracked_cols`` the change mask includes."""
    tracked_array = lit(list(tracked_cols))
    return size(array_intersect(coalesce(mask_col, tracked_array), tracked_array))


def net_operation(first_op_col: str, last_op_col: str) -> Column:
    """Return the net operation for a row, given its first and last operations.

    An insert followed by a delete cancels out and returns null. A delete followed by an
    insert is treated as an update.
    """
    is_insert = col(first_op_col) == INSERT
    is_delete = col(last_op_col) == DELETE
    return (
        when(is_insert & is_delete, None)
        .when(is_insert, INSERT)
        .when(is_delete, DELETE)
        .otherwise(UPDATE)
    )


def opens_new_version() -> Column:
    """Return whether an extracted change creates a new version."""
    return col("ct_operation").isin(INSERT, UPDATE)


def closes_current_version() -> Column:
    """Return whether an extracted change expires the entity's current versions."""
    return col("ct_operation").isin(UPDATE, DELETE)


def change_effective_time() -> Column:
    """Return a change's effective time: insertion time for inserts, else last modified time."""
    is_insert = col("ct_operation") == INSERT
    return when(is_insert, col("ct_insertion_time")).otherwise(col("ct_last_mod_time"))
