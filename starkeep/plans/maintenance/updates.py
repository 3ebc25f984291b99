"""Bulk updates to tracked tables, recorded in the change log so incremental syncs detect them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from starkeep.functions.changes import UPDATE
from starkeep.functions.clock import timestamp_literal
from starkeep.model.source import (
    CHANGE_LOG,
    COLUMN_TRACKED_TABLES,
    CHANGE_LOG_TABLE_NAMES,
)
from starkeep.model.table import ID, Table
from starkeep.operators.conform import cast_to_schema
from starkeep.operators.grouping import aggregate_by_key
from starkeep.plans.changes.log import get_source_version
from starkeep.sources.readers import Source
from starkeep.sources.sinks import VersionedTableStore


@dataclass(frozen=True, eq=False)
class Update:
    """An update that sets ``values`` on the rows of a tracked table matching ``where``.

    ``where`` is either a boolean condition or a DataFrame of join keys to match.
    """

    table: Table
    where: Column | DataFrame
    values: Mapping[str, Column]

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        if isinstance(self.where, Column):
            return df.withColumn(flag_column, self.where)
        join_keys = self.where.columns
        return df.join(
            aggregate_by_key(self.where, join_keys, lit(True).alias(flag_column)),
            join_keys,
            "left",
        )


def _apply_updates(df: DataFrame, updates: Sequence[Update]) -> DataFrame:
    """Apply ``updates`` to ``df``. If several set the same column of a row, the last one wins."""
    assignments: dict[str, Column] = {}
    for index, update in enumerate(updates):
        df = update.mark(df, flag_column := f"_chosen_{index}")
        for name, value in update.values.items():
            new_value = value.cast(df.schema[name].dataType)
            assignments[name] = when(col(flag_column), new_value).otherwise(
                assignments.get(name, col(name))
            )
    return df.withColumns(assignments)


def _build_change_log_rows(
    source: Source, update: Update, version: int, commit_time: datetime
) -> DataFrame:
    table_name = CHANGE_LOG_TABLE_NAMES[update.table]
    changed_columns = lit(
        sorted(update.values) if table_name in COLUMN_TRACKED_TABLES else None
    )
    matched_df = update.mark(source.read(update.table), "_chosen").where("_chosen")
    return matched_df.select(
        lit(version).cast(ID).alias("change_version"),
        timestamp_literal(commit_time).alias("commit_time"),
        lit(table_name).alias("source_table"),
        lit(UPDATE).alias("change_operation"),
        update.table.columns[0],
        changed_columns.cast("array<string>").alias("changed_columns"),
    )


def apply_updates_with_log(
    source: Source, updates: Sequence[Update], commit_time: datetime, after: int = 0
) -> dict[Table, DataFrame]:
    """Return the updated tables and the change log with the new changes appended.

    All conditions and values are evaluated against the original rows. Each update is logged as one
    transaction at ``commit_time`` (UTC), with a version greater than both the source's current
    version and ``after``.
    """
    change_log = source.read(CHANGE_LOG)
    updates_by_table = {}
    for version, update in enumerate(
        updates, max(after, get_source_version(source)) + 1
    ):
        changes = _build_change_log_rows(source, update, version, commit_time)
        change_log = change_log.unionByName(changes, allowMissingColumns=True)
        updates_by_table.setdefault(update.table, []).append(update)
    updated_tables = {
        t: cast_to_schema(_apply_updates(source.read(t), batch), t)
        for t, batch in updates_by_table.items()
    }
    return updated_tables | {CHANGE_LOG: change_log}


def edit_source(
    source: Source,
    updates: Sequence[Update],
    folder: str,
    commit_time: datetime,
    after: int = 0,
) -> Source:
    """Atomically publish the result of ``apply_updates_with_log`` and return the updated source."""
    tables = apply_updates_with_log(source, updates, commit_time, after)
    published = VersionedTableStore(source.spark, folder).publish(tables)
    return source.replacing({table: published.read(table) for table in tables})
