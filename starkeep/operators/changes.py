"""Change data capture (CDC): map source row changes to the entities they affect."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starkeep.functions.changes import (
    DELETE,
    INSERT,
    UPDATE,
    changed_column_count,
    net_operation,
)
from starkeep.functions.labels import differing_fields
from starkeep.model.dimension import Dependency
from starkeep.model.source import SOURCE_ROW_KEY, TRACKED_TABLES, Lineage
from starkeep.operators.grouping import aggregate_by_key
from starkeep.sources.scratch import create_small_df


def get_current_version(change_log: DataFrame) -> int:
    """Return the maximum change version (the run's high watermark), or 0 if the log is empty."""
    return change_log.agg(F.max("change_version")).first()[0] or 0


def get_changes_between(
    change_log: DataFrame, since: int, until: int | None = None
) -> DataFrame:
    """Return log rows with a version between ``since`` (exclusive) and ``until`` (inclusive)."""
    if until is not None and until <= since:
        # A constant false filter lets the optimizer skip scanning the tables joined to the log.
        return change_log.where(lit(False))
    new_changes = change_log.where(col("change_version") > since)
    return (
        new_changes
        if until is None
        else new_changes.where(col("change_version") <= until)
    )


def get_tracked_columns(lineage: Lineage, target: str, table: str) -> Sequence[str]:
    """Return the columns of the source ``table`` that ``target`` uses."""
    columns = lineage.get(target, {}).get(table)
    if not columns:
        raise ValueError(
            f"no column of {table} is mapped to {target}; all changes would be lost"
        )
    return columns


def build_lineage_table(spark: SparkSession, lineage: Lineage) -> DataFrame:
    """Flatten the lineage into a DataFrame of target table, source table and source column."""
    rows = [
        (target, table, column)
        for target, tables in lineage.items()
        for table, columns in tables.items()
        for column in columns
    ]
    schema = StructType.fromDDL(
        "target_table string, source_table string, source_column string"
    )
    return create_small_df(spark, rows, schema)


def _change_struct() -> Column:
    """Return a struct of change metadata that sorts by version."""
    return struct("change_version", "change_operation", "commit_time")


def collapse_changes(change_log: DataFrame) -> DataFrame:
    """Collapse the log to one row per source row, tolerating out-of-order and duplicate entries.

    ``net_operation`` is null for a row that was inserted and then deleted. ``changed_columns`` is
    null (meaning all columns) if it is null in any of the row's log entries. Also supports
    streaming DataFrames.
    """
    # The set stays small even for hot rows, as the application's statements update only a few
    # distinct column combinations.
    column_names = flatten(collect_set(sort_array("changed_columns")))
    all_columns_changed = bool_or(isnull("changed_columns"))
    merged_columns = when(
        ~all_columns_changed, sort_array(array_compact(array_distinct(column_names)))
    )
    aggregated_df = change_log.groupBy(*SOURCE_ROW_KEY).agg(
        F.min(_change_struct()).alias("first"),
        F.max(_change_struct()).alias("last"),
        merged_columns.alias("changed_columns"),
    )
    return aggregated_df.select(
        *SOURCE_ROW_KEY,
        net_operation("first.change_operation", "last.change_operation").alias(
            "net_operation"
        ),
        col("first.change_version").alias("first_version"),
        col("last.change_version").alias("last_version"),
        "changed_columns",
    )


def get_net_changes(
    change_log: DataFrame, lineage: Lineage, since: int, until: int | None = None
) -> DataFrame:
    """Return the net change to each source row between two versions.

    Rows that were inserted and then deleted are excluded. ``tracked_column_count`` is the number
    of changed columns used by a target, or null for tables without lineage.
    """
    tracked_columns: dict[str, list[str]] = {}
    for tables in lineage.values():
        for table, columns in tables.items():
            tracked_columns.setdefault(table, []).extend(columns)
    counts = {
        table: changed_column_count("changed_columns", tracked_columns[table])
        for table in tracked_columns
    }

    creation_version = when(col("net_operation") == INSERT, col("first_version"))
    return (
        collapse_changes(get_changes_between(change_log, since, until))
        .where(isnotnull("net_operation"))
        .select(
            *SOURCE_ROW_KEY,
            "net_operation",
            creation_version.alias("creation_version"),
            "last_version",
            "changed_columns",
            _lookup_by_table(counts).cast("int").alias("tracked_column_count"),
        )
    )


def _lookup_by_table(values_by_table: Mapping[str, Column]) -> Column:
    """Return the value mapped to the row's ``source_table``, or null for unmapped tables."""
    cases = [
        when(col("source_table") == table, value)
        for table, value in values_by_table.items()
    ]
    return coalesce(*cases, lit(None))


def build_dependencies(
    key_map: DataFrame,
    key: str,
    *table_keys: tuple[str, Sequence[str]],
    users: DataFrame | None = None,
) -> list[Dependency]:
    """Explode a key map into one row per ``key`` and source row that it depends on.

    Each item in ``table_keys`` pairs a tracked table with the ``key_map`` columns holding its
    primary key. ``key`` is either the entity key or a shared key that ``users`` maps to entities.
    """
    structs_sql = ", ".join(
        f"struct('{table}' AS source_table, array({', '.join(key_columns)}) AS row_ids)"
        for table, key_columns in table_keys
    )
    return [Dependency(key_map.selectExpr(key, f"inline(array({structs_sql}))"), users)]


def find_dependents(
    dependencies: Sequence[Dependency], row_changes: DataFrame, key: str
) -> DataFrame:
    """Join the output of ``get_latest_row_changes`` to the ``key`` of each dependent entity."""
    dependent_dfs = []
    for dependency_df, users in dependencies:
        matched_df = dependency_df.join(row_changes, ["source_table", "row_ids"])
        matched_df = (
            matched_df
            if users is None
            else users.join(matched_df, dependency_df.columns[0])
        )
        dependent_dfs.append(matched_df.select(key, *row_changes.columns))
    return reduce(DataFrame.union, dependent_dfs)


def get_latest_row_changes(change_log: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the latest change to each row of ``tables``, keyed as in ``build_dependencies``.

    Log rows with a null in any of their table's primary key columns are ignored.
    """
    row_ids = {}
    for table in tables:
        key_columns = TRACKED_TABLES[table]
        has_full_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in key_columns))
        row_ids[table] = when(has_full_key, array(*key_columns))
    keyed_changes = (
        change_log.where(col("source_table").isin(*tables))
        .withColumn("row_ids", _lookup_by_table(row_ids))
        .where(isnotnull("row_ids"))
    )
    return aggregate_by_key(
        keyed_changes,
        ["source_table", "row_ids"],
        F.max("change_version").alias("last_version"),
        F.max("commit_time").alias("last_commit"),
    )


def _get_direct_changes(
    change_log: DataFrame, table: str, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the net change to each entity's primary row, unless only untracked columns changed."""
    has_tracked_change = bool_or(
        changed_column_count("changed_columns", tracked_columns) > 0
    )
    return (
        change_log.where((col("source_table") == table) & isnotnull(key))
        .groupBy(key)
        .agg(
            F.min(_change_struct()).alias("first"),
            F.max(_change_struct()).alias("last"),
            F.max("commit_time").alias("own_last_commit"),
            has_tracked_change.alias("relevant"),
        )
        .where("relevant")
        .select(
            key,
            net_operation("first.change_operation", "last.change_operation").alias(
                "own_operation"
            ),
            col("first.commit_time").alias("own_first_commit"),
            "own_last_commit",
        )
    )


def find_affected_entities(
    change_log: DataFrame,
    table: str,
    tracked_columns: Sequence[str],
    dependencies: Sequence[Dependency],
    related_tables: Sequence[str],
) -> DataFrame:
    """Return one row per entity affected by a change to its primary table or a related table.

    Only a change to the entity's primary row can insert or delete it; any other is an update.

    Returns:
        A DataFrame with ``ct_key``; ``ct_operation``, null if the entity was inserted and then
        deleted; ``own_first_commit`` and ``own_last_commit`` for its primary row; and
        ``last_commit`` across all changes that affect it. Timestamps are in UTC.
    """
    (key,) = TRACKED_TABLES[table]
    related_changes = (
        find_dependents(
            dependencies, get_latest_row_changes(change_log, related_tables), key
        )
        .groupBy(key)
        .agg(F.max("last_commit").alias("related_last_commit"))
    )
    operation = when(isnull("own_last_commit"), UPDATE).otherwise(col("own_operation"))
    return (
        _get_direct_changes(change_log, table, key, tracked_columns)
        .join(related_changes, key, "full")
        .select(
            col(key).alias("ct_key"),
            operation.alias("ct_operation"),
            "own_first_commit",
            "own_last_commit",
            greatest("own_last_commit", "related_last_commit").alias("last_commit"),
        )
    )


def compare_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Diff two snapshots, each with one row per key, when no reliable change log is available.

    Returns:
        One row per changed key, with ``change_operation``; ``changed_columns``, sorted ascending,
        for updates; and ``new_values``, a struct of the compared columns that is null for deletes.
    """
    old_df = before.select(*keys, struct(*columns).alias("old_values"))
    new_df = after.select(*keys, struct(*columns).alias("new_values"))
    operation = (
        when(isnull("old_values"), INSERT)
        .when(isnull("new_values"), DELETE)
        .otherwise(UPDATE)
    )
    changed_columns = when(
        operation == UPDATE, differing_fields("old_values", "new_values", columns)
    )
    return (
        old_df.join(new_df, list(keys), "full")
        .where("NOT (old_values <=> new_values)")
        .select(
            *keys,
            operation.alias("change_operation"),
            changed_columns.alias("changed_columns"),
            "new_values",
        )
    )
