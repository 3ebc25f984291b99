"""Change extracts: one row per changed entity, with the change operation and attribute values.

An extract is built from a snapshot, the change log or a full snapshot diff. All three kinds are
loaded by the same merge.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from starkeep.functions.changes import DELETE, INSERT, UPDATE
from starkeep.functions.clock import (
    MIN_EFFECTIVE_DATE,
    WAREHOUSE_ZONE,
    timestamp_literal,
    utc_to_local,
)
from starkeep.model.dimension import Dimension
from starkeep.model.source import CHANGE_LOG
from starkeep.model.table import ID, TIMESTAMP
from starkeep.operators.changes import (
    get_changes_between,
    compare_snapshots,
    find_affected_entities,
    get_tracked_columns,
)
from starkeep.operators.conform import truncate_text
from starkeep.operators.history import accepted_changes, get_current_versions
from starkeep.sources.readers import Source
from starkeep.sources.scratch import materialize


def to_extract(
    changes: DataFrame,
    dimension: Dimension,
    version: int,
    now: datetime,
    inserted_at: Column,
    modified_at: Column,
) -> DataFrame:
    """Add extract metadata to rows with ``ct_key``, ``ct_operation`` and the entity's columns."""
    return changes.withColumns(
        {
            "ct_current_version": lit(version).cast(ID),
            "extraction_time": timestamp_literal(now),
            "ct_insertion_time": when(col("ct_operation") == INSERT, inserted_at),
            "ct_last_mod_time": modified_at.cast(TIMESTAMP),
        }
    ).select(dimension.extract_table.columns)


def extract_snapshot(
    dimension: Dimension,
    source: Source,
    version: int,
    now: datetime,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Extract all source entities, or only those in ``keys``, as inserts."""
    inserted_at = (
        col(dimension.start_column)
        if dimension.start_column
        else timestamp_literal(MIN_EFFECTIVE_DATE)
    )
    inserts = dimension.entity(source, keys).withColumns(
        {"ct_key": col(dimension.key), "ct_operation": lit(INSERT)}
    )
    return to_extract(inserts, dimension, version, now, inserted_at, lit(None))


def hit_entities(
    dimension: Dimension, source: Source, change_log: DataFrame
) -> DataFrame:
    """Return the entities affected by the given log rows; see ``find_affected_entities``."""
    return find_affected_entities(
        change_log,
        dimension.name,
        get_tracked_columns(dimension.lineage, dimension.view, dimension.name),
        dimension.dependencies(source),
        dimension.related_tables,
    )


def attach_current_values(
    affected_df: DataFrame,
    dimension: Dimension,
    source: Source,
    where: Column | None = None,
) -> DataFrame:
    """Join affected entities to their current rows, with nulls if missing or excluded by ``where``.

    ``affected_df`` is materialized first so that Spark knows how small it is and can filter the
    source tables without shuffling them in full. Unmatched rows come from a separate anti join,
    because an outer join could not be split for a heavily skewed key.
    """
    affected_df = materialize(affected_df)
    entities = dimension.entity(
        source, affected_df.select(col("ct_key").alias(dimension.key))
    )
    join_condition = col("ct_key") == col(dimension.key)
    if where is not None:
        join_condition &= where
    unmatched_df = affected_df.join(
        source.read(dimension.own_table), join_condition, "left_anti"
    )
    return affected_df.join(entities, join_condition).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def extract_changes(
    dimension: Dimension,
    source: Source,
    since: int,
    until: int,
    now: datetime,
    zone: str = WAREHOUSE_ZONE,
) -> DataFrame:
    """Extract the entities that changed between two versions, with their current values.

    The change log stores no values, so all changes to an entity between two syncs collapse into
    one. Commit times are compared in UTC and converted last, because local times are ambiguous
    when daylight saving time ends.
    """
    change_log = get_changes_between(source.read(CHANGE_LOG), since, until)
    operation = col("ct_operation")
    affected_df = hit_entities(dimension, source, change_log).where(
        operation.isNotNull()
    )
    changes = attach_current_values(
        affected_df, dimension, source, where=operation != DELETE
    ).where((operation != UPDATE) | isnotnull(dimension.key))
    modified_utc = when(operation == UPDATE, col("last_commit")).otherwise(
        col("own_last_commit")
    )
    inserted_at = utc_to_local("own_first_commit", zone)
    modified_at = utc_to_local(modified_utc, zone)
    return to_extract(changes, dimension, until, now, inserted_at, modified_at)


def diff_snapshot(
    dimension: Dimension,
    history: DataFrame,
    snapshot: DataFrame,
    rejected_df: DataFrame,
) -> DataFrame:
    """Compare a snapshot extract with the current versions; see ``compare_snapshots``.

    Rejected entities are excluded from both sides so that they do not appear as deletes. Text is
    truncated to its stored length first, or an overlong value would differ on every run.
    """
    key = dimension.key
    rejected_keys = rejected_df.select(col("ct_key").alias(key)).distinct()
    current_versions = get_current_versions(history, key).join(
        rejected_keys, key, "left_anti"
    )
    entities = truncate_text(
        accepted_changes(snapshot, rejected_df), dimension.entity_table
    )
    return compare_snapshots(current_versions, entities, [key], dimension.attributes)


def diff_to_extract(
    dimension: Dimension, diff_df: DataFrame, version: int, now: datetime
) -> DataFrame:
    """Convert the result of ``diff_snapshot`` to an extract with all changes dated ``now``."""
    key = dimension.key
    changes = diff_df.select(
        col(key).alias("ct_key"),
        col("change_operation").alias("ct_operation"),
        when(isnotnull("new_values"), col(key)).alias(key),
        "new_values.*",
    )
    return to_extract(
        changes, dimension, version, now, timestamp_literal(now), timestamp_literal(now)
    )
