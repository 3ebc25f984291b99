"""Apply extracted change records to an SCD Type 2 history table.

An update or delete closes the entity's current versions; an insert or update opens a new one.
Attribute values are never compared, inserts never close a version, and deletes add no tombstone.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starkeep.functions.changes import (
    change_effective_time,
    closes_current_version,
    opens_new_version,
)
from starkeep.functions.clock import MAX_EXPIRATION_DATE, timestamp_literal
from starkeep.model.dimension import (
    CURRENT_FLAG,
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    SURROGATE_KEY,
    VERSION_ORDER,
    Dimension,
)
from starkeep.operators.conform import truncate_text
from starkeep.operators.grouping import distinct_keys, latest_per_key, aggregate_by_key
from starkeep.operators.numbering import KeyedRows, assign_keys
from starkeep.operators.ordered import OrderedGroups

# An extraction run is identified by its high-water mark version and has one row per changed entity.
RUN_VERSION = "ct_current_version"
CHANGE_KEY = [RUN_VERSION, "ct_key"]

MULTIPLE_ROWS = "several_rows"


def change_rejection_reason(dimension: Dimension) -> Column:
    """Return the reason a change fails row-level validation, or null if it is valid."""
    null_checks_sql = ", ".join(
        f"if(`{name}` IS NULL, 'missing_{name}', NULL)"
        for name in dimension.entity_table.required
    )
    return (
        when(~(opens_new_version() | closes_current_version()), "unknown_operation")
        .when(isnull(change_effective_time()), "missing_change_time")
        .when(opens_new_version(), expr(f"coalesce({null_checks_sql})"))
    )


def rejected_changes(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the changes that fail validation, each with its rejection ``reason``.

    If an entity has multiple rows in one run (e.g. because it has two main offices), all of them
    are rejected: picking one would hide the data quality issue.
    """
    key_counts = aggregate_by_key(changes, CHANGE_KEY, count("*").alias("_rows"))
    reason = when(isnotnull("_rows"), MULTIPLE_ROWS).otherwise(
        change_rejection_reason(dimension)
    )
    return (
        changes.join(key_counts.where("_rows > 1"), CHANGE_KEY, "left")
        .select(*changes.columns, reason.alias("reason"))
        .where(isnotnull("reason"))
    )


def accepted_changes(changes: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the changes that were not rejected: at most one per run and entity."""
    return changes.join(distinct_keys(rejected, CHANGE_KEY), CHANGE_KEY, "left_anti")


def _closing_event() -> Column:
    """Return a struct of the change's run and time if it is an update or delete, else null."""
    event = struct(col(RUN_VERSION).alias("run"), change_effective_time().alias("time"))
    return when(closes_current_version(), event)


def get_first_closing_events(changes: DataFrame, key: str) -> DataFrame:
    """Return the run and time of each changed entity's first update or delete as ``closed_by``."""
    first_events = aggregate_by_key(
        changes, ["ct_key"], F.min(_closing_event()).alias("closed_by")
    )
    return first_events.withColumnRenamed("ct_key", key)


def add_next_closing_event(changes: DataFrame) -> DataFrame:
    """Add ``closed_by``: the run and time of the entity's next update or delete, if any.

    Accepted changes have one row per run and entity, so the number of runs bounds the window size.
    """
    newest_first = Window.partitionBy("ct_key").orderBy(desc(RUN_VERSION))
    later_runs = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return changes.withColumn("closed_by", F.min(_closing_event()).over(later_runs))


def expire_versions(versions: DataFrame, expires_at: Column) -> DataFrame:
    """Expire current versions at ``expires_at``; rows where it is null remain current."""
    return versions.withColumns(
        {
            EXPIRATION_DATE: coalesce(expires_at, EXPIRATION_DATE),
            CURRENT_FLAG: isnull(expires_at),
        }
    )


def build_new_versions(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Build current versions from inserts and updates, truncating strings to the column limits."""
    new_versions = changes.where(opens_new_version()).withColumns(
        {
            dimension.key: col("ct_key"),
            EFFECTIVE_DATE: change_effective_time(),
            EXPIRATION_DATE: timestamp_literal(MAX_EXPIRATION_DATE),
            CURRENT_FLAG: lit(True),
        }
    )
    return truncate_text(new_versions, dimension.entity_table)


def _build_keyed_versions(
    changes: DataFrame, dimension: Dimension, last_key: int, *extra_columns: str
):
    """Build new versions with consecutive surrogate keys after ``last_key``, in run order."""
    columns = [
        name for name in dimension.history_table.columns if name != SURROGATE_KEY
    ]
    new_versions = build_new_versions(changes, dimension).select(
        RUN_VERSION, *columns, *extra_columns
    )
    return assign_keys(
        new_versions, SURROGATE_KEY, [dimension.key], last_key, batch=[RUN_VERSION]
    )


def _close_versions(versions: DataFrame) -> DataFrame:
    """Return the versions that have a ``closed_by``, expired and tagged with the closing run."""
    to_expire = versions.where("closed_by IS NOT NULL").withColumn(
        RUN_VERSION, col("closed_by.run")
    )
    return expire_versions(to_expire, col("closed_by.time"))


def merge_changes(
    history: DataFrame, changes: DataFrame, dimension: Dimension, last_key: int
) -> KeyedRows:
    """Return the history rows to upsert for one run's accepted changes, omitting unchanged rows.

    New surrogate keys are assigned consecutively after ``last_key``.
    """
    key = dimension.key
    columns = dimension.history_table.columns
    new_versions = _build_keyed_versions(changes, dimension, last_key)
    closing_events = changes.select(
        col("ct_key").alias(key), _closing_event().alias("closed_by")
    )
    closed_versions = _close_versions(
        history.where(CURRENT_FLAG).join(closing_events, key)
    )
    return KeyedRows(
        new_versions.rows.select(columns).union(closed_versions.select(columns)),
        new_versions.last_key,
    )


def merge_runs(
    history: DataFrame, changes: DataFrame, dimension: Dimension, last_key: int
) -> DataFrame:
    """Compute the ``merge_changes`` rows for all runs in one pass, tagged with ``RUN_VERSION``."""
    key = dimension.key
    columns = [RUN_VERSION, *dimension.history_table.columns]
    new_versions = _build_keyed_versions(
        add_next_closing_event(changes), dimension, last_key, "closed_by"
    ).rows
    existing_versions = history.where(CURRENT_FLAG).join(
        get_first_closing_events(changes, key), key
    )
    dfs = (
        df.select(columns)
        for df in (
            new_versions,
            _close_versions(new_versions),
            _close_versions(existing_versions),
        )
    )
    return reduce(DataFrame.union, dfs)


def get_current_versions(history: DataFrame, key: str) -> DataFrame:
    """Return each entity's current version, or the most recently loaded if there are several."""
    return latest_per_key(history.where(CURRENT_FLAG), [key], [SURROGATE_KEY])


def assign_island_ids(
    history: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``stretch``, a per-entity island id starting at 1 (the gaps-and-islands pattern).

    A version extends the previous version's island if it starts at that version's expiration and
    has the same values in ``columns``. Gaps and overlaps always start a new island.
    """
    equality_checks = [f"_previous.`{name}` <=> `{name}`" for name in columns]
    same_island_sql = " AND ".join(
        [f"_previous.{EXPIRATION_DATE} <=> {EFFECTIVE_DATE}", *equality_checks]
    )
    return (
        OrderedGroups.of(history, key, VERSION_ORDER)
        .with_previous("_previous", [EXPIRATION_DATE, *columns])
        .with_running_sum("stretch", expr(f"if({same_island_sql}, 0, 1)"))
        .rows.drop("_previous")
    )


def island_aggregates() -> list[Column]:
    """Return aggregates for an island's ``first`` version, ``ended_at`` and ``version_count``."""
    sort_key = struct(*VERSION_ORDER)
    return [
        F.min(sort_key).alias("first"),
        max_by(EXPIRATION_DATE, sort_key).alias("ended_at"),
        count("*").alias("version_count"),
    ]
