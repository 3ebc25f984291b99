"""Change log version checks, reports and retention."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from starkeep.errors import ChangesExpiredError
from starkeep.functions.clock import EPOCH, timestamp_literal, utc_to_local
from starkeep.functions.money import coalesce_zero
from starkeep.model.dimension import Dimension
from starkeep.model.source import CHANGE_LOG_KEY, CHANGE_LOG, CHANGE_RETENTION
from starkeep.model.table import COUNT, ID, TIMESTAMP, Field, Table
from starkeep.operators.changes import (
    get_latest_row_changes,
    get_changes_between,
    get_current_version,
    find_dependents,
)
from starkeep.operators.numbering import get_max_id
from starkeep.sources.readers import ParquetSource, Source
from starkeep.sources.sinks import VersionedTableStore

RETENTION = timedelta(days=2)

# The retention table that loads check before resuming, plus statistics from the last trim.
RETENTION_REPORT = Table(
    CHANGE_RETENTION.name,
    (
        *CHANGE_RETENTION.pick("source_table"),
        Field("rows_kept", COUNT),
        Field("rows_dropped", COUNT),
        *CHANGE_RETENTION.pick("min_valid_version"),
        Field("oldest_kept_time", TIMESTAMP),
    ),
)


def get_source_version(source: Source) -> int:
    """Return the source's latest change version, even if retention has emptied its log."""
    version = get_current_version(source.read(CHANGE_LOG))
    if source.has(CHANGE_RETENTION):
        return max(
            version,
            get_max_id(source.read(CHANGE_RETENTION).select("min_valid_version")),
        )
    return version


def require_changes_since(dimension: Dimension, source: Source, since: int) -> None:
    """Raise ``ChangesExpiredError`` if retention dropped changes the dimension has not synced."""
    if not source.has(CHANGE_RETENTION):
        return
    is_tracked = col("source_table").isin(*dimension.tracked_tables)
    min_valid_version = get_max_id(
        source.read(CHANGE_RETENTION).where(is_tracked).select("min_valid_version")
    )
    if since < min_valid_version:
        raise ChangesExpiredError(
            f"{dimension.job} stands at version {since}, but changes up to {min_valid_version} are gone; "
            "run a full resync"
        )


def deduplicate_changes(change_log: DataFrame) -> DataFrame:
    """Remove redelivered rows from the change log."""
    return change_log.dropDuplicates(list(CHANGE_LOG_KEY))


def commit_times(change_log: DataFrame, zones: Mapping[str, str]) -> DataFrame:
    """Return each transaction's change count and one commit time column per entry in ``zones``."""
    local_times = [
        utc_to_local("commit_time", zone).alias(name) for name, zone in zones.items()
    ]
    return (
        deduplicate_changes(change_log)
        .groupBy("change_version", "commit_time")
        .agg(*local_times, count("*").alias("change_count"))
    )


def estimate_fan_out(
    dimension: Dimension, source: Source, since: int, tables: Sequence[str]
) -> DataFrame:
    """Count the entities that currently depend on each changed row of the related tables.

    Each dependent entity gets a new version at the next sync, so this predicts expensive syncs.
    """
    row_key = ["source_table", "row_ids"]
    changed_rows = get_latest_row_changes(
        get_changes_between(source.read(CHANGE_LOG), since), tables
    )
    dependent_counts = (
        find_dependents(dimension.dependencies(source), changed_rows, dimension.key)
        .groupBy(row_key)
        .agg(count_distinct(dimension.key).alias("dependents"))
    )
    return changed_rows.join(dependent_counts, row_key, "left").select(
        *row_key,
        "last_version",
        coalesce_zero("dependents", COUNT).alias(f"{dimension.name}_count"),
    )


def trim_log(
    source: Source,
    folder: str,
    retention: timedelta = RETENTION,
    now: datetime | None = None,
) -> ParquetSource:
    """Drop changes older than ``retention`` and publish the trimmed log with RETENTION_REPORT.

    ``now`` is in UTC and defaults to the latest commit time. A sync whose version is below a
    table's ``min_valid_version`` has missed changes. That bound never decreases between trims.
    """
    change_log = deduplicate_changes(source.read(CHANGE_LOG))
    now = now or source.read(CHANGE_LOG).agg(F.max("commit_time")).first()[0] or EPOCH
    is_retained = col("commit_time") >= timestamp_literal(now - retention)

    entries = change_log.select(
        "source_table",
        is_retained.alias("kept"),
        when(~is_retained, col("change_version")).alias("min_valid_version"),
        when(is_retained, col("commit_time")).alias("kept_time"),
    )
    if source.has(CHANGE_RETENTION):
        entries = entries.unionByName(
            source.read(CHANGE_RETENTION), allowMissingColumns=True
        )
    report = entries.groupBy("source_table").agg(
        count_if("kept").alias("rows_kept"),
        count_if(~col("kept")).alias("rows_dropped"),
        coalesce_zero(F.max("min_valid_version"), ID).alias("min_valid_version"),
        F.min("kept_time").alias("oldest_kept_time"),
    )
    tables = {CHANGE_LOG: change_log.where(is_retained), RETENTION_REPORT: report}
    return VersionedTableStore(source.spark, folder).publish(tables)
