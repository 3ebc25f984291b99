"""Change log reports that run on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starkeep.functions.clock import WAREHOUSE_ZONE
from starkeep.model.source import CHANGE_LOG, COLUMN_LINEAGE
from starkeep.operators import changes
from starkeep.plans.changes.log import (
    RETENTION_REPORT,
    commit_times,
    estimate_fan_out,
    trim_log,
)
from starkeep.plans.defaults import LAST_SYNC_VERSION
from starkeep.plans.dimensions import PRODUCT
from starkeep.sources.readers import ParquetSource
from starkeep.sources.scratch import scratch_folder


def net_changes(
    spark: SparkSession,
    folder: str,
    since: int = LAST_SYNC_VERSION,
    until: int | None = None,
) -> DataFrame:
    """Return one net change per source row for versions after ``since`` and up to ``until``."""
    change_log = ParquetSource(spark, folder).read(CHANGE_LOG)
    return changes.get_net_changes(change_log, COLUMN_LINEAGE, since, until)


def change_fanout(
    spark: SparkSession, folder: str, since: int = LAST_SYNC_VERSION
) -> DataFrame:
    """Count the products affected by each pending category, model or description change."""
    tables = ("category", "model", "description")
    return estimate_fan_out(
        PRODUCT, ParquetSource(spark, folder), since, tables
    ).selectExpr(
        "source_table", "row_ids[0] AS changed_id", "last_version", "product_count"
    )


def change_log_retention(
    spark: SparkSession, folder: str, since: int = LAST_SYNC_VERSION
) -> DataFrame:
    """Report per-table retention statistics and whether a sync can resume from ``since``."""
    trimmed_source = trim_log(
        ParquetSource(spark, folder), scratch_folder(spark, "change-log")
    )
    can_resume = col("min_valid_version") <= since
    return trimmed_source.read(RETENTION_REPORT).withColumn("can_resume", can_resume)


def commit_times_local(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's commit time in the New York and Lima time zones."""
    zones = {"eastern_time": WAREHOUSE_ZONE, "lima_time": "America/Lima"}
    return commit_times(ParquetSource(spark, folder).read(CHANGE_LOG), zones)
