"""Run the streaming queries by replaying Parquet tables in chunks, restarting between chunks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.model.dimension import CURRENT_FLAG
from starkeep.model.source import CHANGE_LOG, ORDER_HEADERS
from starkeep.model.table import Table
from starkeep.operators.scd import nullify_open_end
from starkeep.plans.defaults import LAST_SYNC_VERSION
from starkeep.plans.dimensions import CUSTOMER, DIMENSIONS, PRODUCT
from starkeep.plans.workspace import read_history, warehouse_with_histories
from starkeep.sources.readers import ParquetSource
from starkeep.sources.scratch import scratch_folder
from starkeep.streaming.history import stream_history
from starkeep.streaming.loads import stream_change_log, stream_facts
from starkeep.streaming.monitors import (
    ChangeActivity,
    DailyRevenue,
    Monitor,
    PendingChanges,
)
from starkeep.streaming.runner import replay


def _run_monitor(monitor: Monitor, folder: str, table: Table) -> DataFrame:
    start_query = partial(
        monitor.start, partitions=monitor.spark.sparkContext.defaultParallelism
    )
    replay(ParquetSource(monitor.spark, folder), table, start_query)
    return monitor.result()


def stream_customer_sync(
    spark: SparkSession, folder: str, since: int = LAST_SYNC_VERSION
) -> DataFrame:
    """Stream the change log into the customer history and return the current customers."""
    source = ParquetSource(spark, folder)
    warehouse = warehouse_with_histories(source, CUSTOMER, version=since)
    replay(
        source,
        CHANGE_LOG,
        lambda change_log: stream_change_log(CUSTOMER, change_log, source, warehouse),
    )
    return (
        warehouse.history(CUSTOMER)
        .where(CURRENT_FLAG)
        .select(CUSTOMER.entity_table.columns)
    )


def stream_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staged change files into the product history and return it."""
    source = ParquetSource(spark, folder)
    warehouse = warehouse_with_histories(source, PRODUCT)
    replay(
        source,
        PRODUCT.extract_table,
        lambda changes: stream_history(PRODUCT, changes, warehouse),
    )
    return nullify_open_end(warehouse.history(PRODUCT))


def stream_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all order headers into the fact table and return it."""
    source = ParquetSource(spark, folder)
    warehouse = warehouse_with_histories(source, *DIMENSIONS)
    replay(
        source, ORDER_HEADERS, lambda headers: stream_facts(headers, source, warehouse)
    )
    return warehouse.facts()


def stream_net_changes(
    spark: SparkSession, folder: str, since: int = LAST_SYNC_VERSION
) -> DataFrame:
    """Stream the full change log and return the pending net change per source row."""
    monitor = PendingChanges(spark, scratch_folder(spark, "pending-changes"), since)
    return _run_monitor(monitor, folder, CHANGE_LOG)


def stream_change_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full change log and return change counts per hour, table and operation."""
    return _run_monitor(
        ChangeActivity(spark, scratch_folder(spark, "activity")), folder, CHANGE_LOG
    )


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all order headers and return revenue per order day and sales person."""
    history = read_history(spark, folder, CUSTOMER)
    monitor = DailyRevenue(spark, scratch_folder(spark, "daily-revenue"), history)
    return _run_monitor(monitor, folder, ORDER_HEADERS)
