"""Entry points that run the sales jobs on a folder of Parquet source and history tables."""

from pyspark.sql import DataFrame, SparkSession

from starkeep.functions.money import coalesce_zero
from starkeep.model.sales import QUARANTINED_ORDERS
from starkeep.model.table import COUNT
from starkeep.plans.defaults import LAST_SYNC_VERSION
from starkeep.plans.dimensions import CUSTOMER, DIMENSIONS, PRODUCT
from starkeep.plans.dimensions.loads import incremental_load
from starkeep.plans.sales import reconciliation, star
from starkeep.plans.sales.facts import KeyedOrders, KeyLookups
from starkeep.plans.sales.loads import load_sales, quarantine_orders, stage_orders
from starkeep.plans.sales.orders import (
    ORDER_ID,
    compute_order_totals,
    get_shipped_orders,
)
from starkeep.plans.workspace import warehouse_with_histories
from starkeep.sources.readers import ParquetSource, Source
from starkeep.sources.scratch import scratch_folder
from starkeep.sources.sinks import FolderTarget
from starkeep.sources.staging import StagingArea


def _read_histories(source: Source) -> tuple[DataFrame, DataFrame]:
    return source.read(CUSTOMER.history_table), source.read(PRODUCT.history_table)


def sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fact rows that an initial sales load would write, without a warehouse."""
    source = ParquetSource(spark, folder)
    return KeyedOrders.from_source(
        source, KeyLookups.of(*_read_histories(source))
    ).facts()


def shipped_order_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the shipped orders and return their headers with line counts and totals."""
    source = ParquetSource(spark, folder)
    staging = StagingArea(spark, scratch_folder(spark, "staging"))
    headers, lines = stage_orders(
        get_shipped_orders(source), source, staging, "extract"
    )
    return headers.rows.join(compute_order_totals(lines.rows), ORDER_ID, "left").select(
        *headers.rows.columns,
        coalesce_zero("line_count", COUNT).alias("line_count"),
        "line_total_sum"
    )


def sales_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of all shipped orders and return the stored fact table."""
    source = ParquetSource(spark, folder)
    warehouse = warehouse_with_histories(source, *DIMENSIONS)
    load_sales(source, warehouse, "initial")
    return warehouse.facts()


def sales_order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shipped orders that fail validation, with all their rejection reasons."""
    source = ParquetSource(spark, folder)
    lookups = KeyLookups.of(*_read_histories(source))
    quarantine = quarantine_orders(source, lookups, scratch_folder(spark, "quarantine"))
    return quarantine.read(QUARANTINED_ORDERS)


def sales_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the source's shipped orders against the facts by month."""
    source = ParquetSource(spark, folder)
    return reconciliation.reconcile_by_month(source, sales_facts(spark, folder))


def allocation_residue_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose allocated tax or freight does not sum to the header, with the cause."""
    return reconciliation.find_allocation_residuals(ParquetSource(spark, folder))


def stale_customer_keys(
    spark: SparkSession, folder: str, since: int = LAST_SYNC_VERSION
) -> DataFrame:
    """Return shipped orders that would get a stale or null customer key before the sync."""
    source = ParquetSource(spark, folder)
    warehouse = warehouse_with_histories(source, CUSTOMER, version=since)
    history_before = warehouse.history(CUSTOMER)
    incremental_load(CUSTOMER, source, warehouse, "sync")
    history_after = warehouse.history(CUSTOMER)
    return reconciliation.find_stale_customer_keys(
        get_shipped_orders(source), history_before, history_after
    )


def revenue_by_category_and_sales_person(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipped revenue by current product category and sales person at order time."""
    source = ParquetSource(spark, folder)
    return star.revenue_by_category_and_sales_person(source, *_read_histories(source))


def sales_star_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the facts joined with customer and product attributes, and return the result."""
    target = FolderTarget(spark, scratch_folder(spark, "export"), star.STAR_EXPORT)
    star.export_star(
        sales_facts(spark, folder),
        *_read_histories(ParquetSource(spark, folder)),
        target
    )
    return target.read()
