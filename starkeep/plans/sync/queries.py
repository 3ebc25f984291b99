"""Entry points that run the warehouse-wide jobs on a folder of Parquet tables."""

from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, replace

from starkeep.functions.clock import timestamp_literal, utc_to_local
from starkeep.functions.money import scale_money
from starkeep.model.dimension import (
    CURRENT_FLAG,
    DELETED_FLAG,
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
)
from starkeep.model.source import (
    CUSTOMERS,
    MODELS,
    ORDER_HEADERS,
    PRODUCTS,
    OrderStatus,
)
from starkeep.model.table import Table
from starkeep.plans.defaults import LAST_SYNC_VERSION
from starkeep.plans.dimensions import DIMENSIONS
from starkeep.plans.dimensions.loads import incremental_load
from starkeep.plans.dimensions.presentation import build_dimension_view
from starkeep.plans.maintenance.customers import find_top_sales_people
from starkeep.plans.maintenance.products import find_underpriced_models
from starkeep.plans.maintenance.updates import Update, edit_source
from starkeep.plans.sync.jobs import bootstrap, summarize_warehouse
from starkeep.plans.sync.snapshot import MANIFEST, snapshot_source
from starkeep.plans.workspace import create_scratch_warehouse, warehouse_with_histories
from starkeep.session import run_concurrently
from starkeep.sources.readers import ParquetSource, Source
from starkeep.sources.scratch import scratch_folder
from starkeep.sources.sinks import FolderTarget, copy_query

ORDERS_IN_STATUS_SINCE = """
    SELECT DISTINCT sales_order_id, customer_id, order_date, subtotal
    FROM {order_header}
    WHERE order_status = :status AND order_date >= :since
"""

SELECTED_ORDERS = Table(
    "selected_orders",
    ORDER_HEADERS.pick("sales_order_id", "customer_id", "order_date", "subtotal"),
)


def warehouse_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a scratch warehouse and return its row counts and totals."""
    warehouse = create_scratch_warehouse(spark)
    bootstrap(ParquetSource(spark, folder), warehouse)
    return summarize_warehouse(warehouse)


def source_database_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the source and return the manifest of row counts and their shared change version."""
    snapshot = snapshot_source(
        ParquetSource(spark, folder), scratch_folder(spark, "snapshot")
    )
    return snapshot.read(MANIFEST)


def copy_query_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load a table with cancelled orders since 2023, then reload with shipped orders since 2024."""
    source = ParquetSource(spark, folder)
    target = FolderTarget(spark, scratch_folder(spark, "copy"), SELECTED_ORDERS)
    for status, year in ((OrderStatus.CANCELLED, 2023), (OrderStatus.SHIPPED, 2024)):
        parameters = {"status": expr(f"{status.value}S"), "since": datetime(year, 1, 1)}
        copy_query(source, ORDERS_IN_STATUS_SINCE, parameters, target)
    return target.read()


def build_seasonal_updates(
    source: Source,
    committed_at: datetime,
    price_factor: Decimal = Decimal("1.05"),
    markup: Decimal = Decimal("1.5"),
    new_sales_person: str = "desk@sales.example",
    launched_before: datetime = datetime(2020, 1, 1),
    name_replacement: tuple[str, str] = ("Mk", "Mark"),
) -> list[Update]:
    """Build the seasonal updates to the source tables.

    They reprice underpriced models, reassign the top sales person's customers, discontinue old
    products and rename models.
    """
    underpriced_models = find_underpriced_models(source.read(PRODUCTS), markup)
    top_sales_people = find_top_sales_people(source.read(CUSTOMERS))
    should_discontinue = isnull("sell_end_date") & (
        col("sell_start_date") < timestamp_literal(launched_before)
    )
    model_name, (old, new) = col("model_name"), map(lit, name_replacement)
    return [
        Update(
            PRODUCTS,
            underpriced_models,
            {"list_price": scale_money("list_price", price_factor)},
        ),
        Update(CUSTOMERS, top_sales_people, {"sales_person": lit(new_sales_person)}),
        Update(
            PRODUCTS,
            should_discontinue,
            {"sell_end_date": utc_to_local(timestamp_literal(committed_at))},
        ),
        Update(
            MODELS,
            model_name.contains(old),
            {"model_name": replace(model_name, old, new)},
        ),
    ]


def edit_and_sync(
    spark: SparkSession,
    folder: str,
    committed_at: datetime = datetime(2024, 11, 4, 14, 30),
    since: int = LAST_SYNC_VERSION,
) -> DataFrame:
    """Apply ``build_seasonal_updates``, sync both dimensions and return their edited columns."""
    original_source = ParquetSource(spark, folder)
    updates = build_seasonal_updates(original_source, committed_at)
    copy_path = scratch_folder(spark, "source")
    source, warehouse = run_concurrently(
        spark,
        partial(
            edit_source, original_source, updates, copy_path, committed_at, after=since
        ),
        partial(warehouse_with_histories, original_source, *DIMENSIONS, version=since),
    )
    loads = [
        partial(incremental_load, dimension, source, warehouse, "edits")
        for dimension in DIMENSIONS
    ]
    run_concurrently(spark, *loads)
    customers, products = (
        build_dimension_view(dimension, warehouse.history(dimension)).withColumns(
            {"dimension_name": lit(dimension.name), "entity_id": col(dimension.key)}
        )
        for dimension in DIMENSIONS
    )
    return customers.unionByName(products, allowMissingColumns=True).select(
        *("dimension_name", "entity_id", "sales_person", "list_price", "sell_end_date"),
        *("product_model", EFFECTIVE_DATE, EXPIRATION_DATE, CURRENT_FLAG, DELETED_FLAG),
    )
