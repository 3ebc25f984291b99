"""Entry points for running bulk maintenance on a folder of Parquet tables.

Each update publishes the modified tables to the shared scratch folder and builds its report from
the written data.
"""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from starkeep.functions.clock import max_expiration_to_null
from starkeep.functions.money import coalesce_zero
from starkeep.model.dimension import (
    CURRENT_FLAG,
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    SURROGATE_KEY,
)
from starkeep.model.source import (
    ADDRESSES,
    CATEGORIES,
    CUSTOMERS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    OrderStatus,
)
from starkeep.model.table import COUNT, Table
from starkeep.operators.sets import union_with_label
from starkeep.plans.dimensions import DIMENSIONS, PRODUCT
from starkeep.plans.maintenance import orders, products
from starkeep.plans.maintenance.compaction import build_compaction_map
from starkeep.plans.maintenance.customers import prune_customers
from starkeep.plans.maintenance.repair import (
    REPAIRED_KEY,
    key_mapping_table,
    publish_repairs,
)
from starkeep.plans.sales.orders import ORDER_ID, has_status
from starkeep.plans.workspace import read_history
from starkeep.sources.readers import ParquetSource, Source
from starkeep.sources.scratch import scratch_folder
from starkeep.sources.sinks import VersionedTableStore


def _publish(spark: SparkSession, tables: Mapping[Table, DataFrame]) -> Source:
    return VersionedTableStore(spark, scratch_folder(spark, "source")).publish(tables)


def _read_distinct_orders(source: Source) -> DataFrame:
    return source.read(ORDER_HEADERS).dropDuplicates([ORDER_ID])


def _line_counts(source: Source, count_column: str) -> DataFrame:
    return (
        source.read(ORDER_LINES).groupBy(ORDER_ID).agg(count("*").alias(count_column))
    )


def repair_order_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each order's subtotal from its lines and return the old and new values."""
    source = ParquetSource(spark, folder)
    repaired = orders.repair_subtotals(
        source.read(ORDER_HEADERS), source.read(ORDER_LINES)
    )
    after_df = _publish(spark, {ORDER_HEADERS: repaired}).read(ORDER_HEADERS)
    before_df = _read_distinct_orders(source).selectExpr(
        ORDER_ID, "subtotal AS old_subtotal"
    )
    return after_df.join(before_df, ORDER_ID).selectExpr(
        ORDER_ID,
        "old_subtotal",
        "subtotal",
        "tax_amt",
        "freight",
        "NOT (subtotal <=> old_subtotal) AS changed",
    )


def ship_open_orders(
    spark: SparkSession, folder: str, now: datetime = datetime(2024, 11, 4, 9, 30)
) -> DataFrame:
    """Mark in-process orders as shipped at ``now`` and return all orders."""
    source = ParquetSource(spark, folder)
    is_in_process = has_status(OrderStatus.IN_PROCESS)
    shipped = orders.ship_orders(source.read(ORDER_HEADERS), is_in_process, now)
    after_df = _publish(spark, {ORDER_HEADERS: shipped}).read(ORDER_HEADERS)
    before_df = _read_distinct_orders(source).select(
        ORDER_ID, is_in_process.alias("updated")
    )
    return after_df.join(before_df, ORDER_ID).select(
        ORDER_ID, "order_status", "order_date", "ship_date", "due_date", "updated"
    )


def cancel_stale_orders(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Cancel open orders placed before ``cutoff`` and return status and line counts per order."""
    source = ParquetSource(spark, folder)
    is_stale = orders.is_open_order_before(cutoff)
    published = _publish(spark, orders.cancel_orders(source, is_stale))
    cancelled = (
        _read_distinct_orders(source)
        .where(is_stale)
        .join(_line_counts(source, "lines"), ORDER_ID, "left")
        .select(ORDER_ID, coalesce_zero("lines", COUNT).alias("lines_before"))
    )
    return (
        published.read(ORDER_HEADERS)
        .join(cancelled, ORDER_ID, "left")
        .join(_line_counts(published, "lines_after"), ORDER_ID, "full")
        .select(
            ORDER_ID,
            "order_status",
            isnotnull("lines_before").alias("cancelled_now"),
            coalesce_zero("lines_before", COUNT).alias("lines_deleted"),
            coalesce_zero("lines_after", COUNT).alias("lines_left"),
        )
    )


def prune_customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Delete customers with no orders and return the remaining customers and addresses."""
    published = _publish(spark, prune_customers(ParquetSource(spark, folder)))
    customers = published.read(CUSTOMERS).selectExpr(
        "customer_id AS row_id", "customer_id", "CAST(NULL AS STRING) AS address_type"
    )
    addresses = published.read(ADDRESSES).selectExpr(
        "address_id AS row_id", "customer_id", "address_type"
    )
    return union_with_label("table_name", {"customer": customers, "address": addresses})


def reprice_products(
    spark: SparkSession,
    folder: str,
    factor: Decimal = Decimal("1.05"),
    markup: Decimal = Decimal("1.5"),
) -> DataFrame:
    """Reprice models sold below ``markup`` and return each product's old and new list price."""
    before_df = ParquetSource(spark, folder).read(PRODUCTS)
    model_ids = products.find_underpriced_models(before_df, markup)
    published = _publish(
        spark, {PRODUCTS: products.reprice_models(before_df, model_ids, factor)}
    )
    return (
        published.read(PRODUCTS)
        .join(
            before_df.selectExpr("product_id", "list_price AS old_list_price"),
            "product_id",
        )
        .join(model_ids.withColumn("chosen", lit(True)), "product_model_id", "left")
        .select(
            "product_id",
            "product_model_id",
            "old_list_price",
            "list_price",
            isnotnull("chosen").alias("repriced"),
        )
    )


def split_subcategories(
    spark: SparkSession, folder: str, price_threshold: Decimal = Decimal(50)
) -> DataFrame:
    """Split subcategories at ``price_threshold`` and return each product's old and new category."""
    source = ParquetSource(spark, folder)
    segment = when(col("list_price") < price_threshold, "Basic").otherwise("Premium")
    published = _publish(spark, products.split_subcategories(source, segment))
    before_df = source.read(PRODUCTS).selectExpr(
        "product_id", "product_category_id AS old_category_id"
    )
    return (
        published.read(PRODUCTS)
        .join(before_df, "product_id")
        .join(published.read(CATEGORIES), "product_category_id", "left")
        .selectExpr(
            "product_id",
            "old_category_id",
            "product_category_id",
            "category_name",
            "parent_category_id",
            "NOT (product_category_id <=> old_category_id) AS moved",
        )
    )


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Map each product version to the version that compaction would merge it into."""
    return build_compaction_map(read_history(spark, folder, PRODUCT), PRODUCT)


def history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the customer and product histories and return the published outcome per version."""
    histories = {dim: read_history(spark, folder, dim) for dim in DIMENSIONS}
    published = publish_repairs(
        histories, VersionedTableStore(spark, scratch_folder(spark, "repaired"))
    )
    reports = {}
    for dimension in DIMENSIONS:
        versions = published.read(dimension.history_table).select(
            col(SURROGATE_KEY).alias(REPAIRED_KEY),
            col(EFFECTIVE_DATE).alias("repaired_effective_date"),
            max_expiration_to_null(EXPIRATION_DATE).alias("repaired_expiration_date"),
            col(CURRENT_FLAG).alias("repaired_current_flag"),
        )
        key_mapping = published.read(key_mapping_table(dimension)).join(
            versions, REPAIRED_KEY, "left"
        )
        entity_id = col(dimension.key).alias("entity_id")
        output_columns = SURROGATE_KEY, entity_id, "outcome", *versions.columns
        reports[dimension.name] = key_mapping.select(*output_columns)
    return union_with_label("dimension_name", reports)
