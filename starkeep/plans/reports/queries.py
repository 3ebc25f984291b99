"""Entry points that run the reports on a folder of Parquet tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starkeep.model.source import ORDER_LINES
from starkeep.operators.sets import union_with_label
from starkeep.plans.defaults import BASE_INSTANT
from starkeep.plans.dimensions import CUSTOMER, DIMENSIONS, PRODUCT
from starkeep.plans.reports import estimates, histories, orders, products, revenue
from starkeep.plans.sales.orders import get_shipped_lines
from starkeep.plans.workspace import read_source_and_history, read_history
from starkeep.sources.readers import ParquetSource
from starkeep.sources.scratch import scratch_folder
from starkeep.sources.sinks import FolderTarget


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per sales channel, with year-to-date and year-over-year figures."""
    return revenue.monthly_trend(ParquetSource(spark, folder))


def shipping_geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, buyers and revenue by shipping city, with subtotals."""
    return revenue.geography_rollup(ParquetSource(spark, folder))


def sales_person_as_was_as_is(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue per sales person by order-time (as-was) and current (as-is) assignment."""
    return revenue.sales_person_comparison(
        *read_source_and_history(spark, folder, CUSTOMER)
    )


def gross_margin_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly margin and price realisation per subcategory."""
    return revenue.gross_margin(*read_source_and_history(spark, folder, PRODUCT))


def revenue_at_constant_prices(
    spark: SparkSession, folder: str, base: datetime = BASE_INSTANT
) -> DataFrame:
    """Return monthly sales valued at list prices as of the order date and as of ``base``."""
    return revenue.constant_price_values(
        *read_source_and_history(spark, folder, PRODUCT), base
    )


def category_subtree_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue through all levels of the current category hierarchy."""
    return revenue.subtree_revenue(ParquetSource(spark, folder))


def top_products_per_subcategory(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by revenue per subcategory and year."""
    return products.top_products(
        *read_source_and_history(spark, folder, PRODUCT), count
    )


def products_bought_together(
    spark: SparkSession, folder: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that appear together in at least ``min_orders`` shipped orders."""
    return products.frequently_bought_together(
        get_shipped_lines(ParquetSource(spark, folder)), min_orders
    )


def sales_outside_selling_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines ordered before their product went on sale or after it was withdrawn."""
    return products.sales_outside_selling_period(
        *read_source_and_history(spark, folder, PRODUCT)
    )


def price_change_impact(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Return each list price change with the units sold before and after it."""
    return products.price_change_impact(
        *read_source_and_history(spark, folder, PRODUCT), days
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers in each monthly cohort who order again in each later month."""
    return orders.cohort_retention(ParquetSource(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily backlog of orders that are placed but not yet shipped."""
    return orders.daily_backlog(ParquetSource(spark, folder))


def sales_person_tenures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's contiguous periods with the same sales person."""
    return histories.sales_person_tenures(read_history(spark, folder, CUSTOMER))


def monthly_customer_snapshot(
    spark: SparkSession,
    folder: str,
    first: date = date(2023, 1, 1),
    last: date = date(2024, 11, 1),
) -> DataFrame:
    """Return the customer base at the start of each month, by country and sales person."""
    return histories.monthly_customer_base(
        read_history(spark, folder, CUSTOMER), first, last
    )


def column_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each dimension column changes, to help choose its SCD type."""
    counts = {
        dimension.name: histories.column_change_counts(
            read_history(spark, folder, dimension), dimension
        )
        for dimension in DIMENSIONS
    }
    return union_with_label("dimension_name", counts)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per category, monthly and all-time, from the stored sketches."""
    target = FolderTarget(
        spark, scratch_folder(spark, "sketches"), estimates.BUYER_SKETCHES
    )
    target.replace(
        estimates.build_buyer_sketches(*read_source_and_history(spark, folder, PRODUCT))
    )
    monthly = target.read()
    return estimates.estimate_buyers(
        monthly.unionByName(estimates.merge_sketches(monthly, "all"))
    )


def approx_shipping_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the time from order to shipment, per shipping method and year."""
    return estimates.shipping_delays(ParquetSource(spark, folder))


def approx_heavy_products(
    spark: SparkSession, folder: str, share: float = 0.002
) -> DataFrame:
    """Return the heavy-hitter products in the order lines, with estimated counts."""
    return estimates.find_heavy_hitter_products(
        ParquetSource(spark, folder).read(ORDER_LINES), share
    )
