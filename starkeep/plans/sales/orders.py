"""Read and filter source orders. Headers may contain duplicates; lines must be unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starkeep.model.sales import STAGED_HEADERS
from starkeep.model.source import (
    ORDER_HEADERS,
    ORDER_LINES,
    LOCATION_COLUMNS,
    OrderStatus,
)
from starkeep.operators.grouping import drop_copies, skew_join
from starkeep.sources.readers import Source

ORDER_ID = "sales_order_id"


def has_status(*statuses: OrderStatus) -> Column:
    """Return a predicate matching orders with any of the given statuses."""
    return col("order_status").isin(*(status.value for status in statuses))


def get_shipped_orders(source: Source) -> DataFrame:
    """Return the shipped order headers, deduplicated by order id."""
    headers = source.read(ORDER_HEADERS)
    return drop_copies(headers.where(has_status(OrderStatus.SHIPPED)), [ORDER_ID])


def get_orders_by_ids(headers: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Return the deduplicated headers of the shipped orders in ``order_ids``."""
    shipped = headers.where(has_status(OrderStatus.SHIPPED))
    return skew_join(shipped, order_ids, [ORDER_ID], "left_semi").dropDuplicates(
        [ORDER_ID]
    )


def get_shipped_lines(source: Source, *header_columns: str) -> DataFrame:
    """Return the lines of shipped orders, joined with the given header columns."""
    headers = get_shipped_orders(source).select(ORDER_ID, *header_columns)
    return skew_join(source.read(ORDER_LINES), headers, [ORDER_ID])


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines per order into ``line_count``, ``units`` and ``line_total_sum``."""
    return lines.groupBy(ORDER_ID).agg(
        count("*").alias("line_count"),
        F.sum("order_qty").alias("units"),
        F.sum("line_total").alias("line_total_sum"),
    )


def get_shipped_order_totals(source: Source) -> DataFrame:
    """Return the shipped orders that have lines, with totals from ``compute_order_totals``."""
    return get_shipped_orders(source).join(
        compute_order_totals(source.read(ORDER_LINES)), ORDER_ID
    )


def find_pending_order_ids(headers: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the ids of shipped orders that are not yet in the fact table.

    Orders are compared by id, not by date, because one may ship months after it was placed.
    """
    shipped_ids = (
        headers.where(has_status(OrderStatus.SHIPPED)).select(ORDER_ID).distinct()
    )
    # For a small batch of headers, Spark pushes the semi-join down to the fact table scan.
    loaded_ids = (
        facts.select(ORDER_ID).distinct().join(shipped_ids, ORDER_ID, "left_semi")
    )
    return shipped_ids.join(loaded_ids, ORDER_ID, "left_anti")


def get_lines_with_order_date(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of the given orders with ``order_date`` added, as used for staging."""
    return lines.join(headers.select(ORDER_ID, "order_date"), ORDER_ID)


def with_shipping_address(
    headers: DataFrame, addresses: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return headers in the staging schema, replacing both address ids with the shipping address.

    Address columns are null if there is no match. ``extra_columns`` are kept as well.
    """
    shipping_addresses = addresses.selectExpr(
        "address_id AS ship_to_address_id",
        *(f"{name} AS shipping_{name}" for name in LOCATION_COLUMNS),
    )
    return headers.join(shipping_addresses, "ship_to_address_id", "left").select(
        *STAGED_HEADERS.columns, *extra_columns
    )
