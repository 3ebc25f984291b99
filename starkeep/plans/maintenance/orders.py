"""Bulk changes to orders. Updates also deduplicate the headers by order id."""

from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from starkeep.functions.clock import add_days, timestamp_literal
from starkeep.functions.money import line_total
from starkeep.model.source import OPEN_STATUSES, ORDER_HEADERS, ORDER_LINES, OrderStatus
from starkeep.model.table import ID, MONEY, Field, Table
from starkeep.operators.conform import cast_to_schema
from starkeep.operators.edits import update_where, with_generated_ids
from starkeep.operators.grouping import distinct_keys
from starkeep.operators.numbering import get_max_id
from starkeep.plans.sales.orders import ORDER_ID, has_status, compute_order_totals
from starkeep.sources.readers import Source

PAYMENT_TERM_DAYS = 7

LINE_ID = "sales_order_detail_id"
_REQUEST_IDS = {ORDER_ID: "request_order_id", LINE_ID: "request_line_id"}

# Maps each requested line to its generated order and line ids, for the caller to look up.
PLACEMENTS = Table(
    "placements",
    tuple(Field(name, ID) for name in (*_REQUEST_IDS.values(), *_REQUEST_IDS)),
)


def repair_subtotals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Set every subtotal to the sum of the order's lines, or to null if it has none."""
    return (
        headers.dropDuplicates([ORDER_ID])
        .join(compute_order_totals(lines), ORDER_ID, "left")
        .withColumn("subtotal", col("line_total_sum").cast(MONEY))
        .select(headers.columns)
    )


def ship_orders(headers: DataFrame, condition: Column, now: datetime) -> DataFrame:
    """Mark orders matching ``condition`` as shipped at ``now`` and due after the payment term."""
    assignments = {
        "order_status": lit(OrderStatus.SHIPPED.value),
        "ship_date": timestamp_literal(now),
        "due_date": add_days(timestamp_literal(now), PAYMENT_TERM_DAYS),
    }
    return update_where(headers.dropDuplicates([ORDER_ID]), condition, assignments)


def is_open_order_before(cutoff: datetime) -> Column:
    """Return a predicate matching orders placed before ``cutoff`` that are still open."""
    return has_status(*OPEN_STATUSES) & (col("order_date") < timestamp_literal(cutoff))


def cancel_orders(source: Source, condition: Column) -> dict[Table, DataFrame]:
    """Cancel orders matching ``condition`` and delete their lines."""
    headers = source.read(ORDER_HEADERS)
    assignments = {"order_status": lit(OrderStatus.CANCELLED.value)}
    cancelled_ids = distinct_keys(headers.where(condition), [ORDER_ID])
    return {
        ORDER_HEADERS: update_where(
            headers.dropDuplicates([ORDER_ID]), condition, assignments
        ),
        ORDER_LINES: source.read(ORDER_LINES).join(
            cancelled_ids, ORDER_ID, "left_anti"
        ),
    }


def _with_order_numbers(new_orders: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Derive order numbers from order ids, using the first prefix that causes no collisions."""
    existing_numbers = existing_orders.select("sales_order_number")
    for series in count():
        prefix = f"SO{series}-" if series else "SO"
        numbered = new_orders.withColumn(
            "sales_order_number", concat(lit(prefix), ORDER_ID)
        )
        if existing_numbers.join(numbered, "sales_order_number", "left_semi").isEmpty():
            return numbered


def place_orders(
    source: Source, headers: DataFrame, lines: DataFrame, now: datetime
) -> dict[Table, DataFrame]:
    """Insert the requested orders and their lines with new ids, in process as of ``now``.

    The requests use the order table schemas; their ids serve only to join lines to headers.
    Headers are deduplicated, and headers without lines and lines without a header are ignored.
    New order ids also start above those of orphaned lines, so these never join to a new order.
    """
    existing_headers = source.read(ORDER_HEADERS)
    existing_lines = source.read(ORDER_LINES)
    request_order_key, request_line_key = _REQUEST_IDS.values()
    valid_headers = headers.dropDuplicates([ORDER_ID]).join(
        distinct_keys(lines, [ORDER_ID]), ORDER_ID
    )
    max_order_id = get_max_id(
        existing_headers.select(ORDER_ID), existing_lines.select(ORDER_ID)
    )
    requests = valid_headers.withColumnsRenamed(_REQUEST_IDS)
    orders = with_generated_ids(requests, [request_order_key], {ORDER_ID: max_order_id})
    initial_values = {
        "order_status": lit(OrderStatus.IN_PROCESS.value),
        "order_date": timestamp_literal(now),
        "due_date": add_days(timestamp_literal(now), PAYMENT_TERM_DAYS),
        "ship_date": lit(None),
    }
    new_headers = _with_order_numbers(orders, existing_headers).withColumns(
        initial_values
    )

    matched_lines = lines.withColumnsRenamed(_REQUEST_IDS).join(
        orders.select(request_order_key, ORDER_ID), request_order_key
    )
    total = line_total("unit_price", "unit_price_discount", "order_qty")
    priced_lines = matched_lines.withColumn("line_total", total)
    max_line_id = get_max_id(existing_lines.select(LINE_ID))
    new_lines = with_generated_ids(
        priced_lines, [request_line_key], {LINE_ID: max_line_id}
    )
    return {
        ORDER_HEADERS: existing_headers.union(
            cast_to_schema(new_headers, ORDER_HEADERS)
        ),
        ORDER_LINES: existing_lines.union(cast_to_schema(new_lines, ORDER_LINES)),
        PLACEMENTS: new_lines.select(PLACEMENTS.columns),
    }
