"""Order backlog and customer cohort retention reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    min_by,
    months_between,
    posexplode,
    sequence,
    when,
)

from starkeep.functions.clock import truncate_to_day, truncate_to_month
from starkeep.functions.money import coalesce_zero, ratio
from starkeep.model.source import OPEN_STATUSES, ORDER_HEADERS, OrderStatus
from starkeep.model.table import COUNT, MONEY_SUM
from starkeep.plans.sales.orders import ORDER_ID, has_status, get_shipped_orders
from starkeep.sources.readers import Source


def cohort_retention(source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    customer_months = (
        get_shipped_orders(source)
        .groupBy("customer_id", truncate_to_month("order_date").alias("order_month"))
        .agg(count("*").alias("orders"), F.sum("subtotal").alias("subtotal"))
    )
    # Both windows have at most one row per month in each partition, regardless of order volume.
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohort_size = min_by("active_customers", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    months_since = months_between("order_month", "cohort_month").cast("int")
    return (
        customer_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            F.sum("subtotal").cast(MONEY_SUM).alias("subtotal_sum"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", ratio("active_customers", "cohort_size"))
    )


def daily_backlog(source: Source) -> DataFrame:
    """Return daily counts of orders placed, shipped and still open at end of day.

    Each order produces one placed event and at most one shipped event, rather than one row per day
    it is open. Rejected and cancelled orders are excluded because the source does not record when
    they were closed.
    """
    is_shipped = has_status(OrderStatus.SHIPPED) & isnotnull("ship_date")
    orders = source.read(ORDER_HEADERS).where(has_status(*OPEN_STATUSES) | is_shipped)
    ship_day = when(
        is_shipped,
        greatest(truncate_to_day("ship_date"), truncate_to_day("order_date")),
    )
    event_days = array_compact(array(truncate_to_day("order_date"), ship_day))
    daily_deltas = (
        orders.dropDuplicates([ORDER_ID])
        .select("subtotal", posexplode(event_days).alias("leaving", "day"))
        .groupBy("day")
        .agg(
            expr("count_if(leaving = 0) AS placed"),
            expr("count_if(leaving = 1) AS shipped"),
            expr("sum(if(leaving = 0, subtotal, -subtotal)) AS subtotal_change"),
        )
    )
    # There is now at most one row per day. Forward-fill running totals over days with no activity.
    day_window = Window.orderBy("day")
    fill_end_day = coalesce(date_sub(lead("day").over(day_window), 1), "day")
    running_totals = daily_deltas.withColumns(
        {
            "open_orders": F.sum(col("placed") - col("shipped")).over(day_window),
            "open_subtotal": F.sum("subtotal_change").over(day_window).cast(MONEY_SUM),
            "last_quiet_day": fill_end_day,
        }
    )
    is_event_day = col("calendar_day") == col("day")
    return running_totals.withColumn(
        "calendar_day", explode(sequence("day", "last_quiet_day"))
    ).select(
        "calendar_day",
        coalesce_zero(when(is_event_day, col("placed")), COUNT).alias("orders_placed"),
        coalesce_zero(when(is_event_day, col("shipped")), COUNT).alias(
            "orders_shipped"
        ),
        "open_orders",
        "open_subtotal",
    )
