"""Product reports: top sellers, market basket analysis, selling periods and price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
    year,
)

from starkeep.functions.clock import add_days
from starkeep.functions.money import ratio
from starkeep.model.dimension import (
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    SURROGATE_KEY,
    VERSION_ORDER,
)
from starkeep.operators.grouping import distinct_keys, aggregate_by_key
from starkeep.operators.ordered import OrderedGroups
from starkeep.operators.pairs import find_frequent_pairs
from starkeep.plans.dimensions.product import CATEGORY_COLUMNS, with_categories
from starkeep.plans.sales.orders import ORDER_ID, get_shipped_lines
from starkeep.sources.readers import Source
from starkeep.sources.scratch import materialize


def top_products(source: Source, history: DataFrame, top_n: int) -> DataFrame:
    """Return the top products by revenue per subcategory and year, with their revenue share."""
    group_cols = ["order_year", *CATEGORY_COLUMNS]
    yearly_revenue = (
        get_shipped_lines(source, "order_date")
        .groupBy(year("order_date").alias("order_year"), "product_id")
        .agg(F.sum("line_total").alias("revenue"))
    )
    products = with_categories(yearly_revenue, history, "product_name")
    totals = products.groupBy(group_cols).agg(F.sum("revenue").alias("group_revenue"))
    # With rank as the only window function, Spark keeps each task's top N rows before the shuffle.
    rank = row_number().over(
        Window.partitionBy(group_cols).orderBy(desc("revenue"), "product_id")
    )
    return (
        products.withColumn("revenue_rank", rank)
        .where(col("revenue_rank") <= top_n)
        .join(totals, group_cols)
        .select(
            *group_cols,
            "revenue_rank",
            "product_id",
            "product_name",
            "revenue",
            ratio("revenue", "group_revenue").alias("revenue_share"),
        )
    )


def frequently_bought_together(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with confidence and lift."""
    basket_items = materialize(
        lines.select(ORDER_ID, "product_id").distinct().toDF("basket", "item")
    )
    order_count = basket_items.select("basket").distinct().count()
    return (
        find_frequent_pairs(basket_items, min_orders)
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn("confidence", ratio("pair_orders", "orders_a"))
        .withColumn("lift", col("confidence") * order_count / col("orders_b"))
    )


def sales_outside_selling_period(source: Source, history: DataFrame) -> DataFrame:
    """Return one row per shipped line and selling period boundary that its order date violates."""
    version_order = struct(*VERSION_ORDER)
    bounds = {
        "before_start": min_by("sell_start_date", version_order),
        "after_end": max_by("sell_end_date", version_order),
        "after_discontinued": max_by("discontinued_date", version_order),
        "after_delete": F.max(EXPIRATION_DATE),
    }
    periods = aggregate_by_key(
        history, ["product_id"], *(bound.alias(name) for name, bound in bounds.items())
    )
    line_cols = ["sales_order_detail_id", "product_id", "order_date", "line_total"]
    return (
        get_shipped_lines(source, "order_date")
        .join(periods, "product_id")
        .where(
            "order_date < before_start "
            "OR order_date > least(after_end, after_discontinued, after_delete)"
        )
        .unpivot(line_cols, list(bounds), "finding", "limit_date")
        .where(
            "if(finding = 'before_start', order_date < limit_date, order_date > limit_date)"
        )
        .select(
            line_cols[0],
            "finding",
            "product_id",
            "order_date",
            "limit_date",
            "line_total",
        )
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Return the product versions whose list price differs from the previous version's."""
    prices = history.select(SURROGATE_KEY, "product_id", EFFECTIVE_DATE, "list_price")
    return (
        OrderedGroups.of(prices, "product_id", VERSION_ORDER)
        .with_previous("previous", ["list_price"])
        .rows.where("list_price <> previous.list_price")
        .selectExpr(
            SURROGATE_KEY,
            "product_id",
            f"{EFFECTIVE_DATE} AS changed_at",
            "previous.list_price AS old_price",
            "list_price AS new_price",
        )
    )


def price_change_impact(source: Source, history: DataFrame, days: int) -> DataFrame:
    """Return each price change with the units ordered in the ``days`` before and after it.

    Joining changes to lines would explode the row count for products with many of both.
    Instead, each change inserts three marker rows into its product's sales events, and the units
    sold between two markers are the difference of their running totals.
    """
    changes = materialize(price_changes(history))
    changed_at = col("changed_at")
    marker_times = array(
        add_days(changed_at, -days), changed_at, add_days(changed_at, days)
    )
    markers = changes.select(
        "product_id", SURROGATE_KEY, posexplode(marker_times).alias("mark", "time")
    ).withColumns({"is_sale": lit(False), "units": lit(0)})
    sales = (
        get_shipped_lines(source, "order_date")
        .join(distinct_keys(changes, ["product_id"]), "product_id", "left_semi")
        .groupBy("product_id", col("order_date").alias("time"))
        .agg(lit(True).alias("is_sale"), F.sum("order_qty").alias("units"))
    )
    # Markers sort before sales with the same timestamp, so periods are half-open: [start, end).
    events = materialize(markers.unionByName(sales, allowMissingColumns=True))
    ordered_events = OrderedGroups.of(
        events, "product_id", ["time", "is_sale", SURROGATE_KEY, "mark"]
    )
    at_start, at_change, at_end = (
        F.max(when(col("mark") == n, col("sold"))) for n in range(3)
    )
    units = (
        ordered_events.with_running_sum("sold", col("units"))
        .rows.where("NOT is_sale")
        .groupBy(SURROGATE_KEY)
        .agg(
            (at_change - at_start).alias("units_before"),
            (at_end - at_change).alias("units_after"),
        )
    )
    return changes.join(units, SURROGATE_KEY)
