"""Shipped revenue reports by period, geography, sales person and category.

Lines are pre-aggregated per order or product before joins, so that a skewed customer,
product or location contributes only a few rows to downstream stages.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping,
    month,
    when,
    year,
)

from starkeep.functions.clock import truncate_to_month
from starkeep.functions.money import coalesce_zero, ratio
from starkeep.model.dimension import SURROGATE_KEY, ScdType
from starkeep.model.source import ADDRESSES, CATEGORIES, PRODUCTS
from starkeep.model.table import AMOUNT, COUNT, MONEY_SUM
from starkeep.operators.scd import resolve_entity_values, get_latest_values
from starkeep.operators.timeline import Timeline
from starkeep.plans.dimensions.categories import build_category_closure
from starkeep.plans.dimensions.product import CATEGORY_COLUMNS, with_categories
from starkeep.plans.sales.orders import (
    ORDER_ID,
    get_shipped_lines,
    get_shipped_order_totals,
)
from starkeep.sources.readers import Source


def monthly_trend(source: Source) -> DataFrame:
    """Return revenue per month and sales channel, with year-to-date and year-over-year figures."""
    monthly = (
        get_shipped_order_totals(source)
        .groupBy(
            "online_order_flag", truncate_to_month("order_date").alias("order_month")
        )
        .agg(count("*").alias("order_count"), F.sum("line_total_sum").alias("revenue"))
    )
    month_index = year("order_month") * 12 + month("order_month")
    prior_year_window = (
        Window.partitionBy("online_order_flag")
        .orderBy(month_index)
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("online_order_flag", year("order_month")).orderBy(
        month_index
    )
    return monthly.withColumns(
        {
            "revenue_year_to_date": F.sum("revenue").over(ytd_window),
            "revenue_year_before": F.sum("revenue").over(prior_year_window),
        }
    ).withColumn("growth_ratio", ratio("revenue", "revenue_year_before"))


def geography_rollup(source: Source) -> DataFrame:
    """Roll up orders, buyers, units and revenue by shipping city, state, country and total."""
    geo_cols = ("country_region", "state_province", "city")
    locations = source.read(ADDRESSES).selectExpr(
        "address_id AS ship_to_address_id", *geo_cols
    )
    geo_level = (
        when(grouping("city") == 0, "city")
        .when(grouping("state_province") == 0, "state")
        .when(grouping("country_region") == 0, "country")
        .otherwise("total")
    )
    return (
        get_shipped_order_totals(source)
        .join(locations, "ship_to_address_id")
        .rollup(*geo_cols)
        .agg(
            geo_level.alias("geo_level"),
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("units").alias("units"),
            F.sum("line_total_sum").alias("revenue"),
        )
        .select(
            "geo_level", *geo_cols, "order_count", "customer_count", "units", "revenue"
        )
    )


def sales_person_comparison(source: Source, customer_history: DataFrame) -> DataFrame:
    """Compare revenue per sales person by order-time (as-was) and current (as-is) assignment."""
    as_was_cols = {"customer_sk": SURROGATE_KEY, "as_was": "sales_person"}
    current_assignments = get_latest_values(
        customer_history, "customer_id", "sales_person"
    )
    orders = Timeline.of(customer_history, "customer_id", as_was_cols).attach(
        get_shipped_order_totals(source), "order_date"
    )
    return (
        orders.where("customer_sk IS NOT NULL")
        .groupBy("customer_id", "as_was")
        .agg(F.sum("line_total_sum").alias("revenue"))
        .join(
            current_assignments.withColumnRenamed("sales_person", "as_is"),
            "customer_id",
        )
        .withColumn("kept", expr("as_was <=> as_is"))
        .unpivot(["revenue", "kept"], ["as_was", "as_is"], "role", "sales_person")
        .groupBy("sales_person")
        .agg(
            *(
                coalesce_zero(
                    F.sum(when(expr(condition), col("revenue"))), AMOUNT
                ).alias(name)
                for name, condition in (
                    ("revenue_as_was", "role = 'as_was'"),
                    ("revenue_as_is", "role = 'as_is'"),
                    ("revenue_kept", "role = 'as_is' AND kept"),
                )
            )
        )
    )


def gross_margin(source: Source, product_history: DataFrame) -> DataFrame:
    """Return margin and price realisation per month and subcategory.

    Cost and price are as of the order date. Lines with no product version then are excluded.
    """
    price_cols = {"standard_cost": "standard_cost", "list_price": "list_price"}
    lines = Timeline.of(product_history, "product_id", price_cols).attach(
        get_shipped_lines(source, "order_date"), "order_date"
    )
    product_totals = (
        lines.where("list_price IS NOT NULL")
        .groupBy(truncate_to_month("order_date").alias("order_month"), "product_id")
        .agg(
            F.sum("order_qty").alias("units"),
            F.sum("line_total").alias("revenue"),
            expr("sum(order_qty * standard_cost)").cast(AMOUNT).alias("cost"),
            expr("sum(order_qty * list_price)").cast(AMOUNT).alias("list_value"),
        )
    )
    return (
        with_categories(product_totals, product_history)
        .groupBy("order_month", *CATEGORY_COLUMNS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("units", "revenue", "cost", "list_value")
            )
        )
        .withColumn("margin", col("revenue") - col("cost"))
        .withColumn("price_realisation", ratio("revenue", "list_value"))
    )


def constant_price_values(
    source: Source, product_history: DataFrame, base: datetime
) -> DataFrame:
    """Return monthly sales valued at list prices as of the order date and as of ``base``.

    Only lines whose product had a price at both timestamps are comparable. The ratio of the two
    values is a price index: deflating growth by it gives volume growth.
    """
    base_prices = resolve_entity_values(
        product_history, "product_id", {"list_price": ScdType.FIXED}, base
    )
    lines = Timeline.of(product_history, "product_id", {"price": "list_price"}).attach(
        get_shipped_lines(source, "order_date"), "order_date"
    )
    is_comparable = expr("price IS NOT NULL AND list_price IS NOT NULL")
    quantity = when(is_comparable, col("order_qty"))
    return (
        lines.join(base_prices, "product_id", "left")
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            count_if(is_comparable).alias("comparable_lines"),
            count_if(~is_comparable).alias("other_lines"),
            coalesce_zero(F.sum(quantity * col("price")), MONEY_SUM).alias(
                "current_value"
            ),
            coalesce_zero(F.sum(quantity * col("list_price")), MONEY_SUM).alias(
                "constant_value"
            ),
        )
        .withColumn("price_index", ratio("current_value", "constant_value"))
    )


def subtree_revenue(source: Source) -> DataFrame:
    """Return each category's direct revenue, plus the revenue and order count of its subtree.

    An order with lines in several categories of a subtree counts once for that subtree.
    """
    category_key = "product_category_id"
    categories = source.read(CATEGORIES)
    closure = build_category_closure(categories)
    sales = (
        get_shipped_lines(source)
        .join(source.read(PRODUCTS).select("product_id", category_key), "product_id")
        .join(closure, category_key)
        .groupBy("ancestor_id")
        .agg(
            F.sum(when(col("distance") == 0, col("line_total"))).alias("own"),
            F.sum("line_total").alias("below"),
            count_distinct(ORDER_ID).alias("orders"),
        )
    )
    return (
        closure.groupBy("ancestor_id")
        .agg(count("*").alias("subtree_categories"))
        .join(sales, "ancestor_id", "left")
        .withColumnRenamed("ancestor_id", category_key)
        .join(categories, category_key)
        .select(
            category_key,
            "category_name",
            "subtree_categories",
            coalesce_zero("own", AMOUNT).alias("own_revenue"),
            coalesce_zero("below", AMOUNT).alias("subtree_revenue"),
            coalesce_zero("orders", COUNT).alias("subtree_orders"),
        )
    )
