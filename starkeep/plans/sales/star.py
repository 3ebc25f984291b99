"""Star schema queries that join the sales facts to their dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from starkeep.model.dimension import DELETED_FLAG, SURROGATE_KEY, Dimension
from starkeep.model.sales import FACT_SALES
from starkeep.model.source import ADDRESSES, ORDER_LINES
from starkeep.model.table import FLAG, MONEY_SUM, Field, Table
from starkeep.operators.grouping import skew_join, mask_partitioning
from starkeep.operators.scd import apply_scd_rules
from starkeep.operators.timeline import Timeline
from starkeep.plans.dimensions import CUSTOMER, PRODUCT
from starkeep.plans.sales.facts import filter_valid_headers, add_line_amounts
from starkeep.plans.sales.orders import (
    ORDER_ID,
    get_shipped_orders,
    with_shipping_address,
)
from starkeep.session import run_concurrently
from starkeep.sources.readers import Source
from starkeep.sources.sinks import Target

_CUSTOMER_ATTRIBUTES = (
    "company_name",
    "sales_person",
    "main_office_city",
    "main_office_country_region",
)
_PRODUCT_ATTRIBUTES = (
    "product_name",
    "standard_cost",
    "list_price",
    "product_model",
    "product_subcategory",
    "product_category",
)

STAR_EXPORT = Table(
    "sales_star",
    (
        *FACT_SALES.pick(
            "sales_order_detail_id", ORDER_ID, "customer_id", "product_id", "order_date"
        ),
        *FACT_SALES.pick("order_qty", "line_total", "line_total_due"),
        *CUSTOMER.entity_table.pick(*_CUSTOMER_ATTRIBUTES),
        Field("customer_deleted", FLAG),
        *PRODUCT.entity_table.pick(*_PRODUCT_ATTRIBUTES),
        Field("product_deleted", FLAG),
    ),
)


def _select_dimension_versions(
    dimension: Dimension, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    deleted_column = f"{dimension.name}_deleted"
    rules = {name: rule for name, rule in dimension.rules.items() if name in columns}
    versions = (
        apply_scd_rules(history, dimension.key, rules)
        if rules or deleted_column in columns
        else history
    )
    return versions.withColumnRenamed(DELETED_FLAG, deleted_column)


def _build_timeline(dimension: Dimension, history: DataFrame, column: str) -> Timeline:
    """Build a point-in-time lookup of the surrogate key and one column, applying its SCD rule."""
    output_columns = {f"{dimension.name}_sk": SURROGATE_KEY, column: column}
    versions = mask_partitioning(
        _select_dimension_versions(dimension, history, [column]), [dimension.key]
    )
    return Timeline.of(versions, dimension.key, output_columns)


def join_dimension(
    facts: DataFrame, dimension: Dimension, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join dimension columns to facts on the surrogate key, applying the dimension's SCD rules.

    The column ``<name>_deleted`` is the deleted flag. Purely historical (Type 2) columns are read
    directly from the history, without looking at the entity's other versions.
    """
    join_key = f"{dimension.name}_sk"
    versions = _select_dimension_versions(
        dimension, history, columns
    ).withColumnRenamed(SURROGATE_KEY, join_key)
    return facts.join(versions.select(join_key, *columns), join_key)


def revenue_by_category_and_sales_person(
    source: Source, customer_history: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Aggregate loadable orders by current product category and sales person at order time.

    The surrogate key lookups also return both attributes, so the order lines are read once and
    no fact rows are built.
    """
    customer_timeline, product_timeline = run_concurrently(
        source.spark,
        lambda: _build_timeline(CUSTOMER, customer_history, "sales_person"),
        lambda: _build_timeline(PRODUCT, product_history, "product_category"),
    )
    headers = with_shipping_address(get_shipped_orders(source), source.read(ADDRESSES))
    headers = filter_valid_headers(customer_timeline.attach(headers, "order_date"))
    lines = skew_join(source.read(ORDER_LINES).hint("merge"), headers, [ORDER_ID])
    group_columns = ("product_category", "sales_person")
    order_category_totals = (
        product_timeline.attach(add_line_amounts(lines), "order_date")
        .groupBy(ORDER_ID, *group_columns)
        .agg(
            count_if(isnull("product_sk")).alias("uncovered"),
            count("*").alias("line_count"),
            F.sum("order_qty").alias("units"),
            F.sum("line_total").alias("revenue"),
            F.sum("allocated_tax_amt").alias("tax"),
            F.sum("allocated_freight").alias("freight"),
            F.sum("line_total_due").alias("total_due"),
        )
    )
    # Exclude the whole order if any line has no product version. Even a large order has only
    # one row per category here, so the window partitions stay small.
    unmatched_line_count = F.sum("uncovered").over(Window.partitionBy(ORDER_ID))
    return (
        order_category_totals.withColumn("uncovered", unmatched_line_count)
        .where("uncovered = 0")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("order_count"),
            *(F.sum(name).alias(name) for name in ("line_count", "units", "revenue")),
            *(F.sum(name).cast(MONEY_SUM).alias(name) for name in ("tax", "freight")),
            F.sum("total_due").alias("total_due"),
        )
    )


def export_star(
    facts: DataFrame,
    customer_history: DataFrame,
    product_history: DataFrame,
    target: Target,
) -> None:
    """Overwrite ``target`` with the facts and dimension attributes, denormalized as STAR_EXPORT."""
    customer_columns = [*_CUSTOMER_ATTRIBUTES, "customer_deleted"]
    facts = join_dimension(facts, CUSTOMER, customer_history, customer_columns)
    facts = join_dimension(
        facts, PRODUCT, product_history, [*_PRODUCT_ATTRIBUTES, "product_deleted"]
    )
    target.replace(facts)
