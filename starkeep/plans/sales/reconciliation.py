"""Reconcile the sales facts against the source and explain any discrepancies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, when

from starkeep.functions.clock import truncate_to_month
from starkeep.functions.money import allocate, coalesce_zero
from starkeep.model.dimension import EFFECTIVE_DATE, SURROGATE_KEY, Dimension
from starkeep.model.source import ORDER_LINES, OrderStatus
from starkeep.model.table import AMOUNT, COUNT, MONEY_SUM
from starkeep.operators.grouping import skew_join
from starkeep.operators.sets import union_with_label, find_unmatched_keys
from starkeep.operators.timeline import Timeline
from starkeep.plans.sales.orders import (
    ORDER_ID,
    has_status,
    compute_order_totals,
    get_shipped_lines,
    get_shipped_orders,
)
from starkeep.sources.readers import Source
from starkeep.sources.scratch import materialize
from starkeep.sources.sinks import Target


def reconcile_work_list(
    headers: DataFrame, loaded_orders: DataFrame, work_list: Target
) -> DataFrame:
    """Diff shipped and loaded order ids, and overwrite the work list with the pending orders.

    An order that is loaded but no longer shipped was cancelled after loading. Facts are never
    restated, so it is only reported.
    """
    statuses = headers.select(ORDER_ID, "order_status").dropDuplicates([ORDER_ID])
    finding = when(col("in_left"), "pending").otherwise("no_longer_shipped")
    findings = materialize(
        find_unmatched_keys(
            headers.where(has_status(OrderStatus.SHIPPED)), loaded_orders, [ORDER_ID]
        )
        .join(statuses, ORDER_ID, "left")
        .select(ORDER_ID, finding.alias("finding"), "order_status")
    )
    work_list.replace(findings.where("finding = 'pending'"))
    return findings


def reconcile_by_month(source: Source, facts: DataFrame) -> DataFrame:
    """Compare order counts, line counts and amounts of shipped orders and facts by order month.

    ``unexplained_due`` is the difference left after accounting for orders that were not loaded.
    It comes from rounding and from subtotals that differ from the sum of their lines.
    """
    fact_totals = facts.groupBy(ORDER_ID).agg(
        count("*").alias("fact_lines"), F.sum("line_total_due").alias("fact_due")
    )
    total_due = expr("subtotal + tax_amt + freight")
    return (
        get_shipped_orders(source)
        .join(compute_order_totals(source.read(ORDER_LINES)), ORDER_ID, "left")
        .join(fact_totals, ORDER_ID, "left")
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            count("*").alias("source_orders"),
            coalesce_zero(F.sum("line_count"), COUNT).alias("source_lines"),
            F.sum(total_due).cast(AMOUNT).alias("source_due"),
            count("fact_lines").alias("fact_orders"),
            coalesce_zero(F.sum("fact_lines"), COUNT).alias("fact_lines"),
            coalesce_zero(F.sum("fact_due"), AMOUNT).alias("fact_due"),
            coalesce_zero(F.sum(when(isnull("fact_lines"), total_due)), AMOUNT).alias(
                "set_aside_due"
            ),
        )
        .withColumn("unexplained_due", expr("source_due - set_aside_due - fact_due"))
    )


def find_allocation_residuals(source: Source) -> DataFrame:
    """Return shipped orders whose line allocations do not sum to the header's tax or freight.

    The cause is 'subtotal' if the stored subtotal is not the sum of the lines, else 'rounding'.
    """

    def compute_residual(amount_column: str) -> Column:
        allocated_total = F.sum(allocate(amount_column, "line_total", "subtotal"))
        return (col(amount_column) - allocated_total).cast(MONEY_SUM)

    subtotal_gap = col("subtotal") - F.sum("line_total").cast(MONEY_SUM)
    return (
        get_shipped_lines(source, "tax_amt", "freight", "subtotal")
        .where("subtotal <> 0")
        .groupBy(ORDER_ID, "tax_amt", "freight", "subtotal")
        .agg(
            count("*").alias("line_count"),
            compute_residual("tax_amt").alias("tax_residue"),
            compute_residual("freight").alias("freight_residue"),
            subtotal_gap.cast(MONEY_SUM).alias("subtotal_gap"),
        )
        .where("tax_residue <> 0 OR freight_residue <> 0")
        .withColumn("cause", expr("if(subtotal_gap = 0, 'rounding', 'subtotal')"))
        .drop("tax_amt", "freight", "subtotal")
    )


def find_orphaned_fact_keys(
    facts: DataFrame, histories: dict[Dimension, DataFrame]
) -> DataFrame:
    """Return fact surrogate keys missing from the histories, with counts and total due per key."""
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.name}_sk" for dimension in histories
    )
    fact_keys = facts.selectExpr(
        f"stack({len(histories)}, {stack_args}) AS (dimension_name, {SURROGATE_KEY})",
        ORDER_ID,
        "line_total_due",
    )
    dimension_keys = union_with_label(
        "dimension_name",
        {
            dimension.name: history.select(SURROGATE_KEY)
            for dimension, history in histories.items()
        },
    )
    return (
        skew_join(
            fact_keys, dimension_keys, ["dimension_name", SURROGATE_KEY], "left_anti"
        )
        .groupBy("dimension_name", SURROGATE_KEY)
        .agg(
            count("*").alias("fact_rows"),
            count_distinct(ORDER_ID).alias("order_count"),
            F.sum("line_total_due").alias("total_due"),
        )
    )


def find_stale_customer_keys(
    orders: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return orders whose customer version differs between the pre-sync and post-sync history.

    If facts were loaded before dimensions, these orders would permanently reference the wrong
    version or be quarantined.
    """
    old_columns = {"old_customer_sk": SURROGATE_KEY, "old_sales_person": "sales_person"}
    new_columns = {
        "new_effective_date": EFFECTIVE_DATE,
        "new_sales_person": "sales_person",
    }
    orders = orders.select(ORDER_ID, "customer_id", "order_date")
    for history, columns in (
        (before, old_columns),
        (after, {"new_customer_sk": SURROGATE_KEY, **new_columns}),
    ):
        orders = Timeline.of(history, "customer_id", columns).attach(
            orders, "order_date"
        )
    return orders.where("NOT (old_customer_sk <=> new_customer_sk)").drop(
        "new_customer_sk"
    )
