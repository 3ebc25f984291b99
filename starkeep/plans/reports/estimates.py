"""Approximate reports that accept a bounded error to keep state size fixed at any data volume."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    trim,
    upper,
    year,
)
from pyspark.sql.types import BinaryType

from starkeep.functions.clock import epoch_micros, truncate_to_month
from starkeep.model.table import COUNT, TEXT, Field, Table
from starkeep.plans.dimensions.product import with_categories
from starkeep.plans.sales.orders import get_shipped_lines, get_shipped_orders
from starkeep.sources.readers import Source

# 2^14 registers give a standard error below 1% in at most 16 kB.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 2_000
MERGE_GROUPS = 256
MICROS_PER_HOUR = 3_600_000_000

BUYER_SKETCHES = Table(
    "buyer_sketches",
    (
        Field("product_category", TEXT),
        Field("period", TEXT),
        Field("sketch", BinaryType()),
        Field("line_count", COUNT),
    ),
)


def build_buyer_sketches(source: Source, product_history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers and count order lines per category and month."""
    month = date_format(truncate_to_month("order_date"), "yyyy-MM")
    return (
        with_categories(
            get_shipped_lines(source, "order_date", "customer_id"), product_history
        )
        .groupBy("product_category", month.alias("period"))
        .agg(
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("sketch"),
            count("*").alias("line_count"),
        )
    )


def merge_sketches(sketches: DataFrame, period: str) -> DataFrame:
    """Merge monthly sketches into one ``period`` per category without rescanning orders."""
    return sketches.groupBy("product_category").agg(
        lit(period).alias("period"),
        hll_union_agg("sketch").alias("sketch"),
        F.sum("line_count").alias("line_count"),
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Replace each sketch with its approximate distinct count, named ``buyers``."""
    buyers = hll_sketch_estimate("sketch").alias("buyers")
    return sketches.select("product_category", "period", buyers, "line_count")


def shipping_delays(source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 hours from order to shipment per shipping method and year."""
    percentiles = (50, 90, 99)
    delay_hours = (
        epoch_micros("ship_date") - epoch_micros("order_date")
    ) / MICROS_PER_HOUR
    quantiles = percentile_approx(
        delay_hours, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        get_shipped_orders(source)
        .where("ship_date >= order_date")
        .groupBy(
            upper(trim("ship_method")).alias("ship_method"),
            year("order_date").alias("order_year"),
        )
        .agg(
            count("*").alias("order_count"),
            count_if(expr("ship_date > due_date")).alias("late_count"),
            *(quantiles[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitter_products(lines: DataFrame, min_share: float) -> DataFrame:
    """Return all products on at least ``min_share`` of order lines, and none below half of that.

    Each task keeps a frequent-items sketch, which avoids shuffling per-product counts. Sketches are
    merged in groups and the group estimates are summed. A sketch tracking ``k`` items has an error
    below ``3 / k`` of its input rows, here a quarter of ``min_share``. The threshold leaves that
    margin to both bounds.
    """
    total_lines = lines.count()
    max_items_tracked = ceil(12 / min_share)
    return (
        lines.withColumn("merge_group", pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k(product_id, {max_items_tracked}, {max_items_tracked}) AS top"
            )
        )
        .select(inline("top").alias("product_id", "lines"))
        .groupBy("product_id")
        .agg(F.sum("lines").alias("estimated_lines"))
        .where(col("estimated_lines") >= 0.75 * min_share * total_lines)
        .withColumn("total_lines", lit(total_lines).cast(COUNT))
    )
