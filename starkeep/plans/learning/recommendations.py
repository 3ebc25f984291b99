"""Recommend products that a customer has not purchased yet.

The score is the customer's smoothed category affinity times the product's popularity within
that category:

    score = (customer's products in category + w * category's share of all purchases)
            / (customer's products + w)
            * product's share of its category

The prior weight ``w`` pulls customers with few purchases towards the overall best sellers.

The product order within a category is the same for every customer, as is the order across the
categories they have not purchased from. A customer's top ``n`` are therefore within the first
``n`` positions of those few rankings, plus one position per product already purchased. This gives
the exact top ``n`` without scoring the whole catalogue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from starkeep.operators.grouping import repartition_for_fanout, aggregate_by_key
from starkeep.operators.ordered import OrderedGroups
from starkeep.sources.scratch import materialize

PRIOR_WEIGHT = 5.0

# Each customer's scan of a ranking is split into blocks of this size to spread it across tasks.
POSITIONS_PER_BLOCK = 256

# Ranking keys are strings: a category id, "none" (uncategorized) or "all" (whole catalogue).
_NO_CATEGORY, _CATALOGUE = "none", "all"
_HABIT = ["customer_id", "ranking"]
_PLACE = ["ranking", "position"]


def _explode_rankings(df: DataFrame) -> DataFrame:
    return df.withColumn("ranking", explode(array("category", lit(_CATALOGUE))))


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Assign products on sale a ``position`` in each ``ranking`` by descending buyer count."""
    popularity = materialize(
        purchases.groupBy("product_id", "category", "on_sale").agg(
            count("*").alias("buyers")
        )
    )
    totals = aggregate_by_key(
        popularity, ["category"], F.sum("buyers").alias("category_buyers")
    )
    on_sale = popularity.where("on_sale").join(totals, "category")
    exploded = _explode_rankings(on_sale).withColumn("rarity", -col("buyers"))
    ordered = OrderedGroups.of(exploded, "ranking", ["rarity", "product_id"])
    return materialize(ordered.with_running_sum("position", lit(1)).rows)


def _generate_candidates(
    purchase_counts: DataFrame, rankings: DataFrame, weight: Column, top_n: int
) -> DataFrame:
    """Return weighted candidates that include each customer's ``top_n`` unpurchased products.

    The first ``depth`` positions of a ranking contain at least ``top_n`` unpurchased products. The
    weight at ``depth`` is therefore a lower bound for the customer's top ``top_n``, and products
    below it can be pruned from all rankings.
    """
    depths = purchase_counts.withColumn("depth", col("count") + top_n)
    at_depth = depths.withColumn("position", col("depth")).join(
        rankings, _PLACE, "left"
    )
    # Window partitions stay small: a customer has one row per category here.
    min_weight = F.max(coalesce(weight, lit(0.0))).over(
        Window.partitionBy("customer_id")
    )
    block_starts = explode(sequence(lit(1), "depth", lit(POSITIONS_PER_BLOCK)))
    blocks = at_depth.select(*depths.columns, min_weight.alias("floor")).withColumn(
        "start", block_starts
    )
    block_end = least("depth", col("start") + POSITIONS_PER_BLOCK - 1)
    return (
        repartition_for_fanout(blocks, *_HABIT, "start")
        .withColumn("position", explode(sequence("start", block_end)))
        .join(rankings, _PLACE)
        .withColumn("weight", weight)
        .where("weight >= floor")
    )


def recommend(
    lines: DataFrame,
    products: DataFrame,
    top_n: int,
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Return each buyer's ``top_n`` unpurchased products that are on sale, ranked from 1.

    A buyer whose purchased products have all been deleted falls back to the overall best sellers.

    Args:
        lines: Order lines with ``customer_id`` and ``product_id``.
    """
    catalogue = products.selectExpr(
        "product_id",
        f"coalesce(string(product_category_id), '{_NO_CATEGORY}') AS category",
        "sell_end_date IS NULL AND discontinued_date IS NULL AS on_sale",
    )
    customer_products = materialize(
        lines.select("customer_id", "product_id").distinct()
    )
    purchases = materialize(customer_products.join(catalogue, "product_id"))
    all_buyers = customer_products.select(
        "customer_id", lit(_CATALOGUE).alias("ranking")
    )
    entries = _explode_rankings(purchases).unionByName(
        all_buyers, allowMissingColumns=True
    )
    purchase_counts = entries.groupBy(_HABIT).agg(count("product_id").alias("count"))
    is_catalogue_ranking = col("ranking") == _CATALOGUE

    # The catalogue ranking uses only the prior, so it underestimates products in categories the
    # customer has purchased from. Any such product in the top N also comes from its category
    # ranking, with the full weight.
    affinity_term = when(is_catalogue_ranking, 0).otherwise(
        col("count") / col("category_buyers")
    )
    prior_term = prior_weight / max(purchases.count(), 1)
    candidates = (
        _generate_candidates(
            purchase_counts,
            _rank_products(purchases),
            col("buyers") * (affinity_term + prior_term),
            top_n,
        )
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .groupBy("customer_id", "product_id")
        .agg(F.max("weight").alias("weight"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("weight"), "product_id"
    )
    score = col("weight") / (col("count") + prior_weight)
    return (
        candidates.withColumn("recommendation_rank", row_number().over(rank_window))
        .where(col("recommendation_rank") <= top_n)
        .join(purchase_counts.where(is_catalogue_ranking), "customer_id")
        .select(
            "customer_id", "recommendation_rank", "product_id", score.alias("score")
        )
    )
