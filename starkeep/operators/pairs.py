"""Exact co-occurrence counts for frequent item pairs, for baskets of any size.

The number of pairs is quadratic in basket size, so large baskets get two optimisations:

* Prefix filtering, as in similarity joins: a pair that occurs in ``n`` baskets must occur in one
  that is not among the ``n - 1`` largest of either item. Those largest baskets are deferred:
  they generate no candidates and are only checked for pairs generated by other baskets.
* Blocking: the rest of a large basket is split into blocks, and block pairs run in parallel.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from starkeep.operators.grouping import repartition_for_fanout, aggregate_by_key
from starkeep.sources.scratch import materialize

BLOCK_SIZE = 512

_PAIR_COLUMNS = ["item_a", "item_b"]


def _blocks(basket_items: DataFrame, *keys: str) -> DataFrame:
    """Collect the sorted ``items`` of each basket or block; the caller must bound their count."""
    items = sort_array(collect_list("item")).alias("items")
    return repartition_for_fanout(basket_items, *keys).groupBy(*keys).agg(items)


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr("items", "posexplode(items) AS (i, item_a)").selectExpr(
        "item_a", "explode(slice(items, i + 2, size(items))) AS item_b"
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    join_keys = ("basket", "low", "high")
    low_blocks = blocks.where("block < blocks - 1").selectExpr(
        "basket",
        "block AS low",
        "explode(sequence(block + 1, blocks - 1)) AS high",
        "items AS xs",
    )
    high_blocks = blocks.where("block > 0").selectExpr(
        "basket",
        "explode(sequence(0L, block - 1)) AS low",
        "block AS high",
        "items AS ys",
    )
    return (
        repartition_for_fanout(low_blocks, *join_keys)
        .join(repartition_for_fanout(high_blocks, *join_keys), list(join_keys))
        .selectExpr("explode(xs) AS x", "ys")
        .selectExpr("x", "explode(ys) AS y")
        .selectExpr("least(x, y) AS item_a", "greatest(x, y) AS item_b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_COLUMNS).agg(count("*").alias("baskets"))


def _add_deferred_counts(
    pair_counts: DataFrame,
    large_basket_items: DataFrame,
    deferred_items: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were deferred for either."""
    deferred_by_item = aggregate_by_key(
        deferred_items, ["item"], collect_list("basket").alias("deferred")
    )
    deferred_baskets_sql = (
        "array_union(coalesce(deferred_a, array()), coalesce(deferred_b, array()))"
    )
    memberships = large_basket_items.select("basket", "item")
    deferred_matches = (
        pair_counts.join(
            deferred_by_item.toDF("item_a", "deferred_a"), "item_a", "left"
        )
        .join(deferred_by_item.toDF("item_b", "deferred_b"), "item_b", "left")
        .where(f"baskets + size({deferred_baskets_sql}) >= {min_support}")
        .selectExpr(*_PAIR_COLUMNS, f"explode({deferred_baskets_sql}) AS basket")
        .join(memberships.toDF("basket", "item_a"), ["basket", "item_a"], "left_semi")
        .join(memberships.toDF("basket", "item_b"), ["basket", "item_b"], "left_semi")
        .selectExpr(*_PAIR_COLUMNS, "1L AS baskets")
    )
    return (
        pair_counts.unionByName(deferred_matches)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int | None = None
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    Args:
        basket_items: Distinct rows of ``basket`` and ``item``. Read multiple times.

    Returns:
        Each pair with its support count ``baskets``, and per-item ``baskets_a`` and ``baskets_b``.
    """
    block_size = block_size or BLOCK_SIZE
    item_support = aggregate_by_key(
        basket_items, ["item"], count("*").alias("n")
    ).where(f"n >= {min_support}")
    frequent_items = basket_items.join(item_support, "item", "left_semi")
    basket_sizes = aggregate_by_key(basket_items, ["basket"], count("*").alias("size"))
    large_baskets = basket_sizes.where(f"size > {block_size}")

    if large_baskets.isEmpty():
        pair_counts = _count_pairs(
            _pairs_within_blocks(_blocks(frequent_items, "basket"))
        )
    else:
        small_basket_items = frequent_items.join(large_baskets, "basket", "left_anti")
        large_basket_items = materialize(frequent_items.join(large_baskets, "basket"))
        largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
        ranked_df = large_basket_items.withColumn(
            "rank", row_number().over(largest_first)
        )
        deferred_items = ranked_df.where(f"rank < {min_support}").select(
            "basket", "item"
        )
        blocks = _blocks(
            large_basket_items.join(deferred_items, ["basket", "item"], "left_anti")
            .withColumn("blocks", ceil(col("size") / block_size))
            .withColumn("block", pmod(xxhash64("item"), "blocks")),
            *("basket", "blocks", "block"),
        )
        pairs = _pairs_within_blocks(_blocks(small_basket_items, "basket")).union(
            _pairs_within_blocks(blocks)
        )
        pair_counts = _add_deferred_counts(
            _count_pairs(pairs.union(_pairs_across_blocks(blocks))),
            large_basket_items,
            deferred_items,
            min_support,
        )

    return (
        pair_counts.where(f"baskets >= {min_support}")
        .join(item_support.toDF("item_a", "baskets_a"), "item_a")
        .join(item_support.toDF("item_b", "baskets_b"), "item_b")
        .select(*_PAIR_COLUMNS, "baskets", "baskets_a", "baskets_b")
    )
