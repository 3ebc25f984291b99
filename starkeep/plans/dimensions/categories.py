"""The category hierarchy. It should have two levels, but may be deeper or have orphans or cycles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, max_by, when

from starkeep.operators.graph import find_ancestors


def split_hierarchy(categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split categories into roots and those that reference a parent."""
    is_root = isnull("parent_category_id")
    return categories.where(is_root), categories.where(~is_root)


def category_parents(categories: DataFrame) -> DataFrame:
    """Return the ID, name and parent name of each category whose immediate parent exists."""
    parents = categories.selectExpr(
        "product_category_id AS parent_category_id", "category_name AS product_category"
    )
    return categories.join(parents, "parent_category_id").selectExpr(
        "product_category_id",
        "category_name AS product_subcategory",
        "product_category",
    )


def category_tree(categories: DataFrame) -> DataFrame:
    """Return each subcategory with its parent, or with nulls if the parent is not a root."""
    roots, children = split_hierarchy(categories)
    return (
        children.selectExpr(
            "product_category_id AS product_subcategory_id",
            "category_name AS product_subcategory",
            "parent_category_id",
        )
        .join(
            roots.selectExpr(
                "product_category_id", "category_name AS product_category"
            ),
            expr("parent_category_id = product_category_id"),
            "left",
        )
        .drop("parent_category_id")
    )


def build_category_closure(categories: DataFrame) -> DataFrame:
    """Return each category with every ``ancestor_id`` and its ``distance``, including itself."""
    paths = find_ancestors(categories, "product_category_id", "parent_category_id")
    return paths.withColumnsRenamed(
        {"node": "product_category_id", "ancestor": "ancestor_id"}
    )


def category_ancestry(categories: DataFrame) -> DataFrame:
    """Return each category's ancestors, with the reason the traversal stopped in ``chain_end``.

    The reason depends on the most distant ancestor: it has no parent ('root'), an unknown parent
    ('missing_parent'), or an existing parent, which must already have been visited ('cycle').
    """
    known_ids = categories.selectExpr(
        "product_category_id AS parent_category_id", "true AS known"
    )
    end_reason = (
        when(isnull("parent_category_id"), "root")
        .when(isnull("known"), "missing_parent")
        .otherwise("cycle")
    )
    ancestor_details = categories.join(known_ids, "parent_category_id", "left").select(
        col("product_category_id").alias("ancestor_id"),
        col("category_name").alias("ancestor_name"),
        end_reason.alias("ending"),
    )
    paths = build_category_closure(categories).join(ancestor_details, "ancestor_id")
    chain_ends = paths.groupBy("product_category_id").agg(
        max_by("ending", "distance").alias("chain_end")
    )
    return paths.join(chain_ends, "product_category_id").select(
        "product_category_id", "ancestor_id", "ancestor_name", "distance", "chain_end"
    )
