"""Bulk updates to products and product categories."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit

from starkeep.functions.money import scale_money
from starkeep.model.source import CATEGORIES, PRODUCTS
from starkeep.model.table import Table
from starkeep.operators.edits import remap_keys, update_where, with_generated_ids
from starkeep.operators.grouping import distinct_keys, aggregate_by_key
from starkeep.operators.numbering import get_max_id
from starkeep.sources.readers import Source

CATEGORY_ID = "product_category_id"


def find_underpriced_models(products: DataFrame, markup: Decimal) -> DataFrame:
    """Return the IDs of models with an active product priced below ``markup`` times its cost."""
    is_underpriced = isnull("sell_end_date") & (
        col("list_price") < col("standard_cost") * markup
    )
    return distinct_keys(products.where(is_underpriced), ["product_model_id"]).dropna()


def reprice_models(
    products: DataFrame, model_ids: DataFrame, factor: Decimal
) -> DataFrame:
    """Multiply the list price of every product of the given models by ``factor``.

    Each product is repriced only once, even if ``model_ids`` contains duplicates.
    """
    selected_models = aggregate_by_key(
        model_ids, ["product_model_id"], lit(True).alias("chosen")
    )
    flagged_products = products.join(selected_models, "product_model_id", "left")
    assignments = {"list_price": scale_money("list_price", factor)}
    return update_where(flagged_products, col("chosen"), assignments).select(
        products.columns
    )


def split_subcategories(source: Source, segment: Column) -> dict[Table, DataFrame]:
    """Split each leaf subcategory whose products fall into more than one segment.

    ``segment`` evaluates to each product's segment name. Each segment becomes a category under the
    same parent, named after the old category and the segment, and the old category is deleted.
    """
    categories = source.read(CATEGORIES)
    products = source.read(PRODUCTS).withColumn("part", segment)
    parent_ids = categories.select(col("parent_category_id").alias(CATEGORY_ID))
    leaf_categories = categories.where("parent_category_id IS NOT NULL").join(
        parent_ids, CATEGORY_ID, "left_anti"
    )
    segments = products.select(CATEGORY_ID, "part").distinct()
    multi_segment_ids = segments.groupBy(CATEGORY_ID).count().where("count > 1")

    # Include dangling foreign keys so a new category never reuses an ID that orphan rows reference.
    max_id = get_max_id(
        categories.select(CATEGORY_ID), parent_ids, products.select(CATEGORY_ID)
    )
    id_mapping = with_generated_ids(
        leaf_categories.join(multi_segment_ids, CATEGORY_ID, "left_semi").join(
            segments, CATEGORY_ID
        ),
        identity=[CATEGORY_ID, "part"],
        after={"new_id": max_id},
    )
    new_categories = id_mapping.select(
        col("new_id").alias(CATEGORY_ID),
        "parent_category_id",
        concat_ws(" ", "category_name", "part").alias("category_name"),
    )
    return {
        CATEGORIES: categories.join(id_mapping, CATEGORY_ID, "left_anti").unionByName(
            new_categories
        ),
        PRODUCTS: remap_keys(
            products, id_mapping, [CATEGORY_ID, "part"], CATEGORY_ID
        ).drop("part"),
    }
