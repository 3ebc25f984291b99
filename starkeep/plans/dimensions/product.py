"""The product dimension: a product with its model, description, subcategory and category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, lit

from starkeep.functions.text import normalize_text
from starkeep.model.dimension import Dependency, Dimension, ScdType
from starkeep.model.source import (
    CATEGORIES,
    COLUMN_LINEAGE,
    DESCRIPTION_LINKS,
    DESCRIPTIONS,
    ENGLISH,
    MODELS,
    NO_DESCRIPTION,
    PRODUCT_FIELDS,
    PRODUCTS,
)
from starkeep.model.table import TEXT, Field
from starkeep.operators.changes import build_dependencies
from starkeep.operators.grouping import with_children
from starkeep.operators.scd import get_latest_values
from starkeep.operators.sets import filter_by_keys
from starkeep.plans.dimensions.categories import category_parents
from starkeep.sources.readers import Source

CATEGORY_COLUMNS = ("product_category", "product_subcategory")

_FIELDS = (
    *PRODUCT_FIELDS,
    Field("product_model", TEXT, 50, required=True),
    Field("product_model_description", TEXT, 400, required=True),
    Field("product_subcategory", TEXT, 50, required=True),
    Field("product_category", TEXT, 50, required=True),
)


def read_linked_descriptions(source: Source) -> DataFrame:
    """Read descriptions with their model and culture, joining the link table if there is one."""
    descriptions = source.read(DESCRIPTIONS)
    if not source.has(DESCRIPTION_LINKS):
        return descriptions
    texts = descriptions.select("product_description_id", "description_text")
    return source.read(DESCRIPTION_LINKS).join(texts, "product_description_id", "left")


def localized_descriptions(
    source: Source, cultures: Sequence[str], default: str = NO_DESCRIPTION
) -> DataFrame:
    """Return each model's descriptions per culture, falling back to ``default`` if missing."""
    model_cultures = (
        source.read(MODELS)
        .withColumn("culture", explode(lit(list(cultures))))
        .withColumn("language", normalize_text("culture"))
    )
    descriptions = (
        read_linked_descriptions(source)
        .withColumn("language", normalize_text("culture"))
        .drop("culture")
    )
    return with_children(
        model_cultures, descriptions, ["product_model_id", "language"]
    ).select(
        "product_model_id",
        "culture",
        "product_description_id",
        "model_name",
        coalesce("description_text", lit(default)).alias("description_text"),
    )


def _join_product_models(source: Source, keys: DataFrame | None = None) -> DataFrame:
    """Join products to their model name and English descriptions, keeping unmatched products."""
    products = filter_by_keys(source.read(PRODUCTS), keys)
    with_model = products.join(
        localized_descriptions(source, [ENGLISH]), "product_model_id"
    )
    without_model = products.join(source.read(MODELS), "product_model_id", "left_anti")
    return with_model.unionByName(without_model, allowMissingColumns=True)


def product_entity(source: Source, keys: DataFrame | None = None) -> DataFrame:
    """Return one row per product and English description of its model.

    A model without an English description gets the default text. Model and description are null
    if the model is unknown. Both category names are null if the category has no known parent.
    """
    return (
        _join_product_models(source, keys)
        .join(category_parents(source.read(CATEGORIES)), "product_category_id", "left")
        .withColumnsRenamed(
            {
                "model_name": "product_model",
                "description_text": "product_model_description",
            }
        )
        .select(*(field.name for field in _FIELDS))
    )


def product_key_map(source: Source) -> DataFrame:
    """Map each product to its model, description and category ids, where those records exist."""
    return (
        _join_product_models(source)
        .join(source.read(CATEGORIES), "product_category_id", "left")
        .selectExpr(
            "product_id",
            "if(model_name IS NULL, NULL, product_model_id) AS product_model_id",
            "product_description_id",
            "if(category_name IS NULL, NULL, product_category_id) AS subcategory_id",
            "parent_category_id",
        )
    )


def product_dependencies(source: Source) -> list[Dependency]:
    """Return the dependencies on subcategory, category, model, English description and its link.

    Changes are resolved to categories and models first, so only the affected ones are joined to
    the products.
    """
    products = source.read(PRODUCTS)
    category_dependencies = build_dependencies(
        source.read(CATEGORIES),
        "product_category_id",
        ("category", ["product_category_id"]),
        ("category", ["parent_category_id"]),
        users=products,
    )
    model_dependencies = build_dependencies(
        localized_descriptions(source, [ENGLISH]),
        "product_model_id",
        ("model", ["product_model_id"]),
        ("description", ["product_description_id"]),
        ("model_description", ["product_model_id", "product_description_id"]),
        users=products,
    )
    return category_dependencies + model_dependencies


def with_categories(
    df: DataFrame, history: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add the category names and ``extra_columns`` from each product's latest version.

    Rows whose product has no history are dropped.
    """
    return df.join(
        get_latest_values(history, "product_id", *CATEGORY_COLUMNS, *extra_columns),
        "product_id",
    )


PRODUCT = Dimension(
    name="product",
    own_table=PRODUCTS,
    fields=_FIELDS,
    # Labels and end dates apply retroactively to all sales (SCD Type 1). Prices and physical
    # attributes keep their history (SCD Type 2).
    rules={
        "sell_start_date": ScdType.ORIGINAL,
        "sell_end_date": ScdType.LATEST,
        "discontinued_date": ScdType.LATEST,
        "product_model": ScdType.LATEST,
        "product_model_description": ScdType.LATEST,
        "product_subcategory": ScdType.LATEST,
        "product_category": ScdType.LATEST,
    },
    entity=product_entity,
    dependencies=product_dependencies,
    related_tables=("category", "model", "description", "model_description"),
    lineage=COLUMN_LINEAGE,
    start_column="sell_start_date",
)
