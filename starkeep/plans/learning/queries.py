"""Entry points that run the models on a folder of Parquet tables."""

from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starkeep.functions.clock import timestamp_literal
from starkeep.model.source import PRODUCTS
from starkeep.plans.dimensions import PRODUCT
from starkeep.plans.learning import demand, late_shipments, segments
from starkeep.plans.learning.recommendations import recommend
from starkeep.plans.sales.orders import ORDER_ID, get_shipped_lines, get_shipped_orders
from starkeep.plans.workspace import read_source_and_history
from starkeep.sources.readers import ParquetSource
from starkeep.sources.scratch import materialize, scratch_folder


def discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how order quantity responds to discount in each subcategory."""
    return demand.fit_discount_response(
        *read_source_and_history(spark, folder, PRODUCT)
    )


def weekly_demand_forecast(
    spark: SparkSession, folder: str, start: date = date(2024, 9, 2), weeks: int = 8
) -> DataFrame:
    """Return forecast and actual weekly units per subcategory from ``start`` onwards."""
    return demand.forecast_weekly_demand(
        *read_source_and_history(spark, folder, PRODUCT), start, weeks
    )


def late_shipment_model(
    spark: SparkSession,
    folder: str,
    train_before: datetime = datetime(2024, 7, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Return the late probability and actual label of orders placed on or after ``train_before``.

    The model is trained on the earlier orders, saved, and reloaded for scoring.
    """
    source = ParquetSource(spark, folder)
    orders = get_shipped_orders(source).where("ship_date IS NOT NULL")
    features = materialize(late_shipments.build_order_features(orders, source))
    is_train = col("order_date") < timestamp_literal(train_before)
    model_path = model_path or scratch_folder(spark, "late-shipment-model")
    late_shipments.fit(features.where(is_train)).save(model_path)
    scored = late_shipments.score(
        PipelineModel.load(model_path), features.where(~is_train)
    )
    return scored.select(ORDER_ID, "is_late", "late_probability")


def customer_segments(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return each buyer's recency, order count and spend (RFM) with their assigned segment."""
    return segments.customer_segments(ParquetSource(spark, folder), count)


def product_recommendations(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Recommend to each buyer the top ``count`` products on sale that they have not purchased."""
    source = ParquetSource(spark, folder)
    return recommend(
        get_shipped_lines(source, "customer_id"), source.read(PRODUCTS), count
    )
