"""Predict, at order time, the probability that an order ships after its due date."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit

from starkeep.model.source import ADDRESSES, ORDER_LINES
from starkeep.plans.sales.orders import ORDER_ID, compute_order_totals
from starkeep.sources.readers import Source

FEATURES = ["method", "country", "channel", "log_lines"]

# Feature hashing bounds the model size regardless of the cardinality of method and country.
HASHED_FEATURES = 2**14

# The variance of the normal prior on each coefficient, in log odds.
PRIOR_VARIANCE = 2.0
MIN_RISK = 1e-6


def build_order_features(orders: DataFrame, source: Source) -> DataFrame:
    """Return one row per order header with FEATURES and ``is_late`` (null until shipped)."""
    countries = source.read(ADDRESSES).selectExpr(
        "address_id AS ship_to_address_id", "country_region"
    )
    return (
        orders.join(compute_order_totals(source.read(ORDER_LINES)), ORDER_ID, "left")
        .join(countries, "ship_to_address_id", "left")
        .selectExpr(
            ORDER_ID,
            "order_date",
            "ship_date > due_date AS is_late",
            "upper(trim(ship_method)) AS method",
            "coalesce(country_region, '') AS country",
            "if(online_order_flag, 'online', 'sales person') AS channel",
            "log1p(coalesce(line_count, 0)) AS log_lines",
        )
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to labelled rows from ``build_order_features``.

    Identical examples are aggregated into one weighted row, so training iterates over distinct
    feature combinations instead of orders. One late and one on-time example with null features are
    added as a prior, which keeps the fit finite when the input is empty or has only one class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    labelled = examples.selectExpr("double(is_late) AS label", *FEATURES)
    training = labelled.unionByName(prior, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (PRIOR_VARIANCE * training.count()),
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        training.groupBy(training.columns).count()
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``late_probability``, strictly between 0 and 1, to ``build_order_features`` rows."""
    probability = vector_to_array("probability")[1]
    clipped = least(greatest(probability, lit(MIN_RISK)), lit(1 - MIN_RISK))
    return model.transform(features).select(
        *features.columns, clipped.alias("late_probability")
    )
