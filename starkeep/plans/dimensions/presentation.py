"""Analyst-facing views of the dimensions."""

from pyspark.sql import Column, DataFrame

from starkeep.model.dimension import VERSION_ORDER, Dimension
from starkeep.operators.scd import nullify_open_end, apply_scd_rules


def build_dimension_view(dimension: Dimension, history: DataFrame) -> DataFrame:
    """Apply the dimension's SCD rules and replace open-ended expiration dates with null."""
    return nullify_open_end(apply_scd_rules(history, dimension.key, dimension.rules))


def register_view(dimension: Dimension, history: DataFrame) -> DataFrame:
    """Register the dimension as the temporary view ``dim_<name>`` and return that view."""
    build_dimension_view(dimension, history).createOrReplaceTempView(dimension.view)
    return history.sparkSession.table(dimension.view)


def find_versions(
    dimension: Dimension, history: DataFrame, *conditions: Column
) -> DataFrame:
    """Return the versions that match all conditions, ordered by entity and time.

    Conditions are evaluated after the SCD rules, so a filter on a Type 1 (latest value) column
    matches either all of an entity's versions or none.
    """
    versions = build_dimension_view(dimension, history)
    for condition in conditions:
        versions = versions.where(condition)
    return versions.orderBy(dimension.key, *VERSION_ORDER)
