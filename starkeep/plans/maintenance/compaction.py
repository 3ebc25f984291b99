"""Find redundant versions in a dimension history.

Loads never compare values, so a no-op update or a change to an SCD Type 1 column still adds a
version.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starkeep.functions.clock import max_expiration_to_null
from starkeep.model.dimension import (
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    SURROGATE_KEY,
    Dimension,
)
from starkeep.operators.grouping import aggregate_by_key
from starkeep.operators.history import assign_island_ids, island_aggregates


def build_compaction_map(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each version to the merged version that would replace it after compaction.

    Consecutive versions are merged if all their historical (SCD Type 2) columns match. To remap
    fact rows, replace ``surrogate_key`` with ``merged_surrogate_key``.
    """
    key = dimension.key
    columns = dimension.historical_attributes
    projected = history.select(
        SURROGATE_KEY, key, EFFECTIVE_DATE, EXPIRATION_DATE, *columns
    )
    versions = assign_island_ids(projected, key, columns)
    merged = aggregate_by_key(versions, [key, "stretch"], *island_aggregates())
    return versions.join(merged, [key, "stretch"]).select(
        SURROGATE_KEY,
        key,
        col(f"first.{SURROGATE_KEY}").alias("merged_surrogate_key"),
        col(f"first.{EFFECTIVE_DATE}").alias("merged_effective_date"),
        max_expiration_to_null("ended_at").alias("merged_expiration_date"),
        col("version_count").alias("merged_versions"),
    )
