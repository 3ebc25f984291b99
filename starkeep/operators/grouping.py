"""Skew-tolerant per-key aggregation, deduplication and joins.

A window function shuffles all rows for a key to a single task. An aggregation combines them
map-side, and adaptive query execution (AQE) splits the hot key when the result is joined back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, max_by, struct

from starkeep.sources.scratch import materialize

# Assumes rows of a few numeric columns; at this limit the hash table takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def _add_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_spread", F.hash(*keys))


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, in a form that is safe to join to a table skewed on that key.

    AQE only splits a skewed join if both sides read directly from a shuffle. With a plain
    ``groupBy``, the join would reuse the aggregation's partitioning, which prevents the split.
    Adding a redundant hash to the grouping keys forces a separate shuffle of the small result.
    """
    return (
        _add_key_hash(df, keys)
        .groupBy(*keys, "_spread")
        .agg(*aggregates)
        .drop("_spread")
    )


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one of each key's identical rows; skew-safe in joins, like ``aggregate_by_key``."""
    return _add_key_hash(df, keys).dropDuplicates([*keys, "_spread"]).drop("_spread")


def deduplicate_wide_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide rows, sorting and aggregating only those with a duplicated key.

    The duplicate keys are materialized first so Spark can decide whether to broadcast them. The
    input is read more than once and must not change between reads.
    """
    key_counts = df.groupBy(col(key).alias("_repeated")).count()
    duplicate_keys = materialize(key_counts.where("count > 1").drop("count"))
    join_condition = col(key).eqNullSafe(col("_repeated"))
    duplicates_df = df.join(duplicate_keys, join_condition, "left_semi")
    return df.join(duplicate_keys, join_condition, "left_anti").unionByName(
        drop_copies(duplicates_df, [key])
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the distinct keys; skew-safe in joins, like ``aggregate_by_key``."""
    return drop_copies(df.select(*keys), keys)


def without_keys(
    df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is in ``exclude_df``; skew-safe in joins, like ``aggregate_by_key``."""
    excluded_keys = _add_key_hash(exclude_df.select(*keys).distinct(), keys)
    return (
        _add_key_hash(df, keys)
        .join(excluded_keys, [*keys, "_spread"], "left_anti")
        .drop("_spread")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key according to ``order_by``, preserving its null values."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    return (
        aggregate_by_key(df, keys, latest).select(*keys, "_latest.*").select(df.columns)
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can split hot keys even if the next step groups or joins on those keys."""
    return mask_partitioning(left.join(right, list(keys), how), keys)


def mask_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide the partitioning on ``keys`` from the query planner without changing the data.

    AQE does not split a skewed join if a downstream operator relies on its partitioning.
    Recomputing the keys gives that operator its own shuffle, after its partial aggregation.
    """
    return df.withColumns({key: greatest(key, key) for key in keys})


def with_children(
    parent_df: DataFrame, child_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join parents to children that may be heavily skewed on the join key.

    AQE cannot split the nullable side of an outer join, but it can split either side of an inner
    join. Parents without children are therefore found with a separate anti join.
    """
    unmatched_df = parent_df.join(
        distinct_keys(child_df, keys), list(keys), "left_anti"
    )
    return parent_df.join(child_df, list(keys)).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, using a fixed partition count so AQE cannot over-coalesce."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
