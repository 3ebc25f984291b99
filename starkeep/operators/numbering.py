"""Generate gapless sequential keys without a single-partition sort."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from starkeep.operators.grouping import broadcast_if_small, get_shuffle_partitions
from starkeep.sources.scratch import create_small_df

# Use several buckets per task so that hash partitioning balances the load more evenly.
BUCKETS_PER_TASK = 4


class KeyedRows(NamedTuple):
    """Rows with their generated keys, and the highest key assigned so far."""

    rows: DataFrame
    last_key: int


def bucket_count(spark: SparkSession) -> int:
    """Return how many buckets ``assign_keys`` uses, and collects counts for, per batch."""
    return BUCKETS_PER_TASK * get_shuffle_partitions(spark)


def assign_keys(
    df: DataFrame,
    key_column: str,
    identity_columns: Sequence[str],
    after: int,
    batch: Sequence[str] = (),
) -> KeyedRows:
    """Add ``key_column`` with the sequential keys ``after + 1``, ``after + 2``, and so on.

    Rows are hashed into buckets, numbered within each bucket, and offset by the total size of the
    preceding buckets. Only bucket sizes are collected to the driver. Keys do not depend on input
    partitioning or row order, so a retried task assigns the same keys. The input is read twice
    and must not change between reads.

    Args:
        identity_columns: Columns that uniquely identify a row within a batch.
        batch: Low-cardinality columns; each batch gets higher keys than all earlier batches.
    """
    group_columns = [*batch, "_bucket"]
    bucket = pmod(xxhash64(*identity_columns), lit(bucket_count(df.sparkSession)))
    bucketed_df = df.withColumn("_bucket", bucket)
    bucket_sizes = bucketed_df.groupBy(group_columns).agg(count("*").alias("_offset"))

    offsets, last_key = [], after
    for *group_values, size in sorted(bucket_sizes.collect()):
        offsets.append((*group_values, last_key))
        last_key += size

    offsets_df = create_small_df(df.sparkSession, offsets, bucket_sizes.schema)
    row_number = F.row_number().over(
        Window.partitionBy(group_columns).orderBy(*identity_columns)
    )
    numbered_df = (
        bucketed_df.withColumn("_position", row_number)
        .join(broadcast_if_small(offsets_df, len(offsets)), group_columns)
        .withColumn(key_column, col("_offset") + col("_position"))
    )
    return KeyedRows(numbered_df.select(key_column, *df.columns), last_key)


def get_max_id(*id_dfs: DataFrame) -> int:
    """Return the maximum id across single-column DataFrames, or 0 if there is no positive id."""
    ids = reduce(DataFrame.union, id_dfs).toDF("id")
    return max(ids.agg(F.max("id")).first()[0] or 0, 0)
