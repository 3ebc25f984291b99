"""Set operations on DataFrames: unions, key filters and differences."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
)

from starkeep.sources.scratch import materialize

# Maximum number of id ranges pushed down to a scan, regardless of the number of ids.
NUM_ID_RANGES = 32
# Maximum number of 64-bit words in the prefilter bitmap, so that it can always be broadcast.
BITMAP_WORDS = 1 << 19


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a column that labels each row with its source."""
    labelled_dfs = (
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Semi join on all columns of ``keys_df``, or return ``df`` unfiltered if it is None."""
    return df if keys_df is None else df.join(keys_df, keys_df.columns, "left_semi")


def build_id_range_predicate(ids: DataFrame, key: str) -> Column:
    """Build a range predicate that covers all given ids and can be pushed down for data skipping.

    The id range is split into equal-width buckets, each narrowed to its minimum and maximum id.
    """
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return lit(False)
    bucket = expr(f"`{key}` div {(max_id - min_id) // (NUM_ID_RANGES - 1) + 1}")
    id_ranges = ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    predicates = (
        f"(`{key}` >= {lower} AND `{key}` <= {upper})"
        for _, lower, upper in sorted(id_ranges)
    )
    return expr(" OR ".join(predicates))


def _bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int(`{key}` & 63))")


def _build_bitmap(ids: DataFrame, key: str, word_index: Column) -> DataFrame:
    return ids.groupBy(word_index.alias("_word")).agg(
        bit_or(_bit_mask(key)).alias("_bits")
    )


def _filter_by_bitmap(
    df: DataFrame, bitmap: DataFrame, key: str, word_index: Column
) -> DataFrame:
    is_bit_set = (word_index == col("_word")) & (
        _bit_mask(key).bitwiseAND(col("_bits")) != 0
    )
    return df.join(bitmap, is_bit_set, "left_semi")


def filter_by_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` is in ``ids``.

    Each bitmap row packs up to 64 consecutive ids, so Spark can broadcast much larger id lists.
    """
    word_index = shiftright(key, 6)
    return _filter_by_bitmap(
        df, materialize(_build_bitmap(ids, key, word_index)), key, word_index
    )


def prefilter_by_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Filter to a superset of the rows whose ``key`` is in ``ids``, without shuffling ``df``.

    The bitmap size is bounded, so collisions cause false positives; an exact join must follow.
    """
    word_index = pmod(shiftright(key, 6), BITMAP_WORDS)
    return _filter_by_bitmap(
        df, broadcast(_build_bitmap(ids, key, word_index)), key, word_index
    )


def find_unmatched_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys found on only one side, with ``in_left`` indicating which."""
    tagged_keys = left.select(*keys, lit(True).alias("_left")).unionByName(
        right.select(*keys, lit(False).alias("_left"))
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(bool_or("_left").alias("in_left"), bool_and("_left").alias("_only_left"))
        .where("in_left = _only_left")
        .drop("_only_left")
    )
