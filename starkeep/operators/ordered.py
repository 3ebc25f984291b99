"""Skew-tolerant lag and cumulative window functions for keys too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    spark_partition_id,
    struct,
)

from starkeep.operators.grouping import broadcast_if_small
from starkeep.sources.scratch import materialize

MAX_GROUP_ROWS = 50_000
MAX_SLICES = 20_000


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a key and ordered within each group.

    Non-skewed keys use a regular window. Hot keys are range-partitioned into slices; each slice
    is aggregated independently and then combined with the totals of the preceding slices.

    Attributes:
        whole: Rows of the non-skewed keys.
        sliced: Rows of the hot keys with their ``_slice`` id, or None if there are no hot keys.
    """

    key: str
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        max_rows: int | None = None,
    ) -> "OrderedGroups":
        """Count the rows per key and range-partition the keys with more than ``max_rows`` rows.

        The key must be non-null, and ``order_by`` must be unique within each key.
        """
        max_rows = max_rows or MAX_GROUP_ROWS
        hot_key_counts = df.groupBy(key).count().where(col("count") > max_rows)
        key_count, row_count = hot_key_counts.agg(count("*"), F.sum("count")).first()
        if not key_count:
            return cls(key, order_by, df)

        hot_keys = broadcast_if_small(
            materialize(hot_key_counts.select(key)), key_count
        )
        num_slices = min(ceil(row_count / max_rows), MAX_SLICES)
        partitioned_df = df.join(hot_keys, key, "left_semi").repartitionByRange(
            num_slices, key, *order_by
        )
        # Range boundaries are resampled on every evaluation; materialize to keep slice ids stable.
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        return cls(key, order_by, df.join(hot_keys, key, "left_anti"), sliced_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop("_slice"))

    def with_previous(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct with the previous row's ``columns``; null for each key's first row."""
        row_struct = struct(*dict.fromkeys([*self.order, *columns]))
        return self.with_greatest_before(name, row_struct)

    def with_greatest_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the maximum of ``value`` over the key's preceding rows."""
        return self._scan(name, value, F.max, greatest, last_row=-1)

    def with_running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running sum of ``value`` within each key, including the current row."""
        return self._scan(
            name, value, F.sum, _null_safe_add, last_row=Window.currentRow
        )

    def _scan(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        last_row: int,
    ) -> "OrderedGroups":
        def running_aggregate(*partition_columns: str) -> Column:
            window = Window.partitionBy(*partition_columns).orderBy(*self.order)
            return aggregate(value).over(
                window.rowsBetween(Window.unboundedPreceding, last_row)
            )

        whole_df = self.whole.withColumn(name, running_aggregate(self.key))
        if self.sliced is None:
            return replace(self, whole=whole_df)

        slice_window = Window.partitionBy(self.key).orderBy("_slice")
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_totals = (
            self.sliced.groupBy(self.key, "_slice")
            .agg(aggregate(value).alias("_total"))
            .select(
                self.key,
                "_slice",
                aggregate("_total").over(preceding_slices).alias("_carried"),
            )
        )
        sliced_df = (
            self.sliced.join(prefix_totals, [self.key, "_slice"])
            .withColumn(
                name, combine(col("_carried"), running_aggregate(self.key, "_slice"))
            )
            .drop("_carried")
        )
        return replace(self, whole=whole_df, sliced=sliced_df)
