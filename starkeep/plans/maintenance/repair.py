"""Repair an SCD Type 2 history so that an entity's versions never overlap.

Keys, effective dates and attributes are never modified. Gaps are preserved because the attribute
values for those periods are unknown.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, least, struct, when

from starkeep.functions.clock import (
    MAX_EXPIRATION_DATE,
    epoch_micros,
    timestamp_literal,
)
from starkeep.model.dimension import (
    CURRENT_FLAG,
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    SURROGATE_KEY,
    Dimension,
)
from starkeep.model.table import ID, TEXT, Field, Table
from starkeep.operators.grouping import latest_per_key, aggregate_by_key
from starkeep.operators.ordered import OrderedGroups
from starkeep.session import run_concurrently
from starkeep.sources.readers import Source
from starkeep.sources.scratch import materialize, temporary_steps
from starkeep.sources.sinks import VersionedTableStore

REPAIRED_KEY = f"repaired_{SURROGATE_KEY}"


def key_mapping_table(dimension: Dimension) -> Table:
    """Define the table mapping each original version to its outcome and the key facts must use."""
    key_fields = dimension.history_table.pick(SURROGATE_KEY, dimension.key)
    fields = (*key_fields, Field("outcome", TEXT), Field(REPAIRED_KEY, ID))
    return Table(f"{dimension.name}_key_mapping", fields)


def _compute_end_times(intervals: DataFrame, key: str) -> DataFrame:
    """Return the retained versions with ``end``, their expiration capped at the next one's start."""
    valid_df = intervals.where(col(EFFECTIVE_DATE) <= col(EXPIRATION_DATE))
    deduped_df = latest_per_key(valid_df, [key, EFFECTIVE_DATE], [SURROGATE_KEY])
    newest_first = OrderedGroups.of(
        deduped_df.withColumn("age", -epoch_micros(EFFECTIVE_DATE)), key, ["age"]
    )
    df = newest_first.with_previous("next", [EFFECTIVE_DATE]).rows
    return df.select(
        SURROGATE_KEY, least(EXPIRATION_DATE, f"next.{EFFECTIVE_DATE}").alias("end")
    )


def _build_key_mapping(
    intervals: DataFrame, end_times: DataFrame, key: str
) -> DataFrame:
    """Map each version to its repair outcome and repaired surrogate key.

    A dropped version maps to the latest retained version that starts at or before it, falling back
    to the entity's earliest retained version.
    """
    end, is_dropped = col("end"), isnull("end")
    is_unchanged = (end == col(EXPIRATION_DATE)) & (
        col(CURRENT_FLAG) == (end == timestamp_literal(MAX_EXPIRATION_DATE))
    )
    outcome = (
        when(col(EXPIRATION_DATE) < col(EFFECTIVE_DATE), "inverted")
        .when(is_dropped, "duplicate")
        .when(is_unchanged, "unchanged")
        .otherwise("mended")
    )
    versions = intervals.join(end_times, SURROGATE_KEY, "left").withColumn(
        "dropped", is_dropped
    )
    retained_version = when(~is_dropped, struct(EFFECTIVE_DATE, SURROGATE_KEY))
    target_key = coalesce(retained_version, "earlier", "first")[SURROGATE_KEY]
    return (
        OrderedGroups.of(versions, key, [EFFECTIVE_DATE, "dropped", SURROGATE_KEY])
        .with_greatest_before("earlier", retained_version)
        .rows.join(
            aggregate_by_key(versions, [key], F.min(retained_version).alias("first")),
            key,
        )
        .withColumns({"outcome": outcome, REPAIRED_KEY: target_key})
    )


def repair_history(dimension: Dimension, history: DataFrame) -> dict[Table, DataFrame]:
    """Return the repaired history and its ``key_mapping_table``.

    Versions that expire before their effective date are dropped. Versions with the same effective
    date are deduplicated, keeping the highest surrogate key. Each expiration date is capped at the
    next version's effective date, and only open-ended versions are flagged as current.
    """
    intervals = history.select(
        SURROGATE_KEY, dimension.key, EFFECTIVE_DATE, EXPIRATION_DATE, CURRENT_FLAG
    )
    end_times = materialize(_compute_end_times(intervals, dimension.key))
    assignments = {
        EXPIRATION_DATE: col("end"),
        CURRENT_FLAG: col("end") == timestamp_literal(MAX_EXPIRATION_DATE),
    }
    repaired = history.join(end_times, SURROGATE_KEY).withColumns(assignments)
    return {
        dimension.history_table: repaired.select(history.columns),
        key_mapping_table(dimension): _build_key_mapping(
            intervals, end_times, dimension.key
        ),
    }


@temporary_steps()
def publish_repairs(
    histories: Mapping[Dimension, DataFrame], target: VersionedTableStore
) -> Source:
    """Repair the histories and publish them atomically with their key mappings."""
    repair_tasks = [partial(repair_history, *pair) for pair in histories.items()]
    results = run_concurrently(target.spark, *repair_tasks)
    return target.publish(
        {table: df for tables in results for table, df in tables.items()}
    )
