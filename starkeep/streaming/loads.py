"""Streaming loads for dimension histories and facts. Each micro-batch is logged as one run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, greatest, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.changes import DELETE, UPDATE
from starkeep.functions.clock import utc_to_local
from starkeep.model.dimension import CURRENT_FLAG, EFFECTIVE_DATE, Dimension
from starkeep.model.sales import SALES_JOB
from starkeep.model.source import ORDER_HEADERS
from starkeep.operators.changes import get_changes_between
from starkeep.operators.conform import truncate_text
from starkeep.operators.edits import delete_where
from starkeep.operators.grouping import aggregate_by_key
from starkeep.operators.history import accepted_changes
from starkeep.plans.dimensions.extracts import (
    to_extract,
    hit_entities,
    attach_current_values,
)
from starkeep.plans.dimensions.loads import DimensionLoad
from starkeep.plans.sales.loads import load_sales
from starkeep.sources.readers import Source
from starkeep.sources.scratch import temporary_steps
from starkeep.streaming.runner import batch_run_id, start
from starkeep.warehouse import Run, RunKind, Warehouse


def _extract_affected_entities(
    load: DimensionLoad, source: Source, change_log: DataFrame
) -> DataFrame:
    """Extract the current source values of the entities affected by the change log rows.

    Rows can arrive out of order, so their operations are unreliable. An entity is treated as
    updated if it exists in the source and as deleted otherwise.
    """
    dimension = load.dimension
    affected = hit_entities(
        dimension, source, get_changes_between(change_log, load.version)
    )
    operation = when(isnull(dimension.key), DELETE).otherwise(UPDATE)
    changes = attach_current_values(affected, dimension, source).withColumn(
        "ct_operation", operation
    )
    changed_at = utc_to_local("last_commit", load.warehouse.zone)
    return to_extract(
        changes, dimension, load.version, load.now, changed_at, changed_at
    )


def _reconcile_late_changes(
    changes: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Reconcile changes that occurred at or before the current version's effective date.

    A late change is dropped if the current version already has its values. Otherwise it takes
    effect on that version's effective date, so that no version ends before it starts.
    """
    attributes = struct(*dimension.attributes)
    current_versions = aggregate_by_key(
        history.where(CURRENT_FLAG)
        .withColumn("ct_key", col(dimension.key))
        .join(changes, "ct_key", "left_semi"),
        ["ct_key"],
        F.max(EFFECTIVE_DATE).alias("began"),
        when(count("*") == 1, first(attributes)).alias("shown"),
    )
    already_applied = (col("ct_last_mod_time") <= col("began")) & attributes.eqNullSafe(
        col("shown")
    )
    joined = truncate_text(changes, dimension.entity_table).join(
        current_versions, "ct_key", "left"
    )
    return (
        delete_where(joined, already_applied)
        .withColumn("ct_last_mod_time", greatest("ct_last_mod_time", "began"))
        .select(changes.columns)
    )


@temporary_steps()
def load_log_batch(
    dimension: Dimension,
    change_log: DataFrame,
    source: Source,
    warehouse: Warehouse,
    run_id: str,
) -> Run:
    """Apply a batch of change log rows, possibly late or out of order, to a dimension's history.

    The sync version is not advanced, because earlier rows may still be in flight.
    """
    if completed_run := warehouse.finished(dimension.job, run_id, RunKind.STREAM):
        return completed_run
    sync_version = warehouse.log.synced_version(dimension.job)
    load = DimensionLoad(
        dimension, warehouse, run_id, RunKind.STREAM, sync_version, warehouse.now()
    )
    staged = load.stage(_extract_affected_entities(load, source, change_log))
    if staged.rows.isEmpty():
        return warehouse.finish(load.idle(), staged)
    rejected = load.set_aside(staged.rows)
    accepted = accepted_changes(staged.rows, rejected.rows)
    history = warehouse.history(dimension)
    changes = load.stage(
        _reconcile_late_changes(accepted, history, dimension), "accepted"
    )
    return warehouse.finish(load.apply(changes.rows, rejected), staged, changes)


def stream_change_log(
    dimension: Dimension,
    change_log: DataFrame,
    source: Source,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a dimension's history from a stream of change log rows.

    Subsequent batch loads are rejected until a full resync has logged a version to resume from.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_log_batch(
            dimension, batch_df, source, warehouse, batch_run_id(batch_df, batch_id)
        )

    return start(
        change_log,
        process_batch,
        warehouse.progress_folder(f"{dimension.name}_change_log"),
        interval,
    )


def stream_facts(
    headers: DataFrame,
    source: Source,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each shipped order once from a stream of headers, reading its lines from the source.

    Orders are deduplicated against the fact table, so the stream is stateless and a header can
    be redelivered at any time.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_source = source.replacing({ORDER_HEADERS: batch_df})
        load_sales(
            batch_source,
            warehouse,
            batch_run_id(batch_df, batch_id),
            kind=RunKind.STREAM,
        )

    return start(headers, process_batch, warehouse.progress_folder(SALES_JOB), interval)
