"""Maintain an SCD2 history from late, duplicate or out-of-order staged change files.

A late run must be inserted between stored versions, and a late conflicting row retracts a
previously valid version. Every received row is therefore appended to a journal, and each
micro-batch uses the journal to recompute the versions of only the entities it affects.

Surrogate keys are assigned when rows enter the journal and are not changed by later arrivals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.changes import opens_new_version
from starkeep.model.dimension import CURRENT_FLAG, SURROGATE_KEY, Dimension
from starkeep.operators.grouping import distinct_keys, skew_join, aggregate_by_key
from starkeep.operators.history import (
    CHANGE_KEY,
    RUN_VERSION,
    MULTIPLE_ROWS,
    add_next_closing_event,
    expire_versions,
    get_first_closing_events,
    build_new_versions,
    change_rejection_reason,
)
from starkeep.operators.numbering import assign_keys
from starkeep.operators.sets import build_id_range_predicate
from starkeep.session import run_concurrently
from starkeep.sources.scratch import materialize, temporary_steps
from starkeep.streaming.runner import batch_run_id, start
from starkeep.warehouse import Run, RunKind, Warehouse
from starkeep.warehouse.tables import WITHDRAWN


def _validate_journal_rows(
    journal_df: DataFrame, batch_df: DataFrame, dimension: Dimension, last_key: int
) -> DataFrame:
    """Deduplicate and validate the journal rows of the entities in ``batch_df``.

    Rows from the batch have surrogate keys above ``last_key``. ``reason`` is a row's current
    rejection reason, while ``is_new`` and ``was_accepted`` describe its state before the batch.
    ``earliest_run`` is the entity's earliest run in the batch.
    """
    affected_keys = aggregate_by_key(
        batch_df, ["ct_key"], F.min(RUN_VERSION).alias("earliest_run")
    )
    deduplicated = (
        skew_join(journal_df, affected_keys, ["ct_key"], "left_semi")
        .groupBy(dimension.extract_table.columns)
        .agg(F.min(SURROGATE_KEY).alias(SURROGATE_KEY))
        .withColumn("is_new", col(SURROGATE_KEY) > last_key)
    )
    counts = aggregate_by_key(
        deduplicated,
        CHANGE_KEY,
        expr("count(*) AS now"),
        expr("count_if(NOT is_new) AS before"),
    ).join(affected_keys, "ct_key")
    rejection_reason = change_rejection_reason(dimension)
    return deduplicated.join(counts, CHANGE_KEY).withColumns(
        {
            "reason": when(col("now") > 1, MULTIPLE_ROWS).otherwise(rejection_reason),
            "was_accepted": expr("NOT is_new AND before = 1")
            & rejection_reason.isNull(),
        }
    )


def _revised_versions(
    validated: DataFrame, base_history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the history rows that the batch may have inserted, expired, reopened or retracted."""
    key = dimension.key
    columns = dimension.history_table.columns
    accepted = validated.where("reason IS NULL")
    affected_keys = distinct_keys(
        validated.withColumn(key, col("ct_key")), [key, "earliest_run"]
    )
    closing_events = get_first_closing_events(accepted, key)
    base_versions = (
        base_history.where(CURRENT_FLAG)
        .join(affected_keys, key)
        .join(closing_events, key, "left")
    )
    new_versions = build_new_versions(
        add_next_closing_event(accepted), dimension
    ).select(base_versions.columns)
    # Versions that were closed before the batch's earliest run are unchanged.
    candidates = new_versions.union(base_versions).where(
        "closed_by IS NULL OR closed_by.run >= earliest_run"
    )
    revised = expire_versions(candidates, col("closed_by.time")).select(
        *columns, lit(False)
    )
    retracted = build_new_versions(
        validated.where("was_accepted AND reason IS NOT NULL"), dimension
    )
    return revised.union(retracted.select(*columns, lit(True))).toDF(
        *columns, WITHDRAWN
    )


@temporary_steps()
def load_extract_batch(
    dimension: Dimension, changes: DataFrame, warehouse: Warehouse, run_id: str
) -> Run:
    """Apply a batch of staged rows, updating the history as if all runs had arrived in order."""
    if completed_run := warehouse.finished(dimension.job, run_id, RunKind.JOURNAL):
        return completed_run
    last_run = warehouse.log.last(dimension.job)
    journal_runs = warehouse.log.latest_streak(dimension.job, RunKind.JOURNAL)
    base_run_number = (
        journal_runs[0].run_number - 1 if journal_runs else last_run.run_number
    )
    base_history = warehouse.history(dimension, as_of_run=base_run_number)

    keyed = assign_keys(
        changes.distinct(), SURROGATE_KEY, changes.columns, last_run.last_key
    )
    batch_df = warehouse.write(dimension.journal_table, run_id, keyed.rows)
    pruned_journal = warehouse.journal(dimension).where(
        build_id_range_predicate(batch_df, "ct_key")
    )
    validated = materialize(
        _validate_journal_rows(
            pruned_journal.union(batch_df), batch_df, dimension, last_run.last_key
        )
    )

    newly_rejected = validated.where("reason IS NOT NULL AND (is_new OR was_accepted)")
    revised = _revised_versions(validated, base_history, dimension)
    net_rows_added = expr("count_if(reason IS NULL) - count_if(was_accepted)")
    _, quarantined, rows_added = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write_versions(dimension, run_id, revised),
        lambda: warehouse.write_set_aside(
            dimension.set_aside_table, run_id, newly_rejected
        ),
        lambda: validated.where(opens_new_version()).agg(net_rows_added).first()[0],
    )
    run = last_run.followed_by(
        run_id,
        RunKind.JOURNAL,
        warehouse.now(),
        rows_added=rows_added,
        rows_set_aside=quarantined.row_count,
        last_key=keyed.last_key,
        wrote_table=True,
    )
    return warehouse.finish(run)


def stream_history(
    dimension: Dimension,
    changes: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a dimension's history from a stream of staged change rows.

    If another kind of load modifies the history, a new journal starts from that load's result.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_extract_batch(
            dimension, batch_df, warehouse, batch_run_id(batch_df, batch_id)
        )

    return start(
        changes,
        process_batch,
        warehouse.progress_folder(dimension.extract_table.name),
        interval,
    )
