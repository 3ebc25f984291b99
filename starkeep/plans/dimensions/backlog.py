"""Load change files that were staged by earlier extractions but never merged into the history."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat, lit
from pyspark.sql.types import ArrayType

from starkeep.errors import OutOfOrderError
from starkeep.functions.changes import opens_new_version
from starkeep.model.dimension import Dimension
from starkeep.model.table import TEXT, Field, Table
from starkeep.operators.conform import conform
from starkeep.operators.history import (
    RUN_VERSION,
    accepted_changes,
    merge_runs,
    rejected_changes,
)
from starkeep.operators.numbering import bucket_count
from starkeep.sources.sinks import FolderTarget
from starkeep.sources.staging import read_staged
from starkeep.warehouse import Run, RunKind, Warehouse
from starkeep.warehouse.tables import LOAD_RUN

# Surrogate key assignment collects one value per run and bucket to the driver. A backlog that
# would exceed this limit is merged in multiple passes, with the same stored result.
MAX_BUCKETS_PER_PASS = 200_000

_RUN_PREFIX = "staged-"


def merge_backlog(
    dimension: Dimension,
    path: str,
    warehouse: Warehouse,
    runs_per_pass: int | None = None,
) -> list[Run]:
    """Merge the runs staged under ``path`` in version order and record each in the run log.

    Already logged runs are skipped and redelivered rows are deduplicated. A run that arrives after
    a later one was merged raises ``OutOfOrderError``; use ``stream_history`` for late runs.
    """
    staged_df = read_staged(warehouse.spark, path, dimension.extract_table)
    extraction_times = dict(
        staged_df.groupBy(RUN_VERSION).agg(F.max("extraction_time")).collect()
    )
    logged_versions = {
        run.sync_ct_version for run in warehouse.log.runs(dimension.job)
    } - {None}
    pending_versions = sorted(set(extraction_times) - logged_versions)
    if (
        pending_versions
        and logged_versions
        and pending_versions[0] < max(logged_versions)
    ):
        raise OutOfOrderError(
            f"run {pending_versions[0]} is older than the history, at {max(logged_versions)}"
        )

    runs_per_pass = runs_per_pass or max(
        MAX_BUCKETS_PER_PASS // bucket_count(warehouse.spark), 1
    )
    runs = []
    for start in range(0, len(pending_versions), runs_per_pass):
        versions = pending_versions[start : start + runs_per_pass]
        changes = staged_df.where(
            col(RUN_VERSION).between(versions[0], versions[-1])
        ).distinct()
        runs += _merge_run_batch(
            dimension, changes, warehouse, versions, extraction_times
        )
    return runs


def _merge_run_batch(
    dimension: Dimension,
    changes: DataFrame,
    warehouse: Warehouse,
    versions: Sequence[int],
    extraction_times: Mapping[int, datetime],
) -> list[Run]:
    """Merge a batch of runs in one pass, writing each run's output under its own run ID."""
    run = warehouse.log.last(dimension.job)
    run_ids = [f"{_RUN_PREFIX}{version}" for version in versions]
    run_id_col = concat(lit(_RUN_PREFIX), col(RUN_VERSION)).alias("run_id")
    staged = warehouse.staging.stage(changes, dimension.extract_table, run_ids[-1])

    rejected_df = rejected_changes(staged.rows, dimension)
    rejected_counts = warehouse.write_runs(
        dimension.set_aside_table, rejected_df.select("*", run_id_col)
    )
    for run_id, count in sorted(rejected_counts.items()):
        warehouse.limit_set_aside(dimension.set_aside_table, run_id, count)

    quarantined_df = warehouse.read(dimension.set_aside_table, list(rejected_counts))
    accepted_df = accepted_changes(staged.rows, quarantined_df)
    merged_df = merge_runs(
        warehouse.history(dimension), accepted_df, dimension, run.last_key
    )
    run_number_col = (
        array_position(lit(list(versions)), col(RUN_VERSION)) + run.run_number
    ).alias(LOAD_RUN)
    output_df = merged_df.select(
        *dimension.history_table.columns, run_number_col, run_id_col
    )
    written_counts = warehouse.write_runs(dimension.history_table, output_df)

    added_counts = dict(
        accepted_df.where(opens_new_version()).groupBy(RUN_VERSION).count().collect()
    )
    runs = []
    for version, run_id in zip(versions, run_ids, strict=True):
        run = run.followed_by(
            run_id,
            RunKind.BACKLOG,
            extraction_times[version],
            version=version,
            rows_added=added_counts.get(version, 0),
            rows_set_aside=rejected_counts.get(run_id, 0),
            last_key=run.last_key + added_counts.get(version, 0),
            wrote_table=run_id in written_counts,
        )
        runs.append(run)
    staged.clear()
    warehouse.log.append(*runs)
    warehouse.views.refresh(dimension.job)
    return runs


def load_staging_table(
    df: DataFrame,
    table: Table,
    folder: str,
    mapping: Mapping[str, str] | None = None,
    truncate: bool = False,
) -> DataFrame:
    """Overwrite a staging table with the conformed rows and return the stored result.

    See ``conform`` for ``mapping``, ``truncate`` and the added ``truncated_columns``.
    """
    output_table = Table(
        table.name, (*table.fields, Field("truncated_columns", ArrayType(TEXT)))
    )
    target = FolderTarget(df.sparkSession, folder, output_table)
    target.replace(conform(df, table, mapping, truncate))
    return target.read()
