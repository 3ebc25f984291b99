"""Jobs that populate and update a dimension's history.

A load stages its extract, quarantines rejected rows, writes the new and closed versions, and logs
the run. Loads are idempotent: one interrupted at any point can be retried with the same run ID,
and rerunning an ID that is already logged is a no-op.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starkeep.errors import OutOfOrderError, StarkeepError
from starkeep.functions.changes import INSERT, UPDATE
from starkeep.model.dimension import SURROGATE_KEY, Dimension
from starkeep.model.source import CHANGE_LOG
from starkeep.operators.conform import cast_to_schema
from starkeep.operators.edits import update_where
from starkeep.operators.grouping import aggregate_by_key
from starkeep.operators.history import accepted_changes, merge_changes, rejected_changes
from starkeep.plans.changes.log import require_changes_since, get_source_version
from starkeep.plans.dimensions.extracts import (
    extract_changes,
    diff_to_extract,
    diff_snapshot,
    extract_snapshot,
)
from starkeep.sources.readers import Source
from starkeep.sources.scratch import materialize, temporary_steps
from starkeep.sources.staging import StagedExtract
from starkeep.warehouse import Run, RunKind, SetAside, Warehouse
from starkeep.warehouse.run_log import run_ids


@dataclass(frozen=True)
class DimensionLoad:
    """The steps of a single run, used by the jobs below or called individually by a scheduler.

    Attributes:
        version: The change version that the run syncs the history to.
        now: The run's timestamp.
    """

    dimension: Dimension
    warehouse: Warehouse
    run_id: str
    kind: RunKind
    version: int | None
    now: datetime

    def __post_init__(self) -> None:
        if self.warehouse.log.find(self.dimension.job, self.run_id):
            raise StarkeepError(
                f"run {self.run_id} is logged; its files must not be written again"
            )

    def stage(self, extract: DataFrame, step: str = "extract") -> StagedExtract:
        """Write an extract to the staging folder for ``step`` and read it back."""
        table = self.dimension.extract_table.renamed(f"{self.dimension.name}_{step}")
        return self.warehouse.staging.stage(extract, table, self.run_id)

    def set_aside(self, changes: DataFrame) -> SetAside:
        """Quarantine the invalid changes with their rejection reasons and return them."""
        rejected_df = rejected_changes(changes, self.dimension)
        return self.warehouse.write_set_aside(
            self.dimension.set_aside_table, self.run_id, rejected_df
        )

    def apply(self, accepted_df: DataFrame, rejected: SetAside) -> Run:
        """Write the versions opened and closed by accepted changes and return the run log entry."""
        last_run = self.warehouse.log.last(self.dimension.job)
        history = self.warehouse.history(self.dimension)
        merged = merge_changes(history, accepted_df, self.dimension, last_run.last_key)
        self.warehouse.write_versions(self.dimension, self.run_id, merged.rows)
        return last_run.followed_by(
            self.run_id,
            self.kind,
            self.now,
            version=self.version,
            rows_added=merged.last_key - last_run.last_key,
            rows_set_aside=rejected.row_count,
            last_key=merged.last_key,
            wrote_table=True,
        )

    def idle(self) -> Run:
        """Return the run log entry for a run with nothing to load."""
        last_run = self.warehouse.log.last(self.dimension.job)
        return last_run.followed_by(
            self.run_id, self.kind, self.now, version=self.version
        )

    def merge(self, staged: StagedExtract) -> Run:
        """Validate and apply a staged extract. An empty extract still produces a run log entry."""
        if staged.rows.isEmpty():
            return self.idle()
        rejected = self.set_aside(staged.rows)
        return self.apply(accepted_changes(staged.rows, rejected.rows), rejected)


def initial_load(
    dimension: Dimension,
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    now: datetime | None = None,
) -> Run:
    """Seed an empty history with one version for each entity in the source."""
    if completed_run := warehouse.finished(dimension.job, run_id, RunKind.INITIAL):
        return completed_run
    warehouse.require_empty(dimension.job)
    version = get_source_version(source)
    now = now or warehouse.now()
    load = DimensionLoad(dimension, warehouse, run_id, RunKind.INITIAL, version, now)
    staged = load.stage(extract_snapshot(dimension, source, version, now))
    return warehouse.finish(load.merge(staged), staged)


@temporary_steps()
def backfill_load(
    dimension: Dimension,
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    now: datetime | None = None,
) -> Run:
    """Insert an initial version for each source entity that is missing from the history.

    As in an initial load, and unlike in a resync, the version is backdated so that it covers the
    entity's earlier orders. The change version from which loads resume is not advanced.
    """
    if completed_run := warehouse.finished(dimension.job, run_id, RunKind.BACKFILL):
        return completed_run
    version = warehouse.log.last(dimension.job).sync_ct_version
    now = now or warehouse.now()
    load = DimensionLoad(dimension, warehouse, run_id, RunKind.BACKFILL, version, now)
    existing_keys = warehouse.history(dimension).select(dimension.key).distinct()
    source_keys = source.read(dimension.own_table).select(dimension.key)
    missing_keys = materialize(
        source_keys.join(existing_keys, dimension.key, "left_anti")
    )
    staged = load.stage(
        extract_snapshot(dimension, source, version or 0, now, missing_keys)
    )
    return warehouse.finish(load.merge(staged), staged)


def _adjust_for_backfills(
    dimension: Dimension, source: Source, warehouse: Warehouse
) -> Source:
    """Return the source with pending inserts of backfilled entities rewritten as updates."""
    backfills = warehouse.log.since_synced_version(dimension.job, RunKind.BACKFILL)
    if not backfills:
        return source
    versions = warehouse.read(dimension.history_table, run_ids(backfills))
    backfilled_keys = aggregate_by_key(
        versions, [dimension.key], lit(True).alias("backfilled")
    )
    change_log = source.read(CHANGE_LOG).join(backfilled_keys, dimension.key, "left")
    is_entity_insert = (col("source_table") == dimension.name) & (
        col("change_operation") == INSERT
    )
    assignments = {"change_operation": lit(UPDATE), "changed_columns": lit(None)}
    change_log = update_where(
        change_log, is_entity_insert & col("backfilled"), assignments
    )
    return source.replacing({CHANGE_LOG: change_log})


@temporary_steps()
def stage_changes(
    dimension: Dimension,
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    now: datetime | None = None,
) -> tuple[DimensionLoad, StagedExtract]:
    """Stage the changes since the last logged run, as the first step of an incremental load."""
    since = warehouse.log.synced_version(dimension.job)
    require_changes_since(dimension, source, since)
    if warehouse.log.since_synced_version(
        dimension.job, RunKind.STREAM, RunKind.JOURNAL
    ):
        raise OutOfOrderError(
            f"a stream has loaded changes after version {since} of {dimension.job}, which would "
            "be loaded again; run a full resync"
        )
    source = _adjust_for_backfills(dimension, source, warehouse)
    until = max(since, get_source_version(source))
    now = now or warehouse.now()
    load = DimensionLoad(dimension, warehouse, run_id, RunKind.INCREMENTAL, until, now)
    extract = extract_changes(dimension, source, since, until, now, zone=warehouse.zone)
    return load, load.stage(extract)


def incremental_load(
    dimension: Dimension,
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    now: datetime | None = None,
) -> Run:
    """Update a history with the changes logged since its last run."""
    if completed_run := warehouse.finished(dimension.job, run_id, RunKind.INCREMENTAL):
        return completed_run
    load, staged = stage_changes(dimension, source, warehouse, run_id, now)
    return warehouse.finish(load.merge(staged), staged)


def full_resync(
    dimension: Dimension,
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    now: datetime | None = None,
) -> Run:
    """Update a history by comparing it with a full snapshot of the source.

    Use this to recover when the change log has gaps or changes since the last sync have expired.
    The actual change times are unknown, so all differences take effect at ``now``.
    """
    if completed_run := warehouse.finished(dimension.job, run_id, RunKind.RESYNC):
        return completed_run
    version = get_source_version(source)
    now = now or warehouse.now()
    load = DimensionLoad(dimension, warehouse, run_id, RunKind.RESYNC, version, now)
    staged_snapshot = load.stage(extract_snapshot(dimension, source, version, now))
    rejected = load.set_aside(staged_snapshot.rows)

    history = warehouse.history(dimension)
    diff_df = diff_snapshot(dimension, history, staged_snapshot.rows, rejected.rows)
    staged_changes = load.stage(
        diff_to_extract(dimension, diff_df, version, now), "difference"
    )
    return warehouse.finish(
        load.apply(staged_changes.rows, rejected), staged_snapshot, staged_changes
    )


def adopt_history(
    dimension: Dimension,
    history: DataFrame,
    warehouse: Warehouse,
    version: int | None,
    run_id: str = "adopted",
) -> Run:
    """Initialize a dimension by importing an external history that is synced up to ``version``."""
    if completed_run := warehouse.finished(dimension.job, run_id, RunKind.ADOPTED):
        return completed_run
    warehouse.require_empty(dimension.job)
    imported_df = warehouse.write_versions(
        dimension, run_id, cast_to_schema(history, dimension.history_table)
    )
    row_count, last_key = imported_df.agg(count("*"), F.max(SURROGATE_KEY)).first()
    run = warehouse.log.last(dimension.job).followed_by(
        run_id,
        RunKind.ADOPTED,
        warehouse.now(),
        version=version,
        rows_added=row_count,
        last_key=last_key,
        wrote_table=True,
    )
    return warehouse.finish(run)


def consolidate_history(dimension: Dimension, warehouse: Warehouse, run_id: str) -> Run:
    """Compact a history into a single folder so that it can be read with a plain scan.

    Run this when the runs since the last compaction make up a significant share of the table.
    It also compacts the streaming journal, sorted by entity key, and the job's run log.
    """
    if completed_run := warehouse.finished(dimension.job, run_id, RunKind.CONSOLIDATED):
        return completed_run
    warehouse.write_versions(dimension, run_id, warehouse.history(dimension))
    if warehouse.log.latest_streak(dimension.job, RunKind.JOURNAL):
        journal = warehouse.journal(dimension).repartitionByRange(
            "ct_key", SURROGATE_KEY
        )
        warehouse.write(
            dimension.journal_table, run_id, journal.sortWithinPartitions("ct_key")
        )
    last_run = warehouse.log.last(dimension.job)
    return warehouse.finish(
        last_run.followed_by(
            run_id, RunKind.CONSOLIDATED, warehouse.now(), wrote_table=True
        )
    )
