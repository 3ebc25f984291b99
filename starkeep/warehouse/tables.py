"""Warehouse tables stored as plain Parquet under a single root directory.

Each run writes to its own partition, ``<table>/run_id=<id>``, and commits by appending to the run
log as its last step. Readers only scan committed partitions, so a failed run is invisible and a
retry simply overwrites the same partitions. No run rewrites or deletes another run's files.

Facts are append-only. Dimension histories are merge-on-read: a run writes only the versions it
opens or closes, and the latest record per surrogate key wins. The cost of a run therefore scales
with the size of its changes rather than the size of the history.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from starkeep.errors import (
    AlreadyInitializedError,
    SchemaMismatchError,
    TooManyQuarantinedRowsError,
)
from starkeep.functions.clock import WAREHOUSE_ZONE, local_now
from starkeep.model.dimension import SURROGATE_KEY, Dimension
from starkeep.model.sales import FACT_SALES, SALES_JOB
from starkeep.model.table import COUNT, FLAG, TEXT, Field, Table
from starkeep.operators.grouping import latest_per_key
from starkeep.session import CONCURRENT_WRITE_SETTINGS, changed_settings
from starkeep.sources.folders import Folder, validate_path_component
from starkeep.sources.scratch import materialize, create_small_df, temporary_steps
from starkeep.sources.staging import StagedExtract, StagingArea
from starkeep.warehouse.run_log import RUN_LOG, Run, RunKind, RunLog, run_ids
from starkeep.warehouse.views import LOAD_RUN, ORDER_YEAR, WITHDRAWN, CatalogViews

_SCHEMA_FILE = "_schema.json"
_CODEC = "zstd"


class SetAside(NamedTuple):
    """The rows quarantined by a run, as read back from storage."""

    rows: DataFrame
    row_count: int


class Warehouse:
    """Storage for dimension histories, facts, quarantined rows, staged data and the run log.

    Args:
        zone: Time zone of order dates, and therefore of version and run timestamps.
        max_set_aside: Maximum number of rows a run may quarantine. A run that exceeds it fails
            before loading anything. Use 0 to fail on any invalid row, or None for no limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = WAREHOUSE_ZONE,
        max_set_aside: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.zone = zone
        self.max_set_aside = max_set_aside
        self.log = RunLog(self.folder / RUN_LOG.name)
        self.staging = StagingArea(spark, (self.folder / "staging").path)
        self.views = CatalogViews(self.folder, self.log)

    def now(self) -> datetime:
        """Return the current time in the warehouse time zone."""
        return local_now(self.zone)

    def declare(
        self, warehouse_tables: Sequence[Table], staging_tables: Sequence[Table]
    ) -> None:
        """Create missing tables and validate the schemas of existing ones."""
        locations = [(self.folder, table) for table in (RUN_LOG, *warehouse_tables)]
        locations += [(self.staging.folder, table) for table in staging_tables]
        for parent, table in locations:
            folder = parent / table.name
            expected_schema = table.schema.json()
            existing_schema = folder.read_note(_SCHEMA_FILE)
            if not existing_schema:
                folder.write_note(_SCHEMA_FILE, expected_schema)
            elif existing_schema != expected_schema:
                raise SchemaMismatchError(
                    f"{folder.path} was created with other columns"
                )

    def require_empty(self, job: str) -> None:
        """Raise if the job's table has rows, since seeding it again would duplicate them."""
        if self.log.last(job).table_rows:
            raise AlreadyInitializedError(f"the table of {job} is not empty")

    def finish(self, run: Run, *extracts: StagedExtract) -> Run:
        """Commit a run, clearing its staged extracts first so no committed run leaves any."""
        for extract in extracts:
            extract.clear()
        self.log.append(run)
        if run.run_kind == RunKind.CONSOLIDATED:
            self.log.gather(run.job_name)
        self.views.refresh(run.job_name)
        return run

    def finished(self, job: str, run_id: str, kind: RunKind) -> Run | None:
        """Return the run's log entry if it has already been committed, otherwise None.

        For a committed run, also refresh the views in case the earlier attempt failed just
        before doing so.
        """
        if committed_run := self.log.find(job, run_id, kind):
            self.views.refresh(job)
        return committed_run

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return (
            self.folder / "stream_progress" / validate_path_component(stream_name)
        ).path

    def _path(self, table: Table, run_id: str) -> str:
        return (
            self.folder / table.name / f"run_id={validate_path_component(run_id)}"
        ).path

    def write(
        self, table: Table, run_id: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a run's partition of a table, overwriting any earlier attempt, and read it back."""
        df.write.parquet(self._path(table, run_id), "overwrite", partition_by, _CODEC)
        return self.read(table, [run_id])

    def write_runs(self, table: Table, df: DataFrame) -> dict[str, int]:
        """Overwrite the partition of each ``run_id`` in ``df`` and return row counts per run."""
        with temporary_steps():
            df = materialize(df)
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                (self.folder / table.name).path, "overwrite", "run_id", _CODEC
            )
            return dict(df.groupBy("run_id").count().collect())

    def read(
        self, table: Table, ids: Sequence[str], *metadata_fields: Field
    ) -> DataFrame:
        """Read the given runs' partitions of a table, including any ``metadata_fields``."""
        stored_table = Table(table.name, (*table.fields, *metadata_fields))
        if not ids:
            return create_small_df(self.spark, [], stored_table.schema)
        return (
            self.spark.read.schema(stored_table.schema)
            .option("basePath", (self.folder / table.name).path)
            .parquet(*(self._path(table, run_id) for run_id in ids))
            .select(stored_table.columns)
        )

    def write_set_aside(
        self, table: Table, run_id: str, invalid_df: DataFrame
    ) -> SetAside:
        """Quarantine a run's invalid rows, and raise if there are more than ``max_set_aside``."""
        quarantined_df = self.write(table, run_id, invalid_df.select(table.columns))
        count = quarantined_df.count()
        self.limit_set_aside(table, run_id, count)
        return SetAside(quarantined_df, count)

    def limit_set_aside(self, table: Table, run_id: str, count: int) -> None:
        if self.max_set_aside is not None and count > self.max_set_aside:
            raise TooManyQuarantinedRowsError(
                f"{count} faults; see {self._path(table, run_id)}"
            )

    def set_aside(self, job: str, table: Table) -> DataFrame:
        """Return the rows quarantined by a job's committed runs, with their ``run_id``."""
        runs_with_errors = (run for run in self.log.runs(job) if run.rows_set_aside)
        return self.read(table, run_ids(runs_with_errors), Field("run_id", TEXT))

    def write_versions(
        self, dimension: Dimension, run_id: str, versions_df: DataFrame
    ) -> DataFrame:
        """Write history rows for the job's next run. Rows flagged ``withdrawn`` are tombstones."""
        run_number = self.log.last(dimension.job).run_number + 1
        output_df = versions_df.withColumn(LOAD_RUN, lit(run_number).cast(COUNT))
        return self.write(dimension.history_table, run_id, output_df)

    def history(self, dimension: Dimension, as_of_run: int | None = None) -> DataFrame:
        """Return a dimension's history as of the given run number, by default the latest."""
        base_ids, delta_ids = map(
            run_ids, self.log.history_runs(dimension.job, as_of_run)
        )
        table = dimension.history_table
        base_df = self.read(table, base_ids)
        if not delta_ids:
            return base_df
        delta_df = self.read(
            table, delta_ids, Field(LOAD_RUN, COUNT), Field(WITHDRAWN, FLAG)
        )
        latest_df = (
            latest_per_key(delta_df, [SURROGATE_KEY], [LOAD_RUN])
            if delta_ids[1:]
            else delta_df
        )
        upserts_df = latest_df.where(f"{WITHDRAWN} IS NOT TRUE").select(table.columns)
        return base_df.join(delta_df, SURROGATE_KEY, "left_anti").unionByName(
            upserts_df
        )

    def journal(self, dimension: Dimension) -> DataFrame:
        """Return all rows delivered to a dimension by the current stream of staged changes."""
        journal_runs = self.log.latest_streak(dimension.job, RunKind.JOURNAL)
        base_runs, _ = self.log.history_runs(dimension.job)
        if (
            journal_runs
            and base_runs
            and base_runs[0].run_number > journal_runs[0].run_number
        ):
            journal_runs = base_runs + [
                run for run in journal_runs if run.run_number > base_runs[0].run_number
            ]
        return self.read(dimension.journal_table, run_ids(journal_runs))

    def write_facts(self, run_id: str, facts_df: DataFrame) -> DataFrame:
        """Write the fact rows of the next sales run, partitioned by order year.

        An existing ``LOAD_RUN`` column is preserved.
        """
        if LOAD_RUN not in facts_df.columns:
            run_number = self.log.last(SALES_JOB).run_number + 1
            facts_df = facts_df.withColumn(LOAD_RUN, lit(run_number).cast(COUNT))
        output_df = facts_df.select(
            *FACT_SALES.columns, LOAD_RUN, year("order_date").alias(ORDER_YEAR)
        )
        with changed_settings(output_df.sparkSession, CONCURRENT_WRITE_SETTINGS):
            return self.write(FACT_SALES, run_id, output_df, partition_by=ORDER_YEAR)

    def facts(self, *metadata_columns: str, streamed_only: bool = False) -> DataFrame:
        """Read the fact table, optionally with ``LOAD_RUN`` or the ``ORDER_YEAR`` partition column.

        A consolidation run supersedes all earlier micro-batches. With ``streamed_only``, return
        only the rows from micro-batches since the last consolidation.
        """
        batch_ids, streaming_ids = map(run_ids, self.log.fact_runs(SALES_JOB))
        selected_ids = streaming_ids if streamed_only else batch_ids + streaming_ids
        return self.read(
            FACT_SALES, selected_ids, *(Field(name, COUNT) for name in metadata_columns)
        )
