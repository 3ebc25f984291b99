"""The run log. A run is committed if and only if it has an entry in this log."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from enum import StrEnum
from itertools import takewhile

from pyspark.sql import DataFrame

from starkeep.errors import NotInitializedError, RunIdConflictError, StarkeepError
from starkeep.model.table import COUNT, FLAG, ID, TEXT, TIMESTAMP, Field, Table
from starkeep.sources.folders import Folder
from starkeep.sources.scratch import create_small_df

RUN_LOG = Table(
    "run_log",
    (
        Field("job_name", TEXT, 50, required=True),
        Field("run_id", TEXT, 100, required=True),
        Field("run_number", COUNT, required=True),
        Field("run_kind", TEXT, required=True),
        Field("sync_ct_version", ID),
        Field("sync_timestamp", TIMESTAMP, required=True),
        Field("rows_added", COUNT, required=True),
        Field("rows_set_aside", COUNT, required=True),
        Field("table_rows", COUNT, required=True),
        Field("last_key", ID, required=True),
        Field("wrote_table", FLAG, required=True),
    ),
)

# Streams log one run per micro-batch, so a job's log is compacted once it exceeds this many files.
MAX_LOG_FILES = 64


class RunKind(StrEnum):
    """The type of operation that a run performed on its table."""

    INITIAL = "initial"
    ADOPTED = "adopted"
    CONSOLIDATED = "consolidated"
    INCREMENTAL = "incremental"
    RESYNC = "resync"
    BACKLOG = "backlog"
    BACKFILL = "backfill"
    STREAM = "stream"
    JOURNAL = "journal"


# These runs load rows without advancing the sync version from which the next load resumes.
_UNVERSIONED_RUN_KINDS = (
    RunKind.CONSOLIDATED,
    RunKind.BACKFILL,
    RunKind.STREAM,
    RunKind.JOURNAL,
)


@dataclass(frozen=True)
class Run:
    """A run log entry. With only a job name, it represents the state before the job's first run.

    Attributes:
        run_number: Per-job sequence number. Used for ordering, as local timestamps are unreliable.
        sync_ct_version: All source changes up to this version are loaded; None for facts.
        last_key: The highest surrogate key assigned so far.
        wrote_table: Whether this run wrote a folder to the table.
    """

    job_name: str
    run_id: str = ""
    run_number: int = 0
    run_kind: str = ""
    sync_ct_version: int | None = None
    sync_timestamp: datetime | None = None
    rows_added: int = 0
    rows_set_aside: int = 0
    table_rows: int = 0
    last_key: int = 0
    wrote_table: bool = False

    @property
    def wrote_whole_table(self) -> bool:
        return self.run_kind in (RunKind.INITIAL, RunKind.ADOPTED, RunKind.CONSOLIDATED)

    def followed_by(
        self,
        run_id: str,
        kind: RunKind,
        timestamp: datetime,
        *,
        version: int | None = None,
        rows_added: int = 0,
        rows_set_aside: int = 0,
        last_key: int | None = None,
        wrote_table: bool = False,
    ) -> "Run":
        """Build the job's next entry. ``version`` and ``last_key`` carry over unless given."""
        return Run(
            job_name=self.job_name,
            run_id=run_id,
            run_number=self.run_number + 1,
            run_kind=kind.value,
            sync_ct_version=self.sync_ct_version if version is None else version,
            sync_timestamp=timestamp,
            rows_added=rows_added,
            rows_set_aside=rows_set_aside,
            table_rows=self.table_rows + rows_added,
            last_key=self.last_key if last_key is None else last_key,
            wrote_table=wrote_table,
        )


class RunLog:
    """An append-only Parquet table with one folder per job. Each job has one writer at a time.

    Compacting a job's entries creates the folder ``<job>.<run number>``, which supersedes the
    job's earlier folders.
    """

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder
        self._known: dict[str, tuple[int, list[Run]]] = {}

    def _home(self, job: str) -> Folder:
        compacted_names = (
            name for name in reversed(self.folder.names()) if name.startswith(f"{job}.")
        )
        return self.folder / next(
            (n for n in compacted_names if (self.folder / n).file_count()), job
        )

    def frame(self, *jobs: str) -> DataFrame:
        """Return the entries of the given jobs, or of all jobs if none are given."""
        logged_jobs = (name for name in self.folder.names() if "." not in name)
        paths = [self._home(job).path for job in logged_jobs if job in jobs or not jobs]
        if not paths:
            return create_small_df(self.spark, [], RUN_LOG.schema)
        return self.spark.read.schema(RUN_LOG.schema).parquet(*paths)

    def report(self) -> DataFrame:
        """Return all entries, ordered by job and run number."""
        return self.frame().orderBy("job_name", "run_number")

    def runs(self, job: str) -> list[Run]:
        """Return a job's entries, oldest first. They are cached until the file count changes."""
        job_folder = self._home(job)
        cached_file_count, runs = self._known.get(job_folder.path, (0, []))
        if (file_count := job_folder.file_count()) != cached_file_count:
            entries = (Run(**row) for row in self.frame(job).toArrow().to_pylist())
            runs = sorted(entries, key=lambda run: run.run_number)
            self._known[job_folder.path] = (file_count, runs)
        return runs

    def find(self, job: str, run_id: str, kind: RunKind | None = None) -> Run | None:
        """Return the committed run with this ID, or None. It must match ``kind``, if given."""
        found = next((run for run in self.runs(job) if run.run_id == run_id), None)
        if found and kind and found.run_kind != kind:
            raise RunIdConflictError(
                f"{job} has logged {run_id} as {found.run_kind}, not as {kind}"
            )
        return found

    def last(self, job: str) -> Run:
        """Return a job's latest entry, or its initial state if it has never run."""
        runs = self.runs(job)
        return runs[-1] if runs else Run(job)

    def latest_streak(self, job: str, kind: RunKind) -> list[Run]:
        """Return a job's runs of ``kind`` since another kind of run last changed the table's rows."""
        matching_runs = []
        for run in self.runs(job):
            if run.run_kind == kind:
                matching_runs.append(run)
            elif run.wrote_table and run.run_kind != RunKind.CONSOLIDATED:
                matching_runs = []
        return matching_runs

    def since_synced_version(self, job: str, *kinds: RunKind) -> list[Run]:
        """Return the runs of these kinds that wrote rows not covered by the sync version."""
        unversioned_runs = takewhile(
            lambda run: run.run_kind in _UNVERSIONED_RUN_KINDS, reversed(self.runs(job))
        )
        return [
            run for run in unversioned_runs if run.run_kind in kinds and run.wrote_table
        ]

    def history_runs(
        self, job: str, as_of_run: int | None = None
    ) -> tuple[list[Run], list[Run]]:
        """Return the last run that wrote the full history, if any, and the delta runs after it."""
        base_runs, delta_runs = [], []
        for run in self.runs(job)[:as_of_run]:
            if run.wrote_table and run.wrote_whole_table:
                base_runs, delta_runs = [run], []
            elif run.wrote_table:
                delta_runs.append(run)
        return base_runs, delta_runs

    def fact_runs(self, job: str) -> tuple[list[Run], list[Run]]:
        """Return the batch runs that wrote facts, and the streaming runs not yet consolidated."""
        batch_runs, stream_runs = [], []
        for run in self.runs(job):
            if run.run_kind == RunKind.CONSOLIDATED:
                stream_runs = []
            if run.wrote_table:
                (stream_runs if run.run_kind == RunKind.STREAM else batch_runs).append(
                    run
                )
        return batch_runs, stream_runs

    def synced_version(self, job: str) -> int:
        """Return the change tracking version from which a job resumes."""
        version = self.last(job).sync_ct_version
        if version is None:
            raise NotInitializedError(
                f"{job} has no logged version; run its initial load first"
            )
        return version

    def append(self, *runs: Run) -> None:
        """Append consecutive runs of one job atomically by writing them to a single file."""
        job = runs[0].job_name
        previous_runs = self.runs(job)
        if runs[0].run_number != len(previous_runs) + 1:
            raise StarkeepError(
                f"another run of {job} was logged while this one was working"
            )
        self._write(job_folder := self._home(job), runs, [*previous_runs, *runs])
        if job_folder.file_count() > MAX_LOG_FILES:
            self.gather(job)

    def gather(self, job: str) -> None:
        """Compact a job's entries into a single file to avoid reading one small file per run."""
        runs = self.runs(job)
        if self._home(job).file_count() > 1:
            self._write(self.folder / f"{job}.{len(runs):010d}", runs, runs)

    def _write(
        self, job_folder: Folder, runs: Sequence[Run], all_runs: list[Run]
    ) -> None:
        entries_df = create_small_df(
            self.spark, [astuple(run) for run in runs], RUN_LOG.schema
        )
        entries_df.coalesce(1).write.parquet(job_folder.path, mode="append")
        self._known[job_folder.path] = (job_folder.file_count(), all_runs)


def run_ids(runs: Iterable[Run]) -> list[str]:
    return [run.run_id for run in runs]
