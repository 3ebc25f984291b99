"""Spark catalog views that expose the warehouse tables to sessions that do not use this library.

Each view is plain SQL over the partitions of committed runs. It is redefined right after each run
commits, so readers see every run atomically.
"""

import json
from collections.abc import Sequence

from pyspark.sql.types import StructType

from starkeep.model.dimension import SURROGATE_KEY
from starkeep.model.sales import SALES_JOB
from starkeep.model.table import Table
from starkeep.sources.folders import Folder
from starkeep.warehouse.run_log import Run, RunKind, RunLog, run_ids

# Metadata columns stored alongside a table's declared columns.
LOAD_RUN = "load_run"
WITHDRAWN = "withdrawn"
ORDER_YEAR = "order_year"


def quote_identifier(name: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _file_relation_sql(table_folder: Folder, runs: Sequence[Run]) -> str:
    """Build a SQL relation over the Parquet partitions of the given runs."""
    path_glob = table_folder / f"run_id={{{','.join(run_ids(runs))}}}"
    return f"parquet.{quote_identifier(path_glob.path)} WITH (basePath {json.dumps(table_folder.path)})"


def _history_sql(
    table_folder: Folder, columns: str, base_runs: list[Run], delta_runs: list[Run]
) -> str:
    """Build the SQL equivalent of ``Warehouse.history``: the latest record per surrogate key."""
    selects = (
        [f"SELECT {columns} FROM {_file_relation_sql(table_folder, base_runs)}"]
        if base_runs
        else []
    )
    if not delta_runs:
        return "".join(selects)
    journal_runs = [run for run in delta_runs if run.run_kind == RunKind.JOURNAL]
    other_runs = [run for run in delta_runs if run.run_kind != RunKind.JOURNAL]
    delta_sql = " UNION ALL ".join(
        f"SELECT {columns}, {LOAD_RUN}, {tombstone_expr} AS {WITHDRAWN} FROM {_file_relation_sql(table_folder, runs)}"
        for tombstone_expr, runs in ((WITHDRAWN, journal_runs), ("false", other_runs))
        if runs
    )
    latest_sql = f"SELECT max_by(struct(*), {LOAD_RUN}) AS copy FROM copies GROUP BY {SURROGATE_KEY}"
    selects = [
        f"{select} ANTI JOIN copies USING ({SURROGATE_KEY})" for select in selects
    ]
    selects.append(
        f"SELECT {columns} FROM (SELECT copy.* FROM ({latest_sql})) WHERE NOT {WITHDRAWN}"
    )
    return f"WITH copies AS ({delta_sql}) {' UNION ALL '.join(selects)}"


class CatalogViews:
    """Manages a warehouse's catalog views and records them in the warehouse directory."""

    def __init__(self, folder: Folder, log: RunLog):
        self.spark = folder.spark
        self.folder = folder
        self.log = log
        self._notes = folder / "published"

    def _published(self, job: str) -> dict[str, str]:
        """Return a job's published views as a mapping from view name to table name."""
        return json.loads(self._notes.read_note(f"{job}.json") or "{}")

    def publish(self, job: str, table: Table, view: str) -> None:
        """Publish a job's target table as ``view`` and register it for refresh after each run."""
        self._notes.write_note(
            f"{job}.json", json.dumps(self._published(job) | {view: table.name})
        )
        self._define(job, table.name, table.schema, view)

    def refresh(self, job: str) -> None:
        """Update a job's views to its last committed run, if they are in this session's catalog."""
        for view, table_name in self._published(job).items():
            if self.spark.catalog.tableExists(view):
                self._define(job, table_name, self.spark.table(view).schema, view)

    def _define(self, job: str, table_name: str, schema: StructType, view: str) -> None:
        table_folder = self.folder / table_name
        columns = ", ".join(schema.names)
        if job != SALES_JOB:
            query = _history_sql(table_folder, columns, *self.log.history_runs(job))
        else:
            runs = sum(self.log.fact_runs(job), [])
            query = (
                f"SELECT {columns} FROM {_file_relation_sql(table_folder, runs)}"
                if runs
                else ""
            )
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        self.define(view, query or f"SELECT {', '.join(null_columns)} WHERE false")

    def define(self, view: str, query: str) -> None:
        """Create a view, or alter an existing one in place so that it is never missing."""
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {view} AS {query}")
