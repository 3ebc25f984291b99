"""Snapshot a live source to files that are consistent as of a single change version.

Change extracts carry the source's current values. If tables were read at different times, newer
values would be recorded with an older version's date, so loads should run on a snapshot.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from starkeep.errors import SourceUnstableError
from starkeep.model import source as tables
from starkeep.model.table import COUNT, ID, TEXT, Field, Table
from starkeep.operators.changes import get_changes_between
from starkeep.operators.sets import build_id_range_predicate
from starkeep.plans.changes.log import get_source_version
from starkeep.session import run_concurrently
from starkeep.sources.readers import ParquetSource, Source
from starkeep.sources.scratch import materialize, create_small_df, temporary_steps
from starkeep.sources.sinks import VersionedTableStore

MANIFEST = Table(
    "snapshot_manifest",
    (Field("table_name", TEXT), Field("row_count", COUNT), Field("change_version", ID)),
)

# Maps each tracked table to the source_table values that identify its changes in the change log.
_CHANGE_LOG_NAMES = {
    tables.CUSTOMER_PROFILES: {"customer"},
    tables.ADDRESSES: {"address", "customer_address"},
    tables.ADDRESS_LINKS: {"customer_address"},
    tables.PRODUCTS: {"product"},
    tables.CATEGORIES: {"category"},
    tables.MODELS: {"model"},
    tables.DESCRIPTIONS: {"description", "model_description"},
    tables.DESCRIPTION_LINKS: {"model_description"},
}
_OPTIONAL_TABLES = (
    tables.ADDRESS_LINKS,
    tables.DESCRIPTION_LINKS,
    tables.CHANGE_RETENTION,
)


def _copy_tables(
    source: Source, draft: ParquetSource, requested_tables: Iterable[Table]
) -> dict[str, int]:
    """Copy tables into the draft, overwriting this job's earlier copies, and return row counts."""

    def copy_table(table: Table) -> tuple[str, int]:
        source.read(table).write.parquet(draft.path(table.name), "overwrite")
        return table.name, draft.read(table).count()

    tables_to_copy = [
        table
        for table in requested_tables
        if table not in _OPTIONAL_TABLES or source.has(table)
    ]
    return dict(
        run_concurrently(
            source.spark, *(partial(copy_table, table) for table in tables_to_copy)
        )
    )


def _refresh_table_copy(
    table_copy: DataFrame, table: Table, source: Source, changes: DataFrame
) -> DataFrame:
    """Refresh the changed rows of a table copy, reading by id range so an index can be used.

    A change with a null id could affect any row, so it triggers a full reload.
    """
    key = table.columns[0]
    table_changes = changes.where(col("source_table").isin(*_CHANGE_LOG_NAMES[table]))
    changed_ids = materialize(table_changes.select(key).distinct())
    if not changed_ids.where(isnull(key)).isEmpty():
        return materialize(source.read(table))
    changed_rows = (
        source.read(table)
        .where(build_id_range_predicate(changed_ids, key))
        .join(changed_ids, key, "left_semi")
    )
    return table_copy.join(changed_ids, key, "left_anti").union(
        materialize(changed_rows)
    )


def _catch_up(
    source: Source, draft: ParquetSource, version: int, attempts: int
) -> tuple[int, dict[Table, DataFrame]]:
    """Apply changes after ``version`` until none remain.

    Return the final change version and the refreshed tables.
    """
    refreshed_tables: dict[Table, DataFrame] = {}
    for _ in range(attempts):
        changes = get_changes_between(source.read(tables.CHANGE_LOG), version)
        latest_versions = dict(
            changes.groupBy("source_table").agg(F.max("change_version")).collect()
        )
        if not latest_versions:
            return version, refreshed_tables
        version = max(latest_versions.values())
        for table, log_names in _CHANGE_LOG_NAMES.items():
            if log_names & latest_versions.keys() and draft.has(table):
                table_copy = refreshed_tables.get(table, draft.read(table))
                refreshed_tables[table] = _refresh_table_copy(
                    table_copy, table, source, changes
                )
    raise SourceUnstableError(
        f"the source was still changing after {attempts} attempts"
    )


@temporary_steps()
def snapshot_source(source: Source, folder: str, attempts: int = 20) -> ParquetSource:
    """Publish and return a consistent snapshot of all source tables, with a manifest.

    Parallel readers cannot share a database transaction, so consistency relies on the change log
    instead: a row with no logged change since the copy began is still current. Changed rows are
    re-read, which is fast, until a pass finds no new changes. A source that is never idle for
    that long must be read from a paused replica.

    Orders are not change-tracked. Their headers are copied first and their lines next, so a
    shipped order has all its lines and is no newer than the customers and products.
    """
    store = VersionedTableStore(source.spark, folder)
    draft = store.draft()
    row_counts = _copy_tables(source, draft, [tables.ORDER_HEADERS])
    start_version = get_source_version(source)
    row_counts |= _copy_tables(source, draft, [tables.ORDER_LINES, *_CHANGE_LOG_NAMES])
    version, refreshed_tables = _catch_up(source, draft, start_version, attempts)

    # Materialize first, because these DataFrames read from the files they are about to overwrite.
    final_tables = {table: materialize(df) for table, df in refreshed_tables.items()}
    final_tables[tables.CHANGE_LOG] = source.read(tables.CHANGE_LOG).where(
        f"change_version <= {version}"
    )
    row_counts |= _copy_tables(
        source.replacing(final_tables), draft, [*final_tables, tables.CHANGE_RETENTION]
    )

    entries = [
        (name, row_count, version) for name, row_count in sorted(row_counts.items())
    ]
    manifest = create_small_df(source.spark, entries, MANIFEST.schema)
    manifest.coalesce(1).write.parquet(draft.path(MANIFEST.name))
    return store.release(draft, whole=True)
