"""Bootstrap the warehouse and keep it in sync with the source.

Each job uses one run id for its three loads. When an interrupted job is restarted with that id,
it skips the loads already in the run log and runs the rest.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from starkeep.functions.money import coalesce_zero
from starkeep.model.dimension import Dimension
from starkeep.model.sales import (
    FACT_SALES,
    QUARANTINED_ORDERS,
    SALES_JOB,
    STAGED_HEADERS,
    STAGED_LINES,
)
from starkeep.model.source import (
    COLUMN_LINEAGE,
    CUSTOMER_PROFILES,
    CUSTOMERS,
    ORDER_HEADERS,
    ORDER_LINES,
)
from starkeep.model.table import AMOUNT
from starkeep.operators.changes import build_lineage_table
from starkeep.operators.scd import build_dimension_view_sql
from starkeep.plans.dimensions import DIMENSIONS
from starkeep.plans.dimensions.loads import (
    adopt_history,
    backfill_load,
    consolidate_history,
    incremental_load,
    initial_load,
)
from starkeep.plans.dimensions.presentation import register_view
from starkeep.plans.maintenance.customers import prune_customers
from starkeep.plans.maintenance.orders import repair_subtotals
from starkeep.plans.sales.loads import adopt_facts, consolidate_facts, load_sales
from starkeep.session import run_concurrently
from starkeep.sources.readers import Source
from starkeep.sources.sinks import VersionedTableStore
from starkeep.warehouse import Run, Warehouse
from starkeep.warehouse.run_log import RUN_LOG
from starkeep.warehouse.views import ORDER_YEAR, quote_identifier


def create_tables(warehouse: Warehouse) -> None:
    """Create the history, fact, staging and log tables if they do not exist."""
    persistent_tables = [FACT_SALES, QUARANTINED_ORDERS]
    staging_tables = [STAGED_HEADERS, STAGED_LINES]
    for dimension in DIMENSIONS:
        persistent_tables += [dimension.history_table, dimension.set_aside_table]
        staging_tables.append(dimension.extract_table)
    warehouse.declare(persistent_tables, staging_tables)


def register_views(warehouse: Warehouse) -> None:
    """Register temporary views of the warehouse's current state in this session."""
    for dimension in DIMENSIONS:
        register_view(dimension, warehouse.history(dimension))
    warehouse.facts(ORDER_YEAR).createOrReplaceTempView(FACT_SALES.name)
    warehouse.log.frame().createOrReplaceTempView(RUN_LOG.name)
    build_lineage_table(warehouse.spark, COLUMN_LINEAGE).createOrReplaceTempView(
        "column_lineage"
    )


def publish_warehouse(warehouse: Warehouse, database: str) -> None:
    """Publish the dimensions, their histories and the facts as views in a catalog database.

    Any session that shares the catalog can query the views by name, and later runs from such a
    session keep them up to date. Publishing is idempotent.
    """
    location = (warehouse.folder / "published").path
    create_database_sql = (
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION :home"
    )
    warehouse.spark.sql(create_database_sql, {"home": location})
    warehouse.views.publish(
        SALES_JOB, FACT_SALES, f"{quote_identifier(database)}.{FACT_SALES.name}"
    )
    for dimension in DIMENSIONS:
        table = dimension.history_table
        history_view = f"{quote_identifier(database)}.{table.name}"
        warehouse.views.publish(dimension.job, table, history_view)
        query = build_dimension_view_sql(
            history_view, table.columns, dimension.key, dimension.rules
        )
        warehouse.views.define(f"{quote_identifier(database)}.{dimension.view}", query)


def clean_source(source: Source, folder: str) -> Source:
    """Return the source with subtotals repaired and customers who never ordered removed.

    The modified tables are written to ``folder``, unless it already holds a complete copy.
    """
    headers = repair_subtotals(source.read(ORDER_HEADERS), source.read(ORDER_LINES))
    tables = {ORDER_HEADERS: headers, **prune_customers(source)}
    tables[CUSTOMER_PROFILES] = tables.pop(CUSTOMERS)
    store = VersionedTableStore(source.spark, folder)
    published = store.latest() or store.publish(tables)
    return source.replacing({table: published.read(table) for table in tables})


def _load_all(
    load_dimension: Callable[..., Run],
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    now: datetime | None,
) -> list[Run]:
    """Load the dimensions concurrently, since they are independent, and then load the facts."""
    loads = [
        partial(load_dimension, dimension, source, warehouse, run_id, now)
        for dimension in DIMENSIONS
    ]
    return [
        *run_concurrently(source.spark, *loads),
        load_sales(source, warehouse, run_id, now),
    ]


def bootstrap(
    source: Source,
    warehouse: Warehouse,
    run_id: str = "bootstrap",
    now: datetime | None = None,
) -> list[Run]:
    """Build the warehouse from scratch, register its views and return the three run log entries."""
    create_tables(warehouse)
    cleaned_source = clean_source(source, (warehouse.folder / "cleaned_source").path)
    runs = _load_all(initial_load, cleaned_source, warehouse, run_id, now)
    register_views(warehouse)
    return runs


def adopt_warehouse(
    histories: Mapping[Dimension, DataFrame],
    facts: DataFrame,
    warehouse: Warehouse,
    version: int,
) -> list[Run]:
    """Import the tables of an existing warehouse that is synced up to ``version``."""
    import_jobs = [
        partial(adopt_history, dimension, history, warehouse, version)
        for dimension, history in histories.items()
    ]
    return run_concurrently(
        warehouse.spark, *import_jobs, partial(adopt_facts, facts, warehouse)
    )


def daily_sync(
    source: Source, warehouse: Warehouse, run_id: str, now: datetime | None = None
) -> list[Run]:
    """Load changed customers and products, then new orders; return the three run log entries."""
    return _load_all(incremental_load, source, warehouse, run_id, now)


def backfill(
    source: Source, warehouse: Warehouse, run_id: str, now: datetime | None = None
) -> list[Run]:
    """Insert initial versions of missing customers and products, then load their pending orders."""
    return _load_all(backfill_load, source, warehouse, run_id, now)


def compact_warehouse(warehouse: Warehouse, run_id: str) -> list[Run]:
    """Compact the histories, journals, streamed facts and run log without changing any rows."""
    compaction_jobs = [
        partial(consolidate_history, dimension, warehouse, run_id)
        for dimension in DIMENSIONS
    ]
    return run_concurrently(
        warehouse.spark, *compaction_jobs, partial(consolidate_facts, warehouse, run_id)
    )


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row with the table row counts and the facts' order count and total due."""

    def count_rows(df: DataFrame, name: str) -> Column:
        return df.agg(count("*")).scalar().alias(f"{name}_rows")

    totals = warehouse.facts().agg(
        count("*").alias("fact_rows"),
        count_distinct("sales_order_id").alias("fact_orders"),
        coalesce_zero(F.sum("line_total_due"), AMOUNT).alias("total_due"),
    )
    history_counts = [
        count_rows(warehouse.history(dimension), dimension.history_table.name)
        for dimension in DIMENSIONS
    ]
    return totals.select(
        *history_counts, "*", count_rows(warehouse.log.frame(), RUN_LOG.name)
    )
