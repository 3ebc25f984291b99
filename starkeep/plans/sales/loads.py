"""Jobs that load the fact table. Load the dimensions first, or new orders get stale keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starkeep.model.dimension import Dimension
from starkeep.model.sales import (
    FACT_SALES,
    QUARANTINED_ORDERS,
    SALES_JOB,
    STAGED_HEADERS,
    STAGED_LINES,
    WORK_LIST,
)
from starkeep.model.source import ADDRESSES, ORDER_HEADERS, ORDER_LINES, OrderStatus
from starkeep.model.table import Table
from starkeep.operators.conform import cast_to_schema
from starkeep.operators.grouping import distinct_keys, deduplicate_wide_rows
from starkeep.operators.sets import (
    build_id_range_predicate,
    prefilter_by_ids,
    filter_by_ids,
)
from starkeep.plans.dimensions import CUSTOMER, PRODUCT
from starkeep.plans.sales.facts import KeyedOrders, KeyLookups
from starkeep.plans.sales.orders import (
    ORDER_ID,
    get_lines_with_order_date,
    has_status,
    get_orders_by_ids,
    find_pending_order_ids,
    with_shipping_address,
)
from starkeep.sources.readers import ParquetSource, Source
from starkeep.sources.scratch import materialize, temporary_steps
from starkeep.sources.sinks import VersionedTableStore
from starkeep.sources.staging import StagedExtract, StagingArea
from starkeep.warehouse import Run, RunKind, Warehouse
from starkeep.warehouse.tables import LOAD_RUN

# Prefilter a history to the run's business keys if it has at least this many rows per order.
SMALL_RUN_RATIO = 10

_KEYED_HEADERS = Table(
    STAGED_HEADERS.name, STAGED_HEADERS.fields + FACT_SALES.pick("customer_sk")
)
_UNDATED_LINES = ORDER_LINES.renamed(STAGED_LINES.name)


def stage_orders(
    orders: DataFrame,
    source: Source,
    staging: StagingArea,
    run_id: str,
    lookups: KeyLookups | None = None,
) -> tuple[StagedExtract, StagedExtract]:
    """Stage the given headers with their shipping address, then stage their lines.

    Lines are filtered by the staged headers, so the two extracts are always consistent. With
    ``lookups``, headers are staged with ``customer_sk`` and lines without ``order_date``,
    which avoids shuffling the lines. Headers are deduplicated by order id when read back.
    """
    addresses = source.read(ADDRESSES)
    lines = source.read(ORDER_LINES)
    df = with_shipping_address(orders, addresses)
    table = STAGED_HEADERS
    if lookups:
        keyed_headers = lookups.customers.attach(orders, "order_date")
        df = with_shipping_address(keyed_headers, addresses, "customer_sk")
        table = _KEYED_HEADERS
    raw_headers = staging.stage(df, table, run_id)
    headers = StagedExtract(
        deduplicate_wide_rows(raw_headers.rows, ORDER_ID), raw_headers.folder
    )
    df = get_lines_with_order_date(headers.rows, lines)
    table = STAGED_LINES
    if lookups:
        df = filter_by_ids(lines, raw_headers.rows, ORDER_ID)
        table = _UNDATED_LINES
    return headers, staging.stage(df, table, run_id)


def _append_orders(
    orders: DataFrame,
    order_count: int,
    source: Source,
    warehouse: Warehouse,
    run_id: str,
) -> tuple[int, int]:
    """Stage, validate and write orders; return the fact and quarantine row counts."""

    def read_relevant_history(df: DataFrame, dimension: Dimension) -> DataFrame:
        history = warehouse.history(dimension)
        if order_count * SMALL_RUN_RATIO > warehouse.log.last(dimension.job).table_rows:
            return history
        keys = materialize(distinct_keys(df, [dimension.key]))
        return history.join(keys, dimension.key, "left_semi")

    order_lines = get_lines_with_order_date(orders, source.read(ORDER_LINES))
    lookups = KeyLookups.of(
        read_relevant_history(orders, CUSTOMER),
        read_relevant_history(order_lines, PRODUCT),
    )
    headers, lines = stage_orders(orders, source, warehouse.staging, run_id, lookups)
    keyed_orders = KeyedOrders(
        headers.rows, lookups.keyed_lines(headers.rows, lines.rows), lines.rows
    )
    rejections = warehouse.write_set_aside(
        QUARANTINED_ORDERS, run_id, keyed_orders.faults()
    )
    facts = warehouse.write_facts(run_id, keyed_orders.facts(rejections.rows))
    headers.clear()
    lines.clear()
    return facts.count(), rejections.row_count


@temporary_steps()
def load_sales(
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    now: datetime | None = None,
    kind: RunKind = RunKind.INCREMENTAL,
) -> Run:
    """Append shipped orders missing from the fact table; if it is empty, this is the initial load.

    Invalid orders are quarantined with their reasons and retried by the next run. Loaded
    facts are immutable. Runs are restartable and idempotent per ``run_id``.

    After the initial load, fact and order scans are pruned to the id ranges the run needs.
    """
    if finished_run := warehouse.finished(SALES_JOB, run_id, kind):
        return finished_run
    last_run = warehouse.log.last(SALES_JOB)
    now = now or warehouse.now()
    headers = source.read(ORDER_HEADERS)
    loaded_facts = warehouse.facts()
    if last_run.table_rows:
        loaded_facts = loaded_facts.where(build_id_range_predicate(headers, ORDER_ID))
    pending_ids = warehouse.staging.stage(
        find_pending_order_ids(headers, loaded_facts), WORK_LIST, run_id
    )

    fact_count = rejection_count = 0
    if order_count := pending_ids.rows.count():
        in_id_range = (
            build_id_range_predicate(pending_ids.rows, ORDER_ID)
            if last_run.table_rows
            else lit(True)
        )
        shipped = headers.where(in_id_range & has_status(OrderStatus.SHIPPED))
        orders = filter_by_ids(shipped, pending_ids.rows, ORDER_ID)
        lines = prefilter_by_ids(
            source.read(ORDER_LINES).where(in_id_range), pending_ids.rows, ORDER_ID
        )
        source = source.replacing({ORDER_LINES: lines})
        fact_count, rejection_count = _append_orders(
            orders, order_count, source, warehouse, run_id
        )
    run = last_run.followed_by(
        run_id,
        kind,
        now,
        rows_added=fact_count,
        rows_set_aside=rejection_count,
        wrote_table=fact_count > 0,
    )
    return warehouse.finish(run, pending_ids)


def adopt_facts(facts: DataFrame, warehouse: Warehouse, run_id: str = "adopted") -> Run:
    """Bootstrap the empty fact table from a copy of an external one."""
    if finished_run := warehouse.finished(SALES_JOB, run_id, RunKind.ADOPTED):
        return finished_run
    warehouse.require_empty(SALES_JOB)
    fact_count = warehouse.write_facts(
        run_id, cast_to_schema(facts, FACT_SALES)
    ).count()
    run = warehouse.log.last(SALES_JOB).followed_by(
        run_id,
        RunKind.ADOPTED,
        warehouse.now(),
        rows_added=fact_count,
        wrote_table=fact_count > 0,
    )
    return warehouse.finish(run)


def consolidate_facts(warehouse: Warehouse, run_id: str) -> Run:
    """Compact the small folders written by streaming loads into one; other facts are untouched."""
    if finished_run := warehouse.finished(SALES_JOB, run_id, RunKind.CONSOLIDATED):
        return finished_run
    compacted = warehouse.write_facts(
        run_id, warehouse.facts(LOAD_RUN, streamed_only=True)
    )
    run = warehouse.log.last(SALES_JOB).followed_by(
        run_id,
        RunKind.CONSOLIDATED,
        warehouse.now(),
        wrote_table=not compacted.isEmpty(),
    )
    return warehouse.finish(run)


@temporary_steps()
def quarantine_orders(
    source: Source, lookups: KeyLookups, folder: str
) -> ParquetSource:
    """Publish the headers, lines and rejection reasons of shipped orders that fail validation."""
    rejections = materialize(KeyedOrders.from_source(source, lookups).faults())
    rejected_ids = distinct_keys(rejections, [ORDER_ID])
    return VersionedTableStore(source.spark, folder).publish(
        {
            QUARANTINED_ORDERS: rejections,
            ORDER_HEADERS: get_orders_by_ids(source.read(ORDER_HEADERS), rejected_ids),
            ORDER_LINES: source.read(ORDER_LINES).join(
                rejected_ids, ORDER_ID, "left_semi"
            ),
        }
    )
