"""Transform shipped orders into fact rows, one per order line."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from starkeep.functions.labels import matching_labels
from starkeep.functions.money import allocate, line_total, line_total_due
from starkeep.model.dimension import SURROGATE_KEY
from starkeep.model.sales import FACT_SALES, QUARANTINED_ORDERS
from starkeep.model.source import ADDRESSES, ORDER_HEADERS, ORDER_LINES, OrderStatus
from starkeep.model.table import Table
from starkeep.operators.conform import truncate_text
from starkeep.operators.grouping import (
    broadcast_if_small,
    drop_copies,
    deduplicate_wide_rows,
    skew_join,
    mask_partitioning,
    without_keys,
)
from starkeep.operators.timeline import Timeline
from starkeep.plans.sales.orders import (
    ORDER_ID,
    get_lines_with_order_date,
    has_status,
    with_shipping_address,
)
from starkeep.session import run_concurrently
from starkeep.sources.readers import Source
from starkeep.sources.scratch import materialize

NO_PRODUCT_VERSION = "no_product_version"

# Orders with more lines than this are joined across tasks, without collecting keys into an array.
LARGE_ORDER_LINES = 1024


@dataclass(frozen=True)
class KeyLookups:
    """Point-in-time lookups of customer and product surrogate keys as of the order date."""

    customers: Timeline
    products: Timeline

    @classmethod
    def of(
        cls, customer_history: DataFrame, product_history: DataFrame
    ) -> "KeyLookups":
        customers, products = run_concurrently(
            customer_history.sparkSession,
            lambda: Timeline.of(
                customer_history, "customer_id", {"customer_sk": SURROGATE_KEY}
            ),
            lambda: Timeline.of(
                product_history, "product_id", {"product_sk": SURROGATE_KEY}
            ),
        )
        return cls(customers, products)

    def keyed_lines(self, headers: DataFrame, details: DataFrame) -> DataFrame:
        """Look up each line's product key; materialized because validation and facts reuse it."""
        enriched_lines = self.products.attach(
            get_lines_with_order_date(headers, details), "order_date"
        )
        keys = enriched_lines.select(ORDER_ID, "product_id", "product_sk")
        # Sorted keys compress well, both in the files and in the next shuffle.
        return materialize(keys.sortWithinPartitions("product_sk"), "zstd")


def _header_rejection_rules() -> dict[str, Column]:
    """Return the header-level rejection conditions, keyed by quarantine reason."""
    return {
        "no_shipping_address": isnull("shipping_city"),
        "zero_subtotal": col("subtotal") == 0,
        "no_customer_version": isnull("customer_sk"),
    }


def filter_valid_headers(headers: DataFrame) -> DataFrame:
    """Return the keyed headers that match no rejection rule."""
    for is_rejected in _header_rejection_rules().values():
        headers = headers.where(~is_rejected)
    return headers


def add_line_amounts(lines: DataFrame) -> DataFrame:
    """Add allocated tax, allocated freight and totals to lines already joined to their header."""
    pricing_cols = ("unit_price", "unit_price_discount", "order_qty")
    allocations = {
        "allocated_tax_amt": allocate("tax_amt", "line_total", "subtotal"),
        "allocated_freight": allocate("freight", "line_total", "subtotal"),
    }
    totals = {
        "line_total": line_total(*pricing_cols),
        "line_total_due": line_total_due(*pricing_cols, *allocations),
    }
    return lines.withColumns(allocations).withColumns(totals)


def _has_missing_required_value(table: Table) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in table.required))


def _build_facts_by_key_arrays(
    details: DataFrame, line_keys: DataFrame, headers: DataFrame
) -> DataFrame:
    """Build facts for fully keyed orders of bounded size, shuffling each input once by order id."""
    key_arrays = (
        line_keys.repartition(ORDER_ID)
        .groupBy(ORDER_ID)
        .agg(expr("collect_list(struct(product_id, product_sk)) AS _lines"))
        .selectExpr(
            ORDER_ID, "_lines.product_id AS _products", "_lines.product_sk AS _keys"
        )
        .where("forall(_keys, key -> key IS NOT NULL)")
    )
    # Force a sort-merge join: headers are far larger in memory than on disk, and a broadcast
    # would leave the few tasks that scan the narrow lines to produce all the wide rows.
    orders = truncate_text(headers, FACT_SALES).join(key_arrays.hint("merge"), ORDER_ID)
    product_sk = expr("_keys[array_position(_products, product_id) - 1]")
    joined = skew_join(details.hint("merge"), orders, [ORDER_ID])
    return add_line_amounts(joined.withColumn("product_sk", product_sk)).select(
        FACT_SALES.columns
    )


def _build_facts_by_key_joins(
    details: DataFrame, line_keys: DataFrame, headers: DataFrame
) -> DataFrame:
    """Like ``_build_facts_by_key_arrays``, but uses skew-tolerant joins for orders of any size."""
    join_keys = [ORDER_ID, "product_id"]
    keyed_details = details.join(drop_copies(line_keys, join_keys), join_keys)
    orders = mask_partitioning(truncate_text(headers, FACT_SALES), [ORDER_ID])
    joined = skew_join(keyed_details.hint("merge"), orders, [ORDER_ID])
    fully_keyed = without_keys(
        joined, line_keys.where(isnull("product_sk")), [ORDER_ID]
    )
    return add_line_amounts(fully_keyed).select(FACT_SALES.columns)


@dataclass(frozen=True)
class KeyedOrders:
    """Orders with surrogate keys as of the order date, null where no dimension version matches.

    Key lookups use only ids and dates. Headers, keys and details stay separate until the final
    join, so prices are shuffled once, and addresses and long comments are never shuffled per line.

    Attributes:
        headers: One row per order, with its shipping address and ``customer_sk``.
        lines: The order id, ``product_id`` and ``product_sk`` of each line of these orders.
        details: The source order lines; lines of other orders are ignored.
        orders: The source headers, or None if ``headers`` is materialized. When set, its columns
            bypass the lookups and are joined directly into the facts.
    """

    headers: DataFrame
    lines: DataFrame
    details: DataFrame
    orders: DataFrame | None = None

    @classmethod
    def from_source(cls, source: Source, lookups: KeyLookups) -> "KeyedOrders":
        """Key all shipped orders. The source is read repeatedly and must not change meanwhile."""
        shipped = source.read(ORDER_HEADERS).where(has_status(OrderStatus.SHIPPED))
        orders = deduplicate_wide_rows(shipped, ORDER_ID)
        details = source.read(ORDER_LINES)
        keyed_headers = lookups.customers.attach(orders, "order_date")
        headers = with_shipping_address(
            keyed_headers, source.read(ADDRESSES), "customer_sk"
        )
        return cls(headers, lookups.keyed_lines(orders, details), details, orders)

    def faults(self) -> DataFrame:
        """Validate the orders and return one row per rejected order and reason.

        ``affected_lines`` counts unmatched lines for ``no_product_version``, otherwise all lines.
        """
        line_stats = self.details.groupBy(ORDER_ID).agg(
            count("*").alias("line_count"),
            bool_or(_has_missing_required_value(ORDER_LINES)).alias("incomplete"),
        )
        unmatched_lines = self.lines.where(isnull("product_sk"))
        unmatched_counts = unmatched_lines.groupBy(ORDER_ID).agg(
            count("*").alias("uncovered")
        )
        # Validate headers before the join so that flags are shuffled instead of wide rows.
        checks = {
            **_header_rejection_rules(),
            "lacks_value": _has_missing_required_value(ORDER_HEADERS),
        }
        header_flags = self.headers.withColumns(checks).select(
            ORDER_ID, "order_date", *checks
        )
        reasons = {
            "no_lines": isnull("line_count"),
            **{reason: col(reason) for reason in _header_rejection_rules()},
            NO_PRODUCT_VERSION: col("uncovered") > 0,
            "missing_value": col("lacks_value") | col("incomplete"),
        }
        unmatched_line_count = when(
            col("reason") == NO_PRODUCT_VERSION, col("uncovered")
        )
        return (
            header_flags.join(line_stats, ORDER_ID, "left")
            .join(unmatched_counts, ORDER_ID, "left")
            .withColumn("reason", explode(matching_labels(reasons)))
            .withColumn(
                "affected_lines", coalesce(unmatched_line_count, "line_count", lit(0))
            )
            .select(QUARANTINED_ORDERS.columns)
        )

    def facts(self, rejections: DataFrame | None = None) -> DataFrame:
        """Build fact rows for the valid orders, with tax and freight allocated to their lines.

        Orders load all-or-nothing: a partially loaded order would count as loaded and never be
        completed. Load jobs pass their stored ``rejections``. Without them, required columns
        are not checked for nulls, so that a report reads only the columns it selects.
        """

        def exclude_rejected(df: DataFrame) -> DataFrame:
            return (
                df if rejections is None else df.join(rejections, ORDER_ID, "left_anti")
            )

        inputs = (self.details, self.lines, filter_valid_headers(self.headers))
        line_counts = self.details.groupBy(ORDER_ID).count()
        large_ids = line_counts.where(col("count") > LARGE_ORDER_LINES).select(ORDER_ID)
        if large_ids.isEmpty():
            return self._usual_facts(*map(exclude_rejected, inputs))
        large_ids = materialize(large_ids)
        large_ids = broadcast_if_small(large_ids, large_ids.count())
        regular_inputs = (
            exclude_rejected(df.join(large_ids, ORDER_ID, "left_anti")) for df in inputs
        )
        large_inputs = (
            exclude_rejected(df.join(large_ids, ORDER_ID, "left_semi")) for df in inputs
        )
        return self._usual_facts(*regular_inputs).union(
            _build_facts_by_key_joins(*large_inputs)
        )

    def _usual_facts(
        self, details: DataFrame, line_keys: DataFrame, valid_headers: DataFrame
    ) -> DataFrame:
        if self.orders is not None:
            lookup_cols = [
                name
                for name in valid_headers.columns
                if name not in self.orders.columns
            ]
            valid_headers = self.orders.hint("merge").join(
                valid_headers.select(ORDER_ID, *lookup_cols), ORDER_ID
            )
        return _build_facts_by_key_arrays(details, line_keys, valid_headers)
