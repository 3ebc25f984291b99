"""Compare queries with their reference SQL on the sample and edge-case datasets."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from starkeep.plans.changes import queries as changes
from starkeep.plans.dimensions import queries as dimensions
from starkeep.plans.learning import queries as learning
from starkeep.plans.maintenance import queries as maintenance
from starkeep.plans.quality import queries as quality
from starkeep.plans.reports import queries as reports
from starkeep.plans.sales import queries as sales
from starkeep.plans.sync import queries as sync
from starkeep.sources.scratch import materialize
from starkeep.statements import load_duckdb_sql
from starkeep.streaming import queries as streaming
from tests.duck import assert_matches_sql, run_sql

QUERIES_WITH_EQUIVALENT_SQL = [
    changes.change_fanout,
    changes.change_log_retention,
    changes.commit_times_local,
    changes.net_changes,
    dimensions.category_ancestry,
    dimensions.category_tree,
    dimensions.conform_staged_extract,
    dimensions.customer_entity,
    dimensions.customer_key_map,
    dimensions.customer_snapshot_diff,
    dimensions.dim_customer,
    dimensions.dim_customer_custom_rules,
    dimensions.dim_product,
    dimensions.localized_model_descriptions,
    dimensions.product_entity,
    dimensions.product_key_map,
    dimensions.product_load_restart,
    dimensions.product_version_lookup,
    learning.discount_response,
    maintenance.cancel_stale_orders,
    maintenance.history_compaction,
    maintenance.history_repair,
    maintenance.prune_customers_without_orders,
    maintenance.repair_order_subtotals,
    maintenance.reprice_products,
    maintenance.ship_open_orders,
    quality.duplicate_customer_groups,
    quality.duplicate_key_report,
    quality.history_integrity_audit,
    quality.orphan_reference_report,
    quality.removed_link_changes,
    quality.staged_constraint_violations,
    quality.unlogged_source_changes,
    reports.category_subtree_revenue,
    reports.column_change_frequency,
    reports.customer_cohort_retention,
    reports.gross_margin_by_month,
    reports.monthly_customer_snapshot,
    reports.monthly_revenue_trend,
    reports.open_order_backlog,
    reports.price_change_impact,
    reports.products_bought_together,
    reports.revenue_at_constant_prices,
    reports.sales_outside_selling_period,
    reports.sales_person_as_was_as_is,
    reports.sales_person_tenures,
    reports.shipping_geography_rollup,
    reports.top_products_per_subcategory,
    sales.allocation_residue_audit,
    sales.revenue_by_category_and_sales_person,
    sales.sales_initial_load,
    sales.sales_load_reconciliation,
    sales.sales_order_quarantine,
    sales.sales_star_export,
    sales.shipped_order_extract,
    sales.stale_customer_keys,
    streaming.stream_change_activity,
    streaming.stream_customer_sync,
    streaming.stream_daily_revenue,
    streaming.stream_net_changes,
    streaming.stream_sales_facts,
    sync.copy_query_to_table,
    sync.edit_and_sync,
    sync.warehouse_bootstrap,
]

# Queries that produce the same result share one reference SQL statement.
SHARED_SQL_NAMES = {
    "sales_initial_load": "sales_facts",
    "stream_sales_facts": "sales_facts",
    "stream_product_history": "staged_product_merge",
}


def get_reference_sql(query: Callable) -> str:
    return load_duckdb_sql(SHARED_SQL_NAMES.get(query.__name__, query.__name__))


@pytest.fixture(scope="module")
def started(spark, request):
    """Submit the selected queries to a thread pool and yield their futures.

    Running the queries one at a time would leave most cores idle.
    """

    def run_query(query: Callable, folder: str) -> DataFrame:
        return materialize(query(spark, folder))

    futures = {}
    with ThreadPoolExecutor(max_workers=5) as pool:
        for test in request.session.items:
            if test.module is request.module and "result" in test.fixturenames:
                query, dataset = (
                    test.callspec.params["query"],
                    test.callspec.params["folder"],
                )
                folder = request.getfixturevalue(f"{dataset}_folder")
                futures[query, folder] = pool.submit(run_query, query, folder)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, query, folder) -> DataFrame:
    return started[query, folder].result()


@pytest.mark.parametrize("query", QUERIES_WITH_EQUIVALENT_SQL)
def test_result_matches_reference_sql(result, folder, query):
    assert_matches_sql(result, folder, get_reference_sql(query))


@pytest.mark.parametrize(
    "query", [dimensions.customer_change_extract, dimensions.product_change_extract]
)
def test_extract_matches_reference_sql_and_has_single_extraction_time(
    result, folder, query
):
    assert_matches_sql(result.drop("extraction_time"), folder, get_reference_sql(query))
    assert result.agg(count_distinct("extraction_time")).first()[0] == 1


def test_split_subcategories_matches_reference_sql_and_assigns_unused_ids(
    spark, folder
):
    products_df = maintenance.split_subcategories(spark, folder)
    reference_sql = load_duckdb_sql("split_subcategories")
    assert_matches_sql(products_df.drop("product_category_id"), folder, reference_sql)

    existing_ids = run_sql(
        folder,
        """SELECT unnest([product_category_id, parent_category_id]) FROM src_category
           UNION SELECT product_category_id FROM src_product""",
    )[0].drop_null()
    rows = products_df.collect()
    new_categories = {
        (r.product_category_id, r.old_category_id, r.category_name)
        for r in rows
        if r.moved
    }
    assert (
        len({category[0] for category in new_categories})
        == len({category[1:] for category in new_categories})
        == len(new_categories)
    )
    assert all(
        category[0] > max(existing_ids.to_pylist()) for category in new_categories
    )


def test_version_lookup_is_sorted(spark, folder):
    rows = dimensions.product_version_lookup(spark, folder).collect()
    sort_keys = [
        (row.product_id, row.row_effective_date, row.surrogate_key) for row in rows
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)
