"""Test multi-job workflows: backfills, change-tracked edits, order placement and publishing."""

from datetime import datetime
from decimal import Decimal
from uuid import uuid4

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, least, lit, sequence

from starkeep.functions.clock import MIN_EFFECTIVE_DATE, timestamp_literal
from starkeep.model import source as tables
from starkeep.plans.dimensions import CUSTOMER, DIMENSIONS, PRODUCT
from starkeep.plans.dimensions.loads import (
    backfill_load,
    incremental_load,
    initial_load,
)
from starkeep.plans.dimensions.presentation import build_dimension_view
from starkeep.plans.maintenance.orders import PLACEMENTS, place_orders
from starkeep.plans.maintenance.updates import Update, edit_source
from starkeep.plans.sync import jobs
from starkeep.streaming.history import load_extract_batch
from tests.rows import has_same_rows, make_table_df, values
from tests.staged import make_change_row

NOON = datetime(2024, 7, 1, 12)


def test_first_order_of_pruned_customer_loads_once_after_backfill(shop, warehouse):
    jobs.bootstrap(shop.source(), warehouse)
    shop.add_order(50, 5, [(11, 1, "10", "0"), (21, 2, "100", "0")])
    *_, sales_run = jobs.daily_sync(shop.source(), warehouse, "day-1")
    assert (sales_run.rows_added, sales_run.rows_set_aside) == (0, 1)

    runs = jobs.backfill(shop.source(), warehouse, "backfill")
    assert [run.rows_added for run in runs] == [1, 0, 2]
    backfilled_df = warehouse.history(CUSTOMER).where("customer_id = 5")
    assert values(backfilled_df, "surrogate_key", "row_effective_date") == [
        (5, MIN_EFFECTIVE_DATE)
    ]
    assert [
        run.rows_added for run in jobs.backfill(shop.source(), warehouse, "again")
    ] == [0, 0, 0]
    assert values(warehouse.facts().where("sales_order_id = 50"), "customer_sk") == [
        (5,),
        (5,),
    ]


def test_pending_inserts_of_backfilled_customers_do_not_duplicate_current_row(
    shop, warehouse
):
    initial_run = initial_load(CUSTOMER, shop.source(), warehouse, "first")
    shop.add_customer(6)
    shop.add_customer(7)
    backfill_run = backfill_load(CUSTOMER, shop.source(), warehouse, "backfill")
    assert (backfill_run.rows_added, backfill_run.sync_ct_version) == (
        2,
        initial_run.sync_ct_version,
    )

    shop.delete(tables.CUSTOMERS, customer_id=7)
    incremental_load(CUSTOMER, shop.source(), warehouse, "next")
    current_df = warehouse.history(CUSTOMER).where(
        "row_current_flag AND customer_id > 5"
    )
    assert values(current_df, "customer_id") == [(6,)]


def test_source_edits_follow_scd_type_of_each_column(shop, warehouse, tmp_path):
    jobs.bootstrap(shop.source(), warehouse)
    is_target_product = col("product_id") == 21
    updates = [
        Update(
            tables.PRODUCTS, is_target_product, {"list_price": col("list_price") * 2}
        ),
        Update(
            tables.PRODUCTS,
            col("list_price") == 100,
            {"sell_end_date": timestamp_literal(NOON)},
        ),
        Update(tables.CUSTOMERS, col("customer_id") == 1, {"sales_person": lit("bo")}),
        Update(
            tables.MODELS, col("product_model_id") == 2, {"model_name": lit("Rake")}
        ),
    ]
    source = edit_source(shop.source(), updates, str(tmp_path / "edited"), NOON)
    assert [run.rows_added for run in jobs.daily_sync(source, warehouse, "day-1")] == [
        1,
        2,
        0,
    ]

    products_df = build_dimension_view(PRODUCT, warehouse.history(PRODUCT)).where(
        is_target_product
    )
    actual = values(
        products_df, "list_price", "sell_end_date", "product_model", "row_current_flag"
    )
    assert actual == [(100, NOON, "Rake", False), (200, NOON, "Rake", True)]
    customers_df = build_dimension_view(CUSTOMER, warehouse.history(CUSTOMER)).where(
        "customer_id = 1"
    )
    actual = values(customers_df, "sales_person", "row_expiration_date")
    assert actual == [("ann", datetime(2024, 7, 1, 8)), ("bo", None)]


def test_very_large_order_gets_unused_ids_and_unique_order_number(spark, shop):
    shop.update(tables.ORDER_HEADERS, {"sales_order_id": 1}, sales_order_number="SO11")
    shop.insert(tables.ORDER_LINES, sales_order_detail_id=999, sales_order_id=9)
    headers_df = make_table_df(
        spark, tables.ORDER_HEADERS, [{"sales_order_id": n} for n in (1, 1, 2, 3)]
    )
    line = {
        "order_qty": 3,
        "unit_price": Decimal(".0001"),
        "unit_price_discount": Decimal(".995"),
    }
    lines_df = (
        make_table_df(spark, tables.ORDER_LINES, [line])
        .withColumn("sales_order_detail_id", explode(sequence(lit(1), lit(200_001))))
        .withColumn("sales_order_id", least("sales_order_detail_id", lit(2)))
    )
    updated_tables = place_orders(shop.source(), headers_df, lines_df, NOON)

    new_headers_df = updated_tables[tables.ORDER_HEADERS].where("sales_order_id > 4")
    actual = values(
        new_headers_df,
        "sales_order_id",
        "sales_order_number",
        "order_status",
        "due_date",
    )
    assert actual == [(n, f"SO1-{n}", 1, datetime(2024, 7, 8, 12)) for n in (10, 11)]
    new_lines_df = updated_tables[tables.ORDER_LINES].where(
        "sales_order_detail_id > 999"
    )
    aggregates = count_distinct("sales_order_detail_id"), F.max("line_total")
    assert values(new_lines_df.agg(*aggregates)) == [(200_001, Decimal("0.000002"))]
    line_counts_df = (
        updated_tables[PLACEMENTS].groupBy("request_order_id", "sales_order_id").count()
    )
    assert values(line_counts_df, "request_order_id", "count") == [(1, 1), (2, 200_000)]


def test_published_views_reflect_every_run_in_another_session(spark, shop, warehouse):
    reader_session = spark.newSession()
    database = f"shop_{uuid4().hex}"

    def assert_views_up_to_date() -> None:
        assert has_same_rows(
            reader_session.table(f"{database}.fact_sales"), warehouse.facts()
        )
        for dimension in DIMENSIONS:
            expected_df = build_dimension_view(dimension, warehouse.history(dimension))
            assert has_same_rows(
                reader_session.table(f"{database}.{dimension.view}"), expected_df
            )

    jobs.publish_warehouse(warehouse, database)
    assert_views_up_to_date()
    jobs.bootstrap(shop.source(), warehouse)
    shop.update(tables.CUSTOMERS, {"customer_id": 1}, phone="new")
    shop.add_order(50, 1, [(11, 1, "10", "0")])
    jobs.daily_sync(shop.source(), warehouse, "day-1")
    for color in ("red", "rival"):
        batch_df = make_table_df(
            spark, PRODUCT.extract_table, [make_change_row(5, "U", color, key=11)]
        )
        load_extract_batch(PRODUCT, batch_df, warehouse, color)
    assert_views_up_to_date()
    jobs.publish_warehouse(warehouse, database)
    assert_views_up_to_date()
