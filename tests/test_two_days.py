"""End-to-end tests that bootstrap a warehouse and then sync two days of source changes."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starkeep.model import source as tables
from starkeep.plans.sync.jobs import (
    bootstrap,
    daily_sync,
    register_views,
    summarize_warehouse,
)
from starkeep.warehouse import Warehouse
from tests.shop import FakeShopDatabase, create_seeded_shop

END_OF_SALE = datetime(2024, 6, 2)
DST_UTC_OFFSET = timedelta(hours=4)


def first_day(shop: FakeShopDatabase) -> None:
    shop.add_customer(6)
    shop.update(
        tables.CUSTOMERS, {"customer_id": 2}, sales_person="bob", phone="555-0102"
    )
    shop.insert(tables.ADDRESSES, address_id=201, city="Newtown")
    shop.update(tables.ADDRESS_LINKS, {"customer_id": 1}, address_id=201)

    header_fields = {"order_status": 1, "order_date": shop.clock - DST_UTC_OFFSET}
    amounts = {
        "subtotal": Decimal("90.003"),
        "tax_amt": Decimal(10),
        "freight": Decimal("0.5"),
    }
    order_lines = [(31, 1, "30", "0"), (21, 4, "7.5", "0"), (34, 2, "20", "0.25")]
    shop.add_order(7, 3, order_lines, **header_fields, **amounts)
    shop.add_order(8, 4, [(11, 1, "5", "0"), (12, 1, "5", "0")], **header_fields)

    for product_id, price in ((21, "105"), (22, "263.025")):
        shop.update(
            tables.PRODUCTS, {"product_id": product_id}, list_price=Decimal(price)
        )
    for category_id, name, product_ids in ((4, "Pots", [31]), (5, "Lids", [32, 33])):
        row = {"product_category_id": category_id, "parent_category_id": 1}
        shop.insert(tables.CATEGORIES, **row, category_name=name)
        for product_id in product_ids:
            shop.update(
                tables.PRODUCTS,
                {"product_id": product_id},
                product_category_id=category_id,
            )
    shop.delete(tables.CATEGORIES, product_category_id=2)
    shop.update(tables.PRODUCTS, {"product_id": 34}, sell_end_date=END_OF_SALE)
    shop.update(tables.MODELS, {"product_model_id": 1}, model_name="Work Apron")


def second_day(shop: FakeShopDatabase) -> None:
    shop.update(tables.ORDER_HEADERS, {"sales_order_id": 7}, order_status=5)
    shop.update(tables.ORDER_HEADERS, {"sales_order_id": 8}, order_status=6)
    shop.delete(tables.ORDER_LINES, sales_order_id=8)


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    """Return the final warehouse and its table row counts after bootstrap and after each daily sync."""
    shop = create_seeded_shop(spark)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("story")))
    bootstrap(shop.source(), warehouse)
    summaries = [summarize_warehouse(warehouse).first()]
    for run_id, apply_changes in (("day-1", first_day), ("day-2", second_day)):
        apply_changes(shop)
        daily_sync(shop.source(), warehouse, run_id)
        summaries.append(summarize_warehouse(warehouse).first())
    register_views(warehouse)
    return warehouse, summaries


@pytest.fixture
def ask(spark, story):
    return lambda sql: [tuple(row) for row in spark.sql(sql).collect()]


def get_dimension_versions(
    run_query, dimension: str, entity_id: int, columns: str
) -> list[tuple]:
    predicate = f"{dimension}_id = {entity_id}"
    return run_query(
        f"SELECT {columns} FROM dim_{dimension} WHERE {predicate} ORDER BY row_effective_date"
    )


def test_dimensions_grow_on_first_day_and_facts_on_second(story):
    _, summaries = story
    assert [summary.customer_history_rows for summary in summaries] == [4, 7, 7]
    assert [summary.product_history_rows for summary in summaries] == [8, 16, 16]
    assert [summary.fact_rows for summary in summaries] == [4, 4, 7]
    assert [summary.run_log_rows for summary in summaries] == [3, 6, 9]


def test_staging_is_empty_after_sync(story):
    warehouse, _ = story
    assert warehouse.staging.pending() == []


def test_no_file_in_the_warehouse_has_a_password_column(story):
    warehouse, _ = story
    files = Path(warehouse.folder.path).rglob("part-*.parquet")
    columns = {name for file in files for name in pq.read_schema(file).names}
    assert "phone" in columns and not columns & {"password_hash", "password_salt"}


def test_new_customer_has_one_version_although_three_tables_changed(ask):
    assert get_dimension_versions(
        ask, "customer", 6, "row_current_flag, row_deleted_flag"
    ) == [(True, False)]


def test_sales_person_and_office_are_scd_type_2_and_phone_is_type_1(ask):
    assert get_dimension_versions(ask, "customer", 2, "sales_person, phone") == [
        ("ann", "555-0102"),
        ("bob", "555-0102"),
    ]
    assert get_dimension_versions(ask, "customer", 1, "main_office_city") == [
        ("Oldtown",),
        ("Newtown",),
    ]


def test_version_validity_intervals_are_contiguous(ask):
    old, new = get_dimension_versions(
        ask, "customer", 2, "row_effective_date, row_expiration_date"
    )
    assert old[1] == new[0] and new[1] is None


def test_list_price_is_scd_type_2(ask):
    prices = get_dimension_versions(ask, "product", 22, "list_price")
    assert prices == [(Decimal("250.5"),), (Decimal("263.025"),)]


def test_subcategory_sell_end_date_and_model_are_scd_type_1(ask):
    assert (
        get_dimension_versions(ask, "product", 32, "product_subcategory")
        == [("Lids",)] * 2
    )
    assert (
        get_dimension_versions(ask, "product", 34, "sell_end_date")
        == [(END_OF_SALE,)] * 2
    )
    assert (
        get_dimension_versions(ask, "product", 12, "product_model")
        == [("Work Apron",)] * 2
    )


def test_order_shipped_next_day_joins_dimension_versions_as_of_order_date(ask):
    assert (
        ask("""SELECT p.product_id, list_price, product_subcategory, row_current_flag
           FROM fact_sales JOIN dim_product p ON surrogate_key = product_sk
           WHERE sales_order_id = 7 ORDER BY 1""")
        == [
            (21, 100, "Tools", False),
            (31, 10, "Pots", False),
            (34, 10, "Tools", False),
        ]
    )


def test_tax_and_freight_are_allocated_using_stored_subtotal(ask):
    expected = tuple(map(Decimal, ("30", "3.3332", "0.1667", "33.4999")))
    columns = "line_total, allocated_tax_amt, allocated_freight, line_total_due"
    assert (
        ask(f"SELECT {columns} FROM fact_sales WHERE sales_order_id >= 7")
        == [expected] * 3
    )


def test_no_op_runs_are_logged_with_current_change_tracking_version(ask):
    entries = ask("""SELECT rows_added, sync_ct_version FROM run_log
           WHERE job_name = 'product_sync' ORDER BY run_number""")
    assert [rows_added for rows_added, _ in entries] == [8, 8, 0]
    assert entries[0][1] < entries[1][1] == entries[2][1]
    assert ask(
        "SELECT max(sync_ct_version) FROM run_log WHERE job_name LIKE 'sales%'"
    ) == [(None,)]


def test_column_lineage_is_registered_as_a_view(ask):
    counts = ask(
        "SELECT target_table, count(*) FROM column_lineage GROUP BY 1 ORDER BY 1"
    )
    assert counts == [("dim_customer", 11), ("dim_product", 13)]
