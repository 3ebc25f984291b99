"""Test that bulk maintenance operations modify only the targeted rows and columns."""

from datetime import datetime

from pyspark.sql.functions import col

from starkeep.model import source as tables
from starkeep.model.sales import WORK_LIST
from starkeep.model.table import ID, Field, Table
from starkeep.operators.edits import delete_where, update_where
from starkeep.plans.dimensions import CUSTOMER
from starkeep.plans.maintenance import customers, orders
from starkeep.plans.sales.orders import has_status
from starkeep.plans.sales.reconciliation import reconcile_work_list
from starkeep.sources.readers import ParquetSource
from starkeep.sources.sinks import FolderTarget
from tests.rows import make_df, has_same_rows, make_table_df, values

SIGN_UPS = Table(
    "sign_ups",
    (Field("sign_up_id", ID), *tables.CUSTOMER_FIELDS[1:], *tables.LOCATION_FIELDS),
)


def test_update_reads_original_values_and_null_conditions_match_no_rows(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (5, 6), (None, 9)])
    swapped_df = update_where(df, col("a") < 5, {"a": col("b"), "b": col("a")})
    assert values(swapped_df) == [(None, 9), (2, 1), (5, 6)]
    assert values(delete_where(df, col("a") < 5)) == [(None, 9), (5, 6)]


def test_repair_and_shipping_preserve_other_columns_and_are_idempotent(
    spark, awkward_folder
):
    source = ParquetSource(spark, awkward_folder)
    headers_df = source.read(tables.ORDER_HEADERS)
    lines_df = source.read(tables.ORDER_LINES)
    repaired_df = orders.repair_subtotals(headers_df, lines_df)
    assert has_same_rows(
        repaired_df.drop("subtotal"), headers_df.distinct().drop("subtotal")
    )
    assert has_same_rows(orders.repair_subtotals(repaired_df, lines_df), repaired_df)

    is_in_process = has_status(tables.OrderStatus.IN_PROCESS)
    shipped_df = orders.ship_orders(headers_df, is_in_process, datetime(2025, 1, 1))
    updated_columns = ("order_status", "ship_date", "due_date")
    assert has_same_rows(
        shipped_df.drop(*updated_columns), headers_df.distinct().drop(*updated_columns)
    )
    assert has_same_rows(
        orders.ship_orders(shipped_df, is_in_process, datetime(2026, 1, 1)), shipped_df
    )


def test_prune_customers_deletes_address_links_but_keeps_addresses(shop):
    first_result = customers.prune_customers(shop.source())
    assert values(first_result[tables.CUSTOMERS], "customer_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert (
        first_result[tables.ADDRESS_LINKS].count(),
        first_result[tables.ADDRESSES].count(),
    ) == (4, 5)
    second_result = customers.prune_customers(shop.source().replacing(first_result))
    assert all(
        has_same_rows(second_result[table], first_result[table])
        for table in first_result
    )


def test_main_office_moves_propagate_to_customer_entity(spark, shop):
    shop.insert(tables.ADDRESSES, address_id=300, city="Newtown")
    shop.insert(
        tables.ADDRESS_LINKS, customer_id=1, address_id=105, address_type="Billing"
    )
    moves_df = make_df(
        spark, "customer_id long, address_id long", [(1, 300), (2, 300), (99, 300)]
    )
    updated_source = shop.source().replacing(
        customers.move_main_offices(shop.source(), moves_df)
    )
    newtown_customers_df = CUSTOMER.entity(updated_source).where(
        "main_office_city = 'Newtown'"
    )
    assert values(newtown_customers_df, "customer_id") == [(1,), (2,)]
    billing_links_df = updated_source.read(tables.ADDRESS_LINKS).where(
        "address_type = 'Billing'"
    )
    assert values(billing_links_df, "address_id") == [(105,)]


def test_registered_customers_get_unused_ids_and_separate_addresses(spark, shop):
    sign_ups = [
        {"sign_up_id": n, "last_name": f"name {n}", "city": f"city {n}"}
        for n in (7, 8, 9)
    ]
    retired_ids_df = make_df(spark, "customer_id long", [(40,)])
    updated_tables = customers.register_customers(
        shop.source(), make_table_df(spark, SIGN_UPS, sign_ups), retired_ids_df
    )
    entities_df = CUSTOMER.entity(shop.source().replacing(updated_tables))
    new_customers_df = entities_df.join(
        updated_tables[customers.REGISTRATIONS], "customer_id"
    )
    assert values(new_customers_df, "sign_up_id", "last_name", "main_office_city") == [
        tuple(row.values()) for row in sign_ups
    ]
    assert values(new_customers_df, "customer_id") == [(41,), (42,), (43,)]
    assert (
        entities_df.count()
        == len(set(values(updated_tables[tables.ADDRESSES], "address_id")))
        == 8
    )


def test_work_list_includes_pending_orders_and_excludes_cancelled(
    spark, shop, tmp_path
):
    shop.update(tables.ORDER_HEADERS, {"sales_order_id": 1}, order_status=6)
    loaded_orders_df = make_df(spark, "sales_order_id long", [(1,), (2,), (2,), (3,)])
    work_list = FolderTarget(spark, str(tmp_path), WORK_LIST)
    discrepancies_df = reconcile_work_list(
        shop.source().read(tables.ORDER_HEADERS), loaded_orders_df, work_list
    )
    assert values(discrepancies_df) == [(1, "no_longer_shipped", 6), (4, "pending", 5)]
    assert values(work_list.read()) == [(4,)]
