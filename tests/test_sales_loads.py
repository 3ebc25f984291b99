"""Test that each shipped order is loaded into the fact table atomically and exactly once."""

from datetime import datetime
from decimal import Decimal

import pytest

from starkeep.errors import SchemaMismatchError, StarkeepError
from starkeep.model import source as tables
from starkeep.model.sales import FACT_SALES, QUARANTINED_ORDERS, SALES_JOB
from starkeep.plans.dimensions import CUSTOMER, DIMENSIONS, PRODUCT
from starkeep.plans.sales.facts import KeyLookups
from starkeep.plans.sales.loads import load_sales, quarantine_orders
from starkeep.plans.sales.reconciliation import find_orphaned_fact_keys
from starkeep.plans.sync.jobs import adopt_warehouse, bootstrap, daily_sync
from starkeep.warehouse import Run, RunKind, RunLog, Warehouse
from starkeep.warehouse.tables import LOAD_RUN
from tests.rows import values
from tests.shop import create_seeded_shop

ORDER_LINE = (11, 1, "10", "0")


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("original")))
    bootstrap(create_seeded_shop(spark).source(), warehouse)
    return warehouse


@pytest.fixture
def loaded(shop, original, warehouse):
    """Return a copy of the bootstrapped warehouse, containing the shop's four seed orders."""
    histories = {dimension: original.history(dimension) for dimension in DIMENSIONS}
    adopt_warehouse(histories, original.facts(), warehouse, shop.version)
    return warehouse


def add_invalid_orders(shop):
    shop.add_order(5, 1, [], subtotal=Decimal(1))
    shop.add_order(6, 1, [ORDER_LINE], subtotal=Decimal(0), ship_to_address_id=None)
    shop.add_order(7, 1, [ORDER_LINE, (99, 1, "1", "0")])
    shop.add_order(8, 1, [ORDER_LINE], order_date=datetime(1899, 1, 1))
    shop.add_order(9, 1, [ORDER_LINE], tax_amt=None)


def test_invalid_orders_are_quarantined_in_full_and_retried(shop, loaded):
    add_invalid_orders(shop)
    assert load_sales(shop.source(), loaded, "faulty").rows_added == 0
    quarantined_df = loaded.set_aside(SALES_JOB, QUARANTINED_ORDERS)
    assert values(quarantined_df, "sales_order_id", "reason", "affected_lines") == [
        (5, "no_lines", 0),
        (6, "no_shipping_address", 1),
        (6, "zero_subtotal", 1),
        (7, "no_product_version", 1),
        (8, "no_customer_version", 1),
        (8, "no_product_version", 1),
        (9, "missing_value", 1),
    ]

    shop.update(tables.ORDER_LINES, {"product_id": 99}, product_id=12)
    shop.update(tables.ORDER_LINES, {"sales_order_id": 1}, order_qty=50)
    load_sales(shop.source(), loaded, "mended")
    assert values(loaded.facts(LOAD_RUN), "sales_order_id", "order_qty", LOAD_RUN) == [
        *((order_id, 1, 1) for order_id in range(1, 5)),
        (7, 1, 3),
        (7, 1, 3),
    ]


def test_quarantine_stores_headers_and_all_lines(shop, original, tmp_path):
    add_invalid_orders(shop)
    lookups = KeyLookups.of(original.history(CUSTOMER), original.history(PRODUCT))
    quarantine_source = quarantine_orders(shop.source(), lookups, str(tmp_path))
    expected = {
        tables.ORDER_HEADERS: [5, 6, 7, 8, 9],
        tables.ORDER_LINES: [6, 7, 7, 8, 9],
    }
    for table, order_ids in expected.items():
        assert values(quarantine_source.read(table), "sales_order_id") == [
            (id_,) for id_ in order_ids
        ]


def test_sync_resumes_after_failure_to_log_sales_run(spark, shop, loaded, monkeypatch):
    original_append = RunLog.append

    def fail_on_sales_run(log, *runs):
        if runs[0].job_name == SALES_JOB:
            raise ConnectionError
        original_append(log, *runs)

    shop.add_customer(6)
    shop.add_order(5, 6, [ORDER_LINE, ORDER_LINE], order_date=datetime(2024, 7, 1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RunLog, "append", fail_on_sales_run)
        daily_sync(shop.source(), loaded, "day")
    assert loaded.facts().count() == 4

    reopened = Warehouse(spark, loaded.folder.path)
    runs = daily_sync(shop.source(), reopened, "day")
    assert daily_sync(shop.source(), reopened, "day") == runs
    assert [(run.run_number, run.rows_added) for run in runs] == [
        (2, 1),
        (2, 0),
        (2, 2),
    ]
    assert reopened.facts().count() == 6
    assert reopened.staging.pending() == []


def test_small_run_resolves_surrogate_keys_from_filtered_histories(
    shop, loaded, monkeypatch
):
    monkeypatch.setattr("starkeep.plans.sales.loads.SMALL_RUN_RATIO", 1)
    shop.add_order(5, 1, [ORDER_LINE])
    load_sales(shop.source(), loaded, "small")
    first_keys, second_keys = values(
        loaded.facts().where("customer_id = 1"), "customer_sk", "product_sk"
    )
    assert first_keys == second_keys


def test_bootstrap_is_idempotent(shop, original):
    assert [run.run_number for run in bootstrap(shop.source(), original)] == [1, 1, 1]
    assert (original.folder / "cleaned_source").names() == ["edition-00000001"]


def test_redeclaring_table_with_different_schema_raises(original):
    with pytest.raises(SchemaMismatchError):
        original.declare([QUARANTINED_ORDERS.renamed(FACT_SALES.name)], [])


def test_detects_orphaned_fact_keys(original):
    histories = {
        CUSTOMER: original.history(CUSTOMER).where("customer_id <> 2"),
        PRODUCT: original.history(PRODUCT).where("product_id <> 11"),
    }
    orphaned_keys_df = find_orphaned_fact_keys(original.facts(), histories)
    assert values(orphaned_keys_df, "dimension_name", "fact_rows") == [
        ("customer", 1),
        ("product", 4),
    ]


def test_run_log_rejects_conflicting_concurrent_run(warehouse):
    first_run, conflicting_run = (
        Run(SALES_JOB).followed_by(run_id, RunKind.INCREMENTAL, warehouse.now())
        for run_id in ("first", "rival")
    )
    warehouse.log.append(first_run)
    with pytest.raises(StarkeepError, match="another run"):
        warehouse.log.append(conflicting_run)
    assert values(warehouse.log.report(), "run_id") == [("first",)]
