"""Tests that loads and reports avoid unnecessary shuffles, sorts and broadcasts."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from starkeep.model.sales import FACT_SALES
from starkeep.operators.changes import get_changes_between
from starkeep.operators.grouping import deduplicate_wide_rows
from starkeep.operators.sets import prefilter_by_ids, filter_by_ids
from starkeep.plans.dimensions import CUSTOMER, DIMENSIONS, PRODUCT
from starkeep.plans.reports.histories import monthly_customer_base
from starkeep.plans.sales.facts import KeyedOrders, KeyLookups
from starkeep.plans.sales.orders import ORDER_ID
from starkeep.session import changed_settings
from starkeep.sources.scratch import materialize
from tests.rows import make_df, make_table_df, values


def get_query_plan(df: DataFrame, capsys, broadcast_limit: str = "-1") -> str:
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with changed_settings(df.sparkSession, settings):
        df.explain()
    return capsys.readouterr().out


@pytest.fixture
def lookups(spark) -> KeyLookups:
    """Key lookups for customer 1 and products 11 and 12; 12 has a second version from June 2024."""
    open_ended = {"row_expiration_date": datetime(9999, 12, 31)}
    customers = [{"customer_id": 1, "surrogate_key": 7}]
    products = [
        {"product_id": 11, "surrogate_key": 1},
        {"product_id": 12, "surrogate_key": 2},
        {
            "product_id": 12,
            "surrogate_key": 3,
            "row_effective_date": datetime(2024, 6, 1),
        },
    ]
    return KeyLookups.of(
        make_table_df(
            spark, CUSTOMER.history_table, (row | open_ended for row in customers)
        ),
        make_table_df(
            spark, PRODUCT.history_table, (row | open_ended for row in products)
        ),
    )


def test_customer_months_are_not_broadcast_despite_small_size_estimate(spark, capsys):
    history_df = make_table_df(
        spark, CUSTOMER.history_table, [{"row_expiration_date": datetime(2024, 2, 1)}]
    )
    customer_base_df = monthly_customer_base(
        history_df, date(2024, 1, 1), date(2024, 3, 1)
    )
    assert "Broadcast" not in get_query_plan(
        customer_base_df, capsys, broadcast_limit="10m"
    )
    assert values(customer_base_df) == [
        (date(2024, month, 1), "x", None, 1, 1) for month in (1, 2)
    ]


def test_default_session_writes_facts_with_concurrent_writers_and_zstd(
    spark, warehouse, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy_write(*args):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    dates = [datetime(year, 1, 1) for year in (*range(2010, 2025), 2010)]
    facts_df = make_table_df(
        spark, FACT_SALES, ({"order_date": order_date} for order_date in dates)
    ).coalesce(1)
    with changed_settings(spark, {config_key: "0"}):
        written_df = warehouse.write_facts("first", facts_df)
        assert spark.conf.get(config_key) == "0"
    assert min(writer_limits) > 1
    assert all(file.endswith(".zstd.parquet") for file in written_df.inputFiles())
    assert values(written_df, "order_date") == [
        (order_date,) for order_date in sorted(dates)
    ]


def test_bitmap_filter_returns_exactly_the_matching_rows(spark):
    target_ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1]
    ids_df = make_df(spark, "id long", [(x,) for x in (*target_ids, 63, None)])
    df = make_df(
        spark, "id long", [(x,) for x in (*target_ids, 64, -2, 1, 2**25, None)]
    )
    assert values(filter_by_ids(df, ids_df, "id")) == [
        (x,) for x in sorted([*target_ids, 64])
    ]


def test_deduplication_shuffles_only_rows_with_duplicate_keys(spark, capsys):
    unique_rows = [(None, "a"), (1, "b"), (2, "c")]
    deduplicated_df = deduplicate_wide_rows(
        make_df(spark, "id long, note string", unique_rows + unique_rows[:2]), "id"
    )
    unique_plan, duplicate_plan = get_query_plan(
        deduplicated_df, capsys, broadcast_limit="10m"
    ).split("Aggregate", 1)
    assert "hashpartitioning" not in unique_plan and "LeftSemi" in duplicate_plan
    assert values(deduplicated_df) == unique_rows


def test_empty_version_range_skips_table_scans(spark, capsys):
    log_df = spark.range(10).selectExpr("id", "id AS change_version")
    assert "Range" not in get_query_plan(
        get_changes_between(log_df, 5, 5).join(spark.range(10), "id"), capsys
    )
    assert values(get_changes_between(log_df, 5, 6), "id") == [(6,)]


def test_keyed_lines_are_materialized_with_zstd(spark, shop):
    lookups = KeyLookups.of(
        *(make_table_df(spark, dimension.history_table, []) for dimension in DIMENSIONS)
    )
    lines_df = KeyedOrders.from_source(shop.source(), lookups).lines
    assert all(file.endswith(".zstd.parquet") for file in lines_df.inputFiles())
    assert values(lines_df, ORDER_ID, "product_sk") == [
        (order_id, None) for order_id in range(1, 5)
    ]


def test_prefilter_keeps_all_matching_rows_using_broadcast_join(spark, capsys):
    target_ids = [-(2**63), -65, -1, 0, 63, 64, 3_000_000_001, 2**63 - 1]
    ids_df = make_df(spark, "id long", [(x,) for x in (*target_ids, 63, None)])
    df = make_df(
        spark, "id long", [(x,) for x in (*target_ids, 64, -2, 1, 62, 65, None)]
    )
    filtered_df = prefilter_by_ids(df, ids_df, "id")
    assert "BroadcastHashJoin" in get_query_plan(filtered_df, capsys)
    assert values(filtered_df) == [(x,) for x in sorted([*target_ids, 64])]


def test_key_lookups_do_not_shuffle_price_and_text_columns(
    spark, shop, lookups, capsys
):
    keyed_orders = KeyedOrders.from_source(shop.source(), lookups)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        keyed_orders.facts().explain("formatted")
    shuffle_pattern = r"Exchange\nInput(.*)\nArguments: hashpartitioning\(.*?(\w+)#"
    shuffles = re.findall(shuffle_pattern, capsys.readouterr().out)
    for column, expected_keys in (
        ("order_comment", {ORDER_ID}),
        ("unit_price", {ORDER_ID}),
        ("shipping_city", {"ship_to_address_id", ORDER_ID}),
    ):
        assert {
            key for input_columns, key in shuffles if column in input_columns
        } == expected_keys
    assert keyed_orders.lines.columns == [ORDER_ID, "product_id", "product_sk"]


@pytest.mark.parametrize("limit", [2, 100])
def test_large_and_small_orders_are_fully_keyed_or_fully_excluded(
    shop, lookups, monkeypatch, limit
):
    monkeypatch.setattr("starkeep.plans.sales.facts.LARGE_ORDER_LINES", limit)
    lines = [(12, 1, "10", "0"), (11, 2, "10", "0"), (12, 3, "10", "0")]
    shop.add_order(5, 1, lines)
    shop.add_order(6, 1, lines, order_date=datetime(2024, 7, 1))
    shop.add_order(7, 1, [*lines, (99, 1, "10", "0")])
    shop.add_order(8, 1, [*lines, (None, 1, "10", "0")])
    shop.add_order(9, 1, lines, order_status=1)
    facts_df = KeyedOrders.from_source(shop.source(), lookups).facts()
    assert values(facts_df, ORDER_ID, "line_total", "customer_sk", "product_sk") == [
        (1, 10, 7, 1),
        (5, 10, 7, 2),
        (5, 20, 7, 1),
        (5, 30, 7, 2),
        (6, 10, 7, 3),
        (6, 20, 7, 1),
        (6, 30, 7, 3),
    ]


def test_quarantined_order_lines_are_filtered_before_shuffle(
    spark, shop, lookups, capsys
):
    shop.add_order(5, 1, [(11, 1, "10", "0"), (99, 1, "10", "0")])
    shop.add_order(6, 1, [(11, 1, "10", "0")], tax_amt=None)
    keyed_orders = KeyedOrders.from_source(shop.source(), lookups)
    facts_df = keyed_orders.facts(materialize(keyed_orders.faults()))
    plan = get_query_plan(facts_df, capsys, broadcast_limit="10m")
    plan_above_scan = plan[: re.search(r"Scan.*unit_price", plan).start()]
    assert "LeftAnti" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    assert values(facts_df, ORDER_ID) == [(1,)]
