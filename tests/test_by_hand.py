"""Boundary-case tests with hand-computed expected results. All rows are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starkeep.functions.clock import MIN_EFFECTIVE_DATE, MAX_EXPIRATION_DATE
from starkeep.model import source as tables
from starkeep.plans.dimensions import CUSTOMER, PRODUCT
from starkeep.plans.dimensions.loads import initial_load
from starkeep.plans.dimensions.queries import dim_customer_custom_rules
from starkeep.plans.maintenance.queries import history_repair
from starkeep.plans.maintenance.repair import repair_history
from starkeep.plans.quality.audits import audit_history, find_unlogged_changes
from starkeep.plans.reports import queries as reports
from starkeep.plans.workspace import read_history
from tests.awkward import write_table
from tests.rows import fill_defaults, has_same_rows, values

NEW_YEAR = datetime(2024, 1, 1)
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
JANUARY = date(2024, 1, 1)
DECEMBER = date(2023, 12, 1)


def make_dimension_version(
    key: int,
    effective_date: datetime,
    expiration_date: datetime = MAX_EXPIRATION_DATE,
    **attributes
) -> dict:
    dates = {
        "row_effective_date": effective_date,
        "row_expiration_date": expiration_date,
    }
    return {
        "surrogate_key": key,
        "row_current_flag": expiration_date == MAX_EXPIRATION_DATE,
        **dates,
        **attributes,
    }


def make_sale(order_date: datetime, amount: int = 10, **overrides) -> dict:
    """Build a row for a shipped, single-line order."""
    return {
        "order_date": order_date,
        "subtotal": Decimal(amount),
        "line_total": Decimal(amount),
        **overrides,
    }


@pytest.fixture
def result(spark, tmp_path):
    def run_query(
        query, sales=(), customers=(), products=(), extra_tables=()
    ) -> list[tuple]:
        orders = [
            {"sales_order_id": n, "sales_order_detail_id": n, "order_status": 5} | sale
            for n, sale in enumerate(sales, 1)
        ]
        rows_by_table = {
            tables.ORDER_HEADERS: orders + orders[:1],
            tables.ORDER_LINES: orders,
            CUSTOMER.history_table: customers,
            PRODUCT.history_table: products,
            **dict(extra_tables),
        }
        for table, rows in rows_by_table.items():
            write_table(tmp_path, table, [fill_defaults(table, row) for row in rows])
        return values(query(spark, str(tmp_path)))

    return run_query


PRICE_INCREASE_HISTORY = [
    make_dimension_version(
        1,
        MIN_EFFECTIVE_DATE,
        NEW_YEAR,
        list_price=Decimal(10),
        standard_cost=Decimal(4),
    ),
    make_dimension_version(
        2,
        NEW_YEAR,
        list_price=Decimal(20),
        standard_cost=Decimal(5),
        product_category="new",
    ),
]
SALES_PERSON_HISTORY = [
    make_dimension_version(1, MIN_EFFECTIVE_DATE, NEW_YEAR, sales_person="ann"),
    make_dimension_version(2, NEW_YEAR, sales_person="bo"),
]


def test_fixed_rule_uses_highest_surrogate_key_at_version_boundary(result):
    customers = [
        make_dimension_version(
            2,
            MIN_EFFECTIVE_DATE,
            NEW_YEAR,
            main_office_city="Old",
            email_address="a@b",
            phone="1",
        ),
        make_dimension_version(
            1,
            NEW_YEAR,
            main_office_city="New",
            sales_person="bo",
            phone="2",
            company_name="B",
        ),
        make_dimension_version(3, NEW_YEAR + TICK, customer_id=2),
    ]
    assert result(dim_customer_custom_rules, customers=customers) == [
        (1, 1, None, None, "2", "B", "Old", "x", NEW_YEAR),
        (2, 1, None, None, "2", None, "Old", "x", MIN_EFFECTIVE_DATE),
        (3, 2, None, None, None, None, None, None, NEW_YEAR + TICK),
    ]


def test_order_at_price_change_timestamp_uses_new_cost(result):
    sales = [
        make_sale(NEW_YEAR - TICK),
        make_sale(NEW_YEAR, 30, order_qty=2),
        make_sale(NEW_YEAR, product_id=9),
    ]
    assert result(
        reports.gross_margin_by_month, sales, products=PRICE_INCREASE_HISTORY
    ) == [
        (DECEMBER, "new", "x", 1, 10, 4, 10, 6, 1.0),
        (JANUARY, "new", "x", 2, 30, 10, 40, 20, 0.75),
    ]


def test_product_effective_after_base_date_is_not_comparable(result):
    products = [
        *PRICE_INCREASE_HISTORY,
        make_dimension_version(3, NEW_YEAR + TICK, product_id=2),
    ]
    sales = [
        make_sale(NEW_YEAR - TICK, order_qty=3),
        make_sale(NEW_YEAR + DAY, product_id=2),
    ]
    assert result(reports.revenue_at_constant_prices, sales, products=products) == [
        (DECEMBER, 1, 0, 30, 60, 0.5),
        (JANUARY, 0, 1, 0, 0, None),
    ]


def test_price_change_windows_include_start_and_exclude_end(result):
    offsets = (-28 * DAY - TICK, -28 * DAY, -TICK, 0 * DAY, 28 * DAY - TICK, 28 * DAY)
    sales = [
        make_sale(NEW_YEAR + offset, order_qty=2**n) for n, offset in enumerate(offsets)
    ]
    actual = result(reports.price_change_impact, sales, products=PRICE_INCREASE_HISTORY)
    assert actual == [(2, 1, NEW_YEAR, 10, 20, 2 + 4, 8 + 16)]


def test_selling_period_bounds_are_inclusive(result):
    end = NEW_YEAR + DAY
    products = [
        make_dimension_version(
            1, NEW_YEAR, end, sell_start_date=NEW_YEAR, sell_end_date=end
        )
    ]
    sales = [
        make_sale(order_date)
        for order_date in (NEW_YEAR - TICK, NEW_YEAR, end, end + TICK)
    ]
    actual = [
        row[:2]
        for row in result(reports.sales_outside_selling_period, sales, [], products)
    ]
    assert actual == [(1, "before_start"), (4, "after_delete"), (4, "after_end")]


def test_top_products_breaks_ties_by_lowest_product_id(result):
    products = [
        make_dimension_version(n, MIN_EFFECTIVE_DATE, product_id=n) for n in range(1, 7)
    ]
    sales = [
        make_sale(NEW_YEAR, 50 if n == 6 else 10, product_id=n) for n in range(1, 7)
    ]
    actual = result(reports.top_products_per_subcategory, sales, products=products)
    assert [(row[4], row[7]) for row in actual] == [
        (6, 0.5),
        (1, 0.1),
        (2, 0.1),
        (3, 0.1),
        (4, 0.1),
    ]


def test_year_to_date_revenue_resets_in_january(result):
    sales = [
        make_sale(datetime(2023, 1, 31), 8),
        make_sale(NEW_YEAR - TICK, 5),
        make_sale(NEW_YEAR, 12),
    ]
    assert result(reports.monthly_revenue_trend, sales) == [
        (False, date(2023, 1, 1), 1, 8, 8, None, None),
        (False, DECEMBER, 1, 5, 13, None, None),
        (False, JANUARY, 1, 12, 12, 8, 1.5),
    ]


def test_cohort_offset_uses_calendar_months(result):
    sales = [
        make_sale(NEW_YEAR - TICK),
        make_sale(NEW_YEAR),
        make_sale(NEW_YEAR - 31 * DAY, customer_id=2),
    ]
    assert result(reports.customer_cohort_retention, sales) == [
        (DECEMBER, 0, 2, 2, 20, 2, 1.0),
        (DECEMBER, 1, 1, 1, 10, 2, 0.5),
    ]


def test_order_shipped_before_order_date_leaves_backlog_same_day(result):
    sales = [
        make_sale(NEW_YEAR, 7, order_status=3),
        make_sale(NEW_YEAR + 2 * DAY, ship_date=NEW_YEAR),
    ]
    assert result(reports.open_order_backlog, [*sales, make_sale(NEW_YEAR - DAY)]) == [
        (JANUARY, 1, 0, 1, 7),
        (JANUARY + DAY, 0, 0, 1, 7),
        (JANUARY + 2 * DAY, 1, 1, 1, 7),
    ]


def test_as_is_revenue_is_attributed_to_current_sales_person(result):
    sales = [make_sale(NEW_YEAR - TICK, 3), make_sale(NEW_YEAR, 4)]
    actual = result(reports.sales_person_as_was_as_is, sales, SALES_PERSON_HISTORY)
    assert actual == [("ann", 3, 0, 0), ("bo", 4, 7, 4)]


def test_microsecond_gap_starts_new_tenure(result):
    next_day = NEW_YEAR + DAY
    customers = [
        make_dimension_version(1, MIN_EFFECTIVE_DATE, NEW_YEAR),
        make_dimension_version(2, NEW_YEAR, next_day),
        make_dimension_version(3, next_day + TICK),
    ]
    assert result(reports.sales_person_tenures, customers=customers) == [
        (1, 1, None, MIN_EFFECTIVE_DATE, next_day, 2, None),
        (1, 2, None, next_day + TICK, None, 1, None),
    ]


def test_monthly_snapshot_includes_customer_deleted_at_month_start(result):
    customers = [make_dimension_version(1, datetime(2023, 12, 1) + TICK, NEW_YEAR)]
    assert result(reports.monthly_customer_snapshot, [], customers) == [
        (JANUARY, "x", None, 1, 1)
    ]


def test_buyer_in_two_cities_counts_once_in_state_rollup(result):
    addresses = {
        tables.ADDRESSES: [
            {"address_id": 1, "city": "A"},
            {"address_id": 2, "city": "B"},
        ]
    }
    sales = [
        make_sale(NEW_YEAR, 2**n, ship_to_address_id=address_id)
        for n, address_id in enumerate((1, 2, 9, None))
    ]
    assert result(reports.shipping_geography_rollup, sales, extra_tables=addresses) == [
        ("city", "x", "x", "A", 1, 1, 1, 1),
        ("city", "x", "x", "B", 1, 1, 1, 2),
        ("country", "x", None, None, 2, 1, 2, 3),
        ("state", "x", "x", None, 2, 1, 2, 3),
        ("total", None, None, None, 2, 1, 2, 3),
    ]


def test_order_in_two_categories_counts_once_for_root_category(result):
    parent_ids = {1: None, 2: 1, 3: 2, 4: 9}
    catalog = {
        tables.CATEGORIES: [
            {"product_category_id": n, "parent_category_id": parent_id}
            for n, parent_id in parent_ids.items()
        ],
        tables.PRODUCTS: [{"product_id": n, "product_category_id": n} for n in (2, 3)],
    }
    sales = [make_sale(NEW_YEAR, sales_order_id=1, product_id=n) for n in (2, 3)]
    assert result(reports.category_subtree_revenue, sales, extra_tables=catalog) == [
        (1, "x", 3, 0, 20, 1),
        (2, "x", 2, 10, 20, 1),
        (3, "x", 1, 10, 10, 1),
        (4, "x", 1, 0, 0, 0),
    ]


def test_product_pair_requires_three_distinct_orders(result):
    baskets = enumerate([(1, 2, 3, 3), (1, 2, 3), (1, 2), (1,), (3,)])
    sales = [
        make_sale(NEW_YEAR, sales_order_id=n, product_id=p)
        for n, basket in baskets
        for p in basket
    ]
    assert result(reports.products_bought_together, sales) == [
        (1, 2, 3, 4, 3, 0.75, 1.25)
    ]


def test_column_change_frequency_uses_null_safe_comparison(result):
    version_attributes = [{}, {"phone": "1"}, {"phone": "1"}, {"sales_person": "bo"}]
    customers = [
        make_dimension_version(n, NEW_YEAR + n * DAY, **attributes)
        for n, attributes in enumerate(version_attributes)
    ]
    actual = result(reports.column_change_frequency, customers=customers)
    assert len(actual) == len(CUSTOMER.attributes) + len(PRODUCT.attributes)
    changed = [row for row in actual if any(row[2:])]
    assert changed == [
        ("customer", "phone", 2, 1, 1),
        ("customer", "sales_person", 1, 1, 0),
    ]


def test_repair_maps_dropped_versions_to_surviving_version_by_date(result):
    customers = [
        make_dimension_version(1, NEW_YEAR - DAY, MIN_EFFECTIVE_DATE),
        make_dimension_version(2, NEW_YEAR),
        make_dimension_version(3, NEW_YEAR),
        make_dimension_version(4, NEW_YEAR + DAY, NEW_YEAR + DAY),
        make_dimension_version(5, NEW_YEAR, MIN_EFFECTIVE_DATE, customer_id=2),
    ]
    repaired_version = (3, NEW_YEAR, NEW_YEAR + DAY, False)
    assert [row[3:] for row in result(history_repair, customers=customers)] == [
        ("inverted", *repaired_version),
        ("duplicate", *repaired_version),
        ("mended", *repaired_version),
        ("unchanged", 4, NEW_YEAR + DAY, NEW_YEAR + DAY, False),
        ("inverted", None, None, None, None),
    ]


def test_repair_leaves_only_gaps_and_is_idempotent(spark, awkward_folder):
    def repair(history_df):
        return repair_history(PRODUCT, history_df)[PRODUCT.history_table]

    repaired_df = repair(read_history(spark, awkward_folder, PRODUCT))
    assert set(values(audit_history(repaired_df, PRODUCT.key), "finding")) == {("gap",)}
    assert has_same_rows(repair(repaired_df), repaired_df)


def test_unlogged_changes_exclude_keys_with_pending_log_rows(shop, warehouse):
    since_version = initial_load(
        CUSTOMER, shop.source(), warehouse, "first"
    ).sync_ct_version
    for customer in shop.rows[tables.CUSTOMERS][:2]:
        customer["phone"] = "unlogged"
    shop.update(tables.ADDRESSES, {"address_id": 102}, city="Newtown")
    shop.rows[tables.CUSTOMERS].pop()
    unlogged_df = find_unlogged_changes(
        CUSTOMER, shop.source(), warehouse.history(CUSTOMER), since_version
    )
    assert values(unlogged_df) == [(1, "U", ["phone"]), (5, "D", None)]
