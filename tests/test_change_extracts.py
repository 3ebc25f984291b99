"""Tests for which source changes are extracted for a dimension, and with which operation."""

from dataclasses import replace
from datetime import datetime

import pytest

from starkeep.model import source as tables
from starkeep.operators.changes import get_net_changes
from starkeep.plans.dimensions import CUSTOMER, PRODUCT
from starkeep.plans.dimensions.extracts import extract_changes
from tests.rows import values

NOW = datetime(2024, 12, 1)
FIRST_CUSTOMER_KEY = {"customer_id": 1}


@pytest.fixture
def extract(shop):
    """Return a function that extracts the changes made to the shop since fixture setup."""
    since_version = shop.version

    def collect_changes(dimension, *columns):
        changes_df = extract_changes(
            dimension, shop.source(), since_version, shop.version, NOW
        )
        return values(changes_df, "ct_key", "ct_operation", *columns)

    return collect_changes


def test_operations_between_syncs_collapse_to_net_changes(shop, extract):
    shop.add_customer(6)
    shop.update(tables.CUSTOMERS, {"customer_id": 6}, phone="new")
    shop.add_customer(7)
    shop.delete(tables.CUSTOMERS, customer_id=7)
    shop.update(tables.CUSTOMERS, {"customer_id": 2}, phone="gone")
    shop.delete(tables.CUSTOMERS, customer_id=2)
    shop.delete(tables.CUSTOMERS, customer_id=3)
    shop.insert(tables.CUSTOMERS, customer_id=3, phone="back")
    assert extract(CUSTOMER, "customer_id", "phone") == [
        (2, "D", None, None),
        (3, "U", 3, "back"),
        (6, "I", 6, "new"),
    ]


def test_untracked_columns_and_non_office_addresses_are_ignored(shop, extract):
    shop.update(
        tables.CUSTOMERS, FIRST_CUSTOMER_KEY, password_hash="made up for the test"
    )
    shop.insert(tables.ADDRESSES, address_id=300)
    shop.insert(
        tables.ADDRESS_LINKS,
        **FIRST_CUSTOMER_KEY,
        address_id=300,
        address_type="Shipping"
    )
    assert extract(CUSTOMER) == []


def test_office_and_link_updates_propagate_to_customer_even_with_equal_values(
    shop, extract
):
    shop.update(tables.ADDRESSES, {"address_id": 101}, city="Oldtown")
    shop.update(tables.ADDRESS_LINKS, {"customer_id": 2}, address_type="MAIN OFFICE ")
    assert extract(CUSTOMER) == [(1, "U"), (2, "U")]


@pytest.mark.parametrize(
    ("table", "row", "product_ids"),
    [
        (tables.CATEGORIES, {"product_category_id": 2}, [31, 32, 33]),
        (
            tables.CATEGORIES,
            {"product_category_id": 1},
            [11, 12, 21, 22, 31, 32, 33, 34],
        ),
        (tables.MODELS, {"product_model_id": 2}, [21, 22]),
        (tables.DESCRIPTIONS, {"product_description_id": 1}, [11, 12]),
        (tables.DESCRIPTION_LINKS, {"product_description_id": 1}, [11, 12]),
        (tables.DESCRIPTIONS, {"product_description_id": 2}, []),
    ],
    ids=[
        "subcategory",
        "category",
        "model",
        "english text",
        "link to it",
        "german text",
    ],
)
def test_related_table_updates_propagate_to_products(
    shop, extract, table, row, product_ids
):
    shop.update(table, row)
    assert extract(PRODUCT) == [(product_id, "U") for product_id in product_ids]


def test_deleted_link_is_detected_only_with_previous_dependencies(shop, extract):
    previous_dependencies = CUSTOMER.dependencies(shop.source())
    shop.delete(tables.ADDRESS_LINKS, **FIRST_CUSTOMER_KEY)
    extended_dimension = replace(
        CUSTOMER,
        dependencies=lambda source: CUSTOMER.dependencies(source)
        + previous_dependencies,
    )
    assert extract(CUSTOMER) == []
    assert extract(extended_dimension, "main_office_city") == [(1, "U", None)]


def test_uses_latest_commit_time_during_dst_overlap(shop, extract):
    shop.clock = datetime(2024, 11, 3, 5, 49)
    shop.update(tables.CUSTOMERS, FIRST_CUSTOMER_KEY, phone="summer time")
    shop.clock = datetime(2024, 11, 3, 6, 9)
    shop.update(tables.ADDRESSES, {"address_id": 101}, city="Wintertown")
    assert extract(CUSTOMER, "ct_last_mod_time") == [
        (1, "U", datetime(2024, 11, 3, 1, 10))
    ]


def test_lineage_determines_tracked_columns(shop, extract):
    shop.update(tables.CUSTOMERS, FIRST_CUSTOMER_KEY, phone="1")
    shop.update(tables.CUSTOMERS, {"customer_id": 2}, title="Dr")
    phone_only_dimension = replace(
        CUSTOMER, lineage={"dim_customer": {"customer": ["phone"]}}
    )
    assert extract(phone_only_dimension) == [(1, "U")]
    with pytest.raises(ValueError, match="all changes would be lost"):
        extract(replace(CUSTOMER, lineage={}))


def test_version_range_excludes_start_and_includes_end(shop):
    for column in ("title", "phone", "suffix", "company_name"):
        shop.update(tables.CUSTOMERS, FIRST_CUSTOMER_KEY, **{column: "new"})
    log_df = shop.source().read(tables.CHANGE_LOG)
    net_changes_df = get_net_changes(
        log_df, tables.COLUMN_LINEAGE, shop.version - 3, shop.version - 1
    )
    assert values(net_changes_df, "changed_columns", "tracked_column_count") == [
        (["phone", "suffix"], 2)
    ]
