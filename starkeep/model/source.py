"""Schemas for the operational source tables and their change log."""

from collections.abc import Mapping, Sequence
from enum import IntEnum

from pyspark.sql.types import ArrayType, DecimalType

from starkeep.model.table import (
    AMOUNT,
    FLAG,
    ID,
    MONEY,
    SMALLINT,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
)


class OrderStatus(IntEnum):
    """Order status codes. The last three are terminal; only shipped orders are loaded as facts."""

    IN_PROCESS = 1
    APPROVED = 2
    BACKORDERED = 3
    REJECTED = 4
    SHIPPED = 5
    CANCELLED = 6


OPEN_STATUSES = (OrderStatus.IN_PROCESS, OrderStatus.APPROVED, OrderStatus.BACKORDERED)

# The address type and language used in dimensions, and the default for a missing description.
MAIN_OFFICE = "Main Office"
ENGLISH = "en"
NO_DESCRIPTION = "Not Available"

CUSTOMER_FIELDS = (
    Field("customer_id", ID, required=True),
    Field("name_style", FLAG, required=True),
    Field("title", TEXT, 8),
    Field("first_name", TEXT, 50, required=True),
    Field("middle_name", TEXT, 50),
    Field("last_name", TEXT, 50, required=True),
    Field("suffix", TEXT, 10),
    Field("company_name", TEXT, 128),
    Field("sales_person", TEXT, 256),
    Field("email_address", TEXT, 50),
    Field("phone", TEXT, 25),
)

LOCATION_FIELDS = (
    Field("address_line1", TEXT, 60, required=True),
    Field("address_line2", TEXT, 60),
    Field("city", TEXT, 30, required=True),
    Field("state_province", TEXT, 50, required=True),
    Field("country_region", TEXT, 50, required=True),
    Field("postal_code", TEXT, 15, required=True),
)
LOCATION_COLUMNS = tuple(field.name for field in LOCATION_FIELDS)

PRODUCT_FIELDS = (
    Field("product_id", ID, required=True),
    Field("product_name", TEXT, 50, required=True),
    Field("product_number", TEXT, 25, required=True),
    Field("color", TEXT, 15),
    Field("standard_cost", MONEY, required=True),
    Field("list_price", MONEY, required=True),
    Field("product_size", TEXT, 5),
    Field("weight", DecimalType(8, 2)),
    Field("sell_start_date", TIMESTAMP, required=True),
    Field("sell_end_date", TIMESTAMP),
    Field("discontinued_date", TIMESTAMP),
)

CUSTOMERS = Table(
    "src_customer",
    (
        *CUSTOMER_FIELDS,
        Field("password_hash", TEXT, required=True, may_be_absent=True),
        Field("password_salt", TEXT, required=True, may_be_absent=True),
    ),
)

# Customer schema as copied for the warehouse, excluding the credential columns.
CUSTOMER_PROFILES = Table(CUSTOMERS.name, CUSTOMER_FIELDS)

ADDRESSES = Table(
    "src_address",
    (
        Field("address_id", ID, required=True),
        Field("customer_id", ID, may_be_absent=True),
        Field("address_type", TEXT, may_be_absent=True),
        *LOCATION_FIELDS,
    ),
)

PRODUCTS = Table(
    "src_product",
    (
        *PRODUCT_FIELDS,
        Field("product_category_id", ID),
        Field("product_model_id", ID),
        Field("photo_file", TEXT),
    ),
)

CATEGORIES = Table(
    "src_category",
    (
        Field("product_category_id", ID, required=True),
        Field("parent_category_id", ID),
        Field("category_name", TEXT, 50, required=True),
    ),
)

MODELS = Table(
    "src_model",
    (
        Field("product_model_id", ID, required=True),
        Field("model_name", TEXT, 50, required=True),
    ),
)

DESCRIPTIONS = Table(
    "src_description",
    (
        Field("product_description_id", ID, required=True),
        Field("product_model_id", ID, may_be_absent=True),
        Field("culture", TEXT, may_be_absent=True),
        Field("description_text", TEXT, 400, required=True),
    ),
)

# Optional link (junction) tables. When present, they replace the link columns in ADDRESSES and
# DESCRIPTIONS and allow many-to-many relationships.
ADDRESS_LINKS = Table(
    "src_customer_address", ADDRESSES.pick("customer_id", "address_id", "address_type")
)
DESCRIPTION_LINKS = Table(
    "src_model_description",
    DESCRIPTIONS.pick("product_model_id", "product_description_id", "culture"),
)

# Snapshots of the links as of the last sync, since the change log does not record previous values.
SYNCED_ADDRESS_LINKS = ADDRESS_LINKS.renamed("synced_address_link")
SYNCED_DESCRIPTION_LINKS = DESCRIPTION_LINKS.renamed("synced_description_link")

ORDER_HEADERS = Table(
    "order_header",
    (
        Field("sales_order_id", ID, required=True),
        Field("customer_id", ID, required=True),
        Field("order_date", TIMESTAMP, required=True),
        Field("due_date", TIMESTAMP, required=True),
        Field("ship_date", TIMESTAMP),
        Field("order_status", SMALLINT, required=True),
        Field("online_order_flag", FLAG, required=True),
        Field("sales_order_number", TEXT, 23, required=True),
        Field("purchase_order_number", TEXT, 25),
        Field("account_number", TEXT, 15),
        Field("ship_method", TEXT, 50, required=True),
        Field("credit_card_approval_code", TEXT, 15),
        Field("tax_amt", MONEY, required=True),
        Field("freight", MONEY, required=True),
        Field("subtotal", MONEY, required=True),
        Field("order_comment", TEXT),
        Field("ship_to_address_id", ID),
        Field("bill_to_address_id", ID),
    ),
)

ORDER_LINES = Table(
    "order_detail",
    (
        Field("sales_order_detail_id", ID, required=True),
        Field("sales_order_id", ID, required=True),
        Field("product_id", ID, required=True),
        Field("order_qty", SMALLINT, required=True),
        Field("unit_price", MONEY, required=True),
        Field("unit_price_discount", MONEY, required=True),
        Field("line_total", AMOUNT, required=True),
    ),
)

# Primary key columns of each tracked table, keyed by the table's name in the change log.
TRACKED_TABLES = {
    "customer": ("customer_id",),
    "address": ("address_id",),
    "customer_address": ("customer_id", "address_id"),
    "product": ("product_id",),
    "category": ("product_category_id",),
    "model": ("product_model_id",),
    "description": ("product_description_id",),
    "model_description": ("product_model_id", "product_description_id"),
}
# Tracked tables with a single-column primary key, then those with column-level change tracking.
CHANGE_LOG_TABLE_NAMES = {
    CUSTOMERS: "customer",
    ADDRESSES: "address",
    PRODUCTS: "product",
    CATEGORIES: "category",
    MODELS: "model",
    DESCRIPTIONS: "description",
}
COLUMN_TRACKED_TABLES = ("customer", "product")

CHANGE_ID_COLUMNS = tuple(
    dict.fromkeys(
        name for key_columns in TRACKED_TABLES.values() for name in key_columns
    )
)

# Keys of a source row and of a change to it. Log rows with the same CHANGE_LOG_KEY are redeliveries.
SOURCE_ROW_KEY = ("source_table", *CHANGE_ID_COLUMNS)
CHANGE_LOG_KEY = ("change_version", *SOURCE_ROW_KEY)

CHANGE_LOG = Table(
    "change_log",
    (
        Field("change_version", ID, required=True),
        Field("commit_time", TIMESTAMP, required=True),
        Field("source_table", TEXT, required=True),
        Field("change_operation", TEXT, required=True),
        *(Field(name, ID) for name in CHANGE_ID_COLUMNS),
        Field("changed_columns", ArrayType(TEXT)),
    ),
)

# Written alongside a pruned change log. Holds the oldest version a sync can resume from, per table.
CHANGE_RETENTION = Table(
    "change_retention",
    (
        Field("source_table", TEXT, required=True),
        Field("min_valid_version", ID, required=True),
    ),
)

# Target -> source table -> columns used by the target. Changes to other columns are ignored.
Lineage = Mapping[str, Mapping[str, Sequence[str]]]

COLUMN_LINEAGE: Lineage = {
    "dim_customer": {"customer": tuple(field.name for field in CUSTOMER_FIELDS)},
    "dim_product": {
        "product": (
            *(field.name for field in PRODUCT_FIELDS),
            "product_category_id",
            "product_model_id",
        )
    },
}
