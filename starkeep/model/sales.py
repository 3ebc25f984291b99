"""Schemas for the sales pipeline: staging tables, the fact table and quarantined orders."""

from starkeep.model.source import ORDER_HEADERS, ORDER_LINES, LOCATION_FIELDS
from starkeep.model.table import (
    AMOUNT,
    COUNT,
    ID,
    MONEY,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
    prefix_fields,
)

SALES_JOB = "sales_orders_sync"

_ORDER_FIELDS = ORDER_HEADERS.pick(
    "order_date",
    "due_date",
    "ship_date",
    "customer_id",
    "order_status",
    "online_order_flag",
    "sales_order_number",
    "purchase_order_number",
    "account_number",
    "ship_method",
    "credit_card_approval_code",
)
_SHIPPING_FIELDS = prefix_fields("shipping_", LOCATION_FIELDS)

STAGED_HEADERS = Table(
    "sales_order_header",
    (
        *ORDER_HEADERS.pick("sales_order_id"),
        *_ORDER_FIELDS,
        *ORDER_HEADERS.pick("tax_amt", "freight", "subtotal", "order_comment"),
        *_SHIPPING_FIELDS,
    ),
)

# The order date is denormalized onto each line so the product version lookup needs no header join.
STAGED_LINES = Table(
    "sales_order_detail", (*ORDER_LINES.fields, *ORDER_HEADERS.pick("order_date"))
)

WORK_LIST = Table("sales_order_work_list", ORDER_HEADERS.pick("sales_order_id"))

FACT_SALES = Table(
    "fact_sales",
    (
        *ORDER_LINES.pick("sales_order_detail_id", "sales_order_id"),
        Field("customer_sk", ID, required=True),
        Field("product_sk", ID, required=True),
        *_ORDER_FIELDS,
        Field("allocated_tax_amt", MONEY, required=True),
        Field("allocated_freight", MONEY, required=True),
        *ORDER_HEADERS.pick("order_comment"),
        *_SHIPPING_FIELDS,
        *ORDER_LINES.pick(
            "product_id", "order_qty", "unit_price", "unit_price_discount", "line_total"
        ),
        Field("line_total_due", AMOUNT, required=True),
    ),
)

QUARANTINED_ORDERS = Table(
    "sales_set_aside",
    (
        Field("sales_order_id", ID),
        Field("reason", TEXT),
        Field("order_date", TIMESTAMP),
        Field("affected_lines", COUNT),
    ),
)
