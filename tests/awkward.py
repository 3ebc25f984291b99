"""Generate small tables with as many edge cases as their schemas allow.

All data is synthetic, including the password columns and malformed contact details.
Required columns are non-null and ids are unique where necessary. Other values are sampled from
small pools, so nulls, ties, overlaps, orphaned foreign keys and boundary dates are common.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import BooleanType, DecimalType, StringType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from starkeep.functions.clock import MIN_EFFECTIVE_DATE, MAX_EXPIRATION_DATE
from starkeep.model import source as tables
from starkeep.model.table import Field, Table
from starkeep.plans.defaults import LAST_SYNC_TIME, LAST_SYNC_VERSION
from starkeep.plans.dimensions import DIMENSIONS, PRODUCT

EDGE_TIMES = [
    datetime(2023, 1, 1),
    datetime(2023, 12, 4),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 0, 0, 0, 1),
    datetime(2024, 1, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 2),
    datetime(2024, 10, 1),
    LAST_SYNC_TIME,
    datetime(2024, 11, 3, 1, 30),
]

ID_COUNTS = {
    "customer_id": 40,
    "address_id": 70,
    "product_id": 40,
    "product_category_id": 14,
    "product_model_id": 12,
    "product_description_id": 20,
    "sales_order_id": 260,
}
ID_COLUMN_ALIASES = {
    "ship_to_address_id": "address_id",
    "bill_to_address_id": "address_id",
    "parent_category_id": "product_category_id",
    "ct_key": "product_id",
}

VALUE_POOLS = {
    "address_type": [
        "Main Office",
        "MAIN office  ",
        "main office",
        " Main Office",
        "Shipping",
    ],
    "culture": ["en", "EN  ", "en-gb", " en", "De", "ja"],
    "email_address": ["a@x.test", " A@X.test ", "É@x.test", "é@x.test", "none", "", "@"]
    + [f"user{n}@x.test" for n in range(30)],
    "phone": ["555-0100", "(555) 0100", "55501", "٥٥٥٠١٠٠", ""]
    + [f"555 01{n:02}" for n in range(30)],
    "product_category": ["Garden", "GARDEN ", " Garden", "Kitchen", "🌱" * 60],
    "ship_method": ["Rail", " RAIL ", "Courier", "x" * 70],
    "order_status": [5] * 12 + [1, 2, 3, 4, 6, 9],
    "order_qty": [1, 1, 2, 3, 40, 0, -2, 32767],
    "unit_price_discount": [
        Decimal(text) for text in ("0", "0", "0.0333", "0.4", "1", "-0.1")
    ],
    "change_operation": ["U", "U", "U", "I", "D", "X"],
    "ct_operation": ["U"] * 6 + ["I", "I", "D", "D", "u", "UU", ""],
    "ct_current_version": [LAST_SYNC_VERSION + 1000 * run for run in range(1, 7)],
    "source_table": [
        *tables.TRACKED_TABLES,
        "customer",
        "customer",
        "product",
        "product",
        "other",
    ],
    "changed_columns": [
        [],
        [None],
        ["password_hash"],
        ["photo_file", None],
        ["phone", "phone", "Phone"],
        ["list_price", "color", "é"],
    ],
}

AMOUNTS = [
    "0",
    "0.0001",
    "1",
    "3",
    "49.9999",
    "50",
    "-12.3456",
    "10000",
    "7654321.0987",
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def time(self) -> datetime:
        if self.random.random() < 0.5:
            return self.random.choice(EDGE_TIMES)
        return datetime(2022, 12, 1) + timedelta(
            seconds=self.random.randrange(61_000_000)
        )

    def value(self, field: Field, null_share: float):
        choice = self.random.choice
        data_type = field.data_type
        if not field.required and self.random.random() < null_share:
            return None
        if field.name in VALUE_POOLS:
            return choice(VALUE_POOLS[field.name])
        if id_count := ID_COUNTS.get(ID_COLUMN_ALIASES.get(field.name, field.name)):
            return (
                1
                if self.random.random() < 0.1
                else self.random.randint(-1, id_count + 2)
            )
        if isinstance(data_type, StringType):
            max_length = field.max_length or 500
            return choice(
                ["a", "a", "A", "a ", "", "😀" * max_length, "é" * max_length]
            )
        if isinstance(data_type, BooleanType):
            return self.random.random() < 0.5
        if isinstance(data_type, DecimalType):
            random_amount = Decimal(self.random.randrange(1, 10**6)).scaleb(
                -data_type.scale + 1
            )
            return (
                Decimal(choice(AMOUNTS))
                if data_type.scale > 2 and choice([0, 1])
                else random_amount
            )
        return self.time() if isinstance(data_type, TimestampNTZType) else 0

    def of(self, table: Table, count: int, null_share: float = 0.15) -> list[dict]:
        return [
            {field.name: self.value(field, null_share) for field in table.fields}
            for _ in range(count)
        ]

    def keyed(self, table: Table, count: int | None = None) -> list[dict]:
        primary_key = table.columns[0]
        rows = self.of(table, count or ID_COUNTS[primary_key])
        return [row | {primary_key: row_id} for row_id, row in enumerate(rows, start=1)]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        return self.random.sample(rows, len(rows))

    def headers(self) -> list[dict]:
        rows = self.keyed(tables.ORDER_HEADERS)
        for row in rows:
            # Avoid tiny subtotals: a large line's prorated amount would overflow a money column.
            if 0 < abs(row["subtotal"]) < 1:
                row["subtotal"] += 1
        return self.redelivered(rows)

    def history(self, table: Table) -> list[dict]:
        rows = self.keyed(table, 170)
        for row, previous_row in zip(rows[1:], rows, strict=False):
            draw = self.random.random()
            if (
                draw < 0.3
                and previous_row["row_expiration_date"] != MAX_EXPIRATION_DATE
            ):
                row.update({name: previous_row[name] for name in table.columns[1:-4]})
                row["row_effective_date"] = previous_row["row_expiration_date"]
            elif draw < 0.7:
                row["row_effective_date"] = MIN_EFFECTIVE_DATE
            if self.random.random() < 0.5:
                row["row_expiration_date"] = MAX_EXPIRATION_DATE
        return rows

    def log(self) -> list[dict]:
        rows = self.of(tables.CHANGE_LOG, 220)
        for index, row in enumerate(rows):
            row["change_version"] = LAST_SYNC_VERSION - 40 + index
            half_hours = index - self.random.randrange(6)
            row["commit_time"] = datetime(2024, 10, 30) + half_hours * timedelta(
                minutes=30
            )
            if self.random.random() < 0.8:
                key_columns = tables.TRACKED_TABLES.get(row["source_table"], ())
                row.update(
                    {
                        name: None
                        for name in tables.CHANGE_ID_COLUMNS
                        if name not in key_columns
                    }
                )
        return self.redelivered(rows)

    def extract(self) -> list[dict]:
        rows = self.of(PRODUCT.extract_table, 130, null_share=0.08)
        for row in rows:
            if self.random.random() < 0.1:
                row[self.random.choice(PRODUCT.entity_table.required)] = None
        return self.redelivered(rows)

    def former_links(
        self, table: Table, current_rows: list[dict], role: str
    ) -> list[dict]:
        """Generate previously synced links: deleted ones, plus current ones set to ``role``."""
        owner_col, linked_col, role_col = table.columns
        current_links = [
            {owner_col: row[owner_col], linked_col: row[linked_col], role_col: role}
            for row in current_rows
        ]
        links = self.of(table, 40) + current_links
        return self.redelivered([link for link in links if None not in link.values()])


def write_table(folder: Path, table: Table, rows: list[dict]) -> None:
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
    pq.write_table(arrow_table, folder / f"{table.name}.parquet")


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write all tables into ``folder`` and return its path."""
    generator = _RowGenerator(seed)
    keyed_tables = (
        tables.CUSTOMERS,
        tables.ADDRESSES,
        tables.PRODUCTS,
        tables.CATEGORIES,
        tables.MODELS,
    )
    rows_by_table = {
        **{
            table: generator.keyed(table)
            for table in (*keyed_tables, tables.DESCRIPTIONS)
        },
        **{
            dimension.history_table: generator.history(dimension.history_table)
            for dimension in DIMENSIONS
        },
        tables.ORDER_HEADERS: generator.headers(),
        tables.ORDER_LINES: generator.keyed(tables.ORDER_LINES, 800),
        tables.CHANGE_LOG: generator.log(),
        PRODUCT.extract_table: generator.extract(),
    }
    for link_table, source_table, role in (
        (tables.SYNCED_ADDRESS_LINKS, tables.ADDRESSES, "MAIN OFFICE "),
        (tables.SYNCED_DESCRIPTION_LINKS, tables.DESCRIPTIONS, "en"),
    ):
        rows_by_table[link_table] = generator.former_links(
            link_table, rows_by_table[source_table], role
        )
    for table, rows in rows_by_table.items():
        write_table(folder, table, rows)
    return str(folder)
