"""A small fake operational database with synthetic data and a change log."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from starkeep.model import source as tables
from starkeep.model.table import Table
from starkeep.sources.readers import DataFrameSource
from tests.rows import make_table_df

LOGGED_TABLE_NAMES = {
    tables.CUSTOMERS: "customer",
    tables.ADDRESSES: "address",
    tables.ADDRESS_LINKS: "customer_address",
    tables.PRODUCTS: "product",
    tables.CATEGORIES: "category",
    tables.MODELS: "model",
    tables.DESCRIPTIONS: "description",
    tables.DESCRIPTION_LINKS: "model_description",
}


class FakeShopDatabase:
    """In-memory source database that stores relationships in separate link tables.

    ``clock`` is in UTC and advances by one minute for each logged change.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.clock = datetime(2024, 6, 1, 12)
        self.version = 2**33
        untracked = (tables.ORDER_HEADERS, tables.ORDER_LINES, tables.CHANGE_LOG)
        self.rows: dict[Table, list[dict]] = {
            table: [] for table in (*LOGGED_TABLE_NAMES, *untracked)
        }

    def source(self) -> DataFrameSource:
        dfs = {
            table: make_table_df(self.spark, table, rows)
            for table, rows in self.rows.items()
        }
        dfs[tables.ADDRESSES] = dfs[tables.ADDRESSES].drop(
            "customer_id", "address_type"
        )
        return DataFrameSource(self.spark, dfs)

    def _log(
        self, table: Table, row: dict, operation: str, changed_columns=None
    ) -> None:
        if table_name := LOGGED_TABLE_NAMES.get(table):
            self.version += 1
            self.clock += timedelta(minutes=1)
            entry = {
                "change_version": self.version,
                "commit_time": self.clock,
                "source_table": table_name,
                "change_operation": operation,
                "changed_columns": changed_columns,
            }
            key_values = {
                column: row[column] for column in tables.TRACKED_TABLES[table_name]
            }
            self.rows[tables.CHANGE_LOG].append(entry | key_values)

    def _matching(self, table: Table, where: dict) -> list[dict]:
        matched_rows = [row for row in self.rows[table] if where.items() <= row.items()]
        assert matched_rows
        return matched_rows

    def insert(self, table: Table, **row) -> None:
        self.rows[table].append(row)
        self._log(table, row, "I")

    def update(self, table: Table, where: dict, **changes) -> None:
        for row in self._matching(table, where):
            row.update(changes)
            self._log(table, row, "U", list(changes))

    def delete(self, table: Table, **where) -> None:
        for row in self._matching(table, where):
            self.rows[table].remove(row)
            self._log(table, row, "D")

    def add_office(
        self, customer_id: int, address_id: int, city: str = "Oldtown"
    ) -> None:
        self.insert(tables.ADDRESSES, address_id=address_id, city=city)
        link = {"customer_id": customer_id, "address_id": address_id}
        self.insert(tables.ADDRESS_LINKS, **link, address_type=tables.MAIN_OFFICE)

    def add_customer(self, customer_id: int) -> None:
        self.insert(tables.CUSTOMERS, customer_id=customer_id, sales_person="ann")
        self.add_office(customer_id, 100 + customer_id)

    def add_product(
        self, product_id: int, model_id: int, category_id: int, price: str = "10"
    ) -> None:
        self.insert(
            tables.PRODUCTS,
            product_id=product_id,
            product_model_id=model_id,
            product_category_id=category_id,
            list_price=Decimal(price),
        )

    def add_order(
        self, order_id: int, customer_id: int, lines: list[tuple], **header_overrides
    ) -> None:
        """Insert an order whose lines are ``(product_id, quantity, price, discount)`` tuples."""
        subtotal = Decimal(0)
        for line_number, (product_id, quantity, price, discount) in enumerate(lines):
            line_total = quantity * Decimal(price) * (1 - Decimal(discount))
            subtotal += line_total
            self.insert(
                tables.ORDER_LINES,
                sales_order_detail_id=order_id * 100 + line_number,
                sales_order_id=order_id,
                product_id=product_id,
                order_qty=quantity,
                unit_price=Decimal(price),
                unit_price_discount=Decimal(discount),
                line_total=line_total,
            )
        header_defaults = {
            "sales_order_id": order_id,
            "customer_id": customer_id,
            "order_status": tables.OrderStatus.SHIPPED.value,
            "order_date": datetime(2024, 5, 1),
            "subtotal": round(subtotal, 4),
            "ship_to_address_id": 100 + customer_id,
        }
        self.insert(tables.ORDER_HEADERS, **header_defaults | header_overrides)


def create_seeded_shop(spark: SparkSession) -> FakeShopDatabase:
    """Create a shop with five customers (four with an order) and eight products in three models."""
    shop = FakeShopDatabase(spark)
    for category_id, parent_id, name in (
        (1, None, "Gear"),
        (2, 1, "Pots and Lids"),
        (3, 1, "Tools"),
    ):
        row = {"product_category_id": category_id, "parent_category_id": parent_id}
        shop.insert(tables.CATEGORIES, **row, category_name=name)
    for model_id, name in ((1, "Plain Apron"), (2, "Long Rake"), (3, "Sundries")):
        shop.insert(tables.MODELS, product_model_id=model_id, model_name=name)
    for description_id, culture in ((1, "EN  "), (2, "de")):
        shop.insert(tables.DESCRIPTIONS, product_description_id=description_id)
        link = {"product_model_id": 1, "product_description_id": description_id}
        shop.insert(tables.DESCRIPTION_LINKS, **link, culture=culture)
    for product in ((11, 1, 3), (12, 1, 3), (21, 2, 3, "100"), (22, 2, 3, "250.5")):
        shop.add_product(*product)
    for product in ((31, 3, 2), (32, 3, 2), (33, 3, 2), (34, 3, 3)):
        shop.add_product(*product)
    for customer_id in range(1, 6):
        shop.add_customer(customer_id)
    for customer_id in range(1, 5):
        shop.add_order(customer_id, customer_id, [(11, 1, "10", "0")])
    return shop
