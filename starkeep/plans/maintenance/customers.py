"""Bulk changes to customers and their addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starkeep.functions.text import matches_code
from starkeep.model.source import (
    ADDRESS_LINKS,
    ADDRESSES,
    CUSTOMERS,
    MAIN_OFFICE,
    ORDER_HEADERS,
)
from starkeep.model.table import ID, Field, Table
from starkeep.operators.edits import (
    delete_where,
    remap_keys,
    update_where,
    with_generated_ids,
)
from starkeep.operators.grouping import aggregate_by_key
from starkeep.operators.numbering import get_max_id
from starkeep.plans.dimensions.customer import read_address_links
from starkeep.sources.readers import Source

# The address link table, extended with the address id each link referenced before the move.
MOVED_LINKS = Table(
    ADDRESS_LINKS.name, (Field("old_address_id", ID), *ADDRESS_LINKS.fields)
)

# Maps each sign-up to its generated customer id, for the caller to look up.
REGISTRATIONS = Table(
    "registrations", (Field("sign_up_id", ID), Field("customer_id", ID))
)


def find_customers_without_orders(source: Source) -> DataFrame:
    """Return the ids of customers who have no orders in any status."""
    buyers = source.read(ORDER_HEADERS).select("customer_id").distinct()
    return (
        source.read(CUSTOMERS)
        .select("customer_id")
        .join(buyers, "customer_id", "left_anti")
    )


def find_top_sales_people(customers: DataFrame) -> DataFrame:
    """Return the ``sales_person`` with the most customers, including ties."""
    counts = customers.where("sales_person IS NOT NULL").groupBy("sales_person").count()
    return counts.where(col("count") == counts.agg(F.max("count")).scalar()).drop(
        "count"
    )


def prune_customers(source: Source) -> dict[Table, DataFrame]:
    """Delete customers without orders and their address links, but keep the addresses."""
    inactive_customers = aggregate_by_key(
        find_customers_without_orders(source), ["customer_id"], lit(True).alias("idle")
    )

    def read_flagged(table: Table) -> DataFrame:
        return source.read(table).join(inactive_customers, "customer_id", "left")

    unlink_assignments = {"customer_id": lit(None), "address_type": lit(None)}
    tables = {
        CUSTOMERS: delete_where(read_flagged(CUSTOMERS), col("idle")),
        ADDRESSES: update_where(
            read_flagged(ADDRESSES), col("idle"), unlink_assignments
        ),
    }
    if source.has(ADDRESS_LINKS):
        tables[ADDRESS_LINKS] = delete_where(read_flagged(ADDRESS_LINKS), col("idle"))
    return {table: df.select(table.columns) for table, df in tables.items()}


def move_main_offices(source: Source, moves: DataFrame) -> dict[Table, DataFrame]:
    """Remap main office links. ``moves`` must have one ``address_id`` per ``customer_id``."""
    links = read_address_links(source).withColumn("old_address_id", col("address_id"))
    mapping = moves.withColumnRenamed("address_id", "new_id")
    is_main_office = matches_code("address_type", MAIN_OFFICE)
    return {
        MOVED_LINKS: remap_keys(
            links, mapping, ["customer_id"], "address_id", is_main_office
        )
    }


def register_customers(
    source: Source, sign_ups: DataFrame, retired_ids: DataFrame
) -> dict[Table, DataFrame]:
    """Insert customers and their main office addresses with newly generated ids.

    Args:
        sign_ups: Rows with a unique ``sign_up_id``, the customer attributes and the office address.
        retired_ids: Customer ids that must not be reused even if deleted from the source, such
            as those in the history.
    """
    customers = source.read(CUSTOMERS)
    addresses = source.read(ADDRESSES)
    existing_ids = [
        df.select("customer_id") for df in (customers, read_address_links(source))
    ]
    max_ids = {
        "customer_id": get_max_id(retired_ids, *existing_ids),
        "address_id": get_max_id(addresses.select("address_id")),
    }
    # New customers have no password until they set one.
    empty_credentials = {"password_hash": lit(""), "password_salt": lit("")}
    new_rows = with_generated_ids(sign_ups, ["sign_up_id"], max_ids).withColumns(
        {"address_type": lit(MAIN_OFFICE), **empty_credentials}
    )
    target_tables = [
        CUSTOMERS,
        ADDRESSES,
        *([ADDRESS_LINKS] if source.has(ADDRESS_LINKS) else []),
    ]
    tables = {
        table: source.read(table).unionByName(new_rows.select(table.columns))
        for table in target_tables
    }
    return {**tables, REGISTRATIONS: new_rows.select(REGISTRATIONS.columns)}
