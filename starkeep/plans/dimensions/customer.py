"""The customer dimension: customers joined to their main office address."""

from pyspark.sql import DataFrame

from starkeep.functions.text import matches_code
from starkeep.model.dimension import Dependency, Dimension, ScdType
from starkeep.model.source import (
    ADDRESS_LINKS,
    ADDRESSES,
    COLUMN_LINEAGE,
    CUSTOMER_FIELDS,
    CUSTOMER_PROFILES,
    MAIN_OFFICE,
    LOCATION_COLUMNS,
    LOCATION_FIELDS,
)
from starkeep.model.table import prefix_fields
from starkeep.operators.changes import build_dependencies
from starkeep.operators.grouping import with_children
from starkeep.operators.sets import filter_by_keys
from starkeep.sources.readers import Source

OFFICE_PREFIX = "main_office_"


def read_address_links(source: Source) -> DataFrame:
    """Read customer-address links from the link table, falling back to the address table."""
    if source.has(ADDRESS_LINKS):
        return source.read(ADDRESS_LINKS)
    return (
        source.read(ADDRESSES)
        .where("customer_id IS NOT NULL")
        .select(ADDRESS_LINKS.columns)
    )


def get_main_offices(source: Source) -> DataFrame:
    """Return each main office address with its customer ID."""
    addresses = source.read(ADDRESSES)
    if source.has(ADDRESS_LINKS):
        locations = addresses.select("address_id", *LOCATION_COLUMNS)
        addresses = source.read(ADDRESS_LINKS).join(locations, "address_id", "left")
    return addresses.where(matches_code("address_type", MAIN_OFFICE)).selectExpr(
        "customer_id",
        *(f"{name} AS {OFFICE_PREFIX}{name}" for name in LOCATION_COLUMNS),
    )


def customer_entity(source: Source, keys: DataFrame | None = None) -> DataFrame:
    """Return one row per customer and main office, with null office columns if there is none."""
    customers = source.read(CUSTOMER_PROFILES)
    offices = filter_by_keys(get_main_offices(source), keys)
    return with_children(filter_by_keys(customers, keys), offices, ["customer_id"])


def get_main_office_links(source: Source) -> DataFrame:
    """Return the customer-address links whose address type is main office."""
    return read_address_links(source).where(matches_code("address_type", MAIN_OFFICE))


def customer_key_map(source: Source) -> DataFrame:
    """Map each customer to the ``address_id`` of each main office, or to null if there is none."""
    customers = source.read(CUSTOMER_PROFILES).select("customer_id")
    return with_children(
        customers, get_main_office_links(source), ["customer_id"]
    ).drop("address_type")


def customer_dependencies(source: Source) -> list[Dependency]:
    """Return the customer's dependencies: the main office address and its link row."""
    return build_dependencies(
        get_main_office_links(source),
        "customer_id",
        ("address", ["address_id"]),
        ("customer_address", ["customer_id", "address_id"]),
    )


CUSTOMER = Dimension(
    name="customer",
    own_table=CUSTOMER_PROFILES,
    fields=(*CUSTOMER_FIELDS, *prefix_fields(OFFICE_PREFIX, LOCATION_FIELDS)),
    # Names and contact details are SCD Type 1. Salesperson and office keep history (Type 2).
    rules={
        "name_style": ScdType.LATEST,
        "title": ScdType.LATEST,
        "first_name": ScdType.LATEST,
        "middle_name": ScdType.LATEST,
        "last_name": ScdType.LATEST,
        "suffix": ScdType.LATEST,
        "company_name": ScdType.LATEST,
        "email_address": ScdType.LATEST,
        "phone": ScdType.LATEST,
    },
    entity=customer_entity,
    dependencies=customer_dependencies,
    related_tables=("address", "customer_address"),
    lineage=COLUMN_LINEAGE,
)
