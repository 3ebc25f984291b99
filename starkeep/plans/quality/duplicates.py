"""Find duplicate customer records by matching contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, count, explode, lit

from starkeep.functions.text import normalize_email, normalize_phone
from starkeep.operators.graph import connected_components
from starkeep.operators.grouping import aggregate_by_key


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Build an edge from each customer to the lowest customer ID with the same email or phone.

    This yields the same connected components as linking every pair, but needs only one edge per
    customer and contact, even for a placeholder contact shared by millions of customers.
    """
    # Email keys contain '@' and phone keys do not, so the two cannot collide.
    match_keys = array_compact(
        array(normalize_email("email_address"), normalize_phone("phone"))
    )
    contacts = customers.select("customer_id", explode(match_keys).alias("contact"))
    shared_contacts = aggregate_by_key(
        contacts,
        ["contact"],
        F.min("customer_id").alias("first_id"),
        count("*").alias("users"),
    ).where("users > 1")
    return (
        contacts.join(shared_contacts, "contact")
        .where("customer_id <> first_id")
        .select("customer_id", "first_id")
    )


def group_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Group customers by shared contacts and return each with its group's lowest ID and size."""
    components = connected_components(_build_contact_edges(customers)).toDF(
        "customer_id", "component"
    )
    groups = aggregate_by_key(
        components,
        ["component"],
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
    )
    return (
        customers.select("customer_id")
        .join(components.join(groups, "component"), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
