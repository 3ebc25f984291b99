"""Find entities with removed links, which a sync that joins on current links cannot detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull

from starkeep.functions.clock import EPOCH
from starkeep.functions.money import coalesce_zero
from starkeep.functions.text import matches_code
from starkeep.model.dimension import Dimension
from starkeep.model.source import (
    CHANGE_LOG,
    ENGLISH,
    MAIN_OFFICE,
    SYNCED_ADDRESS_LINKS,
    SYNCED_DESCRIPTION_LINKS,
    TRACKED_TABLES,
)
from starkeep.model.table import COUNT
from starkeep.operators.changes import get_changes_between
from starkeep.operators.grouping import distinct_keys, aggregate_by_key
from starkeep.operators.sets import union_with_label
from starkeep.plans.changes.log import get_source_version
from starkeep.plans.dimensions.customer import CUSTOMER, read_address_links
from starkeep.plans.dimensions.extracts import extract_changes
from starkeep.plans.dimensions.product import PRODUCT, read_linked_descriptions
from starkeep.sources.readers import Source


def _find_removed_table_links(
    table_name: str,
    previous_df: DataFrame,
    current_df: DataFrame,
    has_role: Column,
    change_log: DataFrame,
) -> DataFrame:
    """Return the links in a tracked table that previously matched ``has_role`` but no longer do."""
    owner_key, linked_key = join_keys = list(TRACKED_TABLES[table_name])
    current_roles = aggregate_by_key(
        current_df, join_keys, (count_if(has_role) > 0).alias("in_role")
    )
    table_changes = change_log.where(col("source_table") == table_name)
    last_versions = aggregate_by_key(
        table_changes, join_keys, F.max("change_version").alias("last_version")
    )
    remaining_counts = aggregate_by_key(
        current_df.where(has_role), [owner_key], count("*").alias("links_left")
    )
    return (
        distinct_keys(previous_df.where(has_role), join_keys)
        .join(current_roles, join_keys, "left")
        .where("in_role IS NOT TRUE")
        .join(last_versions, join_keys, "left")
        .join(remaining_counts, owner_key, "left")
        .select(
            owner_key,
            col(linked_key).alias("linked_id"),
            expr("if(in_role IS NULL, 'deleted', 'retyped') AS finding"),
            "last_version",
            coalesce_zero("links_left", COUNT).alias("links_left"),
        )
    )


def _join_dependent_entities(
    links: DataFrame, dimension: Dimension, source: Source, since: int
) -> DataFrame:
    """Join each link to the entities that depend on its owner, whose ID is the first column."""
    owner_key, *detail_columns = links.columns
    pending_changes = extract_changes(
        dimension, source, since, get_source_version(source), EPOCH
    )
    entities = source.read(dimension.own_table).selectExpr(
        owner_key, f"{dimension.key} AS entity_id"
    )
    return (
        entities.join(links, owner_key)
        .join(
            distinct_keys(pending_changes, ["ct_key"]),
            col("entity_id") == col("ct_key"),
            "left",
        )
        .select("entity_id", *detail_columns, isnull("ct_key").alias("missed_by_sync"))
    )


def find_removed_links(source: Source, since: int) -> DataFrame:
    """Return the customers and products whose main office or English description was removed.

    The source must contain a snapshot of the links as of version ``since``. ``missed_by_sync``
    flags entities that the next incremental load will leave stale; a full resync fixes them.
    """
    change_log = get_changes_between(source.read(CHANGE_LOG), since)
    address_snapshots = source.read(SYNCED_ADDRESS_LINKS), read_address_links(source)
    description_snapshots = source.read(
        SYNCED_DESCRIPTION_LINKS
    ), read_linked_descriptions(source)
    is_main_office = matches_code("address_type", MAIN_OFFICE)
    is_english = matches_code("culture", ENGLISH)
    removed_links = {
        CUSTOMER: _find_removed_table_links(
            "customer_address", *address_snapshots, is_main_office, change_log
        ),
        PRODUCT: _find_removed_table_links(
            "model_description", *description_snapshots, is_english, change_log
        ),
    }
    findings = {
        dim.name: _join_dependent_entities(links, dim, source, since)
        for dim, links in removed_links.items()
    }
    return union_with_label("dimension_name", findings)
