"""Find rows that would fail a load, cause silent data loss, or make keys ambiguous."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, isnotnull, isnull, lit

from starkeep.functions.changes import INSERT, closes_current_version, opens_new_version
from starkeep.functions.clock import MAX_EXPIRATION_DATE, timestamp_literal, local_now
from starkeep.functions.labels import matching_labels
from starkeep.functions.text import matches_code
from starkeep.model.dimension import (
    CURRENT_FLAG,
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    SURROGATE_KEY,
    VERSION_ORDER,
    Dimension,
)
from starkeep.model.source import (
    ADDRESS_LINKS,
    ADDRESSES,
    CATEGORIES,
    CUSTOMERS,
    ENGLISH,
    MODELS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
)
from starkeep.model.table import ID
from starkeep.operators.constraints import (
    find_duplicate_keys,
    length_rules,
    find_orphan_keys,
    not_null_rules,
    find_violations,
)
from starkeep.operators.grouping import aggregate_by_key
from starkeep.operators.history import CHANGE_KEY, RUN_VERSION, rejected_changes
from starkeep.operators.ordered import OrderedGroups
from starkeep.operators.sets import union_with_label
from starkeep.plans.changes.log import get_source_version
from starkeep.plans.dimensions import CUSTOMER, PRODUCT
from starkeep.plans.dimensions.customer import get_main_office_links
from starkeep.plans.dimensions.extracts import (
    extract_changes,
    diff_snapshot,
    extract_snapshot,
)
from starkeep.plans.dimensions.product import read_linked_descriptions
from starkeep.sources.readers import Source
from starkeep.sources.scratch import materialize

# (child table, foreign key column, parent table); each key references the parent's first column.
FOREIGN_KEYS = (
    (ORDER_LINES, "sales_order_id", ORDER_HEADERS),
    (ORDER_LINES, "product_id", PRODUCTS),
    (ORDER_HEADERS, "customer_id", CUSTOMERS),
    (ORDER_HEADERS, "ship_to_address_id", ADDRESSES),
    (ORDER_HEADERS, "bill_to_address_id", ADDRESSES),
    (ADDRESSES, "customer_id", CUSTOMERS),
    (ADDRESS_LINKS, "customer_id", CUSTOMERS),
    (ADDRESS_LINKS, "address_id", ADDRESSES),
    (PRODUCTS, "product_category_id", CATEGORIES),
    (PRODUCTS, "product_model_id", MODELS),
    (CATEGORIES, "parent_category_id", CATEGORIES),
)


def find_staged_violations(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the distinct invalid staged rows per run, entity, column and violated rule.

    The rules are 'required', 'length' and 'code'. Deletes do not require attribute values.
    """
    is_insert = col("ct_operation") == INSERT
    rules = {
        **not_null_rules(dimension.entity_table, where=opens_new_version()),
        **length_rules(dimension.entity_table),
        ("ct_insertion_time", "required"): is_insert & isnull("ct_insertion_time"),
        ("ct_last_mod_time", "required"): closes_current_version()
        & isnull("ct_last_mod_time"),
        ("ct_operation", "code"): ~(opens_new_version() | closes_current_version()),
    }
    return (
        find_violations(changes, rules)
        .distinct()
        .groupBy(*CHANGE_KEY, "column_name", "rule_name")
        .agg(count("*").alias("row_count"))
    )


def repeated_keys(
    source: Source,
    staged: DataFrame,
    customer_history: DataFrame,
    product_history: DataFrame,
) -> DataFrame:
    """Return the duplicate keys in datasets where the warehouse expects one row per key."""

    def check_unique(df: DataFrame, key: str, within_run: bool = False) -> DataFrame:
        run_version = col(RUN_VERSION) if within_run else lit(0).cast(ID)
        return find_duplicate_keys(
            df, [key, RUN_VERSION] if within_run else [key]
        ).select(
            col(key).alias("key_id"),
            run_version.alias("run_version"),
            "row_count",
            "distinct_rows",
        )

    english_descriptions = read_linked_descriptions(source).where(
        matches_code("culture", ENGLISH)
    )
    checks = {
        "order": check_unique(source.read(ORDER_HEADERS), "sales_order_id"),
        "staged_product": check_unique(staged, "ct_key", within_run=True),
        "main_office": check_unique(get_main_office_links(source), "customer_id"),
        "english_description": check_unique(english_descriptions, "product_model_id"),
        "current_customer": check_unique(
            customer_history.where(CURRENT_FLAG), CUSTOMER.key
        ),
        "current_product": check_unique(
            product_history.where(CURRENT_FLAG), PRODUCT.key
        ),
    }
    return union_with_label("check_name", checks)


def find_orphaned_keys(source: Source) -> DataFrame:
    """Report the orphan rows for each source foreign key and missing parent ID."""
    checks = {}
    for child, column, parent in FOREIGN_KEYS:
        if child is ADDRESS_LINKS and not source.has(child):
            continue
        child_df = source.read(child)
        if child is ORDER_HEADERS:
            child_df = child_df.dropDuplicates(["sales_order_id"])
        parent_ids = source.read(parent).select(parent.columns[0])
        checks[f"{child.name}.{column}"] = find_orphan_keys(
            child_df, column, parent_ids
        )
    return union_with_label("reference_name", checks)


def find_unlogged_changes(
    dimension: Dimension, source: Source, history: DataFrame, since: int
) -> DataFrame:
    """Return entities that differ from their current version but have no pending logged change.

    An incremental load will never detect these, so they require a full resync. Entities that every
    load would reject, such as a customer with two main offices, are excluded.
    """
    key = dimension.key
    until = get_source_version(source)
    now = local_now()
    snapshot = materialize(extract_snapshot(dimension, source, until, now))
    rejected = rejected_changes(snapshot, dimension)
    differences = diff_snapshot(dimension, history, snapshot, rejected)
    pending_keys = extract_changes(dimension, source, since, until, now).selectExpr(
        f"ct_key AS {key}"
    )
    return differences.join(pending_keys, key, "left_anti").select(
        col(key).alias("entity_id"), "change_operation", "changed_columns"
    )


def audit_history(history: DataFrame, key: str) -> DataFrame:
    """Check validity intervals and current flags, returning one row per version and violation.

    Overlaps and gaps are checked against the maximum expiration date of all earlier versions,
    because one long version can overlap many later ones.
    """
    intervals = history.select(
        SURROGATE_KEY, key, EFFECTIVE_DATE, EXPIRATION_DATE, CURRENT_FLAG
    )
    current_counts = aggregate_by_key(
        intervals.where(CURRENT_FLAG), [key], count("*").alias("current_rows")
    )
    start = col(EFFECTIVE_DATE)
    end = col(EXPIRATION_DATE)
    max_prior_end = col("reached")
    checks = {
        "inverted": end < start,
        "overlap": start < max_prior_end,
        "gap": start > max_prior_end,
        "several_current": col(CURRENT_FLAG) & isnotnull("current_rows"),
        "flag_mismatch": col(CURRENT_FLAG)
        != (end == timestamp_literal(MAX_EXPIRATION_DATE)),
    }
    return (
        OrderedGroups.of(intervals, key, VERSION_ORDER)
        .with_greatest_before("reached", end)
        .rows.join(current_counts.where("current_rows > 1"), key, "left")
        .select(
            SURROGATE_KEY,
            explode(matching_labels(checks)).alias("finding"),
            col(key).alias("entity_id"),
        )
    )
