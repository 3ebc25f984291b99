"""Entry points that run the dimension jobs on a folder of Parquet tables.

The input folder is read-only. Jobs that write create a new warehouse in the shared scratch folder.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from starkeep.functions.clock import local_now
from starkeep.functions.text import matches_code
from starkeep.model.dimension import (
    CURRENT_FLAG,
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    SURROGATE_KEY,
    Dimension,
    ScdType,
)
from starkeep.model.source import (
    CATEGORIES,
    COLUMN_LINEAGE,
    CUSTOMER_FIELDS,
    CUSTOMERS,
    Lineage,
)
from starkeep.operators.changes import compare_snapshots
from starkeep.operators.history import get_current_versions
from starkeep.operators.scd import nullify_open_end, apply_scd_rules
from starkeep.plans.changes.log import get_source_version
from starkeep.plans.defaults import BASE_INSTANT, LAST_SYNC_VERSION, SNAPSHOT_TIME
from starkeep.plans.dimensions import (
    CUSTOMER,
    PRODUCT,
    categories,
    customer,
    loads,
    product,
)
from starkeep.plans.dimensions.backlog import load_staging_table, merge_backlog
from starkeep.plans.dimensions.extracts import extract_changes
from starkeep.plans.dimensions.presentation import find_versions, register_view
from starkeep.plans.workspace import (
    create_scratch_warehouse,
    read_history,
    warehouse_with_histories,
)
from starkeep.sources.readers import ParquetSource, Source
from starkeep.sources.scratch import scratch_folder
from starkeep.sources.staging import StagingArea, read_staged
from starkeep.warehouse import Warehouse

ANALYST_RULES = {
    "sales_person": ScdType.ORIGINAL,
    "email_address": ScdType.LATEST,
    "phone": ScdType.LATEST,
    "company_name": ScdType.HISTORICAL,
    "main_office_city": ScdType.FIXED,
    "main_office_country_region": ScdType.FIXED,
}


def _initial_load(dimension: Dimension, source: Source) -> DataFrame:
    warehouse = create_scratch_warehouse(source.spark)
    loads.initial_load(dimension, source, warehouse, "initial")
    return nullify_open_end(warehouse.history(dimension))


def _change_extract(
    dimension: Dimension, source: Source, since: int, lineage: Lineage
) -> DataFrame:
    until = get_source_version(source)
    extract = extract_changes(
        replace(dimension, lineage=lineage), source, since, until, local_now()
    )
    staging = StagingArea(source.spark, scratch_folder(source.spark, "staging"))
    return staging.stage(extract, dimension.extract_table, f"up-to-{until}").rows


def _incremental_load(dimension: Dimension, source: Source, since: int) -> DataFrame:
    warehouse = warehouse_with_histories(source, dimension, version=since)
    loads.incremental_load(dimension, source, warehouse, "sync")
    return nullify_open_end(warehouse.history(dimension))


def _full_resync(dimension: Dimension, source: Source, now: datetime) -> DataFrame:
    warehouse = warehouse_with_histories(source, dimension)
    loads.full_resync(dimension, source, warehouse, "resync", now)
    return nullify_open_end(warehouse.history(dimension))


def customer_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Return current customers, denormalized with their main office address."""
    return CUSTOMER.entity(ParquetSource(spark, folder))


def product_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Return current products, denormalized with model, English description and categories."""
    return PRODUCT.entity(ParquetSource(spark, folder))


def customer_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each customer to the addresses whose changes propagate to the dimension."""
    return customer.customer_key_map(ParquetSource(spark, folder))


def product_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each product to the model, description and categories its dimension row depends on."""
    return product.product_key_map(ParquetSource(spark, folder))


def category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return every subcategory with its root category."""
    return categories.category_tree(ParquetSource(spark, folder).read(CATEGORIES))


def category_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Return every category with its ancestors at any depth."""
    return categories.category_ancestry(ParquetSource(spark, folder).read(CATEGORIES))


def localized_model_descriptions(
    spark: SparkSession, folder: str, cultures: Sequence[str] = ("en", "de", "es", "ja")
) -> DataFrame:
    """Return every model's description in each of the given cultures."""
    return product.localized_descriptions(ParquetSource(spark, folder), cultures)


def customer_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial full load and return the customer history."""
    return _initial_load(CUSTOMER, ParquetSource(spark, folder))


def product_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial full load and return the product history."""
    return _initial_load(PRODUCT, ParquetSource(spark, folder))


def customer_change_extract(
    spark: SparkSession,
    folder: str,
    since: int = LAST_SYNC_VERSION,
    lineage: Lineage = COLUMN_LINEAGE,
) -> DataFrame:
    """Stage the customers changed after version ``since`` and return the staged rows."""
    return _change_extract(CUSTOMER, ParquetSource(spark, folder), since, lineage)


def product_change_extract(
    spark: SparkSession,
    folder: str,
    since: int = LAST_SYNC_VERSION,
    lineage: Lineage = COLUMN_LINEAGE,
) -> DataFrame:
    """Stage the products changed after version ``since`` and return the staged rows."""
    return _change_extract(PRODUCT, ParquetSource(spark, folder), since, lineage)


def customer_incremental_load(
    spark: SparkSession, folder: str, since: int = LAST_SYNC_VERSION
) -> DataFrame:
    """Load the changes after version ``since`` and return the customer history."""
    return _incremental_load(CUSTOMER, ParquetSource(spark, folder), since)


def product_incremental_load(
    spark: SparkSession, folder: str, since: int = LAST_SYNC_VERSION
) -> DataFrame:
    """Load the changes after version ``since`` and return the product history."""
    return _incremental_load(PRODUCT, ParquetSource(spark, folder), since)


def product_load_restart(
    spark: SparkSession, folder: str, since: int = LAST_SYNC_VERSION
) -> DataFrame:
    """Simulate failure recovery by starting one load four times, and summarize it per product.

    The first attempt stops after staging, the second stops between the history merge and the run
    log write, the third completes, and the fourth reruns the completed load. Each attempt reopens
    the warehouse, so it sees only persisted state.
    """
    source = ParquetSource(spark, folder)
    run_id = "drill"
    warehouse_path = warehouse_with_histories(
        source, PRODUCT, version=since
    ).folder.path

    loads.stage_changes(PRODUCT, source, Warehouse(spark, warehouse_path), run_id)
    load, staged = loads.stage_changes(
        PRODUCT, source, Warehouse(spark, warehouse_path), run_id
    )
    load.merge(staged)
    loads.incremental_load(PRODUCT, source, Warehouse(spark, warehouse_path), run_id)
    warehouse = Warehouse(spark, warehouse_path)
    loads.incremental_load(PRODUCT, source, warehouse, run_id)

    baseline_run, *later_runs = warehouse.log.runs(PRODUCT.job)
    log_entry_count = sum(run.run_id == run_id for run in later_runs)
    return (
        warehouse.history(PRODUCT)
        .groupBy("product_id")
        .agg(
            count("*").alias("version_count"),
            count_if(CURRENT_FLAG).alias("current_count"),
            count_if(col(SURROGATE_KEY) > baseline_run.last_key).alias(
                "versions_added"
            ),
            F.max(EFFECTIVE_DATE).alias("latest_effective_date"),
            lit(log_entry_count).cast("long").alias("run_log_entries"),
        )
    )


def staged_product_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the backlog of staged change files in run order and return the product history."""
    source = ParquetSource(spark, folder)
    warehouse = warehouse_with_histories(source, PRODUCT)
    merge_backlog(PRODUCT, source.path(PRODUCT.extract_table.name), warehouse)
    return nullify_open_end(warehouse.history(PRODUCT))


def conform_staged_extract(
    spark: SparkSession,
    folder: str,
    mapping: Mapping[str, str] | None = None,
    truncate: bool = True,
) -> DataFrame:
    """Load the staged product files into the staging table, reporting any truncation."""
    table = PRODUCT.extract_table
    staged = read_staged(spark, ParquetSource(spark, folder).path(table.name), table)
    return load_staging_table(
        staged, table, scratch_folder(spark, "staging"), mapping, truncate
    )


def customer_full_resync(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Reconcile the customer history with the source by full comparison and return it."""
    return _full_resync(CUSTOMER, ParquetSource(spark, folder), now)


def product_full_resync(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Reconcile the product history with the source by full comparison and return it."""
    return _full_resync(PRODUCT, ParquetSource(spark, folder), now)


def customer_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return a column-level diff of source customers against their current warehouse versions."""
    before = get_current_versions(read_history(spark, folder, CUSTOMER), CUSTOMER.key)
    after = ParquetSource(spark, folder).read(CUSTOMERS)
    columns = [field.name for field in CUSTOMER_FIELDS if field.name != CUSTOMER.key]
    return compare_snapshots(before, after, [CUSTOMER.key], columns).drop("new_values")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension and register it as the session view ``dim_customer``."""
    return register_view(CUSTOMER, read_history(spark, folder, CUSTOMER))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension and register it as the session view ``dim_product``."""
    return register_view(PRODUCT, read_history(spark, folder, PRODUCT))


def dim_customer_custom_rules(
    spark: SparkSession,
    folder: str,
    rules: Mapping[str, ScdType] = ANALYST_RULES,
    at: datetime = BASE_INSTANT,
) -> DataFrame:
    """Apply custom SCD rules to selected customer columns. ``FIXED`` columns are as of ``at``."""
    versions = apply_scd_rules(
        read_history(spark, folder, CUSTOMER), CUSTOMER.key, rules, at
    )
    return versions.select(SURROGATE_KEY, CUSTOMER.key, *rules, EFFECTIVE_DATE)


def product_version_lookup(
    spark: SparkSession, folder: str, conditions: Sequence[Column] | None = None
) -> DataFrame:
    """Return the sorted product versions matching ``conditions`` (default: Garden and on sale)."""
    if conditions is None:
        conditions = [
            matches_code("product_category", "Garden"),
            isnull("sell_end_date"),
        ]
    return find_versions(
        PRODUCT, read_history(spark, folder, PRODUCT), *conditions
    ).select(
        SURROGATE_KEY,
        "product_id",
        "product_model",
        "product_subcategory",
        "list_price",
        EFFECTIVE_DATE,
        EXPIRATION_DATE,
        CURRENT_FLAG,
    )
