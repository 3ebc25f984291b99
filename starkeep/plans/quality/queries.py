"""Entry points for running data quality checks on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starkeep.model.source import CUSTOMERS
from starkeep.operators.sets import union_with_label
from starkeep.plans.defaults import LAST_SYNC_VERSION
from starkeep.plans.dimensions import DIMENSIONS, PRODUCT
from starkeep.plans.quality import audits
from starkeep.plans.quality.duplicates import group_duplicate_customers
from starkeep.plans.quality.links import find_removed_links
from starkeep.plans.workspace import read_history
from starkeep.sources.readers import ParquetSource


def staged_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report not-null, length and operation code violations in the staged product changes."""
    staged = ParquetSource(spark, folder).read(PRODUCT.extract_table)
    return audits.find_staged_violations(staged, PRODUCT)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys, distinguishing redelivered rows from conflicting ones."""
    source = ParquetSource(spark, folder)
    histories = [source.read(dimension.history_table) for dimension in DIMENSIONS]
    return audits.repeated_keys(source, source.read(PRODUCT.extract_table), *histories)


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report source foreign keys that have no matching parent row."""
    return audits.find_orphaned_keys(ParquetSource(spark, folder))


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report overlaps, gaps, inverted intervals and incorrect current flags in both histories."""
    findings = {
        dim.name: audits.audit_history(read_history(spark, folder, dim), dim.key)
        for dim in DIMENSIONS
    }
    return union_with_label("dimension_name", findings)


def unlogged_source_changes(
    spark: SparkSession, folder: str, since: int = LAST_SYNC_VERSION
) -> DataFrame:
    """Report customers and products that changed in the source without a change log entry."""
    source = ParquetSource(spark, folder)
    findings = {
        dim.name: audits.find_unlogged_changes(
            dim, source, source.read(dim.history_table), since
        )
        for dim in DIMENSIONS
    }
    return union_with_label("dimension_name", findings)


def removed_link_changes(
    spark: SparkSession, folder: str, since: int = LAST_SYNC_VERSION
) -> DataFrame:
    """Report customers and products whose main office or English description was removed."""
    return find_removed_links(ParquetSource(spark, folder), since)


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer records that are transitively linked by a shared email or phone number."""
    return group_duplicate_customers(ParquetSource(spark, folder).read(CUSTOMERS))
