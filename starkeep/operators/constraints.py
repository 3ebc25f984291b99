"""Data quality checks for table constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, isnull, split

from starkeep.functions.labels import matching_labels
from starkeep.model.table import Table
from starkeep.operators.conform import exceeds_max_length

# (column name, rule name) -> predicate that is true when a row violates the rule.
Rules = Mapping[tuple[str, str], Column]


def not_null_rules(table: Table, where: Column | None = None) -> Rules:
    """Build NOT NULL rules for required columns, optionally limited to rows matching ``where``."""
    return {
        (name, "required"): isnull(name) if where is None else where & isnull(name)
        for name in table.required
    }


def length_rules(table: Table) -> Rules:
    """Build maximum-length rules for the table's length-limited columns."""
    return {
        (name, "length"): too_long
        for name, too_long in exceeds_max_length(table).items()
    }


def find_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return each row once per rule it violates, adding ``column_name`` and ``rule_name``."""
    violations = matching_labels(
        {f"{rule}:{column}": predicate for (column, rule), predicate in rules.items()}
    )
    label_parts = split("_broken", ":", 2)
    return (
        df.withColumn("_broken", explode(violations))
        .withColumns({"column_name": label_parts[1], "rule_name": label_parts[0]})
        .drop("_broken")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicated non-null keys with their ``row_count`` and ``distinct_rows``.

    One distinct row indicates a redelivery; more than one indicates conflicting records.
    """
    return (
        df.dropna(subset=list(keys))
        .groupBy(df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .where("row_count > 1")
    )


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_ids: DataFrame
) -> DataFrame:
    """Return non-null foreign key values with no parent, as ``missing_id`` and ``row_count``."""
    referenced_ids = (
        child_df.where(isnotnull(foreign_key))
        .groupBy(col(foreign_key).alias("missing_id"))
        .agg(count("*").alias("row_count"))
    )
    return referenced_ids.join(parent_ids.toDF("missing_id"), "missing_id", "left_anti")
