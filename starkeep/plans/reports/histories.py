"""Reports built only from dimension histories: customer assignments and attribute change counts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    sequence,
    size,
    struct,
)

from starkeep.functions.clock import max_expiration_to_null
from starkeep.functions.labels import differing_fields
from starkeep.functions.money import coalesce_zero
from starkeep.model.dimension import (
    DELETED_FLAG,
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    SURROGATE_KEY,
    VERSION_ORDER,
    Dimension,
)
from starkeep.model.table import COUNT, TIMESTAMP
from starkeep.operators.history import assign_island_ids, island_aggregates
from starkeep.operators.ordered import OrderedGroups
from starkeep.operators.scd import resolve_entity_values
from starkeep.operators.timeline import Timeline


def sales_person_tenures(history: DataFrame) -> DataFrame:
    """Return each customer's contiguous periods with one salesperson, and the next salesperson."""
    tenure_keys = ["customer_id", "tenure_number"]
    versions = history.select(
        "customer_id", SURROGATE_KEY, EFFECTIVE_DATE, EXPIRATION_DATE, "sales_person"
    )
    tenures = (
        assign_island_ids(versions, "customer_id", ["sales_person"])
        .withColumn("tenure_number", col("stretch").cast("int"))
        .groupBy(*tenure_keys, "sales_person")
        .agg(*island_aggregates())
    )
    next_tenures = tenures.selectExpr(
        "customer_id",
        "tenure_number - 1 AS tenure_number",
        "sales_person AS next_sales_person",
    )
    return tenures.join(next_tenures, tenure_keys, "left").select(
        *tenure_keys,
        "sales_person",
        col(f"first.{EFFECTIVE_DATE}").alias("started_at"),
        max_expiration_to_null("ended_at").alias("ended_at"),
        "version_count",
        "next_sales_person",
    )


def monthly_customer_base(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count customers per country and salesperson at the start of each month in a date range.

    ``since_deleted`` is the number of those customers that have since been deleted.
    """
    group_columns = ["main_office_country_region", "sales_person"]
    months = sequence(
        lit(start_date.replace(day=1)), lit(end_date), expr("INTERVAL 1 MONTH")
    )
    customer_months = (
        resolve_entity_values(history, "customer_id", {})
        .withColumn("snapshot_date", explode(months))
        .withColumn("midnight", col("snapshot_date").cast(TIMESTAMP))
    )
    timeline = Timeline.of(
        history, "customer_id", {name: name for name in (SURROGATE_KEY, *group_columns)}
    )
    return (
        timeline.attach(customer_months, "midnight")
        .where(isnotnull(SURROGATE_KEY))
        .groupBy("snapshot_date", *group_columns)
        .agg(
            count("*").alias("customer_count"),
            count_if(DELETED_FLAG).alias("since_deleted"),
        )
    )


def column_change_counts(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Count how often each attribute changes between versions, and how often it changes alone."""
    columns = dimension.attributes
    version_diffs = (
        OrderedGroups.of(history, dimension.key, VERSION_ORDER)
        .with_previous("previous", columns)
        .rows.where("previous IS NOT NULL")
        .withColumn("version", struct(*columns))
        .select(
            dimension.key,
            differing_fields("previous", "version", columns).alias("names"),
        )
    )
    counts = (
        version_diffs.select(
            dimension.key, "names", explode_outer("names").alias("column_name")
        )
        .groupBy("column_name")
        .agg(
            count("*").alias("change_count"),
            count_distinct(dimension.key).alias("entity_count"),
            count_if(size("names") == 1).alias("sole_change_count"),
        )
    )
    column_names_df = history.sparkSession.tvf.explode(lit(columns)).toDF("column_name")
    return column_names_df.join(counts, "column_name", "left").select(
        "column_name",
        *(coalesce_zero(name, COUNT).alias(name) for name in counts.columns[1:]),
    )
