"""Test that the physical plans scale to large, skewed inputs."""

import re
import shutil

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, localtimestamp, rand, when

from starkeep.model import source as tables
from starkeep.model.sales import STAGED_LINES, WORK_LIST
from starkeep.operators.grouping import (
    drop_copies,
    latest_per_key,
    aggregate_by_key,
    with_children,
    without_keys,
)
from starkeep.operators.timeline import Timeline
from starkeep.plans.changes.queries import net_changes
from starkeep.plans.dimensions import DIMENSIONS, PRODUCT
from starkeep.plans.dimensions import queries as dimensions
from starkeep.plans.dimensions.loads import initial_load
from starkeep.plans.reports import queries as reports
from starkeep.plans.sales import queries as sales
from starkeep.plans.sales.loads import load_sales
from starkeep.plans.sales.orders import ORDER_ID, get_shipped_lines
from starkeep.plans.sales.reconciliation import find_orphaned_fact_keys
from starkeep.session import changed_settings
from starkeep.sources.readers import ParquetSource
from starkeep.sources.staging import StagingArea

# Disable automatic broadcast joins and treat partitions of a few kilobytes as skewed. As in a
# default session, AQE does not split a skewed join if that would require an extra shuffle.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    with changed_settings(spark, LARGE_DATA_CONF):
        yield explain


@pytest.mark.parametrize(
    "query",
    [
        dimensions.dim_customer,
        dimensions.product_entity,
        net_changes,
        reports.gross_margin_by_month,
        reports.monthly_customer_snapshot,
        reports.sales_person_tenures,
        sales.revenue_by_category_and_sales_person,
        sales.sales_load_reconciliation,
    ],
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_python_udf(
    spark, small_folder, plan_of, query
):
    forbidden_operators = "Broadcast|CartesianProduct|SinglePartition|Python|Pandas"
    assert not re.findall(forbidden_operators, plan_of(query(spark, small_folder)))


@pytest.mark.parametrize(
    "join",
    [
        lambda df: df.join(aggregate_by_key(df, ["key"], count("*")), "key"),
        lambda df: df.join(
            latest_per_key(df, ["key"], ["id"]).toDF("last", "key"), "key"
        ),
        lambda df: df.join(drop_copies(df, ["key"]).toDF("any", "key"), "key"),
        lambda df: df.join(
            without_keys(df.selectExpr("id AS key"), df.where("key = 1"), ["key"]),
            "key",
        ),
        lambda df: with_children(df.selectExpr("id AS key"), df, ["key"]),
    ],
    ids=["summarize", "latest_per_key", "drop_copies", "without_keys", "with_children"],
)
def test_join_on_hot_key_uses_skew_join(spark, plan_of, join):
    skewed_df = spark.range(40_000, numPartitions=8).withColumn(
        "key", expr("id * (id & 1)")
    )
    joined_df = join(skewed_df)
    joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


def test_point_in_time_join_on_hot_product_uses_skew_join(
    spark, sample_folder, plan_of
):
    source = ParquetSource(spark, sample_folder)
    history_df = source.read(PRODUCT.history_table)
    skewed_product_id = when(rand(1) < 0.5, history_df.first().product_id).otherwise(
        col("product_id")
    )
    lines_df = (
        source.read(tables.ORDER_LINES)
        .repartition(8)
        .withColumn("product_id", skewed_product_id)
    )
    timeline = Timeline.of(history_df, "product_id", {"product_sk": "surrogate_key"})
    joined_df = timeline.attach(lines_df.withColumn("at", localtimestamp()), "at")
    joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


def test_business_key_filter_is_pushed_down_to_every_dimension_scan(
    spark, small_folder, plan_of
):
    plan = plan_of(
        dimensions.dim_customer(spark, small_folder).where("customer_id = 7")
    )
    assert plan.count("FileScan") == plan.count("EqualTo(customer_id,7)") == 2


def test_version_range_is_pushed_down_to_change_log_scan(spark, small_folder, plan_of):
    plan = plan_of(net_changes(spark, small_folder, since=5, until=9))
    assert "GreaterThan(change_version,5), LessThanOrEqual(change_version,9)" in plan


def test_unused_columns_are_pruned(spark, small_folder, plan_of):
    assert "password" not in plan_of(dimensions.customer_entity(spark, small_folder))
    revenue_plan = plan_of(
        sales.revenue_by_category_and_sales_person(spark, small_folder)
    )
    assert (
        "EqualTo(order_status,5)" in revenue_plan
        and "order_comment" not in revenue_plan
    )


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, small_folder, plan_of
):
    plan = plan_of(reports.top_products_per_subcategory(spark, small_folder))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.fixture(scope="module")
def hot_folder(sample_folder, tmp_path_factory) -> str:
    """Copy the sample tables, skewed so one product and one order each have half of the lines."""
    folder = tmp_path_factory.mktemp("hot") / "tables"
    shutil.copytree(
        sample_folder, folder, ignore=shutil.ignore_patterns("order_detail.*")
    )
    folder.chmod(0o755)
    lines = pq.read_table(f"{sample_folder}/order_detail.parquet")
    headers = pq.read_table(f"{sample_folder}/order_header.parquet")
    shipped_orders = headers.filter(pc.field("order_status") == 5)
    row_indices = np.arange(len(lines))
    for bit, (column_name, key_table) in enumerate(
        (("product_id", lines), (ORDER_ID, shipped_orders))
    ):
        skewed_column = pc.if_else(
            row_indices >> bit & 1 == 1, key_table[column_name][0], lines[column_name]
        )
        lines = lines.set_column(
            lines.schema.get_field_index(column_name), column_name, skewed_column
        )
    pq.write_to_dataset(
        lines,
        folder / "order_detail.parquet",
        max_rows_per_file=3000,
        row_group_size=3000,
    )
    return str(folder)


def _get_order_product_pairs(spark, folder: str) -> DataFrame:
    return (
        get_shipped_lines(ParquetSource(spark, folder))
        .select(ORDER_ID, "product_id")
        .distinct()
    )


def _find_dangling_fact_keys(spark, folder: str) -> DataFrame:
    source = ParquetSource(spark, folder)
    fact_exprs = (
        "product_id AS product_sk",
        "product_id AS customer_sk",
        "line_total AS line_total_due",
    )
    histories = {
        dimension: source.read(dimension.history_table) for dimension in DIMENSIONS
    }
    facts_df = source.read(tables.ORDER_LINES).selectExpr(ORDER_ID, *fact_exprs)
    return find_orphaned_fact_keys(facts_df, histories)


@pytest.mark.parametrize(
    ("query", "key", "joins"),
    [
        (reports.gross_margin_by_month, "product_id", 1),
        (reports.revenue_at_constant_prices, "product_id", 2),
        (sales.revenue_by_category_and_sales_person, "product_id", 1),
        (sales.revenue_by_category_and_sales_person, ORDER_ID, 1),
        (sales.allocation_residue_audit, ORDER_ID, 1),
        (sales.sales_load_reconciliation, ORDER_ID, 1),
        (_get_order_product_pairs, ORDER_ID, 1),
        (_find_dangling_fact_keys, "surrogate_key", 1),
    ],
)
def test_reports_use_skew_join_on_hot_key(
    spark, hot_folder, plan_of, query, key, joins
):
    result_df = query(spark, hot_folder)
    result_df.toArrow()
    assert (
        len(re.findall(rf"Join\(skew=true\) \[[^]]*{key}", plan_of(result_df))) >= joins
    )


def test_revenue_report_scans_each_order_table_once(spark, small_folder, plan_of):
    plan = plan_of(sales.revenue_by_category_and_sales_person(spark, small_folder))
    assert plan.count("order_detail.parquet") == plan.count("order_header.parquet") == 1


def test_incremental_sales_load_pushes_order_id_range_to_fact_and_line_scans(
    spark, small_folder, warehouse, plan_of, monkeypatch
):
    source = ParquetSource(spark, small_folder)
    original_stage = StagingArea.stage
    plans = {}
    for dimension in DIMENSIONS:
        initial_load(dimension, source, warehouse, "first")
    headers_df = source.read(tables.ORDER_HEADERS)
    (late_order_id,) = get_shipped_lines(source).agg(F.min(ORDER_ID)).first()

    def load_orders(condition: str, run_id: str) -> None:
        filtered_source = source.replacing(
            {tables.ORDER_HEADERS: headers_df.where(condition)}
        )
        load_sales(filtered_source, warehouse, run_id)

    def capture_plan_and_stage(staging_area, df, table, run_id):
        plans[table.name] = plan_of(df)
        return original_stage(staging_area, df, table, run_id)

    load_orders(f"{ORDER_ID} > {late_order_id}", "first")
    monkeypatch.setattr(StagingArea, "stage", capture_plan_and_stage)
    load_orders(f"{ORDER_ID} <= {late_order_id}", "late")
    pushdown_pattern = (
        rf".*PushedFilters.*GreaterThanOrEqual\({ORDER_ID},{late_order_id}\)"
    )
    assert re.search(f"fact_sales{pushdown_pattern}", plans[WORK_LIST.name])
    assert re.search(
        f"order_detail.parquet{pushdown_pattern}", plans[STAGED_LINES.name]
    )
