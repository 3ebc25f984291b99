"""Tests that approximate reports stay within their stated error bounds of the exact results."""

from math import ceil, floor

from starkeep.plans.reports import queries as reports
from starkeep.plans.reports.estimates import find_heavy_hitter_products
from starkeep.statements import load_duckdb_sql
from tests.duck import sql_rows


def test_distinct_buyers_are_within_tolerance_for_monthly_and_merged_sketches(
    spark, folder
):
    exact = {
        (category, period): (buyers, lines)
        for category, period, buyers, lines in sql_rows(
            folder, load_duckdb_sql("distinct_buyers")
        )
    }
    estimated = reports.approx_distinct_buyers(spark, folder).collect()
    assert len(estimated) == len(exact)
    for category, period, buyers, lines in estimated:
        exact_buyers, exact_lines = exact[category, period]
        assert lines == exact_lines
        assert abs(buyers - exact_buyers) <= max(2, 0.03 * exact_buyers)


def test_delay_quantiles_are_within_half_percent_rank_error(spark, folder):
    exact = {
        tuple(row[:2]): row[2:]
        for row in sql_rows(folder, load_duckdb_sql("shipping_delays"))
    }
    estimated = reports.approx_shipping_delay_quantiles(spark, folder).collect()
    assert len(estimated) == len(exact)
    for method, year, order_count, late_count, *quantiles in estimated:
        exact_late_count, delays = exact[method, year]
        assert (order_count, late_count) == (len(delays), exact_late_count)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(floor((probability - 0.005) * order_count), 1)
            max_rank = min(ceil((probability + 0.005) * order_count), order_count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def assert_heavy_hitters_match(estimated_df, exact_counts: dict[int, int]):
    total = sum(exact_counts.values())
    reported = {row.product_id: row for row in estimated_df.collect()}
    assert {
        product_id for product_id, n in exact_counts.items() if n >= 0.002 * total
    } <= set(reported)
    for product_id, row in reported.items():
        assert exact_counts[product_id] >= 0.001 * total
        assert abs(row.estimated_lines - exact_counts[product_id]) <= 0.001 * total
        assert row.total_lines == total


def test_finds_all_heavy_hitter_products(spark, folder):
    exact_counts = dict(
        sql_rows(folder, "SELECT product_id, count(*) FROM order_detail GROUP BY 1")
    )
    assert_heavy_hitters_match(
        reports.approx_heavy_products(spark, folder), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    """Ten products are exactly at the threshold and ten just below half of it; the rest sell once."""
    product_id_expr = """CASE WHEN id % 500 < 10 THEN -1 - id % 500
                      WHEN id % 1001 < 10 THEN -100 - id % 1001 ELSE id END"""
    lines_df = spark.range(400_000, numPartitions=5).selectExpr(
        f"{product_id_expr} AS product_id"
    )
    counts = lines_df.groupBy("product_id").count().toArrow().to_pydict()
    assert_heavy_hitters_match(
        find_heavy_hitter_products(lines_df, 0.002),
        dict(zip(*counts.values(), strict=True)),
    )
