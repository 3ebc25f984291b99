"""Evaluate the ML models on held-out data or against brute-force results."""

import shutil
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from starkeep.functions.clock import timestamp_literal
from starkeep.model import source as tables
from starkeep.plans.dimensions import PRODUCT
from starkeep.plans.learning import late_shipments
from starkeep.plans.learning import queries as learning
from starkeep.plans.learning.demand import forecast_weekly_demand
from starkeep.plans.learning.recommendations import PRIOR_WEIGHT, recommend
from starkeep.plans.learning.segments import (
    MEASURES,
    customer_segments,
    reseed_empty_clusters,
)
from starkeep.plans.sales.orders import get_shipped_lines, get_shipped_orders
from starkeep.sources.readers import ParquetSource
from starkeep.statements import load_duckdb_sql
from tests.awkward import write_table
from tests.duck import assert_matches_sql, sql_rows
from tests.rows import make_df, values


def exclude_column(column: str, sql: str) -> str:
    return f"SELECT * EXCLUDE ({column}) FROM ({sql})"


def log_loss(rows) -> float:
    return -np.mean(
        [
            np.log(probability if is_late else 1 - probability)
            for _, is_late, probability in rows
        ]
    )


def test_late_shipment_model_beats_shipping_method_baseline(spark, sample_folder):
    baseline_sql = load_duckdb_sql("late_shipment_baseline")
    scored_df = learning.late_shipment_model(spark, sample_folder)
    labels_sql = exclude_column("late_probability", baseline_sql)
    assert_matches_sql(scored_df.drop("late_probability"), sample_folder, labels_sql)
    assert log_loss(scored_df.collect()) < log_loss(
        sql_rows(sample_folder, baseline_sql)
    )


def test_ship_dates_of_scored_orders_do_not_leak_into_scores(
    spark, awkward_folder, tmp_path
):
    shutil.copytree(awkward_folder, tmp_path, dirs_exist_ok=True)
    headers = pq.read_table(tmp_path / "order_header.parquet").to_pylist()
    for header in headers:
        if header["ship_date"] and header["order_date"] >= datetime(2024, 7, 1):
            header["ship_date"] = datetime(2030, 1, 1)
    write_table(tmp_path, tables.ORDER_HEADERS, headers)
    scores_before, scores_after = (
        values(
            learning.late_shipment_model(spark, folder),
            "sales_order_id",
            "late_probability",
        )
        for folder in (awkward_folder, str(tmp_path))
    )
    assert scores_before and np.allclose(scores_before, scores_after, rtol=0, atol=1e-9)


def test_open_orders_are_scored_with_empty_training_set(shop):
    shop.add_order(9, 1, [], ship_to_address_id=None)
    features_df = late_shipments.build_order_features(
        get_shipped_orders(shop.source()), shop.source()
    )
    model = late_shipments.fit(features_df.where("is_late IS NOT NULL"))
    assert (
        values(late_shipments.score(model, features_df), "late_probability")
        == [(0.5,)] * 5
    )


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, folder):
    segments_df = learning.customer_segments(spark, folder)
    assert_matches_sql(
        segments_df.drop("segment"), folder, load_duckdb_sql("customer_measures")
    )

    rows = np.array(values(segments_df, *MEASURES, "segment"), dtype=float)
    log_features = np.log1p(rows[:, :3].clip(0))
    labels = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_identical_customers_share_one_segment(shop):
    assert values(customer_segments(shop.source(), 5), "segment") == [(0,)] * 4
    shop.rows[tables.ORDER_HEADERS].clear()
    assert customer_segments(shop.source(), 5).isEmpty()


def test_empty_cluster_is_reseeded_from_farthest_point(spark):
    points_df = make_df(
        spark, "point array<double>", [([x],) for x in (0.0, 1.0, 2.0, 9.0, 20.0)]
    )
    assert reseed_empty_clusters(points_df, [[1.0], [1.0], [99.0]], 3) == [
        [1.0],
        [20.0],
        [9.0],
    ]


def test_forecast_error_is_comparable_to_recent_mean_baseline(spark, sample_folder):
    baseline_sql = load_duckdb_sql("weekly_demand_baseline")
    forecast_df = learning.weekly_demand_forecast(spark, sample_folder)
    actuals_sql = exclude_column("forecast_units", baseline_sql)
    assert_matches_sql(forecast_df.drop("forecast_units"), sample_folder, actuals_sql)

    def total_absolute_error(rows) -> float:
        return sum(abs(actual - predicted) for *_, actual, predicted in rows)

    assert total_absolute_error(forecast_df.collect()) <= 1.1 * total_absolute_error(
        sql_rows(sample_folder, baseline_sql)
    )


def test_forecast_has_no_lookahead_bias(spark, awkward_folder):
    source = ParquetSource(spark, awkward_folder)
    past_orders_df = source.read(tables.ORDER_HEADERS).where(
        "date(order_date) < DATE '2024-09-02'"
    )
    with_future_df, without_future_df = (
        forecast_weekly_demand(
            order_source, source.read(PRODUCT.history_table), date(2024, 9, 2), 8
        )
        for order_source in (
            source,
            source.replacing({tables.ORDER_HEADERS: past_orders_df}),
        )
    )
    forecasts = np.array(values(with_future_df, "forecast_units"))
    assert forecasts.min() >= 0
    assert np.allclose(forecasts, values(without_future_df, "forecast_units"))


def test_recommendations_match_brute_force_top_k(spark, awkward_folder, monkeypatch):
    monkeypatch.setattr(
        "starkeep.plans.learning.recommendations.POSITIONS_PER_BLOCK", 2
    )
    source = ParquetSource(spark, awkward_folder)
    discontinued_date = when(col("product_id") < 6, col("sell_start_date"))
    products_df = source.read(tables.PRODUCTS).withColumns(
        {"sell_end_date": discontinued_date, "discontinued_date": discontinued_date}
    )
    deleted_product_line_df = make_df(
        spark, "customer_id long, product_id long", [(-1, -1)]
    )
    lines_df = get_shipped_lines(source, "customer_id").unionByName(
        deleted_product_line_df, allowMissingColumns=True
    )
    category_by_product = dict(values(products_df, "product_id", "product_category_id"))
    purchases_by_customer = defaultdict(set)
    for customer_id, product_id in values(lines_df, "customer_id", "product_id"):
        purchases_by_customer[customer_id] |= {product_id} & category_by_product.keys()
    buyer_counts = Counter(
        product_id
        for purchased in purchases_by_customer.values()
        for product_id in purchased
    )
    category_counts = Counter(
        category_by_product[product_id] for product_id in buyer_counts.elements()
    )

    def compute_expected_score(purchased: set, product_id: int) -> float:
        category_total = category_counts[category_by_product[product_id]]
        customer_count = sum(
            category_by_product[other_id] == category_by_product[product_id]
            for other_id in purchased
        )
        category_probability = (
            customer_count + PRIOR_WEIGHT * category_total / buyer_counts.total()
        ) / (len(purchased) + PRIOR_WEIGHT)
        return category_probability * buyer_counts[product_id] / category_total

    actual_scores = defaultdict(list)
    for customer_id, _, product_id, score in values(
        recommend(lines_df, products_df, 3)
    ):
        assert product_id >= 6 and product_id not in purchases_by_customer[customer_id]
        assert score == pytest.approx(
            compute_expected_score(purchases_by_customer[customer_id], product_id)
        )
        actual_scores[customer_id].append(score)
    for customer_id, purchased in purchases_by_customer.items():
        expected_scores = [
            compute_expected_score(purchased, product_id)
            for product_id in buyer_counts.keys() - purchased
            if product_id >= 6
        ]
        assert actual_scores[customer_id] == pytest.approx(
            sorted(expected_scores, reverse=True)[:3]
        )


def test_recommendations_include_only_active_products_and_respect_count(
    spark, small_folder
):
    products_df = ParquetSource(spark, small_folder).read(tables.PRODUCTS)
    recommendations_df = learning.product_recommendations(spark, small_folder, count=2)
    joined_df = recommendations_df.join(products_df, "product_id")
    distinct_rows = set(
        values(joined_df, "recommendation_rank", "sell_end_date", "discontinued_date")
    )
    assert distinct_rows == {(1, None, None), (2, None, None)}


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample_folder):
    source = ParquetSource(spark, sample_folder)
    lines_df = get_shipped_lines(source, "customer_id", "order_date")
    is_training = col("order_date") < timestamp_literal(datetime(2024, 7, 1))

    def count_hits(prior_weight: float) -> int:
        recommendations_df = recommend(
            lines_df.where(is_training), source.read(tables.PRODUCTS), 10, prior_weight
        )
        return recommendations_df.join(
            lines_df.where(~is_training), ["customer_id", "product_id"], "semi"
        ).count()

    assert count_hits(PRIOR_WEIGHT) > count_hits(prior_weight=1e9)
