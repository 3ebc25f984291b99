"""Test money functions against exact fractions, and timestamp functions across session zones."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql.functions import col

from starkeep.functions import clock
from starkeep.functions.changes import changed_column_count, column_changed
from starkeep.functions.money import allocate, line_total, line_total_due, scale_money
from starkeep.session import changed_settings
from tests.rows import make_df, values

MONEY = "decimal(19,4)"


def round_half_up(value: Fraction, scale: int) -> Decimal:
    """Round to `scale` decimal places, with ties rounded away from zero."""
    unscaled = floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def test_allocate_matches_exact_quotient_rounded_once(spark):
    rng = random.Random(1)

    def random_decimal(precision: int, scale: int) -> Decimal:
        return Decimal(
            rng.randrange(1, 10**precision) * rng.choice((1, 1, -1))
        ).scaleb(-scale)

    edge_cases = [
        ("10000", "2", "3"),
        ("0.0001", "1", "2"),
        ("-0.0001", "1", "2"),
        ("0.0001", "499999.999999", "1000000"),
        ("900000000000000", "1", "1"),
        ("123456789012.3456", "98765432109876.543219", "99999999999999.9999"),
    ]
    rows = [tuple(map(Decimal, row)) for row in edge_cases]
    rows += [
        (random_decimal(n, 4), random_decimal(n + 2, 6), random_decimal(n, 4))
        for n in [*range(2, 13)] * 99
    ]
    df = make_df(spark, f"amount {MONEY}, weight decimal(38,6), total {MONEY}", rows)
    shares_df = df.withColumn("share", allocate("amount", "weight", "total"))
    for amount, weight, total, share in shares_df.collect():
        assert share == round_half_up(
            Fraction(amount) * Fraction(weight) / Fraction(total), 4
        )


def test_allocate_returns_null_for_zero_or_null_total(spark):
    rows = [(Decimal(1), Decimal(1), total) for total in (Decimal(0), None)]
    df = make_df(spark, f"amount {MONEY}, weight decimal(38,6), total {MONEY}", rows)
    assert values(df.select(allocate("amount", "weight", "total"))) == [
        (None,),
        (None,),
    ]


def test_line_totals_round_last_and_are_zero_if_any_input_is_null(spark):
    price = Decimal("0.3333")
    discount = Decimal("0.0333")
    tax = Decimal(1)
    df = make_df(
        spark,
        f"price {MONEY}, discount {MONEY}, quantity short, tax {MONEY}",
        [
            (price, discount, 30_001, tax),
            (price, discount, 30_001, None),
            (None, discount, 1, tax),
        ],
    )
    pricing_columns = ("price", "discount", "quantity")
    expected = round_half_up(Fraction(price) * (1 - Fraction(discount)) * 30_001, 6)
    totals_df = df.select(
        line_total(*pricing_columns), line_total_due(*pricing_columns, "tax", "tax")
    )
    assert values(totals_df) == [(0, 0), (expected, 0), (expected, expected + 2)]


def test_scale_money_rounds_half_away_from_zero(spark):
    df = make_df(spark, f"price {MONEY}", [(Decimal("-0.001"),), (Decimal("0.001"),)])
    scaled_df = df.select(scale_money("price", Decimal("1.05")))
    assert values(scaled_df) == [(Decimal("-0.0011"),), (Decimal("0.0011"),)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, zone):
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    with changed_settings(spark, {"spark.sql.session.timeZone": zone}):
        row = (
            spark.range(1)
            .select(clock.timestamp_literal(new_york_dst_gap_time).alias("time"))
            .select(
                clock.truncate_to_hour("time"),
                clock.truncate_to_month("time"),
                clock.add_days(col("time"), -7),
                clock.epoch_micros("time"),
                clock.utc_to_local("time", "America/Lima"),
            )
            .first()
        )
    assert tuple(row) == (
        datetime(2024, 3, 10, 2),
        date(2024, 3, 1),
        datetime(2024, 3, 3, 2, 30, 0, 1),
        1_710_037_800_000_001,
        datetime(2024, 3, 9, 21, 30, 0, 1),
    )


def test_timestamp_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError):
        clock.timestamp_literal(datetime.now(UTC))


def test_null_change_mask_means_all_columns_changed(spark):
    masks = [(1, None), (2, []), (3, ["b", None, "z"]), (4, ["a", "a"])]
    result_df = make_df(spark, "id int, mask array<string>", masks).select(
        "id", column_changed("mask", "a"), changed_column_count("mask", ["a", "b"])
    )
    assert values(result_df) == [
        (1, True, 2),
        (2, False, 0),
        (3, False, 1),
        (4, True, 1),
    ]
