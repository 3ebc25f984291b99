"""Demand models per subcategory: discount response and weekly forecast."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    ln,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from starkeep.functions.clock import truncate_to_day
from starkeep.functions.money import coalesce_zero
from starkeep.model.table import COUNT
from starkeep.plans.dimensions.product import CATEGORY_COLUMNS, with_categories
from starkeep.plans.sales.orders import get_shipped_lines
from starkeep.sources.readers import Source

# Exponential decay factor: the weight of a week relative to the following week.
WEEKLY_DECAY = 0.85

# Minimum assumed series length, so that one large first order does not dominate the forecast.
MIN_SERIES_WEEKS = 8


def fit_discount_response(source: Source, product_history: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log order line quantity on discount per subcategory.

    The fit is null if the discount is constant, and ``r_squared`` is also null if the quantity is
    constant. Both checks compare min and max, since a computed variance is rarely exactly 0.
    """
    x = col("unit_price_discount").cast("double")
    y = ln("order_qty")
    x_varies = F.min("unit_price_discount") < F.max("unit_price_discount")
    y_varies = F.min("order_qty") < F.max("order_qty")
    return (
        with_categories(
            get_shipped_lines(source).where("order_qty > 0"), product_history
        )
        .groupBy(*CATEGORY_COLUMNS)
        .agg(
            count("*").alias("line_count"),
            when(x_varies, regr_intercept(y, x)).alias("intercept"),
            when(x_varies, regr_slope(y, x)).alias("slope"),
            when(x_varies & y_varies, regr_r2(y, x)).alias("r_squared"),
        )
    )


def forecast_weekly_demand(
    source: Source, product_history: DataFrame, start: date, weeks: int
) -> DataFrame:
    """Return forecast and actual weekly units per subcategory from ``start`` onwards.

    The forecast is the exponentially smoothed level of all weeks before ``start``. Computing it as
    a weighted sum avoids a sort and the need to gap-fill weeks without sales.
    """
    week = col("week")
    weighted_sum = F.sum(
        when(week < 0, col("units") * F.pow(lit(WEEKLY_DECAY), -week - 1))
    )
    series_weeks = greatest(-F.min(week), lit(MIN_SERIES_WEEKS))
    total_weight = (1 - F.pow(lit(WEEKLY_DECAY), series_weeks)) / (1 - WEEKLY_DECAY)
    actuals = [
        coalesce_zero(F.sum(when(week == n, col("units"))), COUNT) for n in range(weeks)
    ]
    week_offset = floor(datediff(truncate_to_day("order_date"), lit(start)) / 7)
    return (
        with_categories(get_shipped_lines(source, "order_date"), product_history)
        .groupBy(*CATEGORY_COLUMNS, week_offset.alias("week"))
        .agg(F.sum("order_qty").alias("units"))
        .groupBy(*CATEGORY_COLUMNS)
        .agg(
            (weighted_sum / total_weight).alias("level"),
            array(*actuals).alias("actuals"),
        )
        .where("level IS NOT NULL")
        .select("*", posexplode("actuals").alias("ahead", "actual_units"))
        .select(
            *CATEGORY_COLUMNS,
            date_add(lit(start), col("ahead") * 7).alias("week_start"),
            "actual_units",
            greatest("level", lit(0.0)).alias("forecast_units"),
        )
    )
