"""Exact money arithmetic. Every result is rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide
from pyspark.sql.types import DataType

from starkeep.model.table import AMOUNT, MONEY


def _discounted_amount(price: str, discount: str, quantity: str) -> Column:
    # Price times quantity is exact, so only the final multiplication is rounded.
    return expr(f"`{price}` * `{quantity}` * (1 - `{discount}`)").cast(AMOUNT)


def line_total(price: str, discount: str, quantity: str) -> Column:
    """Return the discounted line total to six decimal places, or 0 if any input is null."""
    return coalesce_zero(_discounted_amount(price, discount, quantity), AMOUNT)


def line_total_due(
    price: str, discount: str, quantity: str, tax: str, freight: str
) -> Column:
    """Return the line total including tax and freight, or 0 if any input is null."""
    return coalesce_zero(
        _discounted_amount(price, discount, quantity) + col(tax) + col(freight), AMOUNT
    )


def allocate(amount: str, weight: str, total: str) -> Column:
    """Return ``amount * weight / total`` to four decimal places, or null if ``total`` is 0.

    Decimal division would round to six places and then to four, and that double rounding is
    wrong for quotients just below a midpoint. Instead, the quotient is truncated to half-units
    of 0.00005, which is enough to round exactly. This fits in 64-bit integers for all but very
    large orders, which fall back to slower decimal arithmetic.
    """
    half_units = f"CAST(`{amount}` * 20000 AS DECIMAL(24, 0))"
    integer_quotient = (
        f"try_multiply(try_cast(`{weight}` * 1000000 AS BIGINT), try_cast({half_units} AS BIGINT))"
        f" div try_cast(`{total}` * 1000000 AS BIGINT)"
    )
    product = f"(`{weight}` * {half_units})"
    decimal_quotient = (
        f"CAST(({product} - {product} % `{total}`) / `{total}` AS DECIMAL(24, 0))"
    )
    share = f"coalesce({integer_quotient}, {decimal_quotient}) * 0.00005"
    return expr(f"CASE WHEN `{total}` <> 0 THEN {share} END").cast(MONEY)


def scale_money(amount: str, factor: Decimal) -> Column:
    """Return ``amount * factor``, cast to the money type."""
    return (col(amount) * lit(factor)).cast(MONEY)


def coalesce_zero(value: Column | str, data_type: DataType | str) -> Column:
    """Replace null (such as an empty sum) with 0 and cast to ``data_type``."""
    return coalesce(value, lit(0)).cast(data_type)


def ratio(numerator: str, denominator: str) -> Column:
    """Return the quotient as a double, or null if the denominator is null or 0."""
    return try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
