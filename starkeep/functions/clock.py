"""Helpers for timezone-naive (wall-clock) timestamps.

All timestamps are stored as ``timestamp_ntz``. Several Spark features (``date_trunc``,
``timestampdiff``, Python ``datetime`` literals) convert such values via the session or system
time zone, shifting any that fall in a daylight-saving gap. These expressions avoid that.
"""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    expr,
    hour,
    lit,
    make_dt_interval,
    nullif,
    trunc,
)

WAREHOUSE_ZONE = "America/New_York"

# Sentinels for an unknown effective date and for the expiration date of a current version.
MIN_EFFECTIVE_DATE = datetime(1900, 1, 1)
MAX_EXPIRATION_DATE = datetime(9999, 12, 31)

EPOCH = datetime(1970, 1, 1)


def timestamp_literal_sql(value: datetime) -> str:
    """Format a naive datetime as a ``TIMESTAMP_NTZ`` SQL literal."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {value}")
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def timestamp_literal(value: datetime) -> Column:
    """Return a naive datetime as a ``timestamp_ntz`` literal column."""
    return expr(timestamp_literal_sql(value))


def local_now(zone: str = WAREHOUSE_ZONE) -> datetime:
    """Return the current naive time in ``zone``. Jobs call this once and reuse the value."""
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def utc_to_local(timestamp: Column | str, zone: str = WAREHOUSE_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), timestamp)


def add_days(timestamp: Column, days: int) -> Column:
    """Add ``days`` to a timestamp, preserving the time of day."""
    return timestamp + make_dt_interval(lit(days))


def truncate_to_day(timestamp_col: str) -> Column:
    """Truncate a timestamp to its date."""
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of the month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def epoch_micros(timestamp_col: str) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    return expr(
        f"(`{timestamp_col}` - TIMESTAMP_NTZ '{EPOCH}') div INTERVAL '0.000001' SECOND"
    )


def max_expiration_to_null(timestamp: Column | str) -> Column:
    """Replace the expiration sentinel with null; many clients cannot represent the year 9999."""
    return nullif(timestamp, timestamp_literal(MAX_EXPIRATION_DATE))
