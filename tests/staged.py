"""Helpers for building staged product changes, where run ``n`` takes place on day ``n``."""

from datetime import datetime

from starkeep.functions.clock import MAX_EXPIRATION_DATE

VERSION_COLUMNS = (
    "color",
    "row_effective_date",
    "row_expiration_date",
    "row_current_flag",
)


def _day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def make_change_row(
    run_number: int, operation: str, color: str | None = None, key: int = 1
) -> dict:
    return {
        "ct_current_version": run_number,
        "extraction_time": _day(run_number),
        "ct_key": key,
        "ct_operation": operation,
        "ct_insertion_time": _day(run_number) if operation == "I" else None,
        "ct_last_mod_time": _day(run_number),
        "color": color,
    }


def version(color: str, effective_run: int, expiration_run: int | None = None) -> tuple:
    """Return VERSION_COLUMNS values for an SCD Type 2 row, current unless ``expiration_run`` is set."""
    return (
        color,
        _day(effective_run),
        _day(expiration_run) if expiration_run else MAX_EXPIRATION_DATE,
        expiration_run is None,
    )
