"""Warehouse storage: a folder of tables and the run log that tracks their committed data."""

from starkeep.warehouse.run_log import Run, RunKind, RunLog
from starkeep.warehouse.tables import SetAside, Warehouse

__all__ = ["Run", "RunKind", "RunLog", "SetAside", "Warehouse"]
