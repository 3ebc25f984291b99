"""Warehouse-wide jobs: source snapshots, the initial bootstrap and the daily sync."""
