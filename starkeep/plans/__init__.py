"""Jobs and reports for the sales warehouse, organized by subject area.

Each subject area's ``queries`` module runs its jobs on a folder of Parquet tables and returns the
result. The accompanying ``.sql`` files are equivalent DuckDB queries used by the tests.
"""
