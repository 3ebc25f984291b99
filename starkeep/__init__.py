"""Keep a sales star schema in sync with an operational database using PySpark."""

__version__ = "0.1.0"
