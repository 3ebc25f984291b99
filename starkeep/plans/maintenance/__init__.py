"""Bulk changes to the source and history tables.

Each function returns the updated tables without modifying its inputs. Pass the results to
``Publication.publish`` to commit a multi-table change atomically.
"""
