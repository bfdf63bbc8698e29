"""Warehouse jobs and queries, organized by subject area.

Functions that take `(spark, location)` are end-to-end queries over the raw tables at `location`.
The other functions take DataFrames or opened tables, so that other jobs can reuse them.
"""
