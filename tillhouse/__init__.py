"""Tillhouse: a retail sales warehouse on Apache Spark, from raw point-of-sale data to reports."""

__version__ = "0.1.0"
