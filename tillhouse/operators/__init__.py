"""Reusable DataFrame transformations, independent of storage locations and jobs."""
