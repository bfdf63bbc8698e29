"""Deterministic samples of the raw tables, and estimates derived from them."""
