"""Approximate aggregations that merge bounded-size sketches instead of the underlying rows."""
