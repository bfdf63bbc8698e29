"""Data quality checks for the raw tables and the warehouse built from them."""
