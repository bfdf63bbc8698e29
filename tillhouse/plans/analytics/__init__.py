"""Exact analyses of stores, products, customers and baskets."""
