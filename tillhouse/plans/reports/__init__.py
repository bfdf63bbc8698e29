"""The six standard business questions and the report that combines their results."""
