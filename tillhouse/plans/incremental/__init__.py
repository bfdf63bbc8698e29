"""Incremental jobs that apply deliveries to stored tables without a full rebuild.

Each job works on the tables under one folder, runs an initial load from the extract if they don't exist,
and applies only pending deliveries. Jobs are therefore idempotent and can be interrupted and rerun
at any point. Deliveries must arrive atomically and in delivery number order, and must not change
afterwards.
"""
