"""Warehouse layer: two staging tables, the star schema, and their load logic."""
