"""Declarative data quality rules, applied as projections over profiling metrics."""
