"""Shared utilities for DataFrames, scratch tables and threading."""
