"""Sinks for reports and result tables, with safe overwrites on rerun."""
