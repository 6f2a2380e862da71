"""Predefined jobs for the tables in a trading firm's landing zone.

Each job takes a SparkSession and the directory containing ``<table>.parquet``, and returns a DataFrame.
Many have a plain SQL equivalent in the ``sql`` directory, which the tests use as a reference.
"""
