"""Jobs that validate or convert individual cells and values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablevet.functions.formats import quoted
from tablevet.functions.text import with_normalized_keys
from tablevet.operators import cleaning
from tablevet.plans.profile import build_value_counts
from tablevet.queries import inputs
from tablevet.queries.inputs import SETTINGS
from tablevet.sinks.publication import TableOutput, Publication
from tablevet.support.frames import select_columns, union_all


def mark_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with a missing value, in any representation, for each order and customer row."""
    return union_all(
        select_columns(
            cleaning.mark_missing(inputs.read_table(spark, data_dir, name), SETTINGS),
            "table_name row_seq missing_columns missing_count",
            table_name=quoted(name),
        )
        for name in ("trade_orders", "trade_customers")
    )


def classify_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and date format of each distinct non-missing value in the orders and scans."""
    tables = inputs.open_tables(spark, data_dir, ("trade_orders", "shipment_scans"))
    return select_columns(
        tables.named(build_value_counts(tables, SETTINGS).where("NOT is_missing")),
        "table_name column_name raw_value row_count value_kind date_format",
        row_count="frequency",
        value_kind="kind",
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order and scan dates as timestamps, detecting the format per cell."""
    date_columns = {
        "trade_orders": ("order_date", "required_date", "shipped_date", "payment_due"),
        "shipment_scans": ("scanned_at",),
    }
    cells = cleaning.convert_cells(
        inputs.open_columns(spark, data_dir, date_columns), SETTINGS
    )
    return select_columns(
        cells, "table_name row_seq column_name parsed_at", parsed_at="moment"
    )


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price, freight and weight as numbers, distinguishing missing values from parse failures."""
    measure_columns = {
        "order_details": ("unit_price",),
        "trade_orders": ("freight",),
        "shipment_scans": ("gross_weight",),
    }
    cells = cleaning.convert_cells(
        inputs.open_columns(spark, data_dir, measure_columns), SETTINGS
    )
    return select_columns(
        cells,
        "table_name row_seq column_name number_value parse_status",
        number_value="number",
    )


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the order and product keys of each order line for comparison."""
    lines = inputs.read_table(spark, data_dir, "order_details")
    normalized = with_normalized_keys(
        lines, SETTINGS, order_key=lines["order_id"], product_key=lines["product_id"]
    )
    return select_columns(normalized, "row_seq order_key product_key")


def flagged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all cells with a cell-level issue, as input for the cleaning stage."""
    cells = select_columns(
        inputs.build_trade_diagnosis(spark, data_dir).flagged_cells,
        "table_name row_seq column_name rule_name raw_value severity suggested_action",
    )
    publication = Publication(spark, inputs.output_dir(spark, "flagged_cells"))
    return publication.replace({"flagged_cells": TableOutput(cells)}).read(
        "flagged_cells"
    )
