"""Plans for the JSON Lines order export."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs.exports import backfill_orders, reload_orders
from loadbay.operators.orders import (
    FILE_KEYS,
    TABLE_COLUMNS,
    alias_fields,
    parse_file_lines,
    render,
    to_table_rows,
    filter_valid,
)
from loadbay.reports import orders as reports
from loadbay.sinks.tables import Table
from loadbay.sinks.text import write_shards
from loadbay.sources.snapshot import Snapshot
from loadbay.sources.text import read_lines


def _read_order_export(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("order_export_lines")


def job_orders_file(spark: SparkSession, folder: str) -> DataFrame:
    """Fully reload the order table from the export and return its rows."""
    snapshot = Snapshot(spark, folder)
    return reload_orders(
        spark, snapshot.restore_text("order_export_lines"), snapshot.restore_orders()
    ).read()


def backfill_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the order table with missing rows from the export and return the inserted rows."""
    snapshot = Snapshot(spark, folder)
    return backfill_orders(
        spark, snapshot.restore_text("order_export_lines"), snapshot.restore_orders()
    )


def reload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Preview which orders a full reload would add, remove or change."""
    return reports.reload_diff(
        Snapshot(spark, folder).scan("order_details"), _read_order_export(spark, folder)
    )


def parse_orders_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each export line, returning either a typed order with defaults applied or an error."""
    parsed_df = parse_file_lines(_read_order_export(spark, folder))
    return parsed_df.select(
        "line_no",
        parsed_df["error"].isNull().alias("ok"),
        *alias_fields(FILE_KEYS),
        "error"
    )


def project_order_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's valid orders with the table's column names, preserving numeric types."""
    return filter_valid(parse_file_lines(_read_order_export(spark, folder))).select(
        *alias_fields(TABLE_COLUMNS)
    )


def conform_string_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's valid orders exactly as the all-string order table would store them."""
    return to_table_rows(parse_file_lines(_read_order_export(spark, folder)))


def render_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Render each valid order as a human-readable line."""
    return render(
        filter_valid(parse_file_lines(_read_order_export(spark, folder)))
    ).select("line_no", "rendered")


def silent_default_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often the file loader silently defaults to null or zero, by field and reason."""
    return reports.silent_defaults(_read_order_export(spark, folder))


def write_text_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export's valid lines as sharded text files and read them back."""
    output_path = Snapshot(spark, folder).scratch("clean_export")
    write_shards(
        filter_valid(parse_file_lines(_read_order_export(spark, folder))).select(
            "line_text"
        ),
        output_path,
    )
    return read_lines(spark, output_path).select("line_text")


def write_table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the order table's data and schema in one step with the export's typed orders and return its rows."""
    table = Table(spark, Snapshot(spark, folder).restore_orders())
    return table.replace(project_order_columns(spark, folder)).read()
