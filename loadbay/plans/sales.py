"""Plans for the sales export."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs.exports import extract_sales
from loadbay.operators.sales import parse_sale_lines, recover_quoted_lines
from loadbay.reports.sales import bought_together, daily_revenue, top_products
from loadbay.sources.snapshot import Snapshot
from loadbay.sources.text import read_lines

_SALE_COLUMNS = ("product", "quantity", "unit_price", "total", "sold_at")


def _read_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("sales_csv_lines")


def job_sales_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract product, line total and timestamp from the sales export to text files and read them back."""
    snapshot = Snapshot(spark, folder)
    extract_sales(
        spark, snapshot.restore_text("sales_csv_lines"), snapshot.scratch("extract")
    )
    return spark.read.text(snapshot.scratch("extract")).toDF("line")


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sales export from text files, one row per line, including headers and blank lines."""
    return read_lines(
        spark, Snapshot(spark, folder).restore_text("sales_csv_lines")
    ).select("line_text")


def sales_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each export line, returning either its typed fields and total or an error."""
    parsed_df = parse_sale_lines(_read_sales_export(spark, folder))
    return parsed_df.selectExpr(
        "line_no", "error IS NULL AS ok", *_SALE_COLUMNS, "error"
    )


def recover_quoted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the sales that are rejected only because they use CSV quoting."""
    return recover_quoted_lines(_read_sales_export(spark, folder)).select(
        "line_no", *_SALE_COLUMNS
    )


def sales_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units sold and revenue by product and day."""
    return daily_revenue(_read_sales_export(spark, folder))


def sales_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten products by revenue, with their revenue share."""
    return top_products(_read_sales_export(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least two sales, with their lift."""
    return bought_together(_read_sales_export(spark, folder))
