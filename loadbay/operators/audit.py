"""Audit trail for the message loaders, recording every input line and output row in a table instead of a log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.numbers import total
from loadbay.functions.times import utc_day
from loadbay.operators.messages import is_first_delivery_row

AUDIT_SCHEMA = (
    StructType()
    .add("stage", "string")
    .add("message_id", "long")
    .add("publish_time", "timestamp")
    .add("line_no", "integer")
    .add("content", "string")
)


def build_line_audit_entries(lines: DataFrame) -> DataFrame:
    """Build an audit entry for each raw line. A delivery with no lines gets one entry with a null line number."""
    return lines.selectExpr(
        "'line' AS stage",
        "message_id",
        "publish_time",
        "line_no",
        "line_text AS content",
    )


def build_row_audit_entries(df: DataFrame, origin: str) -> DataFrame:
    """Build a JSON audit entry per row. The ``origin`` struct holds its message id, publish time and line number."""
    row = F.struct(*(f"`{name}`" for name in df.columns if name != origin))
    return df.select(
        F.lit("row").alias("stage"), f"{origin}.*", F.to_json(row).alias("content")
    )


def daily_counts(trail: DataFrame) -> DataFrame:
    """Aggregate received, loaded and rejected counts by UTC publish date."""
    is_line_entry = F.col("stage") == "line"
    return (
        trail.groupBy(utc_day("publish_time").alias("publish_day"))
        .agg(
            F.count_if(is_line_entry & is_first_delivery_row()).alias("deliveries"),
            F.count_if(is_line_entry & F.isnotnull("line_no")).alias("lines"),
            total(F.when(is_line_entry, F.octet_length("content"))).alias("line_bytes"),
            F.count_if(~is_line_entry).alias("rows_loaded"),
        )
        .withColumn("lines_rejected", F.col("lines") - F.col("rows_loaded"))
    )
