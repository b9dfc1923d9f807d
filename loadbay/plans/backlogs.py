"""Plans for the stored backlogs of both subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs.summaries import sketch_daily_orders
from loadbay.jobs.upkeep import unify_feeds
from loadbay.learning.volume import backtest_volume
from loadbay.operators.messages import message_lines
from loadbay.operators.orders import MESSAGE_KEYS, alias_fields, parse_message_lines
from loadbay.reports import feeds, sketches
from loadbay.sources.bucket import (
    ARCHIVE_PATTERN,
    INBOX_PATTERN,
    split_stored_file_lines,
)
from loadbay.sources.snapshot import Snapshot


def _read_text_messages(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("text_messages")


def _read_packed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("packed_messages")


def split_message_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split the text messages into one row per line."""
    return message_lines(
        Snapshot(spark, folder).scan("text_messages").select("message_id", "body")
    )


def parse_orders_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each text message line using the strict format, returning a typed order or an error."""
    parsed_df = parse_message_lines(
        message_lines(_read_text_messages(spark, folder))
    ).withColumn("ok", F.isnull("error"))
    return parsed_df.select(
        "message_id", "line_no", "ok", *alias_fields(MESSAGE_KEYS), "error"
    )


def json_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift: the JSON keys and value types that publishers send, and when each was first seen."""
    return feeds.field_drift(Snapshot(spark, folder).scan("text_messages"))


def silent_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the fractional parts, overflow bits and trailing text that the message loader silently drops."""
    return feeds.silent_losses(_read_text_messages(spark, folder))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw an unbiased sample of twenty lines per publisher for inspection."""
    return feeds.sample_lines(Snapshot(spark, folder).scan("text_messages"))


def publisher_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise all deliveries in the compressed feed by publisher."""
    return feeds.publisher_scorecard(_read_packed_messages(spark, folder))


def unify_order_dialects(spark: SparkSession, folder: str) -> DataFrame:
    """Build one typed order table from the inbox and both subscriptions, regardless of each line's format."""
    snapshot = Snapshot(spark, folder)
    text_df = snapshot.scan("text_messages")
    packed_df = snapshot.scan("packed_messages")
    return unify_feeds(
        split_stored_file_lines(snapshot.files(INBOX_PATTERN)),
        text_df,
        packed_df,
        snapshot.scratch("orders"),
    ).read()


def reconcile_files_and_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile orders in the inbox and archive files against orders in the text messages."""
    snapshot = Snapshot(spark, folder)
    return feeds.reconcile_feeds(
        snapshot.files(INBOX_PATTERN, ARCHIVE_PATTERN), snapshot.scan("text_messages")
    )


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches of the orders in both feeds and use them to estimate daily and weekly distinct counts."""
    sketch_table = sketch_daily_orders(
        _read_text_messages(spark, folder),
        _read_packed_messages(spark, folder),
        Snapshot(spark, folder).scratch("days"),
    )
    return sketches.distinct_orders(sketch_table.read())


def forecast_message_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last week's hourly volume from the preceding weeks and return it alongside the actuals."""
    snapshot = Snapshot(spark, folder)
    return backtest_volume(
        snapshot.scan("text_messages"),
        snapshot.scan("packed_messages"),
        snapshot.scratch("model"),
    )
