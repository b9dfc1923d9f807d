"""Entry points for the streaming jobs. Each drains the captured subscriptions and returns the job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs.exports import reload_orders
from loadbay.jobs.landed import read_landed_deliveries
from loadbay.operators.audit import daily_counts
from loadbay.operators.messages import message_lines
from loadbay.operators.orders import (
    parse_file_lines,
    parse_message_lines,
    to_table_rows,
)
from loadbay.session import materialize
from loadbay.sinks.destination import get_companion_table_name
from loadbay.sinks.tables import Table
from loadbay.sources.messages import text_messages
from loadbay.sources.snapshot import Snapshot
from loadbay.sources.text import read_line_stream
from loadbay.streaming import loaders, matching, monitors, silence
from loadbay.streaming.runner import DRAIN_TRIGGER, MESSAGE_INTERVAL, append_stream

# Cutover time for the schema that adds the Channel column.
CHANNEL_CUTOVER = "2024-03-25T00:00:00Z"


def job_orders_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stream of text messages into a new all-string order table."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.scratch("orders")
    loaders.load_text_messages(
        spark, snapshot.path("text_messages"), table, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return Table(spark, table).read()


def job_orders_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the stream of compressed messages and load its orders into a table defined by a schema file."""
    snapshot = Snapshot(spark, folder)
    source = snapshot.path("packed_messages")
    table = snapshot.scratch("orders")
    schema_file = snapshot.deploy_schema("orders")
    loaders.load_packed_messages(
        spark, source, table, schema_file=schema_file, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return Table(spark, table).read()


def job_orders_named_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reload a catalog table, then stream into it, and return the result of querying it by name after each step."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.restore_orders(f"{snapshot.new_database()}.orders")
    reload_orders(spark, snapshot.restore_text("order_export_lines"), table)
    reloaded = materialize(spark.sql(f"SELECT 'reload' AS seen_after, * FROM {table}"))
    source = snapshot.path("text_messages")
    loaders.load_text_messages(
        spark, source, table, audit=False, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return reloaded.union(spark.sql(f"SELECT 'stream', * FROM {table}"))


def job_all_feeds_one_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the inbox watcher and both message loaders concurrently, writing to one order table."""
    snapshot = Snapshot(spark, folder)
    sources = (
        snapshot.restore_bucket(),
        snapshot.path("text_messages"),
        snapshot.path("packed_messages"),
    )
    loaders.load_all_feeds(
        spark, *sources, snapshot.scratch("orders"), trigger=DRAIN_TRIGGER
    ).wait()
    return Table(spark, snapshot.scratch("orders")).read()


def dead_letter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the compressed stream and return the error table with every rejected payload and line."""
    snapshot = Snapshot(spark, folder)
    source = snapshot.path("packed_messages")
    table = snapshot.scratch("orders")
    loaders.load_packed_messages(
        spark, source, table, audit=False, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return Table(spark, get_companion_table_name(table, "errors")).read()


def audit_tap(spark: SparkSession, folder: str) -> DataFrame:
    """Load the text stream and return daily delivery, line and row counts from its audit trail."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.scratch("orders")
    loaders.load_text_messages(
        spark, snapshot.path("text_messages"), table, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return daily_counts(Table(spark, get_companion_table_name(table, "audit")).read())


def stream_dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the compressed stream, deduplicating messages that the broker redelivers."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.scratch("orders")
    loaders.load_each_message_once(
        spark, snapshot.path("packed_messages"), table, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return Table(spark, table).read()


def stream_schema_change(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the text loader at the cutover, then restart it on the same table with a schema that adds Channel."""
    snapshot = Snapshot(spark, folder)
    source = snapshot.scratch("subscription")
    table = snapshot.scratch("orders")
    is_before_cutover = F.col("publish_time") < F.lit(CHANNEL_CUTOVER).cast("timestamp")
    for time_filter, schema_name in (
        (is_before_cutover, "orders_integer"),
        (~is_before_cutover, "orders_with_channel"),
    ):
        snapshot.scan("text_messages").where(time_filter).write.parquet(
            source, mode="append"
        )
        options = {
            "schema_file": snapshot.deploy_schema(schema_name),
            "fill_extra": True,
            "audit": False,
        }
        loaders.load_text_messages(
            spark, source, table, **options, trigger=DRAIN_TRIGGER
        ).awaitTermination()
    return Table(spark, table).read()


def stream_binary_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the binary subscription's raw deliveries in daily partitions."""
    snapshot = Snapshot(spark, folder)
    landing_path = snapshot.scratch("landed")
    loaders.land_deliveries(
        spark, snapshot.path("packed_messages"), landing_path, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return read_landed_deliveries(spark, landing_path)


def stream_text_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the text subscription in a table, one row per delivery, with each body as well-formed UTF-8."""
    snapshot = Snapshot(spark, folder)
    deliveries = text_messages(spark, snapshot.path("text_messages"))
    append_stream(
        deliveries, snapshot.scratch("landed"), "text", DRAIN_TRIGGER
    ).awaitTermination()
    return Table(spark, snapshot.scratch("landed")).read()


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of each new file in the export folder into a raw table, without moving any files."""
    snapshot = Snapshot(spark, folder)
    lines = read_line_stream(spark, snapshot.restore_text("order_export_lines"))
    append_stream(
        lines.select("line_text"),
        snapshot.scratch("raw_lines"),
        "export",
        DRAIN_TRIGGER,
    ).awaitTermination()
    return Table(spark, snapshot.scratch("raw_lines")).read()


def stream_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the export's valid orders to the existing order table as its files arrive."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.restore_orders()
    rows = to_table_rows(
        parse_file_lines(
            read_line_stream(spark, snapshot.restore_text("order_export_lines"))
        )
    )
    append_stream(rows, table, "export", DRAIN_TRIGGER).awaitTermination()
    return Table(spark, table).read()


def stream_triggered_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the text stream's valid orders on a five-second trigger until all available data is processed."""
    snapshot = Snapshot(spark, folder)
    rows = to_table_rows(
        parse_message_lines(
            message_lines(text_messages(spark, snapshot.path("text_messages")))
        )
    )
    query = append_stream(rows, snapshot.scratch("orders"), "text", MESSAGE_INTERVAL)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return Table(spark, snapshot.scratch("orders")).read()


def stream_hourly_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly order totals per category, with late messages counted in their event-time window."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.scratch("totals")
    monitors.track_category_totals(
        spark, snapshot.path("text_messages"), table, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return monitors.category_totals(spark, table).read()


def stream_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate of invalid lines per one-hour sliding window, with alerts."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.scratch("error_rates")
    monitors.track_error_rate(
        spark, snapshot.path("text_messages"), table, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return monitors.error_rates(spark, table).read()


def stream_latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order in the text stream."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.scratch("current_orders")
    monitors.track_current_orders(
        spark, snapshot.path("text_messages"), table, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return monitors.current_orders(spark, table).read()


def stream_publisher_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's activity sessions on the compressed stream."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.scratch("sessions")
    monitors.track_sessions(
        spark, snapshot.path("packed_messages"), table, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return monitors.publisher_sessions(spark, table).read()


def stream_cross_feed_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that arrive on both subscriptions within an hour."""
    snapshot = Snapshot(spark, folder)
    sources = (snapshot.path("text_messages"), snapshot.path("packed_messages"))
    table = snapshot.scratch("matches")
    matching.track_cross_feed_matches(
        spark, *sources, table, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return matching.get_cross_feed_match_table(spark, table).read()


def stream_publisher_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods when a publisher was inactive on both subscriptions for much longer than its usual gap."""
    snapshot = Snapshot(spark, folder)
    sources = (snapshot.path("text_messages"), snapshot.path("packed_messages"))
    table = snapshot.scratch("silences")
    silence.track_silences(
        spark, *sources, table, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return silence.silence_alerts(spark, table)
