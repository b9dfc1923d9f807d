"""Live tables over the message feeds: totals, error rates, current orders and publisher sessions.

Each ``track_*`` function starts a stream that upserts into a keyed table, and the function after it opens that
table. No watermark is set, so late messages are always counted at their event time.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadbay.functions.payloads import payload_size
from loadbay.functions.times import (
    MICROS_PER_MINUTE,
    is_late,
    periods_since_epoch,
    utc_hour,
)
from loadbay.operators.messages import (
    deduplicate_messages,
    message_lines,
    extract_message_orders,
)
from loadbay.operators.orders import NUMBER_FIELDS, parse_message_lines
from loadbay.sinks.tables import KeyedTable
from loadbay.sources.messages import packed_messages, text_messages
from loadbay.streaming.runner import MESSAGE_INTERVAL, start, get_feed_state_folder

SESSION_GAP = 30 * MICROS_PER_MINUTE
ALERT_MIN_LINES, ALERT_ONE_IN = 20, 5


def latest_revisions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest row for each key. Compacted rows have no revision and are treated as the oldest."""
    value_columns = [name for name in rows.columns if name not in (*keys, "revision")]
    latest = F.max_by(F.struct(*value_columns), F.coalesce("revision", F.lit("")))
    return rows.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def _start_aggregate_upsert(
    aggregates: DataFrame, target: KeyedTable, state_folder: str, trigger: str
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation. Load IDs sort in batch order, so they serve as revisions."""
    target.table.create(aggregates.schema.toNullable().add("revision", "string"))

    def commit(updates: DataFrame, load_id: str) -> None:
        target.upsert(updates.withColumn("revision", F.lit(load_id)), load_id)

    return start(
        aggregates, commit, target.table, state_folder, trigger, output_mode="update"
    )


def track_category_totals(
    spark: SparkSession, source: str, table: str, *, trigger: str = MESSAGE_INTERVAL
) -> StreamingQuery:
    """Maintain hourly order totals per category by ``sent_at``, falling back to ``publish_time``."""
    orders = extract_message_orders(
        deduplicate_messages(
            text_messages(spark, source).drop("publisher", "attributes")
        )
    )
    totals = orders.groupBy(
        utc_hour(F.coalesce("sent_at", "publish_time")).alias("hour_start"), "category"
    ).agg(
        F.count("*").alias("lines"),
        *(F.sum(name).alias(name) for name in NUMBER_FIELDS),
        F.count_if(is_late("sent_at", "publish_time")).alias("late_lines"),
    )
    state_folder = get_feed_state_folder(spark, table, "totals", source)
    return _start_aggregate_upsert(
        totals, category_totals(spark, table), state_folder, trigger
    )


def category_totals(spark: SparkSession, table: str) -> KeyedTable:
    """Return the live table with one row per hour and category."""
    return KeyedTable(
        spark, table, partial(latest_revisions, keys=["hour_start", "category"])
    )


def track_error_rate(
    spark: SparkSession, source: str, table: str, *, trigger: str = MESSAGE_INTERVAL
) -> StreamingQuery:
    """Track the invalid line rate per one-hour sliding window, alerting above 20% if it has at least 20 lines."""
    parsed_lines = parse_message_lines(message_lines(text_messages(spark, source)))
    windowed_rates = (
        parsed_lines.groupBy(F.window("publish_time", "60 minutes", "15 minutes"))
        .agg(F.count("*").alias("lines"), F.count("error").alias("invalid_lines"))
        .selectExpr(
            "window.start AS window_start",
            "lines",
            "invalid_lines",
            "invalid_lines / lines AS error_rate",
            f"lines >= {ALERT_MIN_LINES} AND invalid_lines * {ALERT_ONE_IN} > lines AS alert",
        )
    )
    state_folder = get_feed_state_folder(spark, table, "error-rate", source)
    return _start_aggregate_upsert(
        windowed_rates, error_rates(spark, table), state_folder, trigger
    )


def error_rates(spark: SparkSession, table: str) -> KeyedTable:
    """Return the live table with one row per window. Windows slide every 15 minutes."""
    return KeyedTable(spark, table, partial(latest_revisions, keys=["window_start"]))


def merge_versions(versions: DataFrame) -> DataFrame:
    """Return each order's latest version and total ``versions`` count. The result is independent of merge order."""
    version = F.struct("publish_time", "message_id", "lines", "amount", "profit")
    merged = versions.groupBy("order_id").agg(
        F.sum("versions").alias("versions"), F.max(version).alias("current")
    )
    return merged.select("order_id", "versions", "current.*").select(*versions.columns)


def track_current_orders(
    spark: SparkSession, source: str, table: str, *, trigger: str = MESSAGE_INTERVAL
) -> StreamingQuery:
    """Maintain the latest version of each order from a stream of order updates."""
    schema = StructType.fromDDL(
        "order_id string, versions bigint, message_id bigint, publish_time timestamp, "
        "lines bigint, amount bigint, profit bigint"
    )
    target = current_orders(spark, table)

    def commit(messages: DataFrame, load_id: str) -> None:
        versions = (
            extract_message_orders(messages)
            .groupBy("order_id", "message_id", "publish_time")
            .agg(
                F.count("*").alias("lines"),
                F.sum("amount").alias("amount"),
                F.sum("profit").alias("profit"),
            )
            .withColumn("versions", F.lit(1))
        )
        target.upsert(merge_versions(versions), load_id)

    messages = deduplicate_messages(
        text_messages(spark, source).select("message_id", "publish_time", "body")
    )
    state_folder = get_feed_state_folder(spark, table, "current", source)
    return start(messages, commit, target.table.create(schema), state_folder, trigger)


def current_orders(spark: SparkSession, table: str) -> KeyedTable:
    """Return the live table with one row per order."""
    return KeyedTable(spark, table, merge_versions)


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each publisher's partial sessions that overlap or are at most ``SESSION_GAP`` apart.

    Partial sessions that start in the same ``SESSION_GAP``-sized time bucket always belong to one session, so they
    are pre-aggregated. This limits the window function to 48 rows per publisher per day, regardless of volume.
    """
    agg_exprs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
    publisher_window = Window.partitionBy("publisher").orderBy("session_start")
    previous_end = F.max("session_end").over(
        publisher_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.groupBy(
            "publisher", periods_since_epoch("session_start", SESSION_GAP).alias("slot")
        )
        .agg(*agg_exprs)
        .withColumn(
            "follows_gap",
            F.unix_micros("session_start") - F.unix_micros(previous_end) > SESSION_GAP,
        )
        .withColumn("session", F.count_if("follows_gap").over(publisher_window))
        .groupBy("publisher", "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def track_sessions(
    spark: SparkSession, source: str, table: str, *, trigger: str = MESSAGE_INTERVAL
) -> StreamingQuery:
    """Sessionize each publisher's activity on the compressed feed. A late message may merge two sessions."""
    messages = packed_messages(spark, source).where("publisher IS NOT NULL")
    message_sizes = messages.select(
        "message_id",
        "publisher",
        "publish_time",
        payload_size("payload").alias("payload_bytes"),
    )
    partial_sessions = deduplicate_messages(message_sizes).selectExpr(
        "publisher",
        "publish_time AS session_start",
        "publish_time AS session_end",
        "1L AS messages",
        "payload_bytes",
    )
    target = publisher_sessions(spark, table)

    def commit(batch: DataFrame, load_id: str) -> None:
        target.upsert(merge_sessions(batch), load_id)

    target.table.create(partial_sessions.schema.toNullable())
    state_folder = get_feed_state_folder(spark, table, "sessions", source)
    return start(partial_sessions, commit, target.table, state_folder, trigger)


def publisher_sessions(spark: SparkSession, table: str) -> KeyedTable:
    """Return the live table with one row per session, including open sessions."""
    return KeyedTable(spark, table, merge_sessions)
