"""Detect orders that arrive on both subscriptions within an hour and would therefore be loaded twice.

A stream-stream join would pair every packed message for an order with every text message for it, which is
quadratic for a hot key such as a placeholder ID. Instead, order events are stored and matches are counted with a
sweep-line algorithm over event time.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadbay.functions.numbers import floor_divide
from loadbay.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE
from loadbay.operators.frames import cached, join_summary, spread
from loadbay.operators.messages import union_feeds, extract_message_orders
from loadbay.sinks.tables import KeyedTable
from loadbay.sources.messages import packed_messages, text_messages
from loadbay.streaming.history import PARTITION_INTERVAL, EventHistory
from loadbay.streaming.runner import start, get_feed_state_folder

MATCH_WINDOW = MICROS_PER_HOUR
_TIME_BUCKET_SIZE = MICROS_PER_MINUTE // 6
_ORDER_EVENT_SCHEMA = "feed string, message_id bigint, order_id string, at bigint"
_MATCH_SCHEMA = "packed_message_id bigint, order_id string, matches bigint, first_match_at timestamp"


def count_matches(order_events: DataFrame) -> DataFrame:
    """For each packed event, return the count and earliest time of its order's text events within ``MATCH_WINDOW``.

    Each text event enters the match window and later exits it, so the match count at any time is a running sum, and
    the earliest match is the next to exit. Both are computed within short time buckets and then combined across
    buckets, so no single task sorts all the events of one order.
    """
    event_template = "named_struct('moment', {}, 'change', {}, 'leaving', {})"
    enter_expr = event_template.format(f"at - {MATCH_WINDOW}", 1, "NULL")
    exit_expr = event_template.format(f"at + {MATCH_WINDOW}", -1, "at")
    probe_expr = event_template.format("at", 0, "NULL")
    sweep_events = order_events.selectExpr(
        "order_id",
        "message_id",
        f"inline(if(feed = 'text', array({enter_expr}, {exit_expr}), array({probe_expr})))",
    ).withColumn("slot", floor_divide(F.col("moment"), _TIME_BUCKET_SIZE))

    def preceding_rows(window: WindowSpec, *order_by: Column | str) -> WindowSpec:
        return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)

    order_window = Window.partitionBy("order_id")
    bucket_window = Window.partitionBy("order_id", "slot")
    cross_bucket_aggregates = (
        sweep_events.groupBy("order_id", "slot")
        .agg(F.sum("change").alias("change"), F.min("leaving").alias("leaving"))
        .select(
            "order_id",
            "slot",
            F.sum("change")
            .over(preceding_rows(order_window, "slot"))
            .alias("from_earlier_slots"),
            F.min("leaving")
            .over(preceding_rows(order_window, F.desc("slot")))
            .alias("leaving_in_later_slots"),
        )
    )
    # Timestamp ties sort entries first and exits last, which makes both bounds of the match window inclusive.
    probes = sweep_events.withColumns(
        {
            "from_own_slot": F.sum("change").over(
                preceding_rows(bucket_window, "moment", F.desc("change"))
            ),
            "leaving_in_own_slot": F.min("leaving").over(
                preceding_rows(bucket_window, F.desc("moment"), "change")
            ),
        }
    ).where("change = 0")
    return (
        probes.join(cross_bucket_aggregates, ["order_id", "slot"])
        .selectExpr(
            "message_id AS packed_message_id",
            "order_id",
            "coalesce(from_earlier_slots, 0) + coalesce(from_own_slot, 0) AS matches",
            "timestamp_micros(least(leaving_in_own_slot, leaving_in_later_slots)) AS first_match_at",
        )
        .where("matches > 0")
    )


def _get_max_match_counts(counts: DataFrame) -> DataFrame:
    """Return the highest match count per packed message and order. Counts never decrease, so it is the current one."""
    return counts.groupBy("packed_message_id", "order_id").agg(
        F.max("matches").alias("matches"),
        F.min("first_match_at").alias("first_match_at"),
    )


def get_cross_feed_match_table(spark: SparkSession, table: str) -> KeyedTable:
    """Return the live table with one row per packed message and order that has a match."""
    return KeyedTable(spark, table, _get_max_match_counts)


def read_nearby_events(history: EventHistory, new_events: DataFrame) -> DataFrame:
    """Read the stored events needed to update match counts for ``new_events``, scanning only nearby partitions.

    A new event affects its order's counts within one match window, and those depend on events up to one window further.
    """
    window_index = floor_divide(F.col("at"), MATCH_WINDOW)
    join_keys = new_events.select(
        "order_id",
        F.explode(F.sequence(window_index - 2, window_index + 2)).alias("stretch"),
    ).distinct()
    periods = (
        join_keys.select(
            floor_divide(F.col("stretch") * MATCH_WINDOW, PARTITION_INTERVAL)
        )
        .distinct()
        .collect()
    )
    nearby_events = history.read(period for period, in periods).withColumn(
        "stretch", window_index
    )
    return join_summary(
        nearby_events, join_keys, ["order_id", "stretch"], "left_semi"
    ).distinct()


def track_cross_feed_matches(
    spark: SparkSession,
    text_source: str,
    packed_source: str,
    table: str,
    *,
    trigger: str = "1 minute",
) -> StreamingQuery:
    """Record packed messages whose orders also appear on the text feed within an hour, regardless of arrival order."""
    state_folder = get_feed_state_folder(
        spark, table, "matches", text_source, packed_source
    )
    history = EventHistory(spark, f"{state_folder}/history", _ORDER_EVENT_SCHEMA)
    target = get_cross_feed_match_table(spark, table)

    def commit(messages: DataFrame, load_id: str) -> None:
        orders = extract_message_orders(spread(messages))
        order_events = orders.selectExpr(
            "feed", "message_id", "order_id", "unix_micros(publish_time) AS at"
        )
        with cached(order_events.distinct()) as new_events:
            if history.add(new_events):
                target.upsert(
                    count_matches(read_nearby_events(history, new_events)), load_id
                )

    deliveries = union_feeds(
        text_messages(spark, text_source), packed_messages(spark, packed_source)
    )
    # Events are deduplicated on read, so redeliveries have no effect and message IDs need not be kept in state.
    messages = deliveries.drop("sent_at", "publisher", "attributes")
    return start(
        messages,
        commit,
        target.table.create(StructType.fromDDL(_MATCH_SCHEMA)),
        state_folder,
        trigger,
    )
