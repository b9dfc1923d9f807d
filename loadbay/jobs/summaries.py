"""Jobs that store compact summaries, so queries can be answered without rescanning the orders."""

from pyspark.sql import DataFrame

from loadbay.operators.messages import union_feeds, extract_message_orders
from loadbay.reports.sketches import (
    build_daily_order_sketches,
    build_order_id_bloom_filter,
)
from loadbay.sinks.tables import Table


def sketch_daily_orders(text: DataFrame, packed: DataFrame, table: str) -> Table:
    """Append one mergeable sketch per day for the orders from both feeds. Reprocessing a message is safe."""
    orders = extract_message_orders(
        union_feeds(text, packed).select("publish_time", "payload")
    )
    return Table(text.sparkSession, table).append(build_daily_order_sketches(orders))


def sketch_order_ids(orders: DataFrame, table: str) -> Table:
    """Store a Bloom filter of the IDs in the order table."""
    return Table(orders.sparkSession, table).replace(
        build_order_id_bloom_filter(orders)
    )
