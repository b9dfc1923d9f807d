"""Plans for the order table populated by previous loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.numbers import total
from loadbay.jobs import exports, summaries, upkeep
from loadbay.learning import order_lines
from loadbay.operators.frames import with_fields
from loadbay.operators.messages import extract_message_orders
from loadbay.operators.orders import FIELDS, TABLE_COLUMNS
from loadbay.reports import orders as reports
from loadbay.reports.sketches import screen_order_ids
from loadbay.sinks.tables import Table
from loadbay.sources.snapshot import Snapshot


def conform_schema_file(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the all-string order table to a typed table defined by a schema file."""
    snapshot = Snapshot(spark, folder)
    orders_df = snapshot.table("order_details").toDF(*TABLE_COLUMNS)
    schema_file = snapshot.deploy_schema("orders_exact_money")
    return upkeep.migrate_to_schema(
        orders_df, schema_file, snapshot.scratch("typed")
    ).read()


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert orders from the text messages into the order table, keeping only the latest version of each."""
    snapshot = Snapshot(spark, folder)
    return upkeep.upsert_orders(
        snapshot.scan("text_messages"), snapshot.restore_orders()
    ).read()


def dedupe_order_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the order table to remove duplicates caused by redeliveries and overlapping feeds."""
    return (
        upkeep.dedupe_orders(spark, Snapshot(spark, folder).restore_orders())
        .read()
        .toDF(*FIELDS, "copies")
    )


def compact_order_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact an order table written by many small loads and return its rows with before and after file metrics."""
    table = Table(
        spark,
        Snapshot(spark, folder).restore_orders_piecemeal(loads=8, files_per_load=8),
    )
    files_before, bytes_before = (
        table.files().agg(F.count("*"), total("size_bytes")).first()
    )
    upkeep.compact_table(spark, table.location.path, target_bytes=128 << 20)
    metrics = {
        "files_before": files_before,
        "bytes_before": bytes_before,
        "files_after": table.files().count(),
    }
    return table.read().withColumns(
        {name: F.lit(value).cast("bigint") for name, value in metrics.items()}
    )


def export_order_table(spark: SparkSession, folder: str) -> DataFrame:
    """Export the order table as JSON Lines for a downstream system and return each line with its parsed fields."""
    snapshot = Snapshot(spark, folder)
    exports.export_orders(spark, snapshot.restore_orders(), snapshot.scratch("export"))
    schema = "orderID string, amount double, profit double, quantity int, category string, subCategory string"
    lines_df = spark.read.text(snapshot.scratch("export")).toDF("line")
    return with_fields(
        lines_df, F.from_json("line", schema, {"maxStringLen": str(2**31 - 1)})
    )


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order lines to one row per order and flag unprofitable orders."""
    return reports.order_totals(Snapshot(spark, folder).table("order_details"))


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up amount, profit and margin by sub-category and category, with a grand total."""
    return reports.category_rollup(Snapshot(spark, folder).table("order_details"))


def order_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column to help choose its data type and nullability."""
    return reports.column_profile(Snapshot(spark, folder).scan("order_details"))


def check_schema_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the stored orders against each candidate schema file and count the rows it would reject."""
    snapshot = Snapshot(spark, folder)
    return reports.evaluate_candidate_schemas(
        snapshot.scan("schema_files"), snapshot.table("order_details")
    )


def approx_already_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Store a Bloom filter of loaded order IDs and check orders from the text messages using only the filter."""
    snapshot = Snapshot(spark, folder)
    filter_table = summaries.sketch_order_ids(
        snapshot.scan("order_details"), snapshot.scratch("id_filter")
    )
    return screen_order_ids(
        extract_message_orders(snapshot.table("text_messages")), filter_table.read()
    )


def learn_missing_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each order line's sub-category to impute values left missing by lenient loads."""
    snapshot = Snapshot(spark, folder)
    return order_lines.learn_sub_category(
        snapshot.table("order_details"), snapshot.scratch("model")
    )


def learn_missing_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each order line's profit to impute missing or unparseable values."""
    snapshot = Snapshot(spark, folder)
    return order_lines.learn_profit(
        snapshot.table("order_details"), snapshot.scratch("model")
    )


def learn_unusual_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each order line by comparing its numeric values with those of similar lines."""
    snapshot = Snapshot(spark, folder)
    return order_lines.learn_unusual(
        snapshot.table("order_details"), snapshot.scratch("model")
    )
