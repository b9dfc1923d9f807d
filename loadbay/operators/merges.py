"""Compare and merge multisets of order rows. The order table has no primary key, so rows are compared by count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.numbers import to_double
from loadbay.operators.frames import join_summary, repeat_rows
from loadbay.operators.orders import TABLE_COLUMNS


def compare_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row as ``old_rows`` and ``new_rows``. Nulls compare equal."""
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    return combined.groupBy(*new.columns).agg(
        F.count_if(~F.col("is_new")).alias("old_rows"),
        F.count_if("is_new").alias("new_rows"),
    )


def find_missing_rows(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the rows of ``expected`` that are missing from ``stored``, counting duplicates (multiset difference)."""
    counts = compare_row_counts(stored, expected).where("new_rows > old_rows")
    return repeat_rows(
        counts.select(*expected.columns, F.expr("new_rows - old_rows AS lacking")),
        "lacking",
    )


def get_latest_versions(orders: DataFrame) -> DataFrame:
    """Return each order's records from its most recently published message, breaking ties by highest message id."""
    latest_message_id = F.max(F.struct("publish_time", "message_id"))["message_id"]
    latest_messages = orders.groupBy("order_id").agg(
        latest_message_id.alias("message_id")
    )
    return orders.join(latest_messages, ["order_id", "message_id"], "left_semi")


def replace_orders(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by ``Order_ID``, replacing all stored rows of each updated order. Updates must have a non-null id."""
    unchanged = join_summary(
        stored, updates.select("Order_ID").distinct(), ["Order_ID"], "left_anti"
    )
    return unchanged.unionByName(updates, allowMissingColumns=True)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record the number of occurrences in ``copies``.

    Numbers are compared by value, so ``1275`` from a message duplicates ``1275.0`` from a file. The representation
    that sorts first is kept. Existing ``copies`` counts from earlier runs are included in the total.
    """
    numeric_columns = ("Amount", "Profit", "Quantity")
    text_columns = [name for name in TABLE_COLUMNS if name not in numeric_columns]
    weight = F.coalesce("copies", F.lit(1)) if "copies" in df.columns else F.lit(1)
    # A normalised number cannot collide with a non-numeric string, and adding zero converts -0.0 to 0.0.
    numeric_keys = [
        F.coalesce((to_double(F.col(name)) + 0.0).cast("string"), name).alias(
            f"{name}_value"
        )
        for name in numeric_columns
    ]
    grouped = df.groupBy(*text_columns, *numeric_keys).agg(
        F.min(F.struct(*numeric_columns)).alias("first"), F.sum(weight).alias("copies")
    )
    return grouped.select(*text_columns, "first.*", "copies").select(
        *TABLE_COLUMNS, "copies"
    )
