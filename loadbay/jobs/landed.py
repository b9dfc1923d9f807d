"""Jobs that load landed messages from the binary subscription, partitioned by UTC publish date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from loadbay.operators.merges import find_missing_rows
from loadbay.operators.messages import deduplicate_messages, message_lines
from loadbay.operators.orders import parse_message_lines, with_table_row
from loadbay.session import generate_unique_name
from loadbay.sinks.destination import Destination, commit_all, sorted_out
from loadbay.sinks.tables import Table
from loadbay.sources.messages import PACKED_MESSAGE_SCHEMA


def read_landed_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """Read the deliveries committed by the landing stream. Filter on ``publish_day`` for partition pruning."""
    schema = StructType(
        [*PACKED_MESSAGE_SCHEMA, StructField("publish_day", DateType())]
    )
    return spark.read.schema(schema).parquet(store)


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each line of the deliveries with its ``error``, or its table ``row`` with publish date and message ID."""
    lines = message_lines(deliveries.drop("sent_at", "publisher"))
    return with_table_row(
        parse_message_lines(lines), origin=("publish_day", "message_id", "line_no")
    )


def replay_day(
    spark: SparkSession, store: str, day: str, table: str, *, errors: str | None = None
) -> Table:
    """Deduplicate and reload one day of landed messages, overwriting that day's rows.

    This backfills gaps from an outage without duplicating rows already loaded. Only failures missing from the error
    table are appended to it. Replaying a day with no messages is a no-op.
    """
    destination = Destination(spark, table, errors)
    publish_day = F.lit(date.fromisoformat(day))
    deliveries = read_landed_deliveries(spark, store).where(
        F.col("publish_day") == publish_day
    )
    if deliveries.isEmpty():
        return destination.table
    load_name = generate_unique_name("replay")
    overwrite_keys = spark.range(1).select(publish_day.alias("publish_day"))
    day_filter = F.col("timestamp").between(
        f"{day}T00:00:00Z", f"{day}T23:59:59.999999Z"
    )
    existing_errors = destination.quarantine.create().read().where(day_filter)
    with sorted_out(
        validate_deliveries(deduplicate_messages(deliveries)),
        destination.table.location,
    ) as (valid_rows, failures):
        staged_errors = destination.quarantine.stage(
            find_missing_rows(existing_errors, failures), load_name
        )
        commit_all(
            staged_errors,
            destination.table.create(valid_rows.schema.toNullable()).stage_overwrite(
                overwrite_keys, valid_rows, load_name
            ),
        )
    return destination.table
