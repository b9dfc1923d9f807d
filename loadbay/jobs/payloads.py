"""Jobs that write compressed payloads from text columns, message backlogs and order exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.compression import (
    validate_publishable,
    compare_with_originals,
    compress,
    encode_order_messages,
    recompress,
    recover_nested_gzip,
)
from loadbay.operators.dead_letters import ATTRIBUTES_TYPE, dead_letters
from loadbay.operators.frames import compute_dataframe_digest
from loadbay.operators.messages import deduplicate_messages
from loadbay.operators.orders import FIELDS, parse_file_lines
from loadbay.sinks.destination import (
    MAX_EXCERPT_CHARS,
    Destination,
    InvalidRecordError,
    Quarantine,
    get_companion_table_name,
    commit_all,
    sorted_out,
)
from loadbay.sinks.tables import Table


def compress_column(
    rows: DataFrame, column: str, table: str, *, codec: str | None = None
) -> Table:
    """Write a table with a text column replaced by its payload, using the given codec or the most compact one."""
    return Table(rows.sparkSession, table).replace(
        compress(rows, column, codec).drop(column)
    )


def compress_and_verify(
    messages: DataFrame, table: str, *, errors: str | None = None
) -> Table:
    """Compress text messages and commit them only if every staged payload decodes to its original body.

    On any mismatch, no messages are published: the mismatched rows go to the error table with an excerpt of their
    body, and the job fails. Returns the verification results table, ``<table>_verdicts``.
    """
    spark = messages.sparkSession
    originals = deduplicate_messages(messages)
    envelope_columns = [name for name in messages.columns if name != "body"]
    staged_load = Table(spark, table).stage_replace(
        compress(originals, "body").select(*envelope_columns, "payload")
    )
    results = Table(spark, get_companion_table_name(table, "verdicts")).replace(
        compare_with_originals(originals, staged_load.read())
    )

    mismatched_ids = results.read().where("NOT ok").select("message_id")
    if not mismatched_ids.isEmpty():
        failures = originals.join(mismatched_ids, "message_id").withColumns(
            {
                "line_text": F.substring("body", 1, MAX_EXCERPT_CHARS),
                "error": F.lit("stored payload differs"),
            }
        )
        quarantine = Quarantine(
            spark, errors or get_companion_table_name(table, "errors")
        )
        commit_all(quarantine.stage(dead_letters(failures)))
        raise InvalidRecordError(
            f"stored payloads differ from their bodies; see {quarantine.table.location.path}"
        )
    staged_load.commit()
    return results


def recompress_backlog(messages: DataFrame, table: str) -> Table:
    """Deduplicate a backlog and losslessly recompress each message with its most compact codec."""
    return Table(messages.sparkSession, table).replace(
        recompress(deduplicate_messages(messages))
    )


def rescue_payloads(
    messages: DataFrame, table: str, *, errors: str | None = None
) -> Table:
    """Recover messages that were gzipped without a codec tag or compressed twice, and report unrecoverable ones."""
    recovered = deduplicate_messages(recover_nested_gzip(messages))
    validated = recovered.withColumn(
        "row", F.struct("message_id", "layers", "inner_codec", "body")
    )
    return Destination(messages.sparkSession, table, errors).load(
        validated, replace=True
    )


def publish_orders(
    lines: DataFrame,
    table: str,
    *,
    publisher: str = "backfill",
    errors: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Encode the numbered lines of an order export as compressed messages, for a backfill through the stream.

    The messages are appended to ``table``, which the packed message loader can use as its source. Exports are
    identified by a digest of their orders, so republishing one is idempotent. A new export gets message IDs above all
    existing ones. Do not publish exports concurrently. Returns the export's messages.
    """
    destination = Destination(lines.sparkSession, table, errors, strict)
    validated = validate_publishable(parse_file_lines(lines)).withColumn(
        "row", F.struct("line_no", *FIELDS)
    )
    with sorted_out(validated, destination.table.location) as (valid_rows, failures):
        orders = valid_rows.read()
        message_table = destination.table
        last_id = (
            message_table.read().agg(F.max("message_id")).first()[0]
            if message_table.exists()
            else None
        )
        envelope_columns = {
            "message_id": F.col("first_line_no")
            - orders.agg(F.min("line_no")).scalar()
            + (last_id or 0)
            + 1,
            "publish_time": F.current_timestamp(),
            "sent_at": F.current_timestamp(),
            "publisher": F.lit(publisher),
            "attributes": F.array().cast(ATTRIBUTES_TYPE),
        }
        load_name = f"export-{compute_dataframe_digest(orders)}"
        messages = encode_order_messages(orders).withColumns(envelope_columns)
        commit_all(
            destination.quarantine.stage(failures),
            message_table.stage_append(messages, load_name),
        )
    return message_table.read(load_name)
