"""Streaming loaders that ingest subscriptions and inbox files into the order table.

Each returns its running query. A loader checkpoints to ``<table>_state``, so restarting it with the same
arguments resumes without losing or duplicating rows. Invalid records go to ``<table>_errors``, or fail the
query in ``strict`` mode.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from loadbay.functions.times import utc_day
from loadbay.jobs.inbox import Inbox, validate_order_files
from loadbay.operators.audit import (
    AUDIT_SCHEMA,
    build_line_audit_entries,
    build_row_audit_entries,
)
from loadbay.operators.frames import cached, spread
from loadbay.operators.json_objects import index_of, string_at, with_members
from loadbay.operators.messages import (
    deduplicate_messages,
    message_lines,
    drop_placeholder_lines,
)
from loadbay.operators.orders import (
    ORDER_TABLE_SCHEMA,
    TABLE_COLUMNS,
    alias_fields,
    parse_message_lines,
    with_table_row,
)
from loadbay.operators.schemas import validate_order_schema, conform_to_schema
from loadbay.sinks.destination import (
    Destination,
    get_companion_table_name,
    build_error_record,
)
from loadbay.sinks.tables import Table
from loadbay.sources.bucket import INBOX_PATTERN
from loadbay.sources.messages import packed_messages, text_messages
from loadbay.sources.schema_files import read_schema_file
from loadbay.streaming.runner import (
    FILE_INTERVAL,
    MESSAGE_INTERVAL,
    Feeds,
    start,
    get_feed_state_folder,
    build_stream_writer,
)

BatchTransform = Callable[[DataFrame], DataFrame]


def _start_loader(
    messages: DataFrame,
    transform: BatchTransform,
    destination: Destination,
    audit_table: Table | None,
    state_folder: str,
    trigger: str,
) -> StreamingQuery:
    """Start a query that decodes, splits, parses and transforms each batch once for all of its output tables."""

    def extract_lines(batch: DataFrame, keep_empty_messages: bool = False) -> DataFrame:
        return message_lines(
            spread(batch).drop("sent_at", "publisher"), keep_empty_messages
        )

    def commit(batch: DataFrame, load_id: str) -> None:
        destination.load(transform(parse_message_lines(extract_lines(batch))), load_id)

    def commit_with_audit(batch: DataFrame, load_id: str) -> None:
        """Commit a batch and its audit entries. Its size is bounded, so it is safe to cache for the four writes."""
        with cached(extract_lines(batch, keep_empty_messages=True)) as lines:
            audit_table.append(build_line_audit_entries(lines), f"{load_id}-lines")
            validated = transform(parse_message_lines(drop_placeholder_lines(lines)))
            lineage = F.struct("message_id", "publish_time", "line_no").alias("_origin")
            with cached(
                validated.select(
                    "row.*", lineage, build_error_record(validated).alias("_failure")
                )
            ) as results:
                valid_rows = results.where("_failure IS NULL").drop("_failure")
                error_rows = results.where("_failure IS NOT NULL").select("_failure.*")
                audit_table.append(
                    build_row_audit_entries(valid_rows, origin="_origin"),
                    f"{load_id}-rows",
                )
                destination.commit(valid_rows.drop("_origin"), error_rows, load_id)

    destination.quarantine.create()
    return start(
        messages,
        commit_with_audit if audit_table else commit,
        destination.table,
        state_folder,
        trigger,
    )


def _create_audit_table(spark: SparkSession, table: str, audit: bool) -> Table | None:
    return (
        Table(spark, get_companion_table_name(table, "audit")).create(AUDIT_SCHEMA)
        if audit
        else None
    )


def _prepare_table(
    table: Table, schema_file: str | None, fill_extra: bool
) -> BatchTransform:
    """Create the table or evolve its schema, and return the transform that maps parsed orders to its rows."""
    if schema_file is None:
        table.create(ORDER_TABLE_SCHEMA)
        return with_table_row

    schema = read_schema_file(table.spark, schema_file)
    validate_order_schema(schema)
    table.widen(schema)
    extra_columns = [
        field.name
        for field in schema
        if field.name not in TABLE_COLUMNS and field.dataType == StringType()
    ]

    def to_table_rows(orders: DataFrame) -> DataFrame:
        columns = alias_fields(TABLE_COLUMNS)
        if fill_extra and extra_columns:
            orders = with_members(orders)
            columns += [string_at(index_of(name)).alias(name) for name in extra_columns]
        return conform_to_schema(orders.withColumn("row", F.struct(*columns)), schema)

    return to_table_rows


def load_text_messages(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    schema_file: str | None = None,
    fill_extra: bool = False,
    audit: bool = True,
    errors: str | None = None,
    strict: bool = False,
    trigger: str = MESSAGE_INTERVAL,
) -> StreamingQuery:
    """Append the orders in a stream of text messages to the order table.

    The table defaults to six string columns. An optional schema file, read on every start, may add nullable
    columns. With ``fill_extra``, added string columns are populated from each line's JSON key of the same name.
    With ``audit``, every input line and output row is recorded in ``<table>_audit``.
    """
    destination = Destination(spark, table, errors, strict)
    transform = _prepare_table(destination.table, schema_file, fill_extra)
    audit_table = _create_audit_table(spark, table, audit)
    state_folder = get_feed_state_folder(spark, table, "text", source)
    return _start_loader(
        text_messages(spark, source),
        transform,
        destination,
        audit_table,
        state_folder,
        trigger,
    )


def load_packed_messages(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    schema_file: str | None = None,
    fill_extra: bool = False,
    audit: bool = True,
    errors: str | None = None,
    strict: bool = False,
    trigger: str = MESSAGE_INTERVAL,
) -> StreamingQuery:
    """Decode a stream of compressed messages and append their orders to the order table.

    Takes the same options as ``load_text_messages``. A corrupt payload goes to the error table in full, while an
    invalid line is rejected without affecting the rest of its message.
    """
    destination = Destination(spark, table, errors, strict)
    transform = _prepare_table(destination.table, schema_file, fill_extra)
    audit_table = _create_audit_table(spark, table, audit)
    state_folder = get_feed_state_folder(spark, table, "packed", source)
    return _start_loader(
        packed_messages(spark, source),
        transform,
        destination,
        audit_table,
        state_folder,
        trigger,
    )


def load_each_message_once(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    errors: str | None = None,
    strict: bool = False,
    trigger: str = MESSAGE_INTERVAL,
) -> StreamingQuery:
    """Deduplicate and load a stream of compressed messages, recording each row's source message ID and line number."""
    lineage_schema = StructType().add("message_id", "long").add("line_no", "integer")
    destination = Destination(spark, table, errors, strict)
    destination.table.create(StructType([*lineage_schema, *ORDER_TABLE_SCHEMA]))
    messages = deduplicate_messages(packed_messages(spark, source))
    state_folder = get_feed_state_folder(spark, table, "once", source)
    return _start_loader(
        messages,
        partial(with_table_row, origin=lineage_schema.names),
        destination,
        None,
        state_folder,
        trigger,
    )


def watch_inbox(
    spark: SparkSession,
    bucket: str,
    table: str,
    *,
    pattern: str = INBOX_PATTERN,
    errors: str | None = None,
    strict: bool = False,
    trigger: str = FILE_INTERVAL,
) -> StreamingQuery:
    """Poll the inbox, move each new file to the archive and append the archived copy's orders.

    The rate stream only triggers the polls and supplies their batch IDs. Spark's file source is unsuitable here
    because it never reports empty files and ignores new files that reuse a previously seen name.
    """
    state_folder = get_feed_state_folder(spark, table, "files", bucket, pattern)
    inbox = Inbox(spark, bucket, pattern, state_folder)
    destination = Destination(spark, table, errors, strict)
    destination.table.create(ORDER_TABLE_SCHEMA)
    destination.quarantine.create()

    def poll_inbox(_batch: DataFrame, load_id: str) -> None:
        if inbox.claim(load_id) is not None:
            moved_files = inbox.archive(load_id).where("outcome = 'moved'")
            archived_files = moved_files.selectExpr(
                "target_path AS file_path", "size_bytes"
            )
            destination.load(
                validate_order_files(inbox.bucket, archived_files), load_id
            )

    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(rate_stream, poll_inbox, destination.table, state_folder, trigger)


def load_all_feeds(
    spark: SparkSession,
    bucket: str,
    text_source: str,
    packed_source: str,
    table: str,
    *,
    audit: bool = False,
    errors: str | None = None,
    trigger: str | None = None,
) -> Feeds:
    """Run the inbox watcher and both message loaders concurrently, sharing one order table and one error table.

    The feeds are named ``files``, ``text`` and ``packed``, and each has its own checkpoint.
    """
    message_options = {
        "audit": audit,
        "errors": errors,
        "trigger": trigger or MESSAGE_INTERVAL,
    }
    return Feeds(
        files=partial(
            watch_inbox,
            spark,
            bucket,
            table,
            errors=errors,
            trigger=trigger or FILE_INTERVAL,
        ),
        text=partial(load_text_messages, spark, text_source, table, **message_options),
        packed=partial(
            load_packed_messages, spark, packed_source, table, **message_options
        ),
    ).start()


def land_deliveries(
    spark: SparkSession, source: str, output: str, *, trigger: str = MESSAGE_INTERVAL
) -> StreamingQuery:
    """Write a binary subscription's raw messages, partitioned by UTC day so that any day can be replayed."""
    deliveries = packed_messages(spark, source).withColumn(
        "publish_day", utc_day("publish_time")
    )
    writer = build_stream_writer(
        deliveries, get_feed_state_folder(spark, output, "landing", source), trigger
    )
    return writer.start(output, format="parquet", partitionBy="publish_day")
