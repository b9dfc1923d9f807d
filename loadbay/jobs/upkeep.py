"""Maintenance jobs for an order table. Stop its loaders before running a job that overwrites it."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.numbers import format_double
from loadbay.functions.text import sha256
from loadbay.operators.compression import tag_bare_gzip
from loadbay.operators.dead_letters import build_dead_letter
from loadbay.operators.merges import (
    deduplicate_with_counts,
    get_latest_versions,
    replace_orders,
)
from loadbay.operators.messages import union_feeds, deduplicate_messages, message_lines
from loadbay.operators.orders import (
    FIELDS,
    ORDER_TABLE_SCHEMA,
    TABLE_COLUMNS,
    parse_any_lines,
    parse_message_lines,
    with_table_row,
)
from loadbay.operators.schemas import conform_to_schema
from loadbay.session import generate_unique_name
from loadbay.sinks.destination import (
    Destination,
    get_companion_table_name,
    sorted_out,
    get_table_state_folder,
)
from loadbay.sinks.tables import Table
from loadbay.sources.schema_files import read_schema_file


def migrate_to_schema(
    rows: DataFrame,
    schema_file: str,
    table: str,
    *,
    errors: str | None = None,
    strict: bool = False,
) -> Table:
    """Write rows to a table with the schema in ``schema_file``, quarantining rows that do not conform."""
    spark = rows.sparkSession
    schema = read_schema_file(spark, schema_file)
    validated_df = conform_to_schema(
        rows.selectExpr("struct(*) AS row", "struct(*) AS original", "NULL AS error"),
        schema,
    )
    output_df = validated_df.select(
        "row",
        "error",
        F.to_json("original", {"ignoreNullFields": "false"}).alias("line_text"),
    )
    return Destination(spark, table, errors, strict).load(
        output_df, replace=True, schema=schema
    )


def upsert_orders(
    messages: DataFrame, table: str, *, errors: str | None = None, strict: bool = False
) -> Table:
    """Upsert messages into the order table, keeping only the latest version of each incoming order."""
    destination = Destination(messages.sparkSession, table, errors, strict)
    existing_df = destination.table.create(ORDER_TABLE_SCHEMA).read()
    orders = parse_message_lines(message_lines(deduplicate_messages(messages)))
    validated_df = with_table_row(orders, origin=("message_id", "publish_time"))
    with sorted_out(validated_df, destination.table.location) as (valid_rows, failures):
        merged_df = replace_orders(
            existing_df, get_latest_versions(valid_rows.read()).select(*TABLE_COLUMNS)
        )
        return destination.commit(
            merged_df, failures, replace=True, schema=destination.table.schema
        )


def dedupe_orders(spark: SparkSession, table: str) -> Table:
    """Deduplicate the order table, storing each row's occurrence count in a ``copies`` column."""
    orders_table = Table(spark, table)
    if extra_columns := set(orders_table.schema.names) - {*TABLE_COLUMNS, "copies"}:
        raise ValueError(
            f"collapsing copies would lose the columns {', '.join(sorted(extra_columns))}"
        )
    return orders_table.replace(deduplicate_with_counts(orders_table.read()))


def compact_table(
    spark: SparkSession, table: str, *, target_bytes: int = 128 << 20
) -> Table:
    """Compact small streaming loads into large files. Safe to run while streams are appending.

    Loads whose average file size is at least half of ``target_bytes`` are skipped. Replaced files are removed from the
    table on commit, but remain in storage for active readers until ``Table.superseded`` is expired.
    """
    target = Table(spark, table)
    load_stats = (
        target.files()
        .groupBy("load")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    )
    small_loads = load_stats.where(
        2 * F.col("size_bytes") < F.col("files") * target_bytes
    ).collect()
    num_partitions = math.ceil(
        sum(load.size_bytes for load in small_loads) / target_bytes
    )
    if num_partitions < sum(load.files for load in small_loads):
        load_names = [load.load for load in small_loads]
        target.stage_rewrite(
            load_names,
            target.read(*load_names).repartition(num_partitions),
            generate_unique_name("compacted"),
        ).commit()
    return target


def unify_feeds(
    file_lines: DataFrame,
    text: DataFrame,
    packed: DataFrame,
    table: str,
    *,
    errors: str | None = None,
) -> Table:
    """Build one typed order table from files and both subscriptions, detecting the format of each line.

    ``file_lines`` has one row per line with its ``file_path`` and ``line_no``. Messages are deduplicated per feed.
    """
    file_lines_df = file_lines.selectExpr(
        "'files' AS feed", "file_path AS origin", "line_no", "line_text"
    )
    messages = deduplicate_messages(
        union_feeds(text, packed), key=("feed", "message_id")
    )
    message_lines_df = message_lines(
        messages.withColumn("origin", F.col("message_id").cast("string")).drop(
            "message_id"
        )
    )
    lines = file_lines_df.unionByName(message_lines_df, allowMissingColumns=True)
    parsed_df = parse_any_lines(lines).withColumn(
        "row", F.struct("feed", "origin", "line_no", "dialect", *FIELDS)
    )
    return Destination(file_lines.sparkSession, table, errors).load(
        parsed_df, replace=True
    )


def _reprocess_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload line, returning its fields and detected format (``read_as``), or its ``failure``."""
    orders = parse_any_lines(
        message_lines(payloads.withColumn("payload", tag_bare_gzip(F.col("payload"))))
    )
    failure = F.when(F.isnotnull("error"), build_dead_letter(orders)).alias("failure")
    return orders.select(
        "payload_sha256", "line_no", F.col("dialect").alias("read_as"), *FIELDS, failure
    )


def _get_recovered_lines(results_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines, formatting monetary values to match each format's loader."""
    recovered_df = results_df.where("read_as IS NOT NULL")
    for name in ("amount", "profit"):
        as_integer = F.when(
            F.col("read_as") == "message", F.col(name).try_cast("int").cast("string")
        )
        recovered_df = recovered_df.withColumn(
            name, F.coalesce(as_integer, format_double(F.col(name)))
        )
    return with_table_row(
        recovered_df, origin=("payload_sha256", "line_no", "read_as")
    ).select("row.*")


def replay_dead_letters(
    failures: DataFrame, table: str, *, errors: str | None = None
) -> DataFrame:
    """Load recoverable orders from an error table, including those in the file format or untagged gzip.

    Retried payloads are deduplicated. Results are recorded in a ledger before being committed, so replay is idempotent
    and resumes after an interruption. Lines that still fail go to ``<table>_unsaved`` by default.
    Returns all lines recovered so far.
    """
    spark = failures.sparkSession
    ledger = Table(spark, f"{get_table_state_folder(spark, table)}/replayed")
    destination = Destination(
        spark, table, errors or get_companion_table_name(table, "unsaved")
    )

    first_failure = F.min(
        F.struct(F.col("timestamp").alias("publish_time"), "attributes")
    )
    payloads = (
        failures.groupBy(sha256("payloadBytes").alias("payload_sha256"))
        .agg(F.first("payloadBytes").alias("payload"), first_failure.alias("first"))
        .select("payload_sha256", "payload", "first.*")
    )
    if ledger.exists():
        payloads = payloads.join(
            ledger.read().select("payload_sha256").distinct(),
            "payload_sha256",
            "left_anti",
        )
    ledger.append(_reprocess_payloads(payloads), generate_unique_name("replay"))

    for load in ledger.loads():
        if not destination.table.holds(load):
            results_df = ledger.read(load)
            failed_df = results_df.where("read_as IS NULL").select("failure.*")
            destination.commit(
                _get_recovered_lines(results_df).select(*TABLE_COLUMNS), failed_df, load
            )
    return _get_recovered_lines(ledger.read())
