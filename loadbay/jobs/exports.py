"""Jobs for text exports: sales extraction, word counts, and order table import and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.dead_letters import dead_letters
from loadbay.operators.merges import find_missing_rows
from loadbay.operators.orders import (
    ORDER_TABLE_SCHEMA,
    TABLE_COLUMNS,
    validate_file_records,
    parse_file_lines,
    filter_valid,
    with_table_row,
)
from loadbay.operators.sales import format_extract_line, parse_sale_lines
from loadbay.operators.words import count_words
from loadbay.session import generate_unique_name
from loadbay.sinks.destination import (
    Destination,
    Quarantine,
    get_companion_table_name,
    commit_all,
    sorted_out,
    sorted_out_as_text,
)
from loadbay.sinks.tables import Table
from loadbay.sinks.text import new_folder, replaced_folder, write_shards
from loadbay.sources.text import fingerprint_export, read_lines
from loadbay.storage import Location


def extract_sales(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    errors: str | None = None,
    strict: bool = False,
) -> None:
    """Extract the product, line total and time from a sales CSV export into text files."""
    sales = parse_sale_lines(read_lines(spark, source)).withColumn(
        "row", format_extract_line()
    )
    quarantine = Quarantine(
        spark, errors or get_companion_table_name(output, "errors"), strict
    )
    with new_folder(spark, output) as staging_path, sorted_out_as_text(
        sales, Location(spark, output)
    ) as (lines, failures):
        commit_all(quarantine.stage(failures, fingerprint_export(spark, source)))
        Location(spark, staging_path).publish(lines)


def write_word_counts(spark: SparkSession, source: str, output: str) -> None:
    """Count the words in text files and write one 'word: count' line per word."""
    counts = count_words(read_lines(spark, source), "line_text")
    write_shards(counts.select(F.concat_ws(": ", "word", "occurrences")), output)


def reload_orders(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    errors: str | None = None,
    strict: bool = False,
    append: bool = False,
) -> Table:
    """Overwrite the order table with a JSON Lines export, or append the export if it is not already loaded."""
    validated = with_table_row(parse_file_lines(read_lines(spark, source)))
    return Destination(spark, table, errors, strict).load(
        validated, fingerprint_export(spark, source), replace=not append
    )


def backfill_orders(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    errors: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append only the export rows missing from the order table, so reruns are idempotent.

    Returns the rows appended by this run.
    """
    validated = with_table_row(parse_file_lines(read_lines(spark, source)))
    destination = Destination(spark, table, errors, strict)
    load_name = generate_unique_name("backfill")
    existing_rows = (
        destination.table.create(ORDER_TABLE_SCHEMA).read().select(*TABLE_COLUMNS)
    )
    with sorted_out(validated, destination.table.location) as (valid_rows, failures):
        staged_errors = destination.quarantine.stage(
            failures, fingerprint_export(spark, source)
        )
        commit_all(
            staged_errors,
            destination.table.stage_append(
                find_missing_rows(existing_rows, valid_rows.read()), load_name
            ),
        )
    return destination.table.read(load_name)


def export_orders(
    spark: SparkSession, table: str, output: str, *, errors: str | None = None
) -> None:
    """Export the order table as JSON Lines files that the file loader accepts, overwriting any previous export.

    Nulls are preserved. Rows with unparseable numbers go to the error table, along with the offending column.
    """
    validated = validate_file_records(Table(spark, table).read())
    with replaced_folder(spark, output) as staging_path:
        filter_valid(validated).select("row.*").write.json(
            staging_path, ignoreNullFields=False
        )
        commit_all(
            Quarantine(
                spark, errors or get_companion_table_name(output, "errors")
            ).stage(dead_letters(validated))
        )
