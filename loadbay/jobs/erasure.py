"""Erase orders from the order table and from the source files, so a load or rebuild cannot restore them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.orders import parse_file_lines, filter_valid
from loadbay.operators.rewrites import drop_lines
from loadbay.session import materialize, generate_unique_name
from loadbay.sinks.tables import Table, extract_load_name
from loadbay.sources.bucket import ARCHIVE_PATTERN, INBOX_PATTERN, Bucket

TABLE_TARGET = "order_table"


def _erase_from_files(bucket: Bucket, ids: DataFrame, run_id: str) -> DataFrame:
    def list_source_files() -> DataFrame:
        return materialize(
            bucket.manifest(INBOX_PATTERN).union(bucket.manifest(ARCHIVE_PATTERN))
        )

    orders = filter_valid(parse_file_lines(bucket.lines(list_source_files())))
    rewritten = drop_lines(
        bucket,
        orders.join(ids, F.col("order_id") == F.col("erased_id"), "left_semi"),
        run_id,
    )
    updated_manifest = list_source_files()
    line_counts = (
        bucket.lines(updated_manifest)
        .groupBy("file_path")
        .agg(F.count("line_text").alias("kept"))
    )
    report = (
        bucket.checksums(updated_manifest)
        .join(rewritten, "file_path", "left")
        .join(line_counts, "file_path", "left")
    )
    return report.selectExpr("file_path AS target", "removed", "kept", "sha256").fillna(
        0
    )


def _erase_from_table(table: Table, ids: DataFrame, run_id: str) -> DataFrame:
    is_erased = F.col("Order_ID") == F.col("erased_id")
    order_counts = (
        table.read()
        .groupBy("Order_ID", extract_load_name("_metadata.file_path").alias("load"))
        .count()
    )
    removed_by_load = dict(
        order_counts.join(ids, is_erased, "left_semi")
        .groupBy("load")
        .sum("count")
        .collect()
    )
    if removed_by_load:
        table.stage_rewrite(
            removed_by_load,
            table.read(*removed_by_load).join(ids, is_erased, "left_anti"),
            run_id,
        ).commit()
    counts = F.lit(sum(removed_by_load.values())).cast("bigint").alias(
        "removed"
    ), F.count("*").alias("kept")
    return table.read().agg(F.lit(TABLE_TARGET).alias("target"), *counts)


def erase_orders(
    ids: DataFrame, table: str, bucket: str, *, id_column: str = "Order_ID"
) -> DataFrame:
    """Erase orders from the order table, inbox files and archived files, and return an erasure report.

    IDs must match exactly, and null IDs are ignored. Only valid records with a matching ID are removed from a file;
    all other bytes are preserved. Files and loads without matches are untouched. Stop the file loaders first. Each
    file is updated atomically, as is the table. Rerun an interrupted job to complete it.

    This job does not physically delete data. Erased orders remain in storage until you expire ``Table.superseded()``
    and the bucket's ``_loadbay/replaced/``, neither of which any job reads. Error and audit tables are not searched.

    The report has one row per file and one for ``order_table``, with the ``target``, the number of lines or rows
    ``removed`` by this run, the number ``kept`` (counted by reading the target back), and each file's ``sha256``.
    """
    spark = ids.sparkSession
    run_id = generate_unique_name("erased")
    if not (order_table := Table(spark, table)).exists():
        raise FileNotFoundError(f"there is no table at {table}")
    ids = materialize(
        ids.select(F.col(id_column).cast("string").alias("erased_id"))
        .dropna()
        .distinct()
    )
    file_report = _erase_from_files(Bucket(spark, bucket), ids, run_id)
    return materialize(
        file_report.unionByName(
            _erase_from_table(order_table, ids, run_id), allowMissingColumns=True
        )
    )
