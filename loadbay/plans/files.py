"""Plans for the bucket of order files."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs import archive, erasure
from loadbay.jobs.inbox import (
    archive_inbox,
    land_lines,
    load_whole_files,
    reload_from_inbox,
    sync_bucket,
)
from loadbay.operators.archive import REPLACED_FOLDER
from loadbay.operators.messages import extract_message_orders
from loadbay.reports import files as reports
from loadbay.session import materialize
from loadbay.sinks.tables import Table
from loadbay.sources.bucket import ARCHIVE_PATTERN, INBOX_PATTERN, Bucket, matches
from loadbay.sources.snapshot import Snapshot
from loadbay.streaming.loaders import watch_inbox
from loadbay.streaming.runner import DRAIN_TRIGGER


def job_orders_glob_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the order table from the inbox, archive the loaded files and return the table's rows."""
    snapshot = Snapshot(spark, folder)
    return reload_from_inbox(
        spark, snapshot.restore_bucket(), snapshot.restore_orders()
    ).read()


def job_orders_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the inbox until drained, archiving each file and appending its orders, then return the table's rows."""
    snapshot = Snapshot(spark, folder)
    table_path = snapshot.restore_orders()
    watch_inbox(
        spark, snapshot.restore_bucket(), table_path, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    return Table(spark, table_path).read()


def job_orders_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load only inbox files with no invalid lines into a new table and return its rows."""
    snapshot = Snapshot(spark, folder)
    return load_whole_files(
        spark, snapshot.restore_bucket(), snapshot.scratch("orders")
    ).read()


def job_object_store_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the bucket to a new table. A re-uploaded file replaces the rows of the archived file with the same name."""
    snapshot = Snapshot(spark, folder)
    return sync_bucket(
        spark, snapshot.restore_bucket(), snapshot.scratch("orders")
    ).read()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the pending files in the inbox, including empty files."""
    bucket = Bucket(spark, Snapshot(spark, folder).restore_bucket())
    return bucket.manifest(INBOX_PATTERN).select("file_path", "size_bytes")


def scan_listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all files under the inbox into a raw table, recording each line's file path and position."""
    snapshot = Snapshot(spark, folder)
    return land_lines(
        spark, snapshot.restore_bucket(), snapshot.scratch("raw_lines")
    ).read()


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the inbox files, then list the bucket's files with their checksums, excluding backups."""
    snapshot = Snapshot(spark, folder)
    bucket = Bucket(spark, snapshot.restore_bucket())
    archive_inbox(spark, bucket.root, snapshot.scratch("journal"))
    manifest_df = materialize(
        bucket.manifest("**").where(~matches(f"{REPLACED_FOLDER}/**"))
    )
    return bucket.checksums(manifest_df).drop("modified_at")


def file_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the next load, validating each file without loading or moving it."""
    return reports.preview_load(spark, Snapshot(spark, folder).restore_bucket())


def rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the order table from the archived files, with row-level lineage."""
    snapshot = Snapshot(spark, folder)
    return archive.rebuild_orders(
        spark, snapshot.restore_bucket(), snapshot.scratch("orders")
    ).read()


def compact_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the archived files into a few gzip files per day and summarise each day's lines."""
    snapshot = Snapshot(spark, folder)
    archive.compact_archive(
        spark, snapshot.restore_bucket(), snapshot.scratch("bundles")
    )
    return archive.summarise_bundles(spark, snapshot.scratch("bundles"))


def erase_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the orders in the first shop's text messages from the table and files, and report what remains."""
    snapshot = Snapshot(spark, folder)
    orders_df = extract_message_orders(
        snapshot.table("text_messages").where("publisher = 'shop-000000'")
    )
    return erasure.erase_orders(
        orders_df,
        snapshot.restore_orders(),
        snapshot.restore_bucket(),
        id_column="order_id",
    )


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that are duplicate uploads or are already archived."""
    return reports.find_duplicate_files(Snapshot(spark, folder).scan("bucket_files"))


def linked_file_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group inbox and archive files into connected components, linked by shared orders."""
    return reports.find_connected_files(
        Snapshot(spark, folder).files(INBOX_PATTERN, ARCHIVE_PATTERN)
    )
