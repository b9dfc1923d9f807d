"""Reports on order files: pending loads, duplicate files and files that share orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import sha256
from loadbay.jobs.inbox import with_file_validation_stats
from loadbay.operators.archive import archive_path
from loadbay.operators.components import connected_components
from loadbay.operators.frames import join_summary
from loadbay.operators.orders import parse_file_lines
from loadbay.session import materialize
from loadbay.sources.bucket import (
    ARCHIVE_FOLDER,
    INBOX_FOLDER,
    INBOX_PATTERN,
    Bucket,
    split_stored_file_lines,
)


def preview_load(
    spark: SparkSession, bucket: str, *, pattern: str = INBOX_PATTERN
) -> DataFrame:
    """Dry-run the next load: validate each pending file without loading or moving it."""
    storage = Bucket(spark, bucket)
    pending = with_file_validation_stats(
        storage, materialize(storage.manifest(pattern))
    ).withColumn("target_path", archive_path())
    archived = materialize(
        storage.manifest(pattern.replace(INBOX_FOLDER, ARCHIVE_FOLDER, 1))
    )
    existing_targets = archived.selectExpr(
        "file_path AS target_path", "true AS is_taken"
    )
    return pending.join(existing_targets, "target_path", "left").selectExpr(
        "file_path",
        "size_bytes",
        "lines",
        "lines - invalid_lines AS valid_lines",
        "invalid_lines",
        "line_no AS first_bad_line",
        "target_path",
        "is_taken IS NOT NULL AS target_exists",
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return each non-empty file that is byte-identical to an earlier one, with the original path and copy count."""
    digests = files.select(
        "file_path",
        "modified_at",
        F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
        sha256("file_bytes").alias("digest"),
    ).where("size_bytes > 0")
    digests = materialize(digests)
    earliest_path = F.min(F.struct("modified_at", "file_path"))["file_path"]
    per_digest = digests.groupBy("digest").agg(
        earliest_path.alias("original_path"), F.count("*").alias("copies")
    )
    return (
        join_summary(digests, per_digest.where("copies > 1"), ["digest"])
        .where("file_path != original_path")
        .select("file_path", "original_path", "size_bytes", "copies")
    )


def find_connected_files(files: DataFrame) -> DataFrame:
    """Group the files that share orders, directly or transitively, and so must be reloaded together.

    Each file gets an edge only to the first file of each of its orders. This yields the same connected components
    as linking every pair of an order's files, without generating those pairs.
    """
    orders = parse_file_lines(split_stored_file_lines(files)).where("order_id != ''")
    order_files = materialize(orders.select("order_id", "file_path").distinct())
    per_order = order_files.groupBy("order_id").agg(
        F.min("file_path").alias("a"), F.count("*").alias("files")
    )
    edges = join_summary(
        order_files, per_order.where("files > 1"), ["order_id"]
    ).selectExpr("a", "file_path AS b")

    components = connected_components(edges).withColumnRenamed("node", "file_path")
    members = files.select("file_path").join(components, "file_path", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "file_path"))
    )
    groups = members.groupBy("component").agg(
        F.min("file_path").alias("group_path"), F.count("*").alias("group_files")
    )
    return join_summary(members, groups, ["component"]).drop("component")
