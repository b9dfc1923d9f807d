"""Jobs that read the archive of loaded files. Archived files are never moved or modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.numbers import total
from loadbay.functions.times import utc_day
from loadbay.operators.frames import join_summary
from loadbay.operators.orders import parse_file_lines, with_table_row
from loadbay.session import materialize, generate_unique_name
from loadbay.sinks.destination import Destination
from loadbay.sinks.tables import Table
from loadbay.sinks.text import new_folder
from loadbay.sources.bucket import ARCHIVE_PATTERN, Bucket
from loadbay.storage import Location

_SOURCES_SCHEMA = (
    "file_path string, size_bytes bigint, modified_at timestamp, archive_day date"
)
_LINES_PER_SLICE = 100_000


def rebuild_orders(
    spark: SparkSession,
    bucket: str,
    table: str,
    *,
    pattern: str = ARCHIVE_PATTERN,
    errors: str | None = None,
    strict: bool = False,
) -> Table:
    """Rebuild an order table from the archive, recording each row's source file and line number.

    Files are deduplicated by content, keeping the one whose path sorts first.
    """
    source_bucket = Bucket(spark, bucket)
    fingerprinted = source_bucket.fingerprints(
        materialize(source_bucket.manifest(pattern))
    )
    unique_files = fingerprinted.groupBy("fingerprint", "size_bytes").agg(
        F.min("file_path").alias("file_path")
    )
    lines = source_bucket.lines(materialize(unique_files.drop("fingerprint")))
    validated = with_table_row(parse_file_lines(lines), origin=("file_path", "line_no"))
    return Destination(spark, table, errors, strict).load(validated, replace=True)


def read_bundled_sources(spark: SparkSession, output: str) -> DataFrame:
    """Read the manifest of source files already compacted into bundles for each ``archive_day``."""
    if not Location(spark, output).names("run-*"):
        return spark.createDataFrame([], _SOURCES_SCHEMA).limit(0)
    return spark.read.schema(_SOURCES_SCHEMA).parquet(f"{output}/run-*/sources")


def compact_archive(
    spark: SparkSession,
    bucket: str,
    output: str,
    *,
    pattern: str = ARCHIVE_PATTERN,
    bundle_bytes: int = 256 << 20,
) -> None:
    """Compact small archived files into a few gzip bundles per UTC day, writing each line exactly once.

    Each run writes ``run-<name>/archive_day=<day>/*.txt.gz`` and a source manifest, and publishes both with a
    single rename. Each day gets about one bundle per ``bundle_bytes``, capped at its number of source files.
    Lines are shuffled only once, to partition them by bundle.
    """
    source_bucket = Bucket(spark, bucket)
    join_keys = ["file_path", "size_bytes", "modified_at"]
    new_files = source_bucket.manifest(pattern).join(
        read_bundled_sources(spark, output), join_keys, "left_anti"
    )
    new_files = materialize(new_files.withColumn("archive_day", utc_day("modified_at")))
    bundle_count = F.least(
        F.count("*"), F.floor(F.sum("size_bytes") / bundle_bytes) + 1
    )
    bundles_per_day = new_files.groupBy("archive_day").agg(
        bundle_count.alias("bundles")
    )
    if not (total_bundles := bundles_per_day.agg(F.sum("bundles")).first()[0]):
        return

    # Hash by file and line range to keep small files together and spread large ones across the day's bundles.
    bundle_id = F.pmod(
        F.xxhash64("file_path", F.expr(f"line_no div {_LINES_PER_SLICE}")), "bundles"
    )
    line = F.coalesce(
        "line_text", F.raise_error(F.concat_ws(": ", "file_path", "read_error"))
    )
    bundled = (
        source_bucket.lines(join_summary(new_files, bundles_per_day, ["archive_day"]))
        .repartition(total_bundles, "archive_day", bundle_id)
        .sortWithinPartitions("archive_day", "file_path", "line_no")
        .select("archive_day", line)
    )
    with new_folder(spark, f"{output}/{generate_unique_name('run')}") as staging_path:
        bundled.write.partitionBy("archive_day").text(staging_path, compression="gzip")
        new_files.write.parquet(f"{staging_path}/sources")


def summarise_bundles(spark: SparkSession, output: str) -> DataFrame:
    """Return daily totals for the source files in the manifests and the lines read back from the bundles."""
    output_bucket = Bucket(spark, output)
    day = F.regexp_extract("file_path", "archive_day=([^/]+)", 1).cast("date")
    bundles = materialize(
        output_bucket.manifest("run-*/archive_day=*/part-*.gz").withColumn(
            "archive_day", day
        )
    )
    # Keep a byte-order mark at the start of a bundle, because it belongs to a source line.
    lines = output_bucket.lines(bundles, keep_byte_order_mark=True)
    metrics = (
        read_bundled_sources(spark, output)
        .selectExpr("archive_day", "1 AS files", "size_bytes AS source_bytes")
        .unionByName(
            lines.selectExpr(
                "archive_day", "1 AS lines", "octet_length(line_text) AS line_bytes"
            ),
            True,
        )
        .unionByName(bundles.selectExpr("archive_day", "1 AS bundles"), True)
    )
    return metrics.groupBy("archive_day").agg(
        *(total(name).alias(name) for name in metrics.columns[1:])
    )
