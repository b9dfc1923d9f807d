"""A snapshot is a folder of Parquet tables that captures the jobs' inputs and target tables.

Reports query it directly. For a dry run of a job, its inputs are restored unchanged into a new workspace.
"""

import os
from functools import cached_property
from importlib import resources
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.dead_letters import ERROR_TABLE_SCHEMA
from loadbay.operators.frames import spread
from loadbay.operators.orders import FIELDS, TABLE_COLUMNS
from loadbay.session import materialize, new_workspace_path, generate_unique_name
from loadbay.sinks.catalog import to_sql_literal
from loadbay.sinks.tables import Table
from loadbay.sinks.text import write_shards
from loadbay.sources.bucket import Bucket, matches
from loadbay.sources.messages import PACKED_MESSAGE_SCHEMA, TEXT_MESSAGE_SCHEMA
from loadbay.storage import Location

SCHEMAS = {
    "sales_csv_lines": "line_no bigint, line_text string",
    "order_export_lines": "line_no bigint, line_text string",
    "bucket_files": "file_path string, modified_at timestamp, file_bytes binary",
    "text_messages": TEXT_MESSAGE_SCHEMA,
    "packed_messages": PACKED_MESSAGE_SCHEMA,
    "order_details": ", ".join(f"{name} string" for name in FIELDS),
    "dead_letters": "failed_at timestamp, payload_string string, payload_bytes binary, "
    "attributes array<struct<key:string,value:string>>, error_message string, stacktrace string",
    "schema_files": "file_path string, schema_text string",
    "documents": "doc_id bigint, text string",
}


def _restore_file(files: fs.SubTreeFileSystem, file: dict) -> list[tuple]:
    path = PurePosixPath(file["file_path"])
    if path.is_absolute() or ".." in path.parts:
        raise ValueError(f"{path} does not lie inside the bucket")
    if path.parent.parts:
        files.create_dir(str(path.parent))
    with files.open_output_stream(str(path), compression=None) as stream:
        stream.write(file["file_bytes"])
    if isinstance(files.base_fs, fs.LocalFileSystem):
        os.utime(files.base_path + str(path), ns=(1000 * file["modified_at"],) * 2)
    return []


class Snapshot:
    """The tables listed in ``SCHEMAS``, stored as ``<name>.parquet`` in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read a table, partitioned across all cores even if it is a single small file."""
        return spread(self.scan(name))

    def files(self, *patterns: str) -> DataFrame:
        """Return the captured files that match any of the patterns."""
        return self.table("bucket_files").where(
            F.array_contains(F.array(*map(matches, patterns)), True)
        )

    def errors(self) -> DataFrame:
        """Return the captured dead letters with the error table's column names."""
        return self.scan("dead_letters").toDF(*ERROR_TABLE_SCHEMA.names)

    @cached_property
    def _workspace(self) -> str:
        return new_workspace_path(self.spark, "rehearsal")

    def scratch(self, name: str) -> str:
        """Return a path in this dry run's workspace."""
        return f"{self._workspace}/{name}"

    def restore_text(self, name: str, column: str = "line_text") -> str:
        """Write a text column back out as text files and return their folder."""
        write_shards(self.table(name).select(column).dropna(), self.scratch(name))
        return self.scratch(name)

    def restore_bucket(self) -> str:
        """Restore the captured files to a directory tree and return its root."""
        Location(self.spark, self.scratch("bucket")).make_folder()
        bucket = Bucket(self.spark, self.scratch("bucket"))
        files = self.table("bucket_files").withColumn(
            "modified_at", F.unix_micros("modified_at")
        )
        bucket.for_each(files, _restore_file, restored=pa.bool_()).write.format(
            "noop"
        ).mode("append").save()
        return bucket.root

    def restore_orders(self, table: str | None = None) -> str:
        """Create an order table from the captured rows, by default in the workspace, and return its path or name."""
        table = table or self.scratch("orders")
        Table(self.spark, table).replace(
            self.scan("order_details").toDF(*TABLE_COLUMNS), "restored"
        )
        return table

    def restore_orders_piecemeal(self, loads: int, files_per_load: int) -> str:
        """Restore the order table in multiple appends to simulate streaming writes, and return its path."""
        orders = self.scan("order_details").toDF(*TABLE_COLUMNS)
        orders = materialize(
            orders.withColumn("load", F.monotonically_increasing_id() % loads)
        )
        for load_index in range(loads):
            batch = (
                orders.where(F.col("load") == load_index)
                .drop("load")
                .repartition(files_per_load)
            )
            Table(self.spark, self.scratch("orders")).append(batch)
        return self.scratch("orders")

    def new_database(self) -> str:
        """Create a uniquely named database in this dry run's workspace and return its name."""
        name = generate_unique_name("rehearsal").replace("-", "_")
        self.spark.sql(
            f"CREATE DATABASE {name} LOCATION {to_sql_literal(self.scratch('database'))}"
        )
        return name

    def deploy_schema(self, name: str) -> str:
        """Copy a schema file bundled with the package into the workspace and return its path."""
        path = self.scratch(f"{name}.json")
        Location(self.spark, path).write_text(
            (resources.files("loadbay") / "schemas" / f"{name}.json").read_text()
        )
        return path
