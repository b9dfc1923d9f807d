"""Register tables in the catalog so they can be queried with plain SQL, without this library.

Each table is exposed as a view over an external table with one partition per committed load. Partitions are resolved
on every query, so appends are immediately visible to all sessions, and replacing a table takes a single view update.
"""

import re
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def is_catalog_name(table: str) -> bool:
    """Return whether ``table`` is a qualified catalog name. Use ``./a.b`` for a path that looks like one."""
    return bool(re.fullmatch(r"\w+(\.\w+){1,2}", table))


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return a table's storage path. Catalog tables are stored under their database, which must exist."""
    if not is_catalog_name(table):
        return table
    database, _, table_name = table.lower().rpartition(".")
    database_info = dict(spark.sql(f"DESCRIBE DATABASE {database}").collect())
    return f"{database_info['Location']}/{table_name}"


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _get_backing_table_name(
    view_name: str, version_path: str, schema: StructType
) -> str:
    return f"{view_name}_loads_{sha256((version_path + schema.json()).encode()).hexdigest()[:10]}"


def add_loads(
    spark: SparkSession,
    view_name: str,
    version_path: str,
    schema: StructType,
    load_paths: list[str],
) -> bool:
    """Register ``load_paths`` as partitions of a version. Return False if the version has not been published."""
    if not spark.catalog.tableExists(
        backing_table := _get_backing_table_name(view_name, version_path, schema)
    ):
        return False
    if partition_specs := [
        f"PARTITION (load_folder = '{path.rpartition('/')[2]}') LOCATION {to_sql_literal(path)}"
        for path in load_paths
    ]:
        spark.sql(
            f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
    return True


def publish(
    spark: SparkSession,
    view_name: str,
    version_path: str,
    schema: StructType,
    load_paths: list[str],
) -> None:
    """Register all of a version's loads in the catalog, then point the view at that version."""
    backing_table = _get_backing_table_name(view_name, version_path, schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {backing_table} ({schema.toNullable().toDDL()}, load_folder STRING) "
        f"USING parquet PARTITIONED BY (load_folder) LOCATION {to_sql_literal(version_path)}"
    )
    add_loads(spark, view_name, version_path, schema, load_paths)
    query = f"SELECT * EXCEPT (load_folder) FROM {backing_table}"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view_name} AS {query}")
    spark.sql(f"ALTER VIEW {view_name} AS {query}")
