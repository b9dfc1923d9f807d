"""Parquet tables with atomic, idempotent loads.

Overwriting a Parquet folder deletes it before the new rows exist, and appending to one duplicates rows when a job
is retried. To avoid both, each load is written to a hidden staging folder and published with a single rename::

    orders/_draft-<token>/
    orders/version-000002~<token>/_schema-000001.json
    orders/version-000002~<token>/load-<name>~<token>/part-*.parquet

A folder is committed only once the staging folder with the same token is gone, so non-atomic renames on object
stores are safe. The highest version is the current one. An append adds a named load to it, and a replacement creates
a version. A rewrite creates a version that replaces some loads and references the rest. Stored rows are never deleted.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loadbay.session import generate_unique_name
from loadbay.sinks import catalog
from loadbay.sources.schema_files import SchemaError
from loadbay.storage import TEMP_FILE_PREFIX, Location

log = logging.getLogger(__name__)

_FIRST_SCHEMA = "_schema-000001.json"
_REWRITE_NOTE = "_rewrite.json"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _make_nullable(schema: StructType) -> StructType:
    return StructType(
        [StructField(field.name, field.dataType) for field in schema.toNullable()]
    )


def _build_load_folder_name(load_name: str | None, token: str) -> str:
    if load_name is not None and not re.fullmatch(r"[\w.-]+", load_name):
        raise ValueError(
            f"the name of a load may only have letters, digits, dots and dashes: {load_name!r}"
        )
    return f"load-{load_name or generate_unique_name('batch')}~{token}"


def _parse_load_name(folder: str) -> str:
    return folder.rpartition("/")[2].removeprefix("load-").partition("~")[0]


def extract_load_name(path_column: str) -> Column:
    """Extract the load name from a column of data file paths."""
    return F.regexp_extract(path_column, r"/load-([^/~]+)[^/]*/[^/]+\z", 1)


def _read_parquet(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


@dataclass(frozen=True)
class WrittenDataset:
    """A folder of Parquet files that can be moved into a table without rewriting the data."""

    folder: Location
    schema: StructType

    def read(self) -> DataFrame:
        return _read_parquet(self.folder.spark, self.schema, [self.folder.path])


def _write_parquet(
    data: DataFrame | WrittenDataset, schema: StructType, folder: Location
) -> WrittenDataset:
    """Write ``data``, enforcing the schema. Nullable columns may be missing; nulls in required columns fail."""
    input_types = _get_column_types(data.schema)
    if mismatched_columns := input_types.items() - _get_column_types(schema).items():
        raise SchemaError(
            f"the table has no column {', '.join(f'{name} {dtype}' for name, dtype in sorted(mismatched_columns))}"
        )
    for name in (field.name for field in schema if not field.nullable):
        if name not in input_types:
            raise SchemaError(f"the table requires the column {name}")
        if isinstance(data, DataFrame):
            data = data.withColumn(
                name, F.coalesce(f"`{name}`", F.raise_error(f"{name} is required"))
            )
        elif not data.read().where(F.isnull(f"`{name}`")).isEmpty():
            raise SchemaError(f"{name} is required")
    if isinstance(data, DataFrame):
        data.write.parquet(folder.path)
    else:
        folder.publish(data.folder)
    return WrittenDataset(folder, schema)


class ConcurrentModificationError(RuntimeError):
    """Raised when a concurrent change to the table would cause this commit to lose rows."""


@dataclass(frozen=True)
class StagedLoad:
    """A written but uncommitted load. ``place`` returns its target location, or None on a commit conflict."""

    table: "Table"
    draft: Location
    rows: WrittenDataset
    place: Callable[[], Location | None]

    def read(self) -> DataFrame:
        return self.rows.read()

    def commit(self) -> None:
        row_count = self.read().count() if log.isEnabledFor(logging.INFO) else None
        if (target := self.place()) is None or not target.publish(self.draft):
            raise ConcurrentModificationError(
                f"another job has changed {self.table.location.path}; run this one again"
            )
        log.info("%s: %s rows", target.path, row_count)
        self.table.announce(target)


class Table:
    """A table identified by a folder path or a qualified catalog name such as ``shop.orders``.

    Concurrent appends are safe, even during a rewrite. Stop appending jobs before replacing the table.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.catalog_name = table if catalog.is_catalog_name(table) else None
        self.location = Location(spark, catalog.get_table_location(spark, table))
        if self.catalog_name and spark.catalog.tableExists(table) and not self.exists():
            raise FileExistsError(
                f"the catalog has a {table} that this library did not create"
            )

    def _published(self, pattern: str) -> list[str]:
        """Return matching committed folders. Staging folders are listed last so no in-progress rename is missed."""
        names = self.location.names(pattern)
        staging_names = set(
            self.location.names(f"{TEMP_FILE_PREFIX}*") if names else ()
        )
        return [
            name
            for name in names
            if TEMP_FILE_PREFIX + name.rpartition("~")[2] not in staging_names
        ]

    def _versions(self) -> list[str]:
        return self._published("version-*")

    @property
    def folder(self) -> Location:
        """The folder of the current version."""
        if not (versions := self._versions()):
            raise FileNotFoundError(f"there is no table at {self.location.path}")
        return self.location / versions[-1]

    def _load_folders(self, version: Location) -> dict[str, str]:
        """Map load names, in sorted order, to their folders relative to the table root."""
        folders = [
            f"{version.name}/{name}"
            for name in self._published(f"{version.name}/load-*")
        ]
        if (rewrite_manifest := version / _REWRITE_NOTE).exists():
            # Loads may have been appended to the previous version until this one was committed.
            previous_version, retained_folders, replaced_folders = json.loads(
                rewrite_manifest.read_text()
            )
            inherited_folders = {
                f"{previous_version}/{name}"
                for name in self._published(f"{previous_version}/load-*")
            }
            folders += sorted(
                inherited_folders.union(retained_folders).difference(replaced_folders)
            )
        return dict(sorted((_parse_load_name(folder), folder) for folder in folders))

    @staticmethod
    def _schema_in(folder: Location) -> StructType:
        return StructType.fromJson(
            json.loads((folder / folder.names("_schema-*")[-1]).read_text())
        )

    @property
    def schema(self) -> StructType:
        return self._schema_in(self.folder)

    def exists(self) -> bool:
        return bool(self._versions())

    def superseded(self) -> list[str]:
        """Return the paths of loads that the table no longer references. They are not deleted automatically."""
        old_versions = self._versions()[:-1]
        folders = [
            f"{version}/{name}"
            for version in old_versions
            for name in self._published(f"{version}/load-*")
        ]
        active_folders = set(
            self._load_folders(self.folder).values() if old_versions else ()
        )
        return [
            f"{self.location.path}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def loads(self) -> list[str]:
        """Return the sorted names of the loads in the current version."""
        return (
            list(self._load_folders(self.location / versions[-1]))
            if (versions := self._versions())
            else []
        )

    def holds(self, load_name: str) -> bool:
        """Return whether a load was ever committed, even if a later version has superseded it."""
        return load_name in map(
            _parse_load_name, self._published(f"version-*/load-{load_name}*")
        )

    def _paths(self, version: Location, load_names: Collection[str] = ()) -> list[str]:
        folders = self._load_folders(version)
        return [
            f"{self.location.path}/{folders[load_name]}"
            for load_name in load_names or folders
        ]

    def read(self, *load_names: str) -> DataFrame:
        """Read the current snapshot of the table, optionally limited to the named loads."""
        version = self.folder
        return _read_parquet(
            self.spark, self._schema_in(version), self._paths(version, load_names)
        )

    def files(self) -> DataFrame:
        """Return the ``load`` and ``size_bytes`` of each data file."""
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        ).format("binaryFile")
        return (
            reader.load(self._paths(self.folder))
            .select(extract_load_name("path"), "length")
            .toDF("load", "size_bytes")
        )

    def announce(self, committed_dir: Location | None = None) -> "Table":
        """Sync the catalog if the table has a catalog name. Each commit calls this with the folder it added."""
        while self.catalog_name and (versions := self._versions()):
            version = self.location / versions[-1]
            catalog_args = (
                self.spark,
                self.catalog_name,
                version.path,
                self._schema_in(version),
            )
            is_append = committed_dir and committed_dir.path.startswith(
                f"{version.path}/"
            )
            if not (
                is_append and catalog.add_loads(*catalog_args, [committed_dir.path])
            ):
                catalog.publish(*catalog_args, self._paths(version))
            if self._versions() == versions:
                break
        return self

    def _draft(self) -> tuple[Location, str]:
        token = uuid.uuid4().hex[:16]
        return self.location / f"{TEMP_FILE_PREFIX}{token}", token

    def create(self, schema: StructType) -> "Table":
        """Create the table if it does not exist. Safe to call from concurrent jobs."""
        if not self.exists():
            # A single-file folder appears atomically on any store, so it needs no token.
            staging_dir, _ = self._draft()
            (staging_dir / _FIRST_SCHEMA).write_text(schema.json())
            (self.location / "version-000001").publish(staging_dir)
            self.announce()
        return self

    def widen(self, schema: StructType) -> "Table":
        """Evolve the schema by adding nullable columns or relaxing required ones, without rewriting data."""
        folder = self.create(schema).folder
        current_schema = self._schema_in(folder)
        if (
            incompatible_columns := _get_column_types(current_schema).items()
            - _get_column_types(schema).items()
        ):
            raise SchemaError(
                f"the schema drops or retypes {', '.join(sorted(name for name, _ in incompatible_columns))}"
            )
        required_columns = {
            field.name for field in current_schema if not field.nullable
        }
        if newly_required := [
            field.name
            for field in schema
            if not field.nullable and field.name not in required_columns
        ]:
            raise SchemaError(
                f"the schema newly requires {', '.join(newly_required)}, which stored rows may lack"
            )
        if schema != current_schema:
            target = folder / f"_schema-{len(folder.names('_schema-*')) + 1:06d}.json"
            staging_file = target.draft()
            staging_file.write_text(schema.json())
            if not target.publish(staging_file):
                return self.widen(schema)
        return self.announce()

    def stage_append(
        self, data: DataFrame | WrittenDataset, load_name: str | None = None
    ) -> StagedLoad | None:
        """Stage an append, creating the table if needed. Return None if the named load is already committed."""
        staging_dir, token = self._draft()
        load_folder_name = _build_load_folder_name(load_name, token)
        if load_name is not None and self.holds(load_name):
            return None
        folder = self.create(_make_nullable(data.schema)).folder

        def resolve_target() -> Location | None:
            newer_versions = [
                self.location / version
                for version in self._versions()
                if version > folder.name
            ]
            is_replaced = not all(
                (version / _REWRITE_NOTE).exists() for version in newer_versions
            )
            return (
                None
                if is_replaced or (load_name and self.holds(load_name))
                else [folder, *newer_versions][-1] / load_folder_name
            )

        return StagedLoad(
            self,
            staging_dir,
            _write_parquet(data, self._schema_in(folder), staging_dir),
            resolve_target,
        )

    def _stage_version(
        self,
        data: DataFrame | WrittenDataset,
        load_name: str | None,
        schema: StructType,
        get_state: Callable[[], object],
    ) -> StagedLoad:
        """Stage the next version. Its commit fails if another version appears or ``get_state()`` changes."""
        versions, expected_state, (staging_dir, token) = (
            self._versions(),
            get_state(),
            self._draft(),
        )
        version_number = int(re.search(r"\d+", versions[-1])[0]) + 1 if versions else 1
        (staging_dir / _FIRST_SCHEMA).write_text(schema.json())

        def resolve_target() -> Location | None:
            is_current = (self._versions(), get_state()) == (versions, expected_state)
            return (
                self.location / f"version-{version_number:06d}~{token}"
                if is_current
                else None
            )

        return StagedLoad(
            self,
            staging_dir,
            _write_parquet(
                data, schema, staging_dir / _build_load_folder_name(load_name, token)
            ),
            resolve_target,
        )

    def stage_replace(
        self,
        data: DataFrame | WrittenDataset,
        load_name: str | None = None,
        schema: StructType | None = None,
    ) -> StagedLoad:
        """Stage a full replacement of the table. ``data`` may be derived from the table itself."""
        return self._stage_version(
            data, load_name, schema or _make_nullable(data.schema), self.loads
        )

    def stage_rewrite(
        self,
        replaced_loads: Collection[str],
        df: DataFrame,
        load_name: str | None = None,
    ) -> StagedLoad:
        """Stage a replacement of the given loads, preserving all others, including concurrent appends."""
        version = self.folder
        folders = self._load_folders(version)
        if not folders.keys() >= set(replaced_loads):
            raise ConcurrentModificationError(
                f"another job has rewritten {self.location.path}; run this one again"
            )
        replaced_folders = [folders.pop(name) for name in replaced_loads]
        staged_load = self._stage_version(
            df, load_name, self._schema_in(version), lambda: self.schema
        )
        if self.folder.name != version.name:
            raise ConcurrentModificationError(
                f"another job has rewritten {self.location.path}; run this one again"
            )
        (staged_load.draft / _REWRITE_NOTE).write_text(
            json.dumps([version.name, list(folders.values()), replaced_folders])
        )
        return staged_load

    def stage_overwrite(
        self, keys: DataFrame, data: WrittenDataset, load_name: str | None = None
    ) -> StagedLoad | None:
        """Stage an overwrite of the rows matching ``keys``. Only loads containing those keys are rewritten."""
        existing_keys_df = self.read().select(
            *keys.columns, extract_load_name("_metadata.file_path").alias("_load")
        )
        affected_loads = [
            row[0]
            for row in existing_keys_df.join(keys, keys.columns, "left_semi")
            .select("_load")
            .distinct()
            .collect()
        ]
        if not affected_loads:
            return self.stage_append(data, load_name)
        unmatched_df = self.read(*affected_loads).join(keys, keys.columns, "left_anti")
        return self.stage_rewrite(
            affected_loads,
            unmatched_df.unionByName(data.read(), allowMissingColumns=True),
            load_name,
        )

    def append(self, df: DataFrame, load_name: str | None = None) -> "Table":
        """Append rows atomically. If the named load is already committed, ``df`` is not evaluated."""
        if staged_load := self.stage_append(df, load_name):
            staged_load.commit()
        return self

    def replace(
        self,
        df: DataFrame,
        load_name: str | None = None,
        schema: StructType | None = None,
    ) -> "Table":
        """Replace the table atomically, using the schema of ``df`` unless one is given."""
        self.stage_replace(df, load_name, schema).commit()
        return self


class KeyedTable:
    """A merge-on-read table for streaming upserts, whose write cost scales with the changes, not the table size.

    ``merge`` reduces any mix of existing rows and changes to one row per key. Changes are appended and merged on
    read; once they are as large as the base load, the table is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        size_check_interval: int = 32,
    ):
        self.table = Table(spark, path)
        self.merge = merge
        self.weigh_every = size_check_interval

    def _is_due_for_rewrite(self) -> bool:
        load_names = self.table.loads()
        if not load_names or len(load_names) % self.weigh_every:
            return False
        base_bytes = F.sum(
            F.when(F.col("load") == load_names[0], F.col("size_bytes")).otherwise(0)
        )
        return self.table.files().agg(F.sum("size_bytes") >= 2 * base_bytes).first()[0]

    def upsert(self, changes_df: DataFrame, load_name: str) -> None:
        if self._is_due_for_rewrite() and not self.table.holds(load_name):
            self.table.replace(
                self.merge(changes_df.unionByName(self.table.read())),
                load_name,
                self.table.schema,
            )
        else:
            self.table.append(changes_df, load_name)

    def read(self) -> DataFrame:
        return self.merge(self.table.read())
