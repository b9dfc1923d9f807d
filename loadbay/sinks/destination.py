"""Route valid rows to a destination table and invalid rows to its error table.

Jobs pass in *checked* rows, the output of validation. Each contains either a ``row`` struct for the table or an
``error``, along with its source line or payload.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.operators.dead_letters import ERROR_TABLE_SCHEMA, build_dead_letter
from loadbay.operators.frames import compute_dataframe_digest
from loadbay.session import defaults
from loadbay.sinks import catalog
from loadbay.sinks.tables import StagedLoad, Table, WrittenDataset
from loadbay.storage import Location

MAX_EXCERPT_CHARS = 100


class InvalidRecordError(ValueError):
    """Raised when a job in strict mode encounters an invalid record."""


def get_companion_table_name(table: str, suffix: str) -> str:
    """Return the default path or name of a companion table, such as ``orders_errors`` for ``orders``."""
    return f"{table.rstrip('/')}_{suffix}"


def get_table_state_folder(spark: SparkSession, table: str) -> str:
    """Return the folder where jobs that load this table store their progress."""
    return get_companion_table_name(catalog.get_table_location(spark, table), "state")


def build_error_record(checked: DataFrame) -> Column:
    """Build a column containing each row's error-table record, or null for valid rows."""
    return F.when(F.isnotnull("error"), build_dead_letter(checked))


@contextmanager
def _write_valid_and_invalid(
    checked: DataFrame, values: list, near: Location, form: str
) -> Iterator[list[Location]]:
    """Write ``values`` in one pass and yield temporary folders of valid and invalid rows, removed on exit."""
    with near.scratch() as temp_dir:
        # Use concurrent writers so tasks do not have to sort by the partition column first.
        with defaults(near.spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}):
            flagged_df = checked.select(
                *values, F.isnotnull("error").alias("has_failed")
            )
            flagged_df.write.partitionBy("has_failed").save(temp_dir.path, form)
        partition_dirs = [temp_dir / "has_failed=false", temp_dir / "has_failed=true"]
        for partition_dir in partition_dirs:
            partition_dir.make_folder()
        yield partition_dirs


@contextmanager
def sorted_out(
    checked: DataFrame, near: Location
) -> Iterator[tuple[WrittenDataset, DataFrame]]:
    """Yield valid rows as Parquet files next to ``near``, plus the error records, without caching or reparsing."""
    values = ["row.*", build_error_record(checked).alias("_failure")]
    with _write_valid_and_invalid(checked, values, near, "parquet") as (
        valid_dir,
        invalid_dir,
    ):
        errors_df = WrittenDataset(
            invalid_dir, StructType().add("_failure", ERROR_TABLE_SCHEMA)
        ).read()
        yield WrittenDataset(
            valid_dir, checked.schema["row"].dataType
        ), errors_df.select("_failure.*")


@contextmanager
def sorted_out_as_text(
    checked: DataFrame, near: Location
) -> Iterator[tuple[Location, DataFrame]]:
    """Like ``sorted_out``, but each ``row`` is a line and valid rows are written to a folder of text files."""
    with _write_valid_and_invalid(
        checked,
        [F.coalesce(F.to_json(build_error_record(checked)), "row")],
        near,
        "text",
    ) as (valid_dir, invalid_dir):
        error_record = F.from_json(
            "value", ERROR_TABLE_SCHEMA, {"maxStringLen": str(2**31 - 1)}
        )
        yield valid_dir, near.spark.read.text(invalid_dir.path).select(
            F.inline(F.array(error_record))
        )


def commit_all(*staged_loads: StagedLoad | None) -> None:
    """Commit staged loads in order. The load that marks the job as complete must come last."""
    for staged_load in staged_loads:
        if staged_load is not None:
            staged_load.commit()


class Quarantine:
    """An error table. In ``strict`` mode, nothing is written and the first error raises ``InvalidRecordError``."""

    def __init__(self, spark: SparkSession, path: str, strict: bool = False):
        self.table = Table(spark, path).announce()
        self.strict = strict

    def create(self) -> Table:
        return self.table.create(ERROR_TABLE_SCHEMA)

    def stage(
        self, errors_df: DataFrame, load_name: str | None = None
    ) -> StagedLoad | None:
        """Stage errors unless already committed. The default load name uses a content hash, so reruns are idempotent."""
        if not self.strict:
            load_name = (
                load_name
                or f"failures-{compute_dataframe_digest(errors_df.drop('timestamp'))}"
            )
            # Errors are sparse and spread across partitions, so rebalance to avoid one small file per task.
            return self.create().stage_append(errors_df.hint("rebalance"), load_name)
        payload_excerpt = F.substring("payloadString", 1, MAX_EXCERPT_CHARS)
        if first_error := errors_df.select(
            "errorMessage", payload_excerpt, "stacktrace"
        ).first():
            raise InvalidRecordError(
                f"{first_error[0]}: {first_error[1]!r}\n{first_error[2] or ''}".strip()
            )
        return None


class Destination:
    """A table and its quarantine. Both are staged before either is committed, so a failed write changes neither."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        errors: str | None = None,
        strict: bool = False,
    ):
        # A previous run may have stopped after committing but before syncing the catalog.
        self.table = Table(spark, table).announce()
        self.quarantine = Quarantine(
            spark, errors or get_companion_table_name(table, "errors"), strict
        )

    def commit(
        self,
        data: DataFrame | WrittenDataset,
        errors_df: DataFrame,
        load_name: str | None = None,
        *,
        replace: bool = False,
        schema: StructType | None = None,
    ) -> Table:
        """Append ``data``, or overwrite the table if ``replace`` is set. Appending a named load is idempotent."""
        staged_errors = self.quarantine.stage(errors_df, load_name)
        staged_data = (
            self.table.stage_replace(data, load_name, schema)
            if replace
            else self.table.stage_append(data, load_name)
        )
        commit_all(staged_errors, staged_data)
        return self.table

    def load(
        self,
        checked: DataFrame,
        load_name: str | None = None,
        *,
        replace: bool = False,
        schema: StructType | None = None,
    ) -> Table:
        """Split valid from invalid rows and commit both. Valid rows are written once, then moved into the table."""
        with sorted_out(checked, self.table.location) as (valid_data, errors_df):
            return self.commit(
                valid_data, errors_df, load_name, replace=replace, schema=schema
            )
