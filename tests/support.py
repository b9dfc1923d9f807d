"""Test helpers for converting rows between Spark, files and Python objects."""

import hashlib
import re
import uuid
from collections import Counter, defaultdict, namedtuple
from contextlib import contextmanager
from functools import cache, cached_property
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.sinks.tables import StagedLoad, Table
from loadbay.sources.messages import PACKED_MESSAGE_SCHEMA, TEXT_MESSAGE_SCHEMA
from tests import rules

Line = namedtuple("Line", "source line_no text order")


def collect_rows(table):
    """Collect the rows of a DataFrame or an Arrow table as named tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    row_type = namedtuple("Row", table.column_names)
    return [
        row_type(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


def _to_hashable(value):
    return repr(value) if isinstance(value, list) else value


def assert_rows(actual, expected, digits=None):
    """Assert that rows match as multisets. Floats compare exactly unless ``digits`` sets a precision (for ratios)."""

    def to_multiset(rows):
        return Counter(
            tuple(
                (
                    f"{v + 0.0:.{digits}e}"
                    if digits and isinstance(v, float)
                    else _to_hashable(v)
                )
                for v in row
            )
            for row in rows
        )

    actual_counts = to_multiset(
        actual if isinstance(actual, list) else collect_rows(actual)
    )
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} unexpected rows, such as {str(list(unexpected)[:3])[:900]}\n"
            f"{missing.total()} missing rows, such as {str(list(missing)[:3])[:900]}"
        )


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def sha256(value):
    return (
        None
        if value is None
        else hashlib.sha256(
            value.encode() if isinstance(value, str) else value
        ).hexdigest()
    )


def size(value):
    return len(value.encode() if isinstance(value, str) else value or b"")


def write_files(root: Path, contents: dict) -> None:
    for name, data in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data.encode() if isinstance(data, str) else data)


def read_bucket_files(root: Path) -> dict:
    """Return a bucket's file contents keyed by relative path, excluding the library's metadata files."""
    paths_by_name = {
        path.relative_to(root).as_posix(): path
        for path in root.rglob("*")
        if path.is_file()
    }
    return {
        name: path.read_bytes()
        for name, path in paths_by_name.items()
        if not name.startswith("_loadbay/")
    }


_decode = cache(rules.decode)
_message_record = cache(rules.message_record)


def decode_message(message):
    """Decode a text or packed message and return (is_valid, text)."""
    return (
        (True, message.body) if hasattr(message, "body") else _decode(message.payload)
    )


def parse_messages(messages):
    return [
        Line(message, line_no, text, _message_record(text))
        for message in messages
        if decode_message(message)[0]
        for line_no, text in enumerate(
            rules.split_message_lines(decode_message(message)[1]), 1
        )
    ]


def once(messages):
    return list({message.message_id: message for message in messages}.values())


def filter_valid(lines):
    return [line for line in lines if line.order]


def to_table_rows(lines):
    return [rules.to_table_row(line.order) for line in filter_valid(lines)]


class SnapshotTables:
    """Load a snapshot directory into Python objects, exposing each table as an attribute."""

    def __init__(self, folder: Path):
        self.folder = folder

    def __getattr__(self, name):
        if not (path := self.folder / f"{name}.parquet").exists():
            raise AttributeError(name)
        setattr(self, name, collect_rows(pq.read_table(path)))
        return getattr(self, name)

    def json_files(self, dir_pattern="input_data"):
        return [
            file
            for file in self.bucket_files
            if re.fullmatch(rf"({dir_pattern})/[^/]*\.json", file.file_path)
        ]

    @cached_property
    def _lines_by_file(self):
        return {
            file.file_path: [
                Line(file, line_no, text, rules.file_record(text))
                for line_no, text in enumerate(
                    rules.file_lines(file.file_path, file.file_bytes), 1
                )
            ]
            for file in self.bucket_files
        }

    def file_lines(self, files):
        return [line for file in files for line in self._lines_by_file[file.file_path]]

    @cached_property
    def export(self):
        return [
            Line(None, *row, rules.file_record(row.line_text))
            for row in self.order_export_lines
        ]


class PipelineEnvironment:
    """A temporary test environment with a bucket, two subscriptions and an order table."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.bucket, self.text, self.packed, self.table = (
            str(folder / n) for n in ("bucket", "text", "packed", "orders")
        )
        for path in (self.bucket, self.text, self.packed):
            Path(path).mkdir()

    def upload(self, **contents):
        write_files(
            Path(self.bucket),
            {f"input_data/{name}.json": text for name, text in contents.items()},
        )

    def files(self):
        return sorted(read_bucket_files(Path(self.bucket)))

    def deliver(self, subscription, messages):
        """Write message tuples to a subscription directory as a single new Parquet file."""
        schema = to_arrow_schema(
            TEXT_MESSAGE_SCHEMA if subscription == self.text else PACKED_MESSAGE_SCHEMA
        )
        staging_path = Path(subscription) / "_arriving"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in messages], schema
            ),
            staging_path,
        )
        staging_path.rename(staging_path.with_name(f"{uuid.uuid4()}.parquet"))

    def column(self, name, suffix=""):
        return sorted(
            row[0]
            for row in Table(self.spark, self.table + suffix)
            .read()
            .select(name)
            .collect()
        )

    def loaded(self):
        return self.column("Order_ID")

    def rejected(self):
        return self.column("payloadString", "_errors")


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopped_before_commit(table_name):
    """Inject a crash just before the job commits to ``table_name`` (the table's directory name) and expect it to fail."""
    original_commit = StagedLoad.commit

    def commit_or_crash(staged_load):
        if staged_load.table.location.name == table_name:
            raise SimulatedCrash("the job was stopped")
        original_commit(staged_load)

    with patch.object(StagedLoad, "commit", commit_or_crash), pytest.raises(
        Exception, match="the job was stopped"
    ):
        yield
