"""Remove lines from listed files using tasks that are safe to retry at any point.

Line numbers are only valid for the version of a file that was listed, so the rewrite has two phases. Tasks first write
staged copies without modifying the originals. Once that list is materialized, separate tasks commit each copy.
"""

import codecs
import io
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.operators.archive import REPLACED_FOLDER, back_up_file
from loadbay.session import materialize
from loadbay.sources.bucket import Bucket

_STAGING_FOLDER = "_loadbay/drafts"
# Latin-1 maps each byte to a distinct character, so malformed UTF-8 passes through unchanged.
_BYTE_PRESERVING_OPTIONS = {"encoding": "latin-1", "newline": ""}
_BYTE_ORDER_MARK = codecs.BOM_UTF8.decode("latin-1")
_FILE_METADATA_FIELDS = {
    "file_path": pa.string(),
    "size_bytes": pa.int64(),
    "micros": pa.int64(),
}
_STAGED_FILE_SCHEMA = pa.schema(
    {**_FILE_METADATA_FIELDS, "draft": pa.string(), "removed": pa.int64()}
)


def _write_staged_file(
    filesystem: fs.FileSystem, path: str, lines_to_drop: Iterator[int]
) -> tuple[str, int]:
    """Stage a copy of a file, skipping the given ascending line numbers. Return its path and the removed line count."""
    staged_path = f"{_STAGING_FOLDER}/{uuid.uuid4().hex}"
    removed_count = 0
    next_to_drop = next(lines_to_drop, None)
    filesystem.create_dir(_STAGING_FOLDER)
    with (
        io.TextIOWrapper(
            filesystem.open_input_stream(path, compression=None),
            **_BYTE_PRESERVING_OPTIONS,
        ) as source,
        io.TextIOWrapper(
            filesystem.open_output_stream(staged_path, compression=None),
            **_BYTE_PRESERVING_OPTIONS,
        ) as target,
    ):
        for line_no, line in enumerate(source, 1):
            if line_no != next_to_drop:
                target.write(line)
                continue
            if line_no == 1 and line.startswith(_BYTE_ORDER_MARK):
                target.write(_BYTE_ORDER_MARK)
            removed_count, next_to_drop = removed_count + 1, next(lines_to_drop, None)
    return staged_path, removed_count


def _commit_staged_file(
    filesystem: fs.FileSystem, entry: dict, backup_dir: str
) -> list[tuple]:
    path = entry["file_path"]
    staged, target = filesystem.get_file_info([entry["draft"], path])
    if staged.is_file:
        if not target.is_file or (target.size, target.mtime_ns // 1000) != (
            entry["size_bytes"],
            entry["micros"],
        ):
            raise OSError(f"{path} has changed since it was listed; run the job again")
        back_up_file(filesystem, path, f"{backup_dir}/{path}")
        filesystem.move(staged.path, path)
    return []


def drop_lines(bucket: Bucket, lines_df: DataFrame, run_id: str) -> DataFrame:
    """Remove the given ``Bucket.lines`` rows from uncompressed files and return the ``removed`` count per ``file_path``.

    All other bytes are preserved, and each file is replaced atomically. The original is backed up in the ``run_id``
    folder under ``REPLACED_FOLDER``. Only line numbers are shuffled, and both they and the file contents are streamed.
    """
    store = bucket.store
    backup_dir = f"{REPLACED_FOLDER}/{run_id}"

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = store.open()
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_metadata, file_rows in groupby(rows, key=lambda row: row[:-1]):
            values = *file_metadata, *_write_staged_file(
                filesystem, file_metadata[0], (row[-1] for row in file_rows)
            )
            yield pa.record_batch([[value] for value in values], _STAGED_FILE_SCHEMA)

    line_numbers_df = lines_df.selectExpr(
        "file_path", "size_bytes", "unix_micros(modified_at) AS micros", "line_no"
    )
    # Set the partition count explicitly: a few rows can trigger a full file copy, so shuffle size understates the work.
    partitioned_df = line_numbers_df.repartition(
        bucket.spark.sparkContext.defaultParallelism, "file_path"
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_path", "line_no")
    staged_df = materialize(
        sorted_df.mapInArrow(stage_files, from_arrow_schema(_STAGED_FILE_SCHEMA))
    )
    commit_df = bucket.for_each(
        staged_df,
        lambda filesystem, entry: _commit_staged_file(filesystem, entry, backup_dir),
        placed=pa.bool_(),
    )
    commit_df.write.format("noop").mode("append").save()
    return staged_df.select("file_path", "removed")
