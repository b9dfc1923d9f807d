"""List the files in a bucket (a folder tree) into a *manifest*, then read exactly those files.

The inbox jobs must load, move and report on the same set of files. Spark's file sources cannot guarantee that:
they relist on every read, skip empty files and names that start with ``_`` or ``.``, take their paths from a
driver-side list and do not number lines. The manifest is therefore a DataFrame, and tasks open the files it lists.
"""

import math
import os
import posixpath
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.buffers import FLUSH_BYTES
from loadbay.functions.decoders import CorruptPayloadError, inflate_blocks
from loadbay.functions.numbers import total
from loadbay.functions.text import decode_utf8, split_file_lines
from loadbay.operators.frames import flat_map_rows, estimate_parallelism
from loadbay.sources.stores import Store
from loadbay.storage import Location

INBOX_FOLDER = "input_data"
ARCHIVE_FOLDER = "archive"
INBOX_PATTERN = f"{INBOX_FOLDER}/*.json"
ARCHIVE_PATTERN = f"{ARCHIVE_FOLDER}/*.json"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_LINE_END = re.compile(rb"\r\n?|\n")
_WILDCARDS = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}

# Target bytes per task, and the estimated cost of opening a file, expressed in bytes read.
_TASK_BYTES, OPENING_BYTES = 128 << 20, 16 << 10
_LISTING_PAGE = 1000
_MOST_LISTERS = 32
_DEALT_LEVELS = 3

FileAction = Callable[[fs.FileSystem, dict], Iterable[tuple]]


def matches(pattern: str) -> Column:
    """Match ``file_path`` against a case-sensitive glob. Unlike ``*`` and ``?``, ``**`` crosses path separators."""
    tokens = re.split(r"(\*\*/|\*\*|\*|\?)", pattern)
    regex = "".join(_WILDCARDS.get(token) or re.escape(token) for token in tokens)
    return F.col("file_path").rlike(rf"(?s)\A{regex}\z")


def _list_shard(
    files: fs.SubTreeFileSystem, folder: str, shard_id: int = 0, num_shards: int = 1
) -> Iterator[fs.FileInfo]:
    """Yield one shard of a folder's entries. For mounted folders, listing and metadata lookups are paginated."""
    if not isinstance(files.base_fs, fs.LocalFileSystem):
        yield from (
            files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
            if shard_id == 0
            else ()
        )
    elif os.path.isdir(files.base_path + folder):
        with os.scandir(files.base_path + folder) as entries:
            names = (
                entry.name
                for entry in entries
                if zlib.crc32(os.fsencode(entry.name)) % num_shards == shard_id
            )
            while page := [
                posixpath.join(folder, name) for name in islice(names, _LISTING_PAGE)
            ]:
                yield from files.get_file_info(page)


def _walk_files(
    files: fs.FileSystem, entries: Iterable[fs.FileInfo], recursive: bool
) -> Iterator[fs.FileInfo]:
    for entry in entries:
        if entry.is_file:
            yield entry
        elif recursive and entry.type == fs.FileType.Directory:
            yield from _walk_files(files, _list_shard(files, entry.path), recursive)


def _get_file_metadata(file: fs.FileInfo) -> tuple[str, int, int]:
    return file.path, file.size, file.mtime_ns // 1000


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line that starts at or after ``offset``."""
    chunk_size = 1 << 16
    for position in range(offset - 1, file.size(), chunk_size) if offset else ():
        # Read one extra byte to detect a CRLF that spans the chunk boundary.
        match = _LINE_END.search(file.read_at(chunk_size + 1, position))
        if match and match.start() < chunk_size:
            return position + match.end()
    return file.size() if offset else 0


def _read_range(files: fs.FileSystem, part: dict) -> bytes:
    """Read the complete lines that start within a byte range. A file's last range is open-ended."""
    with files.open_input_file(part["file_path"]) as file:
        start = _find_line_start(file, part["range_start"])
        end = (
            file.size()
            if part["range_end"] is None
            else _find_line_start(file, part["range_end"])
        )
        return file.read_at(end - start, start) if end > start else b""


def _count_line_ends(data: bytes) -> int:
    return data.count(b"\n") + data.count(b"\r") - data.count(b"\r\n")


def _hash_range(files: fs.FileSystem, part: dict) -> list[tuple]:
    hasher = sha256()
    with files.open_input_file(part["file_path"]) as file:
        end = part.get("range_end") or file.size()
        for offset in range(part.get("range_start", 0), end, FLUSH_BYTES):
            hasher.update(file.read_at(min(FLUSH_BYTES, end - offset), offset))
    return [(hasher.hexdigest(),)]


def _read_gzip_blocks(
    files: fs.FileSystem, path: str, block_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Yield line-aligned blocks of a gzip file with their line offsets. A corrupt file raises before yielding."""
    with files.open_input_file(path) as file:
        for _ in inflate_blocks(file):
            pass
        file.seek(0)
        buffer, lines_before = bytearray(), 0
        for chunk in inflate_blocks(file):
            buffer += chunk
            if len(buffer) >= block_bytes and (
                block_end := max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
            ):
                block = bytes(buffer[:block_end])
                del buffer[:block_end]
                yield block, lines_before
                lines_before += _count_line_ends(block)
        yield bytes(buffer), lines_before


def _split_block_lines(
    blocks_df: DataFrame, keep_byte_order_mark: bool = False
) -> DataFrame:
    """Explode each ``block`` into numbered lines. A ``read_error`` produces one row with a null line."""
    block = F.col("block")
    if not keep_byte_order_mark:
        has_bom = (F.col("lines_before") == 0) & (
            F.substring(block, 1, 3) == F.lit(_BYTE_ORDER_MARK)
        )
        block = F.when(has_bom, F.substr(block, F.lit(4))).otherwise(block)
    lines = F.when(F.isnull("read_error"), split_file_lines(F.col("block"))).otherwise(
        F.array(F.lit(None))
    )
    return (
        blocks_df.withColumn("block", decode_utf8(block))
        .select("*", F.posexplode(lines).alias("line_no", "line_text"))
        .withColumn("line_no", F.col("lines_before") + F.col("line_no") + 1)
        .drop("block", "lines_before")
    )


def split_stored_file_lines(files: DataFrame) -> DataFrame:
    """Like :meth:`Bucket.lines`, but for uncompressed file contents stored in a ``file_bytes`` column."""
    blocks_df = files.withColumnRenamed("file_bytes", "block")
    return _split_block_lines(
        blocks_df.selectExpr("*", "0L AS lines_before", "string(NULL) AS read_error")
    )


class Bucket:
    """The files under ``root``, identified by their relative paths.

    Files larger than ``range_bytes`` are split into byte ranges and read in parallel, unless they are gzipped.
    """

    def __init__(self, spark: SparkSession, root: str, range_bytes: int = 8 << 20):
        self.spark = spark
        self.root = root
        folder = Location(spark, root)
        self.store = Store.at(folder.resolved, folder.setting)
        self.range_bytes = range_bytes

    def for_each(
        self, df: DataFrame, action: FileAction, **fields: pa.DataType
    ) -> DataFrame:
        """Flat-map ``action(filesystem, row)`` over ``df``, adding each result tuple to its row as ``fields``."""
        store = self.store

        def process_batch(batch: pa.RecordBatch) -> Iterator[Iterable[tuple]]:
            files = store.open()
            return (action(files, row) for row in batch.to_pylist())

        return flat_map_rows(df, process_batch, fields)

    def manifest(self, pattern: str) -> DataFrame:
        """List the ``file_path``, ``size_bytes`` and ``modified_at`` of each matching file, including empty files.

        A mounted folder's entries and their subtrees are sharded across tasks by name hash. On other stores, PyArrow
        can only list a folder in full, so each folder is listed by one task, and subfolders are repartitioned across
        tasks for the first few levels. At the last of those levels, each task lists its entire subtree.
        Every Spark action repeats the listing, so materialize the manifest before reusing it.
        """
        folder = re.split(r"[*?]", pattern)[0].rpartition("/")[0]
        recursive = bool(re.search(r"/|\*\*", pattern.removeprefix(f"{folder}/")))
        num_tasks = min(self.spark.sparkContext.defaultParallelism, _MOST_LISTERS)
        num_shards = num_tasks if self.store.is_mounted else 1
        fields = {
            "file_path": pa.string(),
            "size_bytes": pa.int64(),
            "modified_at": pa.timestamp("us", "UTC"),
        }

        def list_files(files: fs.FileSystem, shard: dict) -> Iterator[tuple]:
            return map(
                _get_file_metadata,
                _walk_files(
                    files,
                    _list_shard(files, folder, shard["id"], num_shards),
                    recursive,
                ),
            )

        if recursive and not self.store.is_mounted:
            manifest_df = self._list_by_folder(folder, num_tasks, fields)
        else:
            manifest_df = self.for_each(
                self.spark.range(0, num_shards, 1, num_shards), list_files, **fields
            )
        manifest_df = manifest_df.where(matches(pattern)).select(*fields)
        return (
            manifest_df
            if num_shards == num_tasks
            else manifest_df.repartition(num_tasks, "file_path")
        )

    def _list_by_folder(
        self, root_folder: str, num_tasks: int, fields: dict[str, pa.DataType]
    ) -> DataFrame:
        """List files recursively. Subfolders that have yet to be listed are represented by rows with a null size."""

        def expand_entry(
            files: fs.FileSystem, entry: dict, list_subtree: bool
        ) -> Iterator[tuple]:
            if entry["size_bytes"] is not None:
                yield tuple(entry.values())
                return
            children = _list_shard(files, entry["file_path"])
            for info in (
                _walk_files(files, children, recursive=True)
                if list_subtree
                else children
            ):
                if info.is_file:
                    yield _get_file_metadata(info)
                elif info.type == fs.FileType.Directory:
                    yield info.path, None, None

        entries_df = (
            self.spark.range(0, 1, 1, 1)
            .select(F.lit(root_folder), *[F.lit(None).cast("bigint")] * 2)
            .toDF(*fields)
        )
        for _ in range(_DEALT_LEVELS):
            entries_df = self.for_each(
                entries_df, partial(expand_entry, list_subtree=False), **fields
            )
            entries_df = entries_df.repartition(num_tasks, "file_path")
        return self.for_each(
            entries_df, partial(expand_entry, list_subtree=True), **fields
        )

    def _ranges(self, manifest_df: DataFrame) -> tuple[DataFrame, int, bool]:
        """Return the files' byte ranges, the number of read tasks, and whether any file exceeds ``range_bytes``."""
        size = F.col("size_bytes")
        cost_bytes, max_file_bytes = manifest_df.agg(
            total(size + OPENING_BYTES), F.max(size)
        ).first()
        num_tasks = max(
            estimate_parallelism(self.spark, cost_bytes),
            math.ceil(cost_bytes / _TASK_BYTES),
        )
        step = f"{self.range_bytes}L"
        last_byte = "if(endswith(file_path, '.gz'), 0, greatest(size_bytes - 1, 0))"
        ranges_df = manifest_df.selectExpr(
            "*", f"explode(sequence(0L, {last_byte}, {step})) AS range_start"
        ).selectExpr(
            "*",
            f"if(range_start + {step} <= {last_byte}, range_start + {step}, NULL) AS range_end",
        )
        return ranges_df, num_tasks, (max_file_bytes or 0) > self.range_bytes

    def lines(
        self, manifest_df: DataFrame, keep_byte_order_mark: bool = False
    ) -> DataFrame:
        """Read the listed files as one row per line, with the manifest columns, 1-based ``line_no`` and ``line_text``.

        A missing file, permission error or corrupt file produces one row with a null line and a ``read_error``. Other
        errors may be transient and fail the task. Lines are never shuffled: to number the lines of a large file,
        a first pass counts the line endings in each byte range.
        """
        block_bytes = self.range_bytes

        def count_lines(files: fs.FileSystem, part: dict) -> list[tuple]:
            try:
                return [
                    (
                        (
                            0
                            if part["range_end"] is None
                            else _count_line_ends(_read_range(files, part))
                        ),
                    )
                ]
            except (FileNotFoundError, PermissionError):
                return [(0,)]

        def read_blocks(files: fs.FileSystem, part: dict) -> Iterator[tuple]:
            try:
                if part["file_path"].endswith(".gz"):
                    yield from (
                        (*block, None)
                        for block in _read_gzip_blocks(
                            files, part["file_path"], block_bytes
                        )
                    )
                else:
                    yield _read_range(files, part), part["earlier_lines"], None
            except (FileNotFoundError, PermissionError, CorruptPayloadError) as error:
                if part["range_start"] == 0:
                    yield None, None, f"file cannot be read: {error}"

        ranges_df, num_tasks, has_large_files = self._ranges(manifest_df)
        line_offset = F.lit(0)
        if has_large_files:
            ranges_df = self.for_each(
                ranges_df.repartition(num_tasks), count_lines, line_ends=pa.int64()
            )
            file_window = Window.partitionBy("file_path").orderBy("range_start")
            line_offset = F.sum("line_ends").over(file_window) - F.col("line_ends")
        ranges_df = ranges_df.withColumn("earlier_lines", line_offset).repartition(
            num_tasks
        )
        blocks_df = self.for_each(
            ranges_df,
            read_blocks,
            block=pa.binary(),
            lines_before=pa.int64(),
            read_error=pa.string(),
        )
        blocks_df = blocks_df.select(
            *manifest_df.columns, "block", "lines_before", "read_error"
        )
        return _split_block_lines(blocks_df, keep_byte_order_mark)

    def checksums(self, manifest_df: DataFrame) -> DataFrame:
        """Add each file's standard ``sha256`` checksum. Hashing a single file cannot be parallelized."""
        repartitioned_df = manifest_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        return self.for_each(repartitioned_df, _hash_range, sha256=pa.string())

    def fingerprints(self, manifest_df: DataFrame) -> DataFrame:
        """Add a content ``fingerprint`` for each file: the SHA-256 of its ordered per-range SHA-256 digests."""
        ranges_df, num_tasks, _ = self._ranges(manifest_df)
        ordered_digests = F.array_sort(
            F.collect_list(F.struct("range_start", "digest"))
        )["digest"]
        return (
            self.for_each(
                ranges_df.repartition(num_tasks), _hash_range, digest=pa.string()
            )
            .groupBy(*manifest_df.columns)
            .agg(F.sha2(F.array_join(ordered_digests, ""), 256).alias("fingerprint"))
        )
