"""Move the files in a manifest to the archive, using idempotent tasks that can be retried at any point."""

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.frames import estimate_size_bytes, estimate_parallelism
from loadbay.sources.bucket import ARCHIVE_FOLDER, INBOX_FOLDER, OPENING_BYTES, Bucket

# Archived files are backed up to this folder of the bucket before a move overwrites them.
REPLACED_FOLDER = "_loadbay/replaced"
_PLANNED_MOVE_BYTES = 32


def archive_path(inbox: str = INBOX_FOLDER, archive: str = ARCHIVE_FOLDER) -> Column:
    """Return ``file_path`` with the first occurrence of ``inbox`` replaced by ``archive``."""
    path_parts = F.split("file_path", re.escape(inbox), 2)
    return F.array_join(path_parts, archive)


def back_up_file(files: fs.FileSystem, path: str, backup_path: str) -> None:
    """Atomically back up a file before it is overwritten, unless an earlier attempt already did."""
    if not files.get_file_info(backup_path).is_file:
        temp_path = posixpath.join(
            posixpath.dirname(backup_path), f"_draft-{uuid.uuid4().hex}"
        )
        files.create_dir(posixpath.dirname(backup_path))
        files.copy_file(path, temp_path)
        files.move(temp_path, backup_path)


def _file_signature(file_info: fs.FileInfo) -> str | None:
    return (
        f"{file_info.size} bytes at {file_info.mtime_ns}" if file_info.is_file else None
    )


def plan_moves(bucket: Bucket, manifest: DataFrame) -> DataFrame:
    """Add each file's archive ``target_path``, and the signature of any existing file at that path as ``occupant``."""

    def get_target_signature(files: fs.FileSystem, listed: dict) -> list[tuple]:
        return [(_file_signature(files.get_file_info(listed["target_path"])),)]

    return bucket.for_each(
        manifest.withColumn("target_path", archive_path()),
        get_target_signature,
        occupant=pa.string(),
    )


def _was_moved(files: fs.FileSystem, listed: dict, backup_path: str) -> bool:
    """Check if another attempt moved the file: the target matches the manifest and is not the pre-existing file."""
    target_info = files.get_file_info(listed["target_path"])
    # Object stores reset the modification time on a move, so the target's can be later but never earlier.
    if (
        not target_info.is_file
        or target_info.size != listed["size_bytes"]
        or target_info.mtime_ns // 1000 < listed["micros"]
    ):
        return False
    if _file_signature(target_info) != listed["occupant"]:
        return True
    source_info, backup_info = files.get_file_info([listed["file_path"], backup_path])
    return (
        target_info.mtime_ns // 1000 == listed["micros"]
        and backup_info.is_file
        and not source_info.is_file
    )


def _move(files: fs.FileSystem, listed: dict, keep_in: str) -> str:
    source = listed["file_path"]
    target = listed["target_path"]
    if source == target:
        return "refused"
    source_info = files.get_file_info(source)
    backup_path = f"{keep_in}/{target}"
    if source_info.is_file and (source_info.size, source_info.mtime_ns // 1000) == (
        listed["size_bytes"],
        listed["micros"],
    ):
        if files.get_file_info(target).is_file:
            back_up_file(files, target, backup_path)
        elif folder := posixpath.dirname(target):
            files.create_dir(folder)
        try:
            files.move(source, target)
            return "moved"
        except FileNotFoundError:
            pass
    return "moved" if _was_moved(files, listed, backup_path) else "changed"


def move_files(bucket: Bucket, planned_moves: DataFrame, run: str) -> DataFrame:
    """Lazily execute the materialized moves from ``plan_moves`` and report the ``outcome`` of each.

    The outcome is ``moved``, including by an earlier attempt; ``refused`` if the source and target paths are the same;
    or ``changed`` if the file no longer matches the manifest, in which case it is left for the next run.
    """
    backup_folder = f"{REPLACED_FOLDER}/{run}"
    work_bytes = (
        estimate_size_bytes(planned_moves) // _PLANNED_MOVE_BYTES * OPENING_BYTES
    )
    moves = planned_moves.selectExpr(
        "file_path",
        "target_path",
        "size_bytes",
        "occupant",
        "unix_micros(modified_at) micros",
    )
    moves = moves.repartition(
        estimate_parallelism(bucket.spark, work_bytes), "file_path"
    )
    results = bucket.for_each(
        moves,
        lambda files, listed: [(_move(files, listed, backup_folder),)],
        outcome=pa.string(),
    )
    return results.drop("occupant", "micros")
