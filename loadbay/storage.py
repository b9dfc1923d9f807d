"""Folder and small-file operations on any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark.sql import SparkSession

TEMP_FILE_PREFIX = "_draft-"


@cache
def _get_jvm_member(jvm, name: str):
    """Return a Java class or static method. Cached because each lookup takes several JVM round trips."""
    class_name, _, member = name.partition("#")
    return (
        getattr(getattr(jvm, class_name), member)
        if member
        else getattr(jvm, class_name)
    )


class Location:
    """A Hadoop path wrapper for managing table and job metadata. Data itself is only read and written by tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _path(self):
        return _get_jvm_member(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    @property
    def resolved(self) -> str:
        """The fully qualified path after mount table resolution, e.g. ``file:/data/in box``. Not percent-encoded."""
        return (
            self._files.resolvePath if self.exists() else self._files.makeQualified
        )(self._path).toString()

    def setting(self, key: str) -> str | None:
        """Look up a storage setting in the Spark or Hadoop configuration, including Hadoop credential providers."""
        value = self.spark.conf.get(
            key, None
        ) or self.spark._jsc.hadoopConfiguration().getPassword(key)
        return "".join(value) if value else None

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries under this folder that match a glob."""
        if not (statuses := self._files.globStatus((self / pattern)._path)):
            return []
        # Fetching a single "{path,path}" string from the JVM is much faster than fetching thousands of entries.
        paths = _get_jvm_member(
            self.spark._jvm, "org.apache.hadoop.fs.FileUtil#stat2Paths"
        )(statuses)
        joined_paths = _get_jvm_member(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils#toString"
        )(paths)[1:-1]
        scheme = joined_paths.partition("/")[0]
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split(f",{scheme}/")
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file; an existing one is never overwritten."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def draft(self) -> "Location":
        """Return a unique sibling path for staging writes. Its prefix hides it from Spark's readers."""
        return self.parent / f"{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"

    @contextmanager
    def scratch(self) -> Iterator["Location"]:
        """Yield a temporary sibling path and delete it recursively on exit."""
        temp_folder = self.draft()
        try:
            yield temp_folder
        finally:
            self._files.delete(temp_folder._path, True)

    def publish(self, staging: "Location") -> bool:
        """Rename ``staging`` to this path. Return False if another writer has already created it."""
        if self.exists():
            return False
        if not self._files.rename(staging._path, self._path):
            if self.exists():
                return False
            raise OSError(f"could not rename {staging.path} to {self.path}")
        # Renaming onto a concurrently created folder moves the staging path inside it, where it stays hidden.
        return not (
            self._files.getFileStatus(self._path).isDirectory()
            and (self / staging.name).exists()
        )
