"""Open a folder inside Python tasks with the storage settings and credentials of the Spark session.

Python tasks cannot use Hadoop file systems, so the session's Hadoop configuration is mapped to PyArrow options.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyarrow import fs

# Maps Hadoop S3A config keys (without the "fs.s3a." or "fs.s3a.bucket.<name>." prefix) to PyArrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class Store:
    """A serializable file system configuration that lets any task open a folder."""

    kind: str
    base: str
    options: dict = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, uri: str, get_conf: Callable[[str], str | None]) -> "Store":
        """Build a store for ``uri``, looking up Hadoop settings with ``get_conf``.

        Falls back to the machine's default credentials if none are configured.
        """
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            return cls("LocalFileSystem", rest)
        authority, _, path = rest.removeprefix("//").partition("/")
        if scheme in ("s3", "s3a"):
            options = {
                option: value
                for key, option in _S3_OPTIONS.items()
                if (
                    value := get_conf(f"fs.s3a.bucket.{authority}.{key}")
                    or get_conf(f"fs.s3a.{key}")
                )
            }
            return cls("S3FileSystem", f"{authority}/{path}", options)
        if scheme in ("abfs", "abfss"):
            container, _, host = authority.partition("@")
            options = {
                "account_name": host.partition(".")[0],
                "account_key": get_conf(f"fs.azure.account.key.{host}"),
            }
            return cls("AzureFileSystem", f"{container}/{path}", options)
        if scheme == "gs":
            return cls(
                "GcsFileSystem",
                f"{authority}/{path}",
                {"project_id": get_conf("fs.gs.project.id")},
            )
        if scheme == "hdfs":
            return cls(
                "HadoopFileSystem",
                f"/{path}",
                {"host": f"hdfs://{authority}", "port": 0},
            )
        raise ValueError(f"tasks cannot open files under {scheme}:")

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is locally mounted, so the operating system can list it incrementally."""
        return self.kind == "LocalFileSystem"

    def open(self) -> fs.FileSystem:
        return fs.SubTreeFileSystem(self.base, getattr(fs, self.kind)(**self.options))
