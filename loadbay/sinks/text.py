"""Sharded text output."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadbay.session import generate_unique_name
from loadbay.storage import Location


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to ``path`` only if the block succeeds."""
    target = Location(spark, path)
    if not target.exists():
        staging_dir = target.draft()
        yield staging_dir.path
        if target.publish(staging_dir):
            return
    raise FileExistsError(f"{path} exists; earlier output is never overwritten")


def write_shards(lines_df: DataFrame, output_path: str) -> None:
    """Write one text column as part files, one per task, into a new folder."""
    with new_folder(lines_df.sparkSession, output_path) as staging_path:
        lines_df.write.text(staging_path)


@contextmanager
def replaced_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Like ``new_folder``, but move any previous output of this function to a hidden sibling folder."""
    target = Location(spark, path)
    marker_name = "_REPLACEABLE"
    if target.names("*") and not (target / marker_name).exists():
        raise FileExistsError(f"{path} holds files that this job did not write")
    staging_dir = target.draft()
    yield staging_dir.path
    (staging_dir / marker_name).write_text("")
    if target.exists():
        (target.parent / generate_unique_name(f"_superseded-{target.name}")).publish(
            target
        )
    if not target.publish(staging_dir):
        raise FileExistsError(f"another job has written {path}")
