import gzip
import os
import random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from loadbay.operators.archive import move_files, plan_moves
from loadbay.session import materialize
from loadbay.sources.bucket import Bucket
from loadbay.sources.stores import Store
from loadbay.storage import Location
from tests import rules
from tests.support import assert_rows, read_bucket_files, write_files


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("in/*.json", ["in/_a.json"]),
        ("in/**/?.json", ["in/sub/c.json", "in/sub/deep/d.json"]),
        ("*/*.json", ["in/_a.json", "out/e.json"]),
        ("*.json", ["top.json"]),
        ("in/b.JSON", ["in/b.JSON"]),
        ("missing/*", []),
    ],
)
def test_manifest_lists_files_matching_glob(spark, tmp_path, pattern, expected):
    paths = [
        "in/_a.json",
        "in/b.JSON",
        "in/sub/c.json",
        "in/sub/deep/d.json",
        "out/e.json",
        "top.json",
    ]
    write_files(tmp_path / "a b%20", dict.fromkeys(paths, ""))
    assert (
        sorted(
            row.file_path
            for row in Bucket(spark, f"{tmp_path}/a b%20").manifest(pattern).collect()
        )
        == expected
    )


@pytest.mark.parametrize("range_bytes", [1, 7, 100_000])
def test_lines_are_independent_of_split_boundaries(spark, tmp_path, range_bytes):
    rng = random.Random(4)
    fragments = ["\r", "\n", "\r\n", "a", "é", "🪁", "\ufeff", "a longer stretch"]
    contents = {
        f"{i}.txt": "".join(rng.choices(fragments, k=i)).encode() for i in range(40)
    }
    contents["many.gz"] = gzip.compress(
        "".join(rng.choices(fragments, k=12_000)).encode(), 0
    )
    write_files(tmp_path, contents)

    bucket = Bucket(spark, str(tmp_path), range_bytes)
    expected = [
        (name, *line)
        for name, data in contents.items()
        for line in enumerate(rules.file_lines(name, data), 1)
    ]
    assert_rows(
        bucket.lines(bucket.manifest("*")).select("file_path", "line_no", "line_text"),
        expected,
    )


def test_fingerprints_match_for_identical_files_and_differ_for_reordered_content(
    spark, tmp_path
):
    write_files(tmp_path, {"a": "12345678", "b": "12345678", "c": "56781234"})
    bucket = Bucket(spark, str(tmp_path), range_bytes=4)
    fingerprints = dict(
        bucket.fingerprints(bucket.manifest("*"))
        .select("file_path", "fingerprint")
        .collect()
    )
    assert fingerprints["a"] == fingerprints["b"] != fingerprints["c"]


def test_move_files_is_idempotent_and_loses_no_data(spark, tmp_path):
    pending = {
        "input_data/input_data": "new",
        "input_data/grows": "1",
        "input_data/again": "first",
        "other/stays": "x",
    }
    write_files(tmp_path, {**pending, "archive/input_data": "old"})
    bucket = Bucket(spark, str(tmp_path))
    plan_df = materialize(
        plan_moves(
            bucket, bucket.manifest("**").where(F.col("file_path").isin(*pending))
        )
    )

    def run_moves():
        moves_df = move_files(bucket, plan_df, "run")
        return {row.file_path: row.outcome for row in moves_df.collect()}

    write_files(tmp_path, {"input_data/grows": "12"})
    assert run_moves() == dict(zip(pending, ["moved", "changed", "moved", "refused"]))
    write_files(tmp_path, {"input_data/again": "a second upload"})
    assert run_moves() == dict(zip(pending, ["moved", "changed", "moved", "refused"]))

    assert read_bucket_files(tmp_path) == {
        "archive/input_data": b"new",
        "archive/again": b"first",
        "input_data/again": b"a second upload",
        "input_data/grows": b"12",
        "other/stays": b"x",
    }
    assert (tmp_path / "_loadbay/replaced/run/archive/input_data").read_text() == "old"


@pytest.mark.parametrize("touched", [False, True])
def test_existing_target_with_same_size_and_mtime_is_not_treated_as_moved(
    spark, tmp_path, touched
):
    write_files(tmp_path, {"input_data/a": "new", "archive/a": "old"})
    for directory in ("input_data", "archive"):
        os.utime(tmp_path / directory / "a", (1000, 1000))
    bucket = Bucket(spark, str(tmp_path))
    plan_df = materialize(plan_moves(bucket, bucket.manifest("input_data/*")))
    if touched:
        os.utime(tmp_path / "input_data/a")
    outcomes = [move_files(bucket, plan_df, "run").first().outcome for _ in range(2)]
    assert outcomes == ["changed" if touched else "moved"] * 2


def test_flat_directory_is_listed_in_parallel(spark, tmp_path):
    write_files(tmp_path, {f"{i}.json": "" for i in range(3000)})
    partition_sizes = (
        Bucket(spark, str(tmp_path))
        .manifest("*.json")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_sizes) == 3000
    assert len(partition_sizes) == min(spark.sparkContext.defaultParallelism, 32)


def test_remote_subdirectories_are_listed_in_parallel(spark, tmp_path):
    paths = [f"in/only/{i}/a.json" for i in range(40)] + [
        "top.json",
        "in/b.json",
        "in/1/2/3/4/5/c.json",
    ]
    write_files(
        tmp_path / "store",
        {path: path for path in paths} | {"in/empty.json": "", "in/other.txt": ""},
    )
    (marker_dir := tmp_path / "calls").mkdir()
    mounted_bucket, remote_bucket = (
        Bucket(spark, str(tmp_path / "store")) for _ in range(2)
    )
    store = mounted_bucket.store

    def spy_get_file_info(selector):
        if selector.base_dir.startswith("in/only/"):
            (marker_dir / str(TaskContext.get().partitionId())).touch()
        return store.open().get_file_info(selector)

    fake_fs = SimpleNamespace(base_fs=None, get_file_info=spy_get_file_info)
    remote_bucket.store = SimpleNamespace(is_mounted=False, open=lambda: fake_fs)
    for pattern, expected_count in {
        "**/*.json": 44,
        "in/*/*/a.json": 40,
        "missing/**": 0,
    }.items():
        listing = sorted(remote_bucket.manifest(pattern).collect())
        assert len(listing) == expected_count and listing == sorted(
            mounted_bucket.manifest(pattern).collect()
        )
    assert len(os.listdir(marker_dir)) >= min(spark.sparkContext.defaultParallelism, 4)


def test_store_uses_session_credentials(spark, tmp_path):
    # These are dummy credentials.
    settings = {
        "access.key": "general",
        "bucket.shop.access.key": "own",
        "secret.key": "hush",
        "endpoint.region": "r",
    }
    for key, value in settings.items():
        spark._jsc.hadoopConfiguration().set(f"fs.s3a.{key}", value)
    store = Store.at("s3a://shop/in box", Location(spark, str(tmp_path)).setting)
    assert (store.base, store.options) == (
        "shop/in box",
        {"access_key": "own", "secret_key": "hush", "region": "r"},
    )
    assert "hush" not in repr(store)
