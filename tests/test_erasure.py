"""Tests for order erasure. The orders and malformed bytes are synthetic."""

from pathlib import Path

import pytest

from loadbay.jobs.erasure import erase_orders
from loadbay.operators.rewrites import drop_lines
from loadbay.session import materialize
from loadbay.sinks.tables import Table
from loadbay.sources.bucket import INBOX_PATTERN, Bucket
from tests.support import (
    assert_rows,
    read_bucket_files,
    sha256,
    stopped_before_commit,
    write_files,
)

MARK = b"\xef\xbb\xbf"
GONE = b'{"orderID": "gone"}'
STAYS = b'{"orderID": "Gone", "category": "\xff\x85"}'


def test_rerun_completes_interrupted_erasure_and_preserves_other_bytes(spark, site):
    # Path -> (original content, expected content, expected line count).
    cases = {
        "input_data/a.json": (
            MARK + GONE + b"\r\n" + STAYS + b"\r" + GONE,
            MARK + STAYS + b"\r",
            1,
        ),
        "input_data/b.json": (GONE + b" x\n{}\n", GONE + b" x\n{}\n", 2),
        "archive/c.json": ((GONE + b"\n") * 25_000, b"", 0),
    }
    write_files(
        Path(site.bucket),
        {"archive/d.txt": GONE}
        | {path: before for path, (before, *_) in cases.items()},
    )
    original_mtime_ns = Path(site.bucket, "input_data/b.json").stat().st_mtime_ns
    table = Table(spark, site.table)
    table.append(
        spark.createDataFrame(zip(["gone", "gone", "gone ", None]), "Order_ID string"),
        "mixed",
    )
    table.append(spark.createDataFrame(zip(["Gone"]), "Order_ID string"), "clean")
    order_ids_df = spark.createDataFrame(
        zip(["gone", "gone", "unknown", None]), "Order_ID string"
    )

    with stopped_before_commit("orders"):
        erase_orders(order_ids_df, site.table, site.bucket)
    assert table.read().count() == 5
    report = erase_orders(order_ids_df, site.table, site.bucket)

    expected_file_rows = [
        (path, 0, line_count, sha256(after))
        for path, (_, after, line_count) in cases.items()
    ]
    assert_rows(report, [*expected_file_rows, ("order_table", 2, 3, None)])
    assert read_bucket_files(Path(site.bucket)) == {"archive/d.txt": GONE} | {
        path: case[1] for path, case in cases.items()
    }
    assert (
        Path(site.bucket, "input_data/b.json").stat().st_mtime_ns == original_mtime_ns
    )
    assert_rows(table.read(), zip(["gone ", None, "Gone"]))
    assert "clean" in table.loads() and len(table.superseded()) == 1


def test_drop_lines_fails_without_rewriting_file_modified_after_listing(spark, site):
    site.upload(a="unwanted\nother\n")
    bucket = Bucket(spark, site.bucket)
    lines_to_drop_df = materialize(
        bucket.lines(materialize(bucket.manifest(INBOX_PATTERN))).where("line_no = 1")
    )
    site.upload(a="resent\nunwanted\nother\n")
    with pytest.raises(Exception, match="has changed since it was listed"):
        drop_lines(bucket, lines_to_drop_df, "run")
    assert read_bucket_files(Path(site.bucket)) == {
        "input_data/a.json": b"resent\nunwanted\nother\n"
    }
