"""Tests for batch job outputs, including after failures, interruptions and reruns."""

import json
import os
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from loadbay.jobs import archive, exports, inbox, payloads, upkeep
from loadbay.operators import archive as moving
from loadbay.operators.compression import compress
from loadbay.operators.dead_letters import ERROR_TABLE_SCHEMA
from loadbay.operators.orders import ORDER_TABLE_SCHEMA
from loadbay.reports.files import preview_load
from loadbay.sinks.destination import InvalidRecordError
from loadbay.sinks.tables import Table
from loadbay.sources.messages import PACKED_MESSAGE_SCHEMA, TEXT_MESSAGE_SCHEMA
from tests.awkward import NOON, file_line, message_line
from tests.support import stopped_before_commit, write_files


def order(order_id):
    return file_line(f'"{order_id}"') + "\n"


def test_extract_sales_loads_or_rejects_every_line(spark, site):
    site.upload(sales="id,product,units,price,time\r\n1,Cable,3,11.95,04/19/22\r\n")
    source = f"{site.bucket}/input_data/*.json"
    with pytest.raises(InvalidRecordError, match="id,product"):
        exports.extract_sales(spark, source, site.table, strict=True)
    with pytest.raises(AnalysisException):
        exports.extract_sales(spark, f"{site.bucket}/*.csv", site.table)
    assert not Path(site.table).exists()

    exports.extract_sales(spark, source, site.table)
    assert spark.read.text(site.table).collect() == [
        ("Cable,35.849999999999994,04/19/22",)
    ]
    assert site.rejected() == ["id,product,units,price,time"]


def test_failed_strict_reload_preserves_existing_table(spark, site):
    site.upload(old=order("old"), new=order("new") + "oops")
    exports.reload_orders(spark, f"{site.bucket}/input_data/old.json", site.table)
    with pytest.raises(InvalidRecordError, match="oops"):
        exports.reload_orders(
            spark, f"{site.bucket}/input_data/new.json", site.table, strict=True
        )
    assert site.loaded() == ["old"]
    exports.reload_orders(spark, f"{site.bucket}/input_data/new.json", site.table)
    assert (site.loaded(), site.rejected()) == (["new"], ["oops"])


def test_reload_from_empty_directory_preserves_existing_table(spark, site):
    site.upload(old=order("old"))
    exports.reload_orders(spark, f"{site.bucket}/input_data", site.table)
    with pytest.raises(FileNotFoundError):
        exports.reload_orders(spark, site.text, site.table)
    assert site.loaded() == ["old"]


@pytest.mark.parametrize("stop_at", ["orders_errors", "orders"])
@pytest.mark.parametrize(
    ("job", "source"),
    [
        (exports.reload_orders, "input_data"),
        (exports.backfill_orders, "input_data"),
        (inbox.reload_from_inbox, ""),
        (inbox.load_whole_files, ""),
        (inbox.sync_bucket, ""),
    ],
)
def test_restarted_job_writes_each_line_exactly_once(spark, site, job, source, stop_at):
    site.upload(good=order("a"), bad="oops")
    with stopped_before_commit(stop_at):
        job(spark, f"{site.bucket}/{source}", site.table)
    job(spark, f"{site.bucket}/{source}", site.table)
    assert (site.loaded(), site.rejected()) == (["a"], ["oops"])


def test_append_loads_each_export_once_without_caching(spark, site, monkeypatch):
    site.upload(a=order("a"))
    inbox.reload_from_inbox(spark, site.bucket, site.table)
    site.upload(b=order("b"))
    inbox.reload_from_inbox(spark, site.bucket, site.table, append=True)
    monkeypatch.setattr(DataFrame, "persist", None)
    for order_id in ("c", None, "dd"):
        site.upload(**{"export": order(order_id) + "oops"} if order_id else {})
        exports.reload_orders(
            spark, f"{site.bucket}/input_data", site.table, append=True
        )
    assert (site.loaded(), site.rejected()) == (["a", "b", "c", "dd"], ["oops", "oops"])
    assert not list(site.folder.glob("_draft-*"))


def test_sync_applies_reuploaded_files_on_session_configured_filesystem(spark, site):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.depot.link./site", site.folder.as_uri()
    )
    uris = "viewfs://depot/site/bucket", "viewfs://depot/site/orders"
    write_files(
        Path(site.bucket),
        {"archive/kept.json": order("kept"), "archive/a.json": order("outdated")},
    )
    site.upload(a=order("a"), b=order("b") * 2)
    assert sorted(
        inbox.sync_bucket(spark, *uris)
        .read()
        .select("Order_ID", "line_no", "status")
        .collect()
    ) == [
        ("a", 1, "replaced"),
        ("b", 1, "added"),
        ("b", 2, "added"),
        ("kept", 1, "kept"),
    ]
    for uploads in ({"c": order("c")}, {"a": order("again"), "b": ""}):
        site.upload(**uploads)
        inbox.sync_bucket(spark, *uris)
    with pytest.raises(FileNotFoundError):
        inbox.sync_bucket(spark, *uris)
    assert site.loaded() == ["again", "c", "kept"]
    assert site.files() == [f"archive/{name}.json" for name in ("a", "b", "c", "kept")]


def test_export_overwrites_only_a_previous_export(spark, site):
    output_path = f"{site.folder}/export"
    for order_id in ("first", "second"):
        rows = [
            (order_id, "1275", None, "+4", "a\nb", None),
            ("unfit", "1", "1", "3.5", None, None),
        ]
        Table(spark, site.table).replace(
            spark.createDataFrame(rows, ORDER_TABLE_SCHEMA)
        )
        exports.export_orders(
            spark, site.table, output_path, errors=f"{site.table}_errors"
        )
    (line,) = spark.read.text(f"{output_path}/*.json").collect()
    assert list(json.loads(line.value).values()) == [
        "second",
        1275.0,
        None,
        4,
        "a\nb",
        None,
    ]
    assert site.column("errorMessage", "_errors") == ["Quantity is no fitting number"]
    with pytest.raises(FileExistsError):
        exports.export_orders(spark, site.table, site.table)


def test_rebuild_and_unify_quarantine_invalid_records_with_their_source(spark, site):
    write_files(
        Path(site.bucket),
        {
            "archive/a.json": order("a") + "oops",
            "archive/copy.json": order("a") + "oops",
        },
    )
    for _ in range(2):
        archive.rebuild_orders(spark, site.bucket, site.table)
    assert site.column("stacktrace", "_errors") == [
        "at file_path archive/a.json\nat line_no 2"
    ]

    lines_df = spark.createDataFrame(
        [("f", 1, "{}")], "file_path string, line_no long, line_text string"
    )
    text_df = spark.createDataFrame(
        [(1, NOON, None, None, None, order("b") + "neither")] * 2, TEXT_MESSAGE_SCHEMA
    )
    packed_df = spark.createDataFrame(
        [(1, NOON, None, None, None, b"\xa0")], PACKED_MESSAGE_SCHEMA
    )
    upkeep.unify_feeds(
        lines_df, text_df, packed_df, site.table, errors=f"{site.table}_mixed"
    )
    assert (site.loaded(), site.column("payloadBytes", "_mixed")) == (
        ["b"],
        [b"neither", b"{}", b"\xa0"],
    )


def test_backfill_is_idempotent(spark, site):
    site.upload(export=order("a") * 2)
    appended = [
        exports.backfill_orders(spark, f"{site.bucket}/input_data", site.table).count()
        for _ in range(2)
    ]
    assert (appended, site.loaded()) == ([2, 0], ["a", "a"])


def test_inbox_reload_archives_files_only_after_commit(spark, site):
    site.upload(first=order("first"), empty="")
    inbox.reload_from_inbox(spark, site.bucket, site.table)
    with pytest.raises(FileNotFoundError):
        inbox.reload_from_inbox(spark, site.bucket, site.table)
    site.upload(second=order("second") + "oops")
    with pytest.raises(InvalidRecordError, match="input_data/second.json"):
        inbox.reload_from_inbox(spark, site.bucket, site.table, strict=True)
    assert site.loaded() == ["first"]
    assert site.files() == [
        "archive/empty.json",
        "archive/first.json",
        "input_data/second.json",
    ]

    site.upload(second=order("repaired"))
    inbox.reload_from_inbox(spark, site.bucket, site.table, strict=True)
    assert (site.loaded(), site.files()[-1]) == (["repaired"], "archive/second.json")


def test_restarted_inbox_reload_completes_pending_moves_and_defers_new_files(
    spark, site
):
    site.upload(a=order("a"), b=order("b") + "oops")
    with stopped_before_commit("moves"):
        inbox.reload_from_inbox(spark, site.bucket, site.table)
    Path(site.bucket, "archive/b.json").rename(Path(site.bucket, "input_data/b.json"))
    site.upload(later=order("later"))

    inbox.reload_from_inbox(spark, site.bucket, site.table)
    assert (site.loaded(), site.files()) == (
        ["a", "b"],
        ["archive/a.json", "archive/b.json", "input_data/later.json"],
    )
    assert site.column("stacktrace", "_errors") == [
        "at file_path input_data/b.json\nat line_no 2"
    ]


def test_tasks_that_crash_after_a_move_are_retried_safely(spark, site, monkeypatch):
    original_move = moving._move

    def move_then_crash(*args):
        outcome = original_move(*args)
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return outcome

    monkeypatch.setattr(moving, "_move", move_then_crash)
    site.upload(a=order("a"), b=order("b"))
    move_log = inbox.archive_inbox(spark, site.bucket, site.table)
    assert [row.outcome for row in move_log.read().collect()] == ["moved", "moved"]
    assert site.files() == ["archive/a.json", "archive/b.json"]


def test_load_whole_files_is_idempotent_and_leaves_rejected_files_in_inbox(spark, site):
    site.upload(sound=order("a") * 2, spoilt=order("b") + "first\nsecond", empty="")
    with stopped_before_commit("moves"):
        inbox.load_whole_files(spark, site.bucket, site.table)
    Path(site.bucket, "archive/sound.json").rename(
        Path(site.bucket, "input_data/sound.json")
    )
    inbox.load_whole_files(spark, site.bucket, site.table)
    assert site.rejected() == ["first"]

    inbox.load_whole_files(spark, site.bucket, site.table)
    assert (site.loaded(), site.rejected()) == (["a", "a"], ["first"])
    assert site.files() == [
        "archive/empty.json",
        "archive/sound.json",
        "input_data/spoilt.json",
    ]


def test_archiving_logs_each_move_once(spark, site):
    site.upload(a="1")
    with stopped_before_commit("moves"):
        inbox.archive_inbox(spark, site.bucket, site.table)
    for _ in range(2):
        move_log = inbox.archive_inbox(spark, site.bucket, site.table)
    assert move_log.read().collect() == [
        ("input_data/a.json", "archive/a.json", 1, "moved")
    ]
    with pytest.raises(ValueError, match="onto themselves"):
        inbox.archive_inbox(spark, site.bucket, site.table, pattern="archive/*.json")


def test_landing_reports_unreadable_files_and_preview_moves_no_files(spark, site):
    write_files(
        Path(site.bucket),
        {
            "input_data/bad.gz": "not gzip",
            "input_data/empty.json": "",
            "input_data/a": "x",
        },
    )
    assert inbox.land_lines(spark, site.bucket, site.table).read().collect() == [
        ("input_data/a", 1, "x")
    ]
    assert site.column("stacktrace", "_errors") == ["at file_path input_data/bad.gz"]
    assert preview_load(spark, site.bucket).count() == 1
    assert site.column("file_path", "_manifest") == site.files()


def test_compaction_bundles_each_file_once(spark, site):
    for name in ("a", "b", None):
        write_files(
            Path(site.bucket),
            {f"archive/{name}.json": f"{name}\n\nlast"} if name else {},
        )
        archive.compact_archive(spark, site.bucket, site.table)
    lines = spark.read.text(f"{site.table}/run-*/archive_day=*/*.gz").collect()
    assert sorted(row.value for row in lines) == ["", "", "a", "b", "last", "last"]
    assert archive.read_bundled_sources(spark, site.table).count() == 2


def test_upsert_and_dedupe_are_idempotent(spark, site):
    body = "\n".join([message_line(), message_line(), "oops"])
    messages_df = spark.createDataFrame(
        [(1, NOON, None, None, None, body)] * 2, TEXT_MESSAGE_SCHEMA
    )
    upkeep.upsert_orders(messages_df, site.table)
    assert site.rejected() == ["oops"]
    upkeep.upsert_orders(messages_df, site.table)
    assert (site.loaded(), site.rejected()) == (["B-1", "B-1"], ["oops"])
    for _ in range(2):
        upkeep.dedupe_orders(spark, site.table)
    assert site.column("copies") == [2]


def test_dead_letter_replay_writes_each_order_once(spark, site):
    payload = f"{file_line()}\noops".encode()
    dead_letters_df = spark.createDataFrame(
        [(NOON, "", payload, None, None, None)] * 2, ERROR_TABLE_SCHEMA
    )
    with stopped_before_commit("orders"):
        upkeep.replay_dead_letters(dead_letters_df, site.table)
    for _ in range(2):
        upkeep.replay_dead_letters(dead_letters_df, site.table)
    assert (site.loaded(), site.column("payloadString", "_unsaved")) == (
        ["B-1"],
        ["oops"],
    )


def test_compressed_output_is_not_published_when_round_trip_fails(
    spark, site, monkeypatch
):
    def lossy_compress(texts, column):
        return compress(texts.withColumn(column, F.rtrim(column)), column)

    monkeypatch.setattr(payloads, "compress", lossy_compress)
    rows = [
        (1, NOON, None, None, None, "kept"),
        (2, NOON, None, None, None, "x" * 200 + " "),
    ]
    with pytest.raises(InvalidRecordError):
        payloads.compress_and_verify(
            spark.createDataFrame(rows, TEXT_MESSAGE_SCHEMA), site.table
        )
    assert (Table(spark, site.table).exists(), site.rejected()) == (False, ["x" * 100])


def test_rescue_reports_unrecoverable_payloads(spark, site):
    messages_df = spark.createDataFrame(
        [(1, NOON, None, None, None, b"\x1f\x8b\x00")] * 2, PACKED_MESSAGE_SCHEMA
    )
    assert payloads.rescue_payloads(messages_df, site.table).read().isEmpty()
    assert site.column("payloadBytes", "_errors") == [b"\x1f\x8b\x00"]
