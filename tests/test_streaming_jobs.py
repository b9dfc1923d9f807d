"""Tests that streaming jobs produce the same tables regardless of batch boundaries and restarts."""

import json
import os
import random
import time
from collections import namedtuple
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loadbay.jobs import landed
from loadbay.jobs.inbox import Inbox
from loadbay.jobs.payloads import publish_orders
from loadbay.jobs.upkeep import compact_table
from loadbay.operators.orders import TABLE_COLUMNS
from loadbay.sinks.destination import Destination
from loadbay.sinks.tables import KeyedTable
from loadbay.sources.messages import (
    PACKED_MESSAGE_SCHEMA,
    TEXT_MESSAGE_SCHEMA,
    kafka_to_packed_messages,
)
from loadbay.sources.schema_files import SchemaError
from loadbay.sources.text import read_line_stream
from loadbay.streaming import loaders, matching, monitors, silence
from loadbay.streaming.history import EventHistory
from loadbay.streaming.runner import DRAIN_TRIGGER, Feeds, append_stream
from tests import live_tables
from tests.awkward import NOON, file_line, message_line, packed
from tests.support import assert_rows, stopped_before_commit, write_files

TextMessage = namedtuple("TextMessage", TEXT_MESSAGE_SCHEMA.names)
PackedMessage = namedtuple("PackedMessage", PACKED_MESSAGE_SCHEMA.names)


def make_delivery(message_id, content):
    return message_id, NOON, None, "shop", None, content


def order(order_id, **fields):
    return message_line(f'"{order_id}"', **fields)


def generate_shuffled_deliveries(seed):
    """Return shuffled order messages with redeliveries, on a ten-minute grid so gaps hit the thresholds exactly."""
    rng, messages = random.Random(seed), []
    for message_id in range(90):
        lines = [
            rng.choice(
                [order(rng.choice("aab"), amount=str(message_id)), order("c"), "oops"]
            )
            for _ in "12"
        ]
        published_at = NOON + timedelta(
            minutes=10 * rng.randrange(150), microseconds=rng.choice([0, 0, 1])
        )
        sent_at = rng.choice([None, published_at - timedelta(days=3)])
        messages.append(
            TextMessage(
                message_id,
                published_at,
                sent_at,
                rng.choice("xy"),
                None,
                "\n".join(lines),
            )
        )
    return rng.sample(messages + messages[:30], 120)


def to_packed_messages(messages):
    return [
        PackedMessage(*message[:-1], packed(message.body, "huffman"))
        for message in messages
    ]


@pytest.mark.parametrize("stop_at", ["orders_audit", "orders_errors", "orders"])
def test_loader_writes_exactly_once_after_restart(spark, site, stop_at):
    def drain():
        loaders.load_packed_messages(
            spark, site.packed, site.table, trigger=DRAIN_TRIGGER
        ).awaitTermination()

    site.deliver(
        site.packed,
        [
            make_delivery(1, packed(f"{order('a')}\noops", "gzip")),
            make_delivery(2, b"\xa0"),
        ],
    )
    with stopped_before_commit(stop_at):
        drain()
    site.deliver(site.packed, [make_delivery(3, packed(order("b"), "five_bit"))])
    drain()
    assert (site.loaded(), site.rejected()) == (["a", "b"], ["oops", "�"])
    assert site.column("stage", "_audit") == ["line"] * 4 + ["row"] * 2


def test_strict_loader_fails_on_invalid_line(spark, site):
    site.deliver(site.text, [make_delivery(1, f"{order('a')}\noops")])
    with pytest.raises(StreamingQueryException, match="oops"):
        loaders.load_text_messages(
            spark, site.text, site.table, strict=True, trigger=DRAIN_TRIGGER
        ).awaitTermination()
    assert site.loaded() == []
    assert "oops" in site.column("content", "_audit")


def test_redeliveries_are_deduplicated_after_batch_replay(spark, site, monkeypatch):
    def drain():
        loaders.load_each_message_once(
            spark, site.packed, site.table, trigger=DRAIN_TRIGGER
        ).awaitTermination()

    def load_then_fail(*args):
        original_load(*args)
        raise RuntimeError("stopped before the batch was marked as done")

    delivery = make_delivery(1, f"{order('a')}\noops".encode())
    original_load = loaders.Destination.load
    site.deliver(site.packed, [delivery, delivery])
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="marked as done"
    ):
        patched.setattr(loaders.Destination, "load", load_then_fail)
        drain()
    site.deliver(site.packed, [delivery, make_delivery(2, order("a").encode())])
    drain()
    assert (site.column("message_id"), site.rejected()) == ([1, 2], ["oops"])


def test_loader_rejects_incompatible_schema(spark, site):
    def run_loader(*extra_fields, columns=TABLE_COLUMNS):
        path = site.folder / "schema.json"
        path.write_text(
            json.dumps(
                [{"name": name, "type": "STRING"} for name in columns]
                + list(extra_fields)
            )
        )
        query = loaders.load_text_messages(
            spark, site.text, site.table, schema_file=str(path), trigger=DRAIN_TRIGGER
        )
        query.awaitTermination()

    with pytest.raises(SchemaError, match="no schema file"):
        loaders.load_packed_messages(
            spark, site.packed, site.table, schema_file=f"{site.folder}/absent.json"
        )
    with pytest.raises(SchemaError, match="does not declare Order_ID"):
        run_loader(columns=TABLE_COLUMNS[1:])
    channel_field = {"name": "Channel", "type": "STRING"}
    run_loader(channel_field)
    with pytest.raises(SchemaError, match="drops or retypes Channel"):
        run_loader()
    with pytest.raises(SchemaError, match="requires Zone"):
        run_loader(
            channel_field, {"name": "Zone", "type": "STRING", "mode": "REQUIRED"}
        )


@pytest.mark.parametrize("stop_at", ["moves", "orders"])
def test_watcher_recovers_from_failure_between_move_and_load(spark, site, stop_at):
    def drain():
        loaders.watch_inbox(
            spark, site.bucket, site.table, trigger=DRAIN_TRIGGER
        ).awaitTermination()

    drain()
    site.upload(daily=file_line('"first"') + "\noops", empty="")
    with stopped_before_commit(stop_at):
        drain()
    assert (site.loaded(), site.files()) == (
        [],
        ["archive/daily.json", "archive/empty.json"],
    )

    site.upload(daily=file_line('"under the same name"'))
    drain()
    assert (site.loaded(), site.rejected()) == (
        ["first", "under the same name"],
        ["oops"],
    )
    assert site.files() == ["archive/daily.json", "archive/empty.json"]


def test_file_modified_after_listing_does_not_load_stale_archived_file(
    spark, site, monkeypatch
):
    def touch_then_archive(*args):
        os.utime(f"{site.bucket}/input_data/a.json")
        return original_archive(*args)

    site.upload(a=file_line('"new"'))
    write_files(Path(site.bucket), {"archive/a.json": file_line('"old"')})
    original_archive = Inbox.archive
    for archive_fn, expected in (
        (touch_then_archive, []),
        (original_archive, ["new"]),
        (original_archive, ["new"]),
    ):
        monkeypatch.setattr(Inbox, "archive", archive_fn)
        loaders.watch_inbox(
            spark, site.bucket, site.table, trigger=DRAIN_TRIGGER
        ).awaitTermination()
        assert site.loaded() == expected


def test_running_loader_updates_catalog_table_and_survives_compaction(spark, site):
    spark.sql(f"CREATE DATABASE live LOCATION '{site.folder}'")
    query = loaders.load_text_messages(
        spark, site.text, "live.orders", audit=False, trigger="1 second"
    )
    for message_id in range(3):
        site.deliver(
            site.text, [make_delivery(message_id, f"{order(message_id)}\noops")]
        )
        compact_table(spark, "live.orders")
        deadline = time.monotonic() + 120
        while (
            spark.table("live.orders").count() <= message_id
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    query.stop()
    loaders.load_text_messages(
        spark, site.text, "live.orders", audit=False, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    assert sorted(row.Order_ID for row in spark.table("live.orders").collect()) == [
        "0",
        "1",
        "2",
    ]
    assert spark.table("live.orders_errors").count() == 3


def test_default_trigger_is_5s_for_loaders_and_30s_for_watcher(spark, site):
    queries = [
        loaders.load_text_messages(spark, site.text, site.table),
        loaders.load_packed_messages(spark, site.packed, site.table),
        append_stream(read_line_stream(spark, site.text), f"{site.table}_raw", "lines"),
        loaders.watch_inbox(spark, site.bucket, site.table),
    ]
    intervals = [
        query._jsq.streamingQuery().trigger().intervalMs() for query in queries
    ]
    for query in queries:
        query.stop()
    assert intervals == [5000, 5000, 5000, 30_000]


def test_watched_files_are_appended_once_across_arrivals_and_restarts(spark, site):
    def start_query(trigger):
        return append_stream(
            read_line_stream(spark, site.text).select("line_text"),
            site.table,
            "lines",
            trigger,
        )

    write_files(Path(site.text), {"first": "a\nb"})
    with stopped_before_commit("orders"):
        start_query(DRAIN_TRIGGER).awaitTermination()
    query = start_query("1 second")
    query.processAllAvailable()
    write_files(Path(site.text), {"_arriving": "a"})
    Path(site.text, "_arriving").rename(Path(site.text, "second"))
    deadline = time.monotonic() + 120
    while len(site.column("line_text")) < 3 and time.monotonic() < deadline:
        query.processAllAvailable()
    query.stop()
    write_files(Path(site.text), {"third": "c"})
    start_query(DRAIN_TRIGGER).awaitTermination()
    assert site.column("line_text") == ["a", "a", "b", "c"]


def test_feeds_share_table_and_restart_independently(spark, site):
    def wait_until_loaded(*order_ids):
        deadline = time.monotonic() + 120
        while site.loaded() != list(order_ids) and time.monotonic() < deadline:
            time.sleep(0.3)
        assert site.loaded() == list(order_ids)

    feeds = loaders.load_all_feeds(
        spark, site.bucket, site.text, site.packed, site.table, trigger="1 second"
    )
    try:
        site.deliver(site.text, [make_delivery(1, order("a"))])
        wait_until_loaded("a")
        feeds.stop("text")
        site.deliver(site.text, [make_delivery(2, order("d"))])
        site.deliver(site.packed, [make_delivery(1, packed(order("b"), "gzip"))])
        Path(site.bucket, "input_data").mkdir()
        Path(site.bucket, "input_data/c.tmp").write_text(file_line('"c"'))
        Path(site.bucket, "input_data/c.tmp").rename(
            Path(site.bucket, "input_data/c.json")
        )
        wait_until_loaded("a", "b", "c")
        feeds.start("text")
        wait_until_loaded("a", "b", "c", "d")
    finally:
        feeds.stop()


def test_failed_feed_is_restarted_up_to_retry_limit(spark, site):
    def start_loader(strict_flags):
        return loaders.load_text_messages(
            spark,
            site.text,
            site.table,
            strict=strict_flags.pop(0),
            audit=False,
            trigger=DRAIN_TRIGGER,
        )

    site.deliver(site.text, [make_delivery(1, f"{order('a')}\noops")])
    with pytest.raises(StreamingQueryException, match="oops"):
        Feeds(text=partial(start_loader, [True, True])).start().wait(restarts=1)
    Feeds(text=partial(start_loader, [True, False])).start().wait(restarts=1)
    assert site.loaded() == ["a"]


def test_landing_resumes_and_partitions_by_day(spark, site):
    for message_id in (1, 2):
        site.deliver(site.packed, [make_delivery(message_id, b"\xa0")])
        loaders.land_deliveries(
            spark, site.packed, site.table, trigger=DRAIN_TRIGGER
        ).awaitTermination()
    assert sorted(
        row.message_id
        for row in landed.read_landed_deliveries(spark, site.table).collect()
    ) == [1, 2]
    assert Path(site.table, f"publish_day={NOON.date()}").is_dir()


def test_replay_backfills_only_requested_day(spark, site):
    loaded, missing = (
        make_delivery(number, f"{order(number)}\noops {number}".encode())
        for number in (1, 2)
    )
    next_day = (3, NOON + timedelta(days=1), *loaded[2:])
    site.deliver(site.packed, [loaded, loaded, missing, missing, next_day, next_day])
    landing_path = f"{site.table}_landed"
    loaders.land_deliveries(
        spark, site.packed, landing_path, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    incomplete_df = landed.read_landed_deliveries(spark, landing_path).where(
        "message_id != 2"
    )
    Destination(spark, site.table).load(landed.validate_deliveries(incomplete_df))
    with stopped_before_commit("orders"):
        landed.replay_day(spark, landing_path, str(NOON.date()), site.table)
    assert site.column("message_id") == [1, 1, 3, 3]
    for day in (NOON.date(), NOON.date(), "2001-01-01"):
        landed.replay_day(spark, landing_path, str(day), site.table)
    assert (site.column("message_id"), site.rejected()) == (
        [1, 2, 3, 3],
        ["oops 1"] * 4 + ["oops 2"],
    )


def test_second_export_is_published_with_new_message_ids(spark, site):
    for order_id in "aba":
        lines_df = spark.createDataFrame(
            [(0, file_line(f'"{order_id}"'))], "line_no long, line_text string"
        )
        assert [
            row.order_id for row in publish_orders(lines_df, site.packed).collect()
        ] == [order_id]
    loaders.load_each_message_once(
        spark, site.packed, site.table, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    assert site.loaded() == ["a", "b"]


def test_published_orders_are_ingested_by_streaming_loader(spark, site):
    lines_df = spark.createDataFrame(
        enumerate([file_line(), file_line(amount="1e10"), "oops"]),
        "line_no long, line_text string",
    )
    for _ in range(2):
        publish_orders(lines_df, site.packed, errors=f"{site.table}_unpublished")
    loaders.load_packed_messages(
        spark, site.packed, site.table, strict=True, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    assert site.column("Profit") == ["-12"]
    assert site.column("payloadString", "_unpublished") == [
        "oops",
        file_line(amount="1e10"),
    ]


@pytest.mark.parametrize(
    ("track", "opened", "brute_force"),
    [
        (
            monitors.track_category_totals,
            monitors.category_totals,
            live_tables.category_totals,
        ),
        (monitors.track_error_rate, monitors.error_rates, live_tables.error_rates),
        (
            monitors.track_current_orders,
            monitors.current_orders,
            live_tables.current_orders,
        ),
        (monitors.track_sessions, monitors.publisher_sessions, live_tables.sessions),
    ],
)
def test_monitors_are_unaffected_by_arrival_order_restarts_and_rewrites(
    spark, site, monkeypatch, track, opened, brute_force
):
    def is_second_batch(keyed_table):
        return bool(keyed_table.table.loads()) and not keyed_table.table.superseded()

    monkeypatch.setattr(KeyedTable, "_is_due_for_rewrite", is_second_batch)
    source = site.text
    deliveries = generate_shuffled_deliveries(5)
    if track is monitors.track_sessions:
        source = site.packed
        deliveries = to_packed_messages(deliveries)
    for batch_index in range(3):
        site.deliver(source, deliveries[batch_index::3])
        if batch_index == 1:
            with stopped_before_commit("orders"):
                track(
                    spark, source, site.table, trigger=DRAIN_TRIGGER
                ).awaitTermination()
        else:
            track(spark, source, site.table, trigger=DRAIN_TRIGGER).awaitTermination()
    assert_rows(opened(spark, site.table).read(), brute_force(deliveries))


def test_cross_feed_matches_are_independent_of_arrival_order(spark, site):
    def drain():
        matching.track_cross_feed_matches(
            spark, site.text, site.packed, site.table, trigger=DRAIN_TRIGGER
        ).awaitTermination()

    text = sorted(
        generate_shuffled_deliveries(6), key=lambda message: message.publish_time
    )
    binary = to_packed_messages(
        sorted(
            generate_shuffled_deliveries(7), key=lambda message: message.publish_time
        )
    )
    site.deliver(site.text, text[:50] + text[60:])
    site.deliver(site.packed, binary[:80])
    drain()
    site.deliver(site.text, text[50:60])
    with stopped_before_commit("orders"):
        drain()
    site.deliver(site.packed, binary[80:])
    drain()
    assert_rows(
        matching.get_cross_feed_match_table(spark, site.table).read(),
        live_tables.expected_cross_feed_matches(text, binary),
    )


def test_late_event_reads_only_history_in_its_time_window(spark, site):
    hourly_df = spark.range(240).selectExpr(
        "'text' feed", "id message_id", "'a' order_id", "id * 3600000000 AS at"
    )
    history = EventHistory(spark, site.table, hourly_df.schema.toDDL())
    history.add(hourly_df)
    nearby_df = matching.read_nearby_events(
        history, hourly_df.where("message_id IN (3, 237)")
    )
    assert sorted(row.message_id for row in nearby_df.collect()) == [
        1,
        2,
        3,
        4,
        5,
        235,
        236,
        237,
        238,
        239,
    ]
    assert len(nearby_df.inputFiles()) == 2


def test_silence_alerts_are_opened_closed_and_retracted(spark, site):
    def make_messages(publisher, *minutes):
        return [
            TextMessage(n, NOON + timedelta(minutes=n), None, publisher, None, None)
            for n in minutes
        ]

    def drain():
        silence.track_silences(
            spark, site.text, site.packed, site.table, trigger=DRAIN_TRIGGER
        ).awaitTermination()

    batches = [
        (
            site.text,
            make_messages("x", *range(0, 110, 10), 100)
            + make_messages("y", *range(11), 20)
            + make_messages(None, 400),
            2,
        ),
        (site.packed, make_messages("x", 100, 300), 2),
        (site.text, make_messages("x", 200) + make_messages("y", -900), 0),
    ]
    delivered = []
    for source, batch, alert_count in batches:
        site.deliver(source, batch)
        if source == site.packed:
            with stopped_before_commit("orders"):
                drain()
        drain()
        expected = list(live_tables.silences(delivered := delivered + batch))
        assert len(expected) == alert_count
        assert_rows(silence.silence_alerts(spark, site.table), expected, digits=12)


def test_kafka_records_are_converted_to_packed_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp, "
        "headers array<struct<key:string,value:binary>>"
    )
    kafka_df = spark.createDataFrame(
        [(b"shop", b"\xa0", 1, 5, NOON, [("zone", b"east")])], schema
    )
    assert_rows(
        kafka_to_packed_messages(kafka_df),
        [(2**48 + 5, NOON, None, "shop", [{"key": "zone", "value": "east"}], b"\xa0")],
    )
