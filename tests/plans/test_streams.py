from datetime import datetime, timezone

import pytest

from loadbay.plans import streams as plans
from tests import live_tables, rules
from tests.support import (
    assert_rows,
    group_by,
    parse_messages,
    once,
    collect_rows,
    size,
    to_table_rows,
    decode_message,
    filter_valid,
)


@pytest.mark.parametrize(
    "plan", [plans.job_orders_messages, plans.stream_triggered_append]
)
def test_loads_text_messages(run, tables, plan):
    assert_rows(run(plan), to_table_rows(parse_messages(tables.text_messages)))


def test_job_orders_compressed(run, tables):
    result = run(plans.job_orders_compressed)
    assert list(map(str, result.schema.types)) == [
        "string",
        "int64",
        "double",
        "int64",
        "string",
        "string",
    ]
    assert_rows(
        result,
        [line.order for line in filter_valid(parse_messages(tables.packed_messages))],
    )


def test_job_all_feeds_one_table(run, tables):
    lines = tables.file_lines(tables.json_files()) + parse_messages(
        tables.text_messages + tables.packed_messages
    )
    assert_rows(run(plans.job_all_feeds_one_table), to_table_rows(lines))


def test_dead_letter_rows(run, tables):
    failures = [
        (message, message.payload)
        for message in tables.packed_messages
        if not decode_message(message)[0]
    ]
    failures += [
        (line.source, line.text.encode())
        for line in parse_messages(tables.packed_messages)
        if not line.order
    ]
    result = collect_rows(run(plans.dead_letter_rows))
    expected = [
        (m.publish_time, data.decode("utf-8", "replace"), data, m.attributes or [])
        for m, data in failures
    ]
    assert_rows([row[:4] for row in result], expected)
    assert all(row.errorMessage for row in result)


def test_audit_tap(run, tables):
    expected = []
    for day, messages in group_by(
        tables.text_messages, lambda message: message.publish_time.date()
    ).items():
        lines = parse_messages(messages)
        valid_count = len(filter_valid(lines))
        expected.append(
            (
                day,
                len(messages),
                len(lines),
                sum(size(line.text) for line in lines),
                valid_count,
                len(lines) - valid_count,
            )
        )
    assert_rows(run(plans.audit_tap), expected)


def test_stream_dedupe_redeliveries(run, tables):
    lines = filter_valid(parse_messages(once(tables.packed_messages)))
    expected = [
        (line.source.message_id, line.line_no, *rules.to_table_row(line.order))
        for line in lines
    ]
    assert_rows(run(plans.stream_dedupe_redeliveries), expected)


def test_stream_schema_change(run, tables):
    def get_expected_channel(line):
        json_type, text = dict(rules.parse_json_object(line.text)[0]).get(
            "Channel", (None, None)
        )
        is_second_run = line.source.publish_time >= datetime(
            2024, 3, 25, tzinfo=timezone.utc
        )
        return text if json_type == "string" and is_second_run else None

    expected = [
        (*line.order, get_expected_channel(line))
        for line in filter_valid(parse_messages(tables.text_messages))
    ]
    assert_rows(run(plans.stream_schema_change), expected)


def test_stream_binary_messages(run, tables):
    expected = [
        (*message, message.publish_time.date()) for message in tables.packed_messages
    ]
    assert_rows(run(plans.stream_binary_messages), expected)


def test_stream_text_messages(run, tables):
    assert_rows(run(plans.stream_text_messages), tables.text_messages)


def test_watch_files(run, tables):
    assert_rows(run(plans.watch_files), [(line.text,) for line in tables.export])


def test_stream_table_append(run, tables):
    assert_rows(
        run(plans.stream_table_append),
        tables.order_details + to_table_rows(tables.export),
    )


def test_stream_hourly_category_totals(run, tables):
    assert_rows(
        run(plans.stream_hourly_category_totals),
        live_tables.category_totals(tables.text_messages),
    )


def test_stream_error_rate(run, tables):
    assert_rows(
        run(plans.stream_error_rate), live_tables.error_rates(tables.text_messages)
    )


def test_stream_latest_order_state(run, tables):
    assert_rows(
        run(plans.stream_latest_order_state),
        live_tables.current_orders(tables.text_messages),
    )


def test_stream_publisher_sessions(run, tables):
    assert_rows(
        run(plans.stream_publisher_sessions),
        live_tables.sessions(tables.packed_messages),
    )


def test_stream_cross_feed_match(run, tables):
    assert_rows(
        run(plans.stream_cross_feed_match),
        live_tables.expected_cross_feed_matches(
            tables.text_messages, tables.packed_messages
        ),
    )


def test_stream_publisher_silence(run, tables):
    expected = live_tables.silences(tables.text_messages + tables.packed_messages)
    assert_rows(run(plans.stream_publisher_silence), expected, digits=12)


def test_job_orders_named_table(run, tables):
    reloaded = to_table_rows(tables.export)
    streamed = to_table_rows(parse_messages(tables.text_messages))
    expected = [("reload", *row) for row in reloaded] + [
        ("stream", *row) for row in reloaded + streamed
    ]
    assert_rows(run(plans.job_orders_named_table), expected)
