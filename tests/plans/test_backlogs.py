import math
from collections import Counter
from datetime import timedelta
from decimal import Decimal

from loadbay.plans import backlogs as plans
from tests import rules
from tests.support import (
    assert_rows,
    group_by,
    parse_messages,
    once,
    collect_rows,
    decode_message,
    filter_valid,
)

HOUR = timedelta(hours=1)


def test_split_message_lines(run, tables):
    expected = [
        (line.source.message_id, line.line_no, line.text)
        for line in parse_messages(tables.text_messages)
    ]
    assert_rows(run(plans.split_message_lines), expected)


def test_parse_orders_strict(run, tables):
    result = collect_rows(run(plans.parse_orders_strict))
    lines = parse_messages(tables.text_messages)
    expected = [
        (
            line.source.message_id,
            line.line_no,
            bool(line.order),
            *(line.order or [None] * 6),
        )
        for line in lines
    ]
    assert_rows([row[:-1] for row in result], expected)
    assert all(row.error is None if row.ok else row.error for row in result)


def test_json_field_drift(run, tables):
    fields = [
        (key, value.type, line.source)
        for line in parse_messages(once(tables.text_messages))
        for key, value in dict(rules.parse_json_object(line.text)[0] or []).items()
    ]
    expected = []
    for (key, json_type), group in group_by(fields, lambda field: field[:2]).items():
        publish_times = [field[2].publish_time for field in group]
        publishers = {field[2].publisher for field in group} - {None}
        expected.append(
            (
                key,
                json_type,
                len(group),
                len(publishers),
                min(publish_times),
                max(publish_times),
                key in rules.MESSAGE_KEYS,
            )
        )
    assert_rows(run(plans.json_field_drift), expected)


def test_silent_loss_audit(run, tables):
    expected = []
    for line in filter_valid(parse_messages(once(tables.text_messages))):
        fields, trailing_text = rules.parse_json_object(line.text)
        line_key = line.source.message_id, line.line_no
        expected += [(*line_key, "trailing", "trailing", None, None)] * bool(
            trailing_text
        )
        for key, loaded_value in zip(rules.MESSAGE_KEYS[1:4], line.order[1:4]):
            raw_value = Decimal(dict(fields)[key].text)
            if raw_value != loaded_value:
                expected.append(
                    (
                        *line_key,
                        key,
                        "cut" if int(raw_value) == loaded_value else "wrapped",
                        float(raw_value),
                        loaded_value,
                    )
                )
    assert_rows(run(plans.silent_loss_audit), expected)


def test_audit_sample(spark, run, tables):
    result = collect_rows(run(plans.audit_sample))
    populations = group_by(
        parse_messages(once(tables.text_messages)), lambda line: line.source.publisher
    )
    samples = group_by(result, lambda row: row.publisher)
    relative_ranks = []
    assert samples.keys() == populations.keys()
    for publisher, rows in samples.items():
        lines = sorted(
            (line.source.message_id, line.line_no, line.text)
            for line in populations[publisher]
        )
        assert sorted(row.slot for row in rows) == list(
            range(1, min(20, len(lines)) + 1)
        )
        assert {row.population for row in rows} == {len(lines)}
        sampled_indices = {lines.index(row[3:]) for row in rows}
        assert len(sampled_indices) == len(rows)
        relative_ranks += [(index + 0.5) / len(lines) for index in sampled_indices]
    assert abs(sum(relative_ranks) - len(relative_ranks) / 2) <= 1.2 * math.sqrt(
        len(relative_ranks)
    )
    assert_rows(plans.audit_sample(spark, str(tables.folder)), result)


def test_publisher_scorecard(run, tables):
    expected = []
    for publisher, deliveries in group_by(
        tables.packed_messages, lambda message: message.publisher
    ).items():
        messages = once(deliveries)
        late_count = sum(
            m.sent_at is not None and m.publish_time - m.sent_at > HOUR
            for m in messages
        )
        corrupt_count = sum(not decode_message(m)[0] for m in messages)
        lines = parse_messages(messages)
        valid_count = len(filter_valid(lines))
        expected.append(
            (
                publisher,
                len(deliveries),
                len(messages),
                late_count,
                corrupt_count,
                valid_count,
                len(lines) - valid_count,
            )
        )
    assert_rows(run(plans.publisher_scorecard), expected)


def test_unify_order_dialects(run, tables):
    feeds = {
        "files": tables.file_lines(tables.json_files()),
        "text": parse_messages(once(tables.text_messages)),
        "packed": parse_messages(once(tables.packed_messages)),
    }
    expected = []
    for feed, lines in feeds.items():
        records = ((line, *rules.parse_any_record(line.text)) for line in lines)
        expected += [
            (feed, str(line.source[0]), line.line_no, dialect, *order)
            for line, dialect, order in records
            if order
        ]
    assert_rows(run(plans.unify_order_dialects), expected)


def test_reconcile_files_and_messages(run, tables):
    unique_files = {
        file.file_bytes: file for file in tables.json_files("input_data|archive")
    }.values()
    feeds = tables.file_lines(unique_files), parse_messages(once(tables.text_messages))
    file_orders, message_orders = (
        group_by(filter_valid(lines), lambda line: line.order.order_id)
        for lines in feeds
    )
    expected = []
    for order_id in {*file_orders, *message_orders} - {None}:
        file_amounts, message_amounts = (
            [int(line.order.amount) for line in orders[order_id]]
            for orders in (file_orders, message_orders)
        )
        is_match = (len(file_amounts), sum(file_amounts)) == (
            len(message_amounts),
            sum(message_amounts),
        )
        status = (
            "only_messages"
            if not file_amounts
            else (
                "only_files"
                if not message_amounts
                else "match" if is_match else "differs"
            )
        )
        totals = float(sum(file_amounts)) if file_amounts else None, (
            sum(message_amounts) if message_amounts else None
        )
        expected.append(
            (order_id, len(file_amounts), len(message_amounts), *totals, status)
        )
    assert_rows(run(plans.reconcile_files_and_messages), expected, digits=13)


def test_approx_distinct_orders(run, tables):
    lines = filter_valid(parse_messages(tables.text_messages + tables.packed_messages))
    lines_by_day = group_by(lines, lambda line: line.source.publish_time.date())
    result = collect_rows(run(plans.approx_distinct_orders))
    assert sorted(row.publish_day for row in result) == sorted(lines_by_day)
    for row in result:
        for estimate, window_days in ((row.day_orders, 1), (row.week_orders, 7)):
            order_ids = {
                line.order.order_id
                for lag in range(window_days)
                for line in lines_by_day[row.publish_day - timedelta(lag)]
            }
            assert abs(estimate - len(order_ids)) <= max(2, 0.05 * len(order_ids))


def test_forecast_message_volume(run, tables):
    messages = once(tables.text_messages) + once(tables.packed_messages)
    hourly_counts = Counter(
        message.publish_time.replace(minute=0, second=0, microsecond=0)
        for message in messages
    )
    forecast_hours = [
        max(hourly_counts) - lag * HOUR for lag in range(168 if hourly_counts else 0)
    ]
    result = collect_rows(run(plans.forecast_message_volume))
    assert_rows(
        [row[:2] for row in result],
        [(hour, hourly_counts[hour]) for hour in forecast_hours],
    )
    assert all(0 <= row.forecast < math.inf for row in result)


def test_forecast_outperforms_historical_mean_baseline(spark, large_tables):
    result = collect_rows(
        plans.forecast_message_volume(spark, str(large_tables.folder))
    )
    publish_times = [
        message.publish_time
        for message in once(large_tables.text_messages)
        + once(large_tables.packed_messages)
    ]
    forecast_start = min(row.hour_start for row in result)
    historical_mean = sum(time < forecast_start for time in publish_times) / math.ceil(
        (forecast_start - min(publish_times)) / HOUR
    )
    baseline_error = sum(abs(row.actual - historical_mean) for row in result)
    assert (
        sum(abs(row.actual - row.forecast) for row in result) <= 0.75 * baseline_error
    )
