"""Brute-force reference implementations of the expected streaming table contents after all messages are delivered."""

from collections import Counter
from datetime import timedelta

from tests.support import group_by, parse_messages, once, size, filter_valid

HOUR = timedelta(hours=1)


def category_totals(messages):
    def get_event_time(line):
        return line.source.sent_at or line.source.publish_time

    def get_group_key(line):
        return (
            get_event_time(line).replace(minute=0, second=0, microsecond=0),
            line.order.category,
        )

    for (hour, category), lines in group_by(
        filter_valid(parse_messages(once(messages))), get_group_key
    ).items():
        sums = [sum(line.order[index] for line in lines) for index in (1, 2, 3)]
        yield hour, category, len(lines), *sums, sum(
            line.source.publish_time - get_event_time(line) > HOUR for line in lines
        )


def error_rates(messages):
    line_counts, error_counts = Counter(), Counter()
    for line in parse_messages(messages):
        publish_time = line.source.publish_time
        for offset in range(4):
            window_start = (
                publish_time.replace(
                    minute=publish_time.minute // 15 * 15, second=0, microsecond=0
                )
                - offset * HOUR / 4
            )
            line_counts[window_start] += 1
            error_counts[window_start] += not line.order
    return [
        (
            window_start,
            n,
            error_counts[window_start],
            error_counts[window_start] / n,
            n >= 20 and 5 * error_counts[window_start] > n,
        )
        for window_start, n in line_counts.items()
    ]


def current_orders(messages):
    for order_id, lines in group_by(
        filter_valid(parse_messages(once(messages))), lambda line: line.order.order_id
    ).items():
        versions = group_by(
            lines, lambda line: (line.source.publish_time, line.source.message_id)
        )
        publish_time, message_id = max(versions)
        orders = [line.order for line in versions[publish_time, message_id]]
        sums = sum(order.amount for order in orders), sum(
            order.profit for order in orders
        )
        yield order_id, len(versions), message_id, publish_time, len(orders), *sums


def sessions(messages):
    session_groups = []
    for message in sorted(
        (m for m in once(messages) if m.publisher is not None),
        key=lambda m: (m.publisher, m[1]),
    ):
        previous = session_groups[-1][-1] if session_groups else None
        if (
            previous
            and previous.publisher == message.publisher
            and message[1] - previous[1] <= HOUR / 2
        ):
            session_groups[-1].append(message)
        else:
            session_groups.append([message])
    return [
        (
            s[0].publisher,
            s[0].publish_time,
            s[-1].publish_time,
            len(s),
            sum(size(m.payload) for m in s),
        )
        for s in session_groups
    ]


def expected_cross_feed_matches(text_messages, packed_messages):
    def get_order_events(messages):
        return {
            (line.source.message_id, line.order.order_id, line.source.publish_time)
            for line in filter_valid(parse_messages(messages))
        }

    text_events_by_order = group_by(
        get_order_events(text_messages), lambda event: event[1]
    )
    for message_id, order_id, packed_time in get_order_events(packed_messages):
        if matched_times := [
            text_time
            for _, _, text_time in text_events_by_order[order_id]
            if abs(text_time - packed_time) <= HOUR
        ]:
            yield message_id, order_id, len(matched_times), min(matched_times)


def silences(messages):
    max_event_time = max(message.publish_time for message in messages)
    for publisher, publisher_messages in group_by(
        (m for m in messages if m.publisher is not None), lambda m: m.publisher
    ).items():
        event_times = sorted({message.publish_time for message in publisher_messages})
        for prior_gap_count, (gap_start, gap_end) in enumerate(
            zip(event_times, [*event_times[1:], None])
        ):
            gap_duration = (gap_end or max_event_time) - gap_start
            prior_duration = gap_start - event_times[0]
            if (
                prior_gap_count >= 10
                and gap_duration * prior_gap_count > 10 * prior_duration
            ):
                yield publisher, gap_start, gap_end, gap_duration.total_seconds(), prior_duration.total_seconds() / prior_gap_count
