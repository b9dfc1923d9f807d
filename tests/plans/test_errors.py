import re

from loadbay.plans import errors as plans
from tests import rules
from tests.support import assert_rows, group_by, collect_rows, sha256


def test_replay_dead_letters(run, tables):
    expected = []
    for payload in {row.payload_bytes for row in tables.dead_letters}:
        is_valid, text = rules.decode(
            b"\xbf" + payload if payload.startswith(b"\x1f\x8b") else payload
        )
        for line_no, line in enumerate(
            rules.split_message_lines(text) if is_valid else [], 1
        ):
            dialect, order = rules.parse_any_record(line)
            if order:
                expected.append(
                    (sha256(payload), line_no, dialect, *rules.to_table_row(order))
                )
    assert_rows(run(plans.replay_dead_letters), expected)


def test_dead_letter_triage(run, tables):
    def get_group_key(row):
        message = row.error_message
        pattern = (
            message
            and b" ".join(
                re.sub(rb"[0-9]+", b"#", message.encode().lower()).split()
            ).decode()
        )
        versions = [
            attr["value"]
            for attr in row.attributes or []
            if attr and attr["key"] == "client_version"
        ]
        return row.failed_at.date(), pattern, next(iter(versions), None)

    expected = []
    for group_key, rows in group_by(tables.dead_letters, get_group_key).items():
        failure_times = [row.failed_at for row in rows]
        expected.append(
            (
                *group_key,
                len(rows),
                len({row.payload_bytes for row in rows}),
                min(failure_times),
                max(failure_times),
            )
        )
    assert_rows(run(plans.dead_letter_triage), expected)


def test_poison_payloads(run, tables):
    expected = []
    for payload, rows in group_by(
        tables.dead_letters, lambda row: row.payload_bytes
    ).items():
        failure_times = {row.failed_at for row in rows}
        errors_by_time = group_by(
            (row for row in rows if row.error_message is not None),
            lambda row: row.failed_at,
        )
        last_error = (
            min(row.error_message for row in errors_by_time[max(errors_by_time)])
            if errors_by_time
            else None
        )
        if len(failure_times) >= 3:
            expected.append(
                (
                    sha256(payload),
                    len(payload),
                    len(failure_times),
                    min(failure_times),
                    max(failure_times),
                    last_error,
                )
            )
    assert_rows(run(plans.poison_payloads), expected)


def test_learn_error_groups(run, tables):
    result = collect_rows(run(plans.learn_error_groups))
    expected = [
        (row.failed_at, sha256(row.payload_bytes), row.error_message)
        for row in tables.dead_letters
    ]
    assert_rows([row[:3] for row in result], expected)
    for rows in group_by(result, lambda row: row.group_id).values():
        assert {(row.cause, row.group_failures) for row in rows} == {
            (rows[0].cause, len(rows))
        }
        assert rows[0].cause
