import json
from collections import Counter
from itertools import product

import pytest

from loadbay.plans import exports as plans
from loadbay.reports.orders import reload_diff
from loadbay.sources.snapshot import SCHEMAS
from tests import rules
from tests.support import (
    assert_rows,
    group_by,
    collect_rows,
    to_table_rows,
    filter_valid,
)


@pytest.mark.parametrize("plan", [plans.job_orders_file, plans.conform_string_schema])
def test_returns_string_rows(run, tables, plan):
    assert_rows(run(plan), to_table_rows(tables.export))


@pytest.mark.parametrize(
    "plan", [plans.project_order_columns, plans.write_table_overwrite]
)
def test_returns_typed_rows(run, tables, plan):
    assert_rows(run(plan), [line.order for line in filter_valid(tables.export)])


def test_write_text_shards(run, tables):
    assert_rows(
        run(plans.write_text_shards),
        [(line.text,) for line in filter_valid(tables.export)],
    )


def test_parse_orders_lenient(run, tables):
    result = collect_rows(run(plans.parse_orders_lenient))
    expected = [
        (line.line_no, bool(line.order), *(line.order or [None] * 6))
        for line in tables.export
    ]
    assert_rows([row[:-1] for row in result], expected)
    assert all(row.error is None if row.ok else row.error for row in result)


def test_render_orders(run, tables):
    def render_order(order):
        fields = [
            "null" if value is None else value for value in rules.to_table_row(order)
        ]
        return "OrderDetails(orderID={}, amount={}, profit={}, quantity={}, category={}, subCategory={})".format(
            *fields
        )

    assert_rows(
        run(plans.render_orders),
        [
            (line.line_no, render_order(line.order))
            for line in filter_valid(tables.export)
        ],
    )


def test_backfill_missing_rows(run, tables):
    missing_rows = Counter(to_table_rows(tables.export)) - Counter(
        map(tuple, tables.order_details)
    )
    assert_rows(run(plans.backfill_missing_rows), missing_rows.elements())


def test_reload_diff(run, tables):
    old_by_id, new_by_id = (
        group_by(rows, lambda row: row[0])
        for rows in (tables.order_details, to_table_rows(tables.export))
    )
    expected = []
    for order_id in {*old_by_id, *new_by_id}:
        old_count = len(old_by_id[order_id])
        new_count = len(new_by_id[order_id])
        unchanged_count = (
            Counter(old_by_id[order_id]) & Counter(new_by_id[order_id])
        ).total()
        status = (
            "added"
            if not old_count
            else (
                "removed"
                if not new_count
                else "same" if old_count == new_count == unchanged_count else "changed"
            )
        )
        expected.append((order_id, old_count, new_count, unchanged_count, status))
    assert_rows(run(plans.reload_diff), expected)


def run_reload_diff(spark, table_rows, export_rows):
    lines = [
        json.dumps(dict(zip(rules.FILE_KEYS, row))) if isinstance(row, tuple) else row
        for row in export_rows
    ]
    export_df = spark.createDataFrame(
        list(enumerate(lines)), SCHEMAS["order_export_lines"]
    )
    return reload_diff(
        spark.createDataFrame(table_rows, SCHEMAS["order_details"]), export_df
    )


def test_reload_diff_distinguishes_fields_that_collide_when_concatenated(spark):
    values = [None, "", ",", "\\", "\\,", "\\N", "N"]
    pairs = list(product(product(values, repeat=2), repeat=2))
    old_rows, new_rows = (
        [(str(i), "1.0", "2.0", "3", *pair[side]) for i, pair in enumerate(pairs)]
        for side in (0, 1)
    )
    expected = [
        (str(i), 1, 1, int(a == b), "same" if a == b else "changed")
        for i, (a, b) in enumerate(pairs)
    ]
    assert_rows(run_reload_diff(spark, old_rows, new_rows), expected)


def test_reload_diff_matches_amounts_of_any_magnitude(spark):
    amounts = [
        rules.double_text(amount)
        for amount in (0.0, -0.0, 1275.0, 1e7, 1e-4, 1e23, -1e300, 1e-300, 2.0**89)
    ]
    rows = [(amount, amount, amount, "1", "Home", "Lamps") for amount in amounts]
    assert_rows(
        run_reload_diff(spark, rows, rows),
        [(amount, 1, 1, 1, "same") for amount in amounts],
    )


def test_reload_diff_counts_nulls_duplicates_and_message_rows(spark):
    row = ("B-1", "5.0", "1.0", "1", "Home", "Lamps")
    default_row = (None, "0.0", "0.0", "0", None, None)
    message_rows = [
        (order_id, "5", "1", "1", "Home", "Lamps") for order_id in ("B-1", "", "")
    ]
    table_rows = [row, row, default_row, (None,) * 6, *message_rows]
    export_rows = [row, row, row, "{}", "{}", "", None]
    assert_rows(
        run_reload_diff(spark, table_rows, export_rows),
        [
            ("B-1", 3, 3, 2, "changed"),
            (None, 2, 2, 1, "changed"),
            ("", 2, 0, 0, "removed"),
        ],
    )
    assert_rows(
        run_reload_diff(spark, [], export_rows),
        [("B-1", 0, 3, 0, "added"), (None, 0, 2, 0, "added")],
    )
    assert_rows(run_reload_diff(spark, [row], []), [("B-1", 1, 0, 0, "removed")])
    assert_rows(run_reload_diff(spark, [], []), [])


def test_silent_default_audit(run, tables):
    records = [
        dict(rules.parse_json_object(line.text)[0])
        for line in filter_valid(tables.export)
    ]
    expected = []
    for key in rules.FILE_KEYS:
        missing = [record for record in records if key not in record]
        null_count = sum(
            record[key].type == "null" for record in records if key in record
        )
        case_mismatch_count = sum(
            key.encode().lower() in [field.encode().lower() for field in record]
            for record in missing
        )
        expected.append(
            (
                key,
                len(records) - len(missing) - null_count,
                null_count,
                len(missing),
                case_mismatch_count,
            )
        )
    assert_rows(run(plans.silent_default_audit), expected)
