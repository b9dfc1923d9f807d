import json
import math
from collections import Counter
from statistics import median

from loadbay.plans import order_table as plans
from tests import rules
from tests.support import (
    assert_rows,
    group_by,
    parse_messages,
    once,
    collect_rows,
    to_table_rows,
    filter_valid,
)

PARSERS_BY_TYPE = {
    "STRING": lambda text: text,
    "INTEGER": lambda text: rules.integer(text, 64),
    "INT64": lambda text: rules.integer(text, 64),
    "FLOAT": rules.number,
    "FLOAT64": rules.number,
    "NUMERIC": lambda text: rules.decimal(text, "1E29", "1E-9"),
}


def test_conform_schema_file(run, tables):
    expected = []
    for row in tables.order_details:
        parsed = [
            PARSERS_BY_TYPE[dtype](text)
            for dtype, text in zip(
                "STRING NUMERIC FLOAT INTEGER STRING STRING".split(), row
            )
        ]
        if row.order_id is not None and parsed.count(None) == row.count(None):
            expected.append((*parsed, None))
    assert_rows(run(plans.conform_schema_file), expected)


def test_upsert_orders(run, tables):
    updates = group_by(
        filter_valid(parse_messages(once(tables.text_messages))),
        lambda line: line.order.order_id,
    )
    expected = [row for row in tables.order_details if row.order_id not in updates]
    for lines in updates.values():
        versions = group_by(
            lines, lambda line: (line.source.publish_time, line.source.message_id)
        )
        expected += to_table_rows(versions[max(versions)])
    assert_rows(run(plans.upsert_orders), expected)


def test_dedupe_order_table(run, tables):
    def dedupe_key(row):
        return (
            row[0],
            *(
                text if rules.number(text) is None else rules.number(text)
                for text in row[1:4]
            ),
            *row[4:],
        )

    groups = group_by(tables.order_details, dedupe_key).values()
    assert_rows(
        run(plans.dedupe_order_table), [(*min(rows), len(rows)) for rows in groups]
    )


def test_order_totals(run, tables):
    expected = []
    for order_id, rows in group_by(
        tables.order_details, lambda row: row.order_id
    ).items():
        measures = [
            [value for row in rows if (value := rules.decimal(row[index])) is not None]
            for index in (1, 2)
        ]
        amount, profit = (sum(values) if values else None for values in measures)
        categories = {row.category for row in rows} - {None}
        expected += [
            (order_id, len(rows), len(categories), amount, profit, (profit or 0) < 0)
        ] * (order_id is not None)
    assert_rows(run(plans.order_totals), expected)


def test_category_rollup(run, tables):
    groups = {
        (0, None, None): tables.order_details,
        **group_by(tables.order_details, lambda row: (1, row.category, None)),
        **group_by(
            tables.order_details, lambda row: (2, row.category, row.sub_category)
        ),
    }
    expected = []
    for key, rows in groups.items():
        priced = [
            pair
            for row in rows
            if None
            not in (pair := (rules.decimal(row.amount), rules.decimal(row.profit)))
        ]
        amount = sum(pair[0] for pair in priced)
        profit = sum(pair[1] for pair in priced)
        expected.append(
            (
                *key,
                len(rows),
                len(priced),
                amount,
                profit,
                float(profit) / float(amount) if amount else None,
            )
        )
    assert_rows(run(plans.category_rollup), expected, digits=10)


def test_order_table_profile(run, tables):
    expected = []
    for index, name in enumerate(rules.Order._fields):
        values = [row[index] for row in tables.order_details]
        counts = Counter(value for value in values if value is not None)
        numbers = [
            number for value in values if (number := rules.number(value)) is not None
        ]
        most_common = min(
            counts.items(), key=lambda item: (-item[1], item[0]), default=(None, None)
        )
        extremes = (
            max(map(len, counts), default=None),
            min(numbers, default=None),
            max(numbers, default=None),
        )
        expected.append(
            (
                name,
                values.count(None),
                counts[""],
                len(numbers),
                len(counts),
                *extremes,
                *most_common,
            )
        )
    assert_rows(run(plans.order_table_profile), expected)


def is_valid_schema(fields):
    def is_valid_field(field):
        if not isinstance(field, dict) or not isinstance(field.get("name"), str):
            return False
        is_record = field.get("type") in ("RECORD", "STRUCT") and is_valid_schema(
            field.get("fields")
        )
        is_scalar = field.get("type") in (
            *PARSERS_BY_TYPE,
            "BYTES",
            "BOOLEAN",
            "BOOL",
            "TIMESTAMP",
            "DATE",
        )
        return (is_record or is_scalar) and field.get("mode", "NULLABLE") in (
            "NULLABLE",
            "REQUIRED",
            "REPEATED",
        )

    return (
        isinstance(fields, list)
        and all(map(is_valid_field, fields))
        and len({f["name"] for f in fields}) == len(fields)
    )


def verdict(schema_json, orders):
    try:
        document = json.loads(schema_json)
    except ValueError:
        document = None
    fields = document.get("fields") if isinstance(document, dict) else document
    if not is_valid_schema(fields):
        return "malformed", None, None
    unmatched_fields = {
        field["name"]: (field["type"], field.get("mode")) for field in fields
    }
    order_fields = [
        unmatched_fields.pop(name, (None, None))
        for name in "Order_ID Amount Profit Quantity Category Sub_Category".split()
    ]
    has_extra_required = any(
        mode == "REQUIRED" for _, mode in unmatched_fields.values()
    )
    if has_extra_required or any(
        dtype not in PARSERS_BY_TYPE or mode == "REPEATED"
        for dtype, mode in order_fields
    ):
        return "mismatch", None, None
    rejected_count = sum(
        any(
            mode == "REQUIRED" if text is None else PARSERS_BY_TYPE[dtype](text) is None
            for (dtype, mode), text in zip(order_fields, row)
        )
        for row in orders
    )
    return "usable", len(orders) - rejected_count, rejected_count


def test_check_schema_files(run, tables):
    expected = [
        (path, *verdict(schema_json, tables.order_details))
        for path, schema_json in tables.schema_files
    ]
    assert_rows(run(plans.check_schema_files), expected)


def test_approx_already_loaded(run, tables):
    result = collect_rows(run(plans.approx_already_loaded))
    loaded_ids = {row.order_id for row in tables.order_details}
    assert_rows(
        [row[:1] for row in result],
        {line.order[:1] for line in filter_valid(parse_messages(tables.text_messages))},
    )
    assert all(row.maybe_loaded for row in result if row.order_id in loaded_ids)
    false_positive_flags = [
        row.maybe_loaded for row in result if row.order_id not in loaded_ids
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3


def check_holdout_split(result, orders, is_labelled):
    """Assert that all rows are preserved and about 20% of labelled rows are held out; return (training, held_out)."""
    assert_rows([row[:6] for row in result], orders)
    assert len({row[:7] for row in result}) == len(set(orders))
    assert all(row.held_out is False for row in result if not is_labelled(row))
    training, held_out = (
        [row for row in result if is_labelled(row) and row.held_out is flag]
        for flag in (False, True)
    )
    assert (
        0.15 * (len(training) + len(held_out))
        <= len(held_out)
        <= 0.25 * (len(training) + len(held_out))
    )
    return training, held_out


def test_learn_missing_sub_category(run, tables):
    result = collect_rows(run(plans.learn_missing_sub_category))
    training, held_out = check_holdout_split(
        result, tables.order_details, lambda row: row.sub_category is not None
    )
    assert {row.predicted for row in result} <= {row.sub_category for row in training}
    by_features = group_by(
        result, lambda row: (row.category, *map(rules.number, row[1:4]))
    )
    assert all(
        len({row.predicted for row in rows}) == 1 for rows in by_features.values()
    )

    by_category = group_by(training, lambda row: row.category)
    majority_class = {
        name: Counter(r.sub_category for r in rows).most_common(1)[0][0]
        for name, rows in by_category.items()
    }
    baseline_errors = sum(
        majority_class.get(row.category) != row.sub_category for row in held_out
    )
    assert (
        sum(row.predicted != row.sub_category for row in held_out)
        <= 0.6 * baseline_errors
    )


def test_learn_missing_profit(run, tables):
    result = collect_rows(run(plans.learn_missing_profit))
    training, held_out = check_holdout_split(
        result,
        tables.order_details,
        lambda row: None not in map(rules.decimal, row[1:3]),
    )
    assert all(math.isfinite(row.predicted_profit) for row in result)
    by_features = group_by(
        result,
        lambda row: (rules.decimal(row.amount), rules.decimal(row.quantity), *row[4:6]),
    )
    assert all(
        len({row.predicted_profit for row in rows}) == 1
        for rows in by_features.values()
    )
    if len(held_out) >= 100:
        median_profit = median(float(row.profit) for row in training)
        baseline_error = median(
            abs(float(row.profit) - median_profit) for row in held_out
        )
        assert (
            median(abs(float(row.profit) - row.predicted_profit) for row in held_out)
            <= 0.7 * baseline_error
        )


def test_learn_unusual_orders(run, tables):
    result = collect_rows(run(plans.learn_unusual_orders))
    assert_rows([row[:6] for row in result], tables.order_details)
    assert all(
        row.unusual for row in result if abs(rules.number(row.amount) or 0) > 1e8
    )
    assert sum(row.unusual for row in result) <= 0.1 * len(result)


def test_compact_order_table(run, tables):
    result = collect_rows(run(plans.compact_order_table))
    assert_rows([row[:6] for row in result], tables.order_details)
    ((files_before, bytes_before, files_after),) = {row[6:] for row in result}
    assert files_after == 1 and bytes_before > files_before >= 64


def test_export_order_table(run, tables):
    expected = []
    for row in tables.order_details:
        numbers = [rules.number(text) for text in row[1:4]]
        is_valid_quantity = not numbers[2] or (
            numbers[2] % 1 == 0 and -(2**31) <= numbers[2] < 2**31
        )
        if is_valid_quantity and numbers.count(None) == row[1:4].count(None):
            expected.append((row.order_id, *numbers, *row[4:]))
    result = collect_rows(run(plans.export_order_table))
    assert_rows([row[1:] for row in result], expected)
    assert all(
        json.loads(row.line) == dict(zip(rules.FILE_KEYS, row[1:])) for row in result
    )
