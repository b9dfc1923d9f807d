import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadbay.functions.text import LINES_PER_BLOCK, decode_utf8, split_file_lines
from loadbay.operators.json_objects import with_members
from loadbay.operators.messages import message_lines
from loadbay.operators.orders import (
    parse_any_lines,
    parse_file_lines,
    parse_message_lines,
)
from tests import awkward, rules
from tests.awkward import file_line, message_line
from tests.support import assert_rows, collect_rows


def create_single_column_df(spark, values, column_name="line_text"):
    return spark.createDataFrame(pa.table({column_name: list(values)})).repartition(4)


def generate_mutated_lines(lines, count):
    """Yield synthetic fuzz inputs by randomly inserting or removing a few characters in the given lines."""
    rng, lines = random.Random(3), [line for line in lines if 0 < len(line) < 300]
    fragments = [
        *"\"'{}[]:,\\ \t\r.e-0a",
        "",
        "",
        "",
        ',"x":',
        "null",
        "\\u00e9",
        '"Amount":1,',
        '{"k":[1]}',
    ]
    for _ in range(count):
        line = rng.choice(lines)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(line))
            line = (
                line[:offset]
                + rng.choice(fragments)
                + line[offset + rng.randint(0, 1) :]
            )
        yield line


@pytest.mark.parametrize(
    ("parse", "rule", "make"),
    [
        (parse_file_lines, rules.file_record, file_line),
        (parse_message_lines, rules.message_record, message_line),
    ],
)
def test_parsers_match_reference_on_mutated_lines(spark, parse, rule, make):
    lines = list(generate_mutated_lines(awkward.make_order_lines(make), 30_000))
    result = collect_rows(parse(create_single_column_df(spark, lines)))
    assert_rows(
        [row[:-1] for row in result],
        [(line, *(rule(line) or [None] * 6)) for line in lines],
    )
    assert all((row.error is None) == (row.quantity is not None) for row in result)


def test_parse_errors_identify_the_invalid_field(spark):
    expected = {
        message_line(profit=None): "Profit is missing",
        message_line(amount='"12.5"'): "Amount is not an integer",
        message_line(order_id="7"): "OrderID is not a string",
        message_line(extra=",Amount:1"): "a key is given twice",
        "{bad": "line does not start with a JSON object",
        None: "line does not start with a JSON object",
    }
    assert_rows(
        parse_message_lines(create_single_column_df(spark, expected)).select(
            "line_text", "error"
        ),
        expected.items(),
    )


def test_lines_are_routed_only_to_the_json_parser_for_their_format(spark, monkeypatch):
    parser_inputs = []

    def spy_with_members(lines, line):
        parser_inputs.append([row[0] for row in lines.select(line).dropna().collect()])
        return with_members(lines, line)

    monkeypatch.setattr("loadbay.operators.orders.with_members", spy_with_members)
    unusual_message = message_line(amount='"5"')
    unusual_file = file_line(amount='"5"')
    parse_any_lines(
        create_single_column_df(
            spark, [message_line(), file_line(), unusual_message, unusual_file, None]
        )
    )
    assert parser_inputs == [[unusual_message], [unusual_file]]


def test_dialect_detection_matches_reference_for_any_key_quoting_or_escaping(spark):
    escaped_keys = [
        '"OrderID"'.replace(letter, rf"\u{ord(letter):04x}") for letter in "OrdeID"
    ]
    lines = [
        *awkward.ORDER_LINES,
        *(
            message_line().replace('"OrderID"', key)
            for key in (*escaped_keys, "OrderID", "'OrderID'")
        ),
        message_line(extra=',"orderID":"B-2"'),
        message_line(profit=None, extra=',"orderID":"B-2"'),
        file_line(category='"OrderID"'),
    ]
    lines += list(generate_mutated_lines(lines, 10_000))
    records = ((line, *rules.parse_any_record(line)) for line in lines)
    expected = [
        (line, dialect, *(order or [None] * 6)) for line, dialect, order in records
    ]
    assert_rows(
        parse_any_lines(create_single_column_df(spark, lines)).drop("error"), expected
    )


def test_unrecognized_lines_preserve_text_and_error(spark):
    # The malformed lines are synthetic test data.
    expected = 2 * [
        (None, "gzip data ends early", "gzip data ends early"),
        (None, None, "line is not a JSON object"),
        ("", None, "line is not a JSON object"),
        (message_line()[:-1], None, "line is not a JSON object"),
        (file_line() + "x", None, "text follows the object"),
        (file_line(order_id="null"), None, "line is in neither order format"),
        (message_line(order_id="null"), None, "line is in neither order format"),
    ]
    lines_df = spark.createDataFrame(
        [row[:2] for row in expected], "line_text string, read_error string"
    )
    assert_rows(
        parse_any_lines(lines_df),
        [(*inputs, *[None] * 7, error) for *inputs, error in expected],
    )


def test_pathological_lines_do_not_hang_or_overflow_the_stack(spark):
    repeats = 300_000
    cases = {
        message_line(extra=',"note":"' + '\\"' * repeats + '"'): True,
        message_line(extra=',"list":[' + "1," * repeats + "1]"): True,
        message_line(extra="".join(f',"k{i}":{i}' for i in range(20_000))): True,
        message_line() + "a" * repeats: True,
        message_line() + "} " * repeats + "x": True,
        message_line(extra=',"a":[]') + "[]" * repeats: True,
        '{"a":"' + '\\"' * repeats: False,
        '{"a":' + "[" * repeats: False,
        " " * repeats: False,
    }
    assert_rows(
        parse_message_lines(create_single_column_df(spark, cases)).selectExpr(
            "line_text", "error IS NULL AS ok"
        ),
        cases.items(),
    )


@pytest.mark.parametrize(
    ("parse", "make"),
    [(parse_file_lines, file_line), (parse_message_lines, message_line)],
)
def test_parses_valid_json_of_any_depth_or_length(spark, parse, make):
    long_key = "k" * 60_000
    nested_template = '[{"a]":' * 3000 + "%s" + "}]" * 3000
    extras = {
        f',"n":{"7" * 1001},"m":[0.{"3" * 5000}]': True,
        f',"deep":{"[" * 1001}{"]" * 1001}': True,
        f',"deep":{nested_template % 1},"then":{nested_template % "[]"},"last":1': True,
        f',"{long_key}":1,{long_key}2:2,\'{"🪁" * 30_000}\' :{{"{long_key}":{nested_template % 1}}}': True,
        f',"deep":{nested_template % "tru"}': False,
        f',"deep":{nested_template % "[}"}': False,
        f',"{long_key}\\x":1': False,
        f',"{long_key}":1,{long_key}:2': parse is parse_file_lines,
    }
    cases = {
        make(extra=extra): 7 if is_valid else None for extra, is_valid in extras.items()
    }
    cases[make(amount=nested_template % 1)] = None
    cases[make(quantity="1" + "0" * 1000 + "5")] = (
        5 if parse is parse_message_lines else None
    )
    assert_rows(
        parse(create_single_column_df(spark, cases)).select("line_text", "quantity"),
        cases.items(),
    )


def test_line_splitting_handles_all_line_ending_combinations(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("a\r\n", repeat=length)
    ]
    df = create_single_column_df(spark, texts, "text")
    file_lines_df = df.withColumn("lines", split_file_lines(F.col("text")))
    assert_rows(
        file_lines_df, [(text, rules.file_lines("", text.encode())) for text in texts]
    )
    message_lines_df = message_lines(df.withColumn("body", F.col("text")))
    assert_rows(
        message_lines_df,
        [
            (text, *line)
            for text in texts
            for line in enumerate(rules.split_message_lines(text), 1)
        ],
    )


def test_line_splitting_matches_reference_for_large_bodies(spark):
    long_line = "x" * (1 << 20)
    bodies = [
        long_line + "\n" * newline_count + suffix
        for newline_count in (
            LINES_PER_BLOCK - 1,
            LINES_PER_BLOCK,
            2 * LINES_PER_BLOCK + 1,
        )
        for suffix in ("", "a", "a\r\r\nb\r\n\n")
    ]
    bodies += [long_line, "\r\n" * (1 << 20), "\n" + long_line]
    messages_df = spark.createDataFrame(
        pa.table({"message_id": range(len(bodies)), "body": bodies})
    )
    expected = [
        (i, *line)
        for i, body in enumerate(bodies)
        for line in enumerate(rules.split_message_lines(body), 1)
    ]
    assert_rows(message_lines(messages_df), expected)


def test_invalid_utf8_is_replaced_as_unicode_recommends(spark):
    values = [
        bytes(sequence)
        for sequence in itertools.product(
            b"A\x80\x90\xa0\xc0\xc2\xe0\xed\xf0\xf4", repeat=4
        )
    ]
    decoded_df = create_single_column_df(spark, values, "data").select(
        "data", decode_utf8(F.col("data")).alias("text")
    )
    assert_rows(
        decoded_df, [(data, data.decode("utf-8", "replace")) for data in values]
    )
