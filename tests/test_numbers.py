import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadbay.functions import numbers
from tests import awkward, rules


@pytest.fixture
def column(spark):
    return F.col("text")


def generate_number_literals(count):
    rng = random.Random(1)

    def random_digits(max_length):
        return "".join(rng.choices("00123456789999", k=rng.randint(1, max_length)))

    for _ in range(count):
        integer_part = rng.choice(
            [int(random_digits(45)), int(random_digits(9)), 2**31 + rng.randint(-2, 2)]
        )
        fraction = rng.choice(["", ".0", f".{random_digits(30)}"])
        exponent = rng.choice(
            ["", "", f"e{rng.randint(-50, 50)}", f"E+{rng.randint(0, 9):02d}"]
        )
        yield f"{rng.choice(['', '-'])}{integer_part}{fraction}{exponent}"


def evaluate(spark, texts, *columns):
    return (
        spark.createDataFrame([(text,) for text in texts], "text string")
        .select("text", *columns)
        .collect()
    )


def test_numeric_strings_are_parsed_strictly(spark, column):
    texts = [
        *awkward.NUMBER_TEXTS,
        "12d",
        "0x10",
        "٣",
        "1_000",
        "+",
        ".",
        "e5",
        *generate_number_literals(1000),
    ]
    parsed_columns = (
        numbers.to_integer(column),
        numbers.to_integer(column, "bigint"),
        numbers.to_double(column),
        numbers.to_money(column),
    )
    for text, *values in evaluate(spark, texts, *parsed_columns):
        assert values == [
            rules.integer(text),
            rules.integer(text, 64),
            rules.number(text),
            rules.decimal(text),
        ], text


def test_int32_wraparound_is_exact_for_any_magnitude(spark, column):
    checks = (
        numbers.wrap_to_int32(column),
        numbers.has_fraction(column),
        numbers.exceeds_int32(column),
    )
    for text, *values in evaluate(
        spark, ["1e400", "1e-400", "0e400", *generate_number_literals(3000)], *checks
    ):
        integer = int(Decimal(text))
        assert values == [
            (integer + 2**31) % 2**32 - 2**31,
            integer != Decimal(text),
            not -(2**31) <= integer < 2**31,
        ], text


def test_handles_extreme_exponents(spark, column):
    texts = ["7e99999999999999999999", "7e-99999999999999999999", "7e-999999999"]
    rows = evaluate(
        spark, texts, numbers.wrap_to_int32(column), numbers.to_money(column)
    )
    assert [row[1:] for row in rows] == [(0, None), (0, 0), (0, 0)]


def test_format_double_returns_shortest_round_trip_string(spark):
    rng = random.Random(2)
    exact_cases = [
        0.0,
        -0.0,
        6.0,
        3 * 11.95,
        1e7,
        4e-4,
        0.001,
        2e23,
        1e23,
        -2.82879384806159e17,
        1e16,
        1e-7,
        float("inf"),
    ]
    samples = [
        struct.unpack("d", struct.pack("Q", rng.randrange(1 << 52, 0x7FF << 52)))[0]
        for _ in range(3000)
    ]
    samples += [10 ** rng.uniform(15, 20) for _ in range(3000)]
    samples += [sign * 2.0**power for power in range(-1022, 1024) for sign in (1, -1)]
    df = spark.createDataFrame(
        [(value,) for value in exact_cases + samples], "value double"
    )
    texts = [
        row[0] for row in df.select(numbers.format_double(F.col("value"))).collect()
    ]
    assert texts[: len(exact_cases)] == [
        rules.double_text(value) for value in exact_cases
    ]
    for value, text in zip(samples, texts[len(exact_cases) :]):
        assert (float(text), len(text)) == (value, len(rules.double_text(value)))


def test_floor_divide_is_exact_at_int64_bounds(spark, column):
    values = [0, -1, -7, 7, 2**63 - 1, -(2**63)]
    rows = evaluate(
        spark, map(str, values), numbers.floor_divide(column.cast("bigint"), 7)
    )
    assert [row[1] for row in rows] == [value // 7 for value in values]
