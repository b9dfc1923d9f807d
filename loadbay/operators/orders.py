"""Parse order records from their two JSON formats and convert them to table rows.

The parsers read ``line_text`` and add the six ``FIELDS`` and an ``error``. They never raise: an invalid line gets
an error and null fields, and a row for an unreadable file or payload propagates its ``read_error`` as the
error. They require no shuffle, run entirely in the JVM and support both batch and streaming DataFrames.

Most lines have the six keys in the standard order with simple values. These take a *fast path*: a single regular
expression that is several times faster than a JSON parser. Only the remaining lines fall back to the JSON parser.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadbay.functions.numbers import (
    format_double,
    fits_int32,
    to_double,
    to_integer,
    wrap_to_int32,
)
from loadbay.operators.frames import with_fields
from loadbay.operators.json_objects import (
    MEMBER_COLUMNS,
    index_of,
    is_nested,
    is_number,
    literal_at,
    string_at,
    with_members,
)

# The six fields of an order, and their names in files, in messages and in the order table.
FIELDS = ("order_id", "amount", "profit", "quantity", "category", "sub_category")
FILE_KEYS = ("orderID", "amount", "profit", "quantity", "category", "subCategory")
MESSAGE_KEYS = ("OrderID", "Amount", "Profit", "Quantity", "Category", "SubCategory")
TABLE_COLUMNS = ("Order_ID", "Amount", "Profit", "Quantity", "Category", "Sub_Category")

TEXT_FIELDS = ("order_id", "category", "sub_category")
NUMBER_FIELDS = ("amount", "profit", "quantity")
ORDER_TABLE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in TABLE_COLUMNS]
)

_SIMPLE_TEXT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\")*+'
_INTEGER_PATTERN = r"-?+(?:0|[1-9][0-9]{0,8}+)"
_FRACTION_PATTERN = r"(?:\.[0-9]{1,18}+)?+"


@dataclass(frozen=True)
class _RecordFormat:
    """Parsing and validation expressions for a record format. Built once, because streams replan every micro-batch.

    ``routine`` extracts the six values on the fast path. For all other lines, ``texts`` and ``numbers`` extract the
    three text and three numeric fields from the JSON members, and ``error`` is the first validation error.
    """

    money_type: str
    routine: Column
    texts: Column
    numbers: Column
    error: Column


def _extract_fast_path_values(keys: Sequence[str], money: str, quantity: str) -> Column:
    """Return the six values of a fast-path line, or six empty strings for any other line.

    ``money`` and ``quantity`` are patterns that capture the part of a number to keep. Up to eight extra members
    may follow, provided their values are simple and their keys are unique.
    """
    text_pattern = f'"({_SIMPLE_TEXT_PATTERN})"'
    members = ", ?+".join(
        f'"{key}": ?+{value}'
        for key, value in zip(
            keys, (text_pattern, money, money, quantity, text_pattern, text_pattern)
        )
    )
    unique_key = rf'"(?!(?:{"|".join(keys)})")(\w++)"(?!.*"\7")'
    extra_members = rf'(?:, ?+{unique_key}: ?+(?:"{_SIMPLE_TEXT_PATTERN}"|{_INTEGER_PATTERN}{_FRACTION_PATTERN}|true|false|null)){{0,8}}+'
    captured = F.regexp_replace(
        "line_text",
        rf"(?s)\A(?:\{{{members}{extra_members}\}}\z|.*+)",
        "$1\n$2\n$3\n$4\n$5\n$6",
    )
    return F.split(F.replace(captured, F.lit('\\"'), F.lit('"')), "\n")


def _get_field_keys(fields: Sequence[str], keys: Sequence[str]) -> list[str]:
    return [keys[FIELDS.index(name)] for name in fields]


def _map_key_indices(
    keys: Sequence[str], read_value: Callable[[Column], Column]
) -> Column:
    """Apply ``read_value`` to the member index of each key and return the results as an array."""
    return F.when(
        F.col("keys").isNotNull(),
        F.transform(F.array(*map(index_of, keys)), read_value),
    )


def _first_error(checks: Sequence[tuple[Column, str]]) -> Column:
    return F.coalesce(*(F.when(condition, message) for condition, message in checks))


def _build_null_checks(
    array_column: str, keys: Sequence[str], error_suffix: str
) -> list[tuple[Column, str]]:
    """Build a (condition, message) check per key that flags a null at its index in ``array_column``."""
    return [
        (F.expr(f"{array_column}[{index}] IS NULL"), f"{key} {error_suffix}")
        for index, key in enumerate(keys)
    ]


@cache
def _build_file_format() -> _RecordFormat:
    text_keys = _get_field_keys(TEXT_FIELDS, FILE_KEYS)
    number_keys = _get_field_keys(NUMBER_FIELDS, FILE_KEYS)

    def read_text(index: Column) -> Column:
        return F.when(
            literal_at(index) != "null", F.coalesce(string_at(index), literal_at(index))
        )

    quantity = F.col("numbers")[2]
    checks = [
        (F.isnull("keys"), "line is not a JSON object"),
        (F.col("has_trailing_text"), "text follows the object"),
        *(
            (is_nested(literal_at(index_of(key))), f"{key} is not text")
            for key in text_keys
        ),
        *_build_null_checks("numbers", number_keys, "is not a finite number"),
        (
            (quantity % 1 != 0) | ~fits_int32(quantity),
            "quantity is not a whole number within range",
        ),
    ]
    return _RecordFormat(
        money_type="double",
        routine=_extract_fast_path_values(
            FILE_KEYS,
            money=f"({_INTEGER_PATTERN}{_FRACTION_PATTERN})",
            quantity=rf"({_INTEGER_PATTERN})(?:\.0)?+",
        ),
        texts=_map_key_indices(text_keys, read_text),
        numbers=_map_key_indices(
            number_keys,
            lambda index: to_double(F.coalesce(read_text(index), F.lit("0"))),
        ),
        error=_first_error(checks),
    )


@cache
def _build_message_format() -> _RecordFormat:
    text_keys = _get_field_keys(TEXT_FIELDS, MESSAGE_KEYS)
    number_keys = _get_field_keys(NUMBER_FIELDS, MESSAGE_KEYS)

    def read_integer(index: Column) -> Column:
        literal = literal_at(index)
        return F.when(is_number(literal), wrap_to_int32(literal)).otherwise(
            to_integer(string_at(index))
        )

    checks = [
        (F.isnull("keys"), "line does not start with a JSON object"),
        (F.expr("size(array_distinct(keys)) < size(keys)"), "a key is given twice"),
        *(
            (~F.array_contains("keys", key), f"{key} is missing")
            for key in MESSAGE_KEYS
        ),
        *_build_null_checks("texts", text_keys, "is not a string"),
        *_build_null_checks("numbers", number_keys, "is not an integer"),
    ]
    integer_part_pattern = f"({_INTEGER_PATTERN}){_FRACTION_PATTERN}"
    return _RecordFormat(
        money_type="int",
        routine=_extract_fast_path_values(
            MESSAGE_KEYS, money=integer_part_pattern, quantity=integer_part_pattern
        ),
        texts=_map_key_indices(text_keys, string_at),
        numbers=_map_key_indices(number_keys, read_integer),
        error=_first_error(checks),
    )


def _parse(lines: DataFrame, record_format: _RecordFormat) -> DataFrame:
    types = (
        "string",
        record_format.money_type,
        record_format.money_type,
        "int",
        "string",
        "string",
    )

    def build_struct_sql(values: Sequence[str]) -> str:
        fields = (
            f"cast({value} AS {dtype}) AS {name}"
            for value, dtype, name in zip(values, types, FIELDS)
        )
        return f"struct({', '.join(fields)}, fault AS error)"

    fast_path_sql = build_struct_sql(
        [f"routine[{index}]" for index in range(len(FIELDS))]
    )
    fallback_sql = build_struct_sql(
        ["texts[0]", "numbers[0]", "numbers[1]", "numbers[2]", "texts[1]", "texts[2]"]
    )
    invalid_sql = build_struct_sql(["NULL"] * len(FIELDS))
    record_sql = f"CASE WHEN fault IS NOT NULL THEN {invalid_sql} WHEN unusual IS NULL THEN {fast_path_sql} ELSE {fallback_sql} END"

    read_error = F.col("read_error") if "read_error" in lines.columns else F.lit(None)
    # A null line skips both the fast path and the JSON parser, and is rejected for having no object.
    is_fast_path = F.col("routine")[1] != ""
    classified = lines.withColumn("routine", record_format.routine).withColumn(
        "unusual", F.when(~is_fast_path, F.col("line_text"))
    )
    return (
        with_members(classified, "unusual")
        .withColumns({"texts": record_format.texts, "numbers": record_format.numbers})
        .withColumn(
            "fault",
            F.when(is_fast_path, None).otherwise(
                F.coalesce(read_error, record_format.error)
            ),
        )
        .transform(with_fields, F.expr(record_sql))
        .drop("routine", "unusual", *MEMBER_COLUMNS, "texts", "numbers", "fault")
    )


def parse_file_lines(lines: DataFrame) -> DataFrame:
    """Parse each line using the lenient file format.

    The line must be a single object with no trailing text. Missing or null fields default to null for text and zero
    for numbers. Numbers may be quoted, text fields may be bare numbers or booleans, and duplicate keys resolve to
    the last value.
    """
    return _parse(lines, _build_file_format())


def parse_message_lines(lines: DataFrame) -> DataFrame:
    """Parse each line using the strict message format.

    All six keys are required and duplicate keys are rejected, but trailing text is ignored. Numbers are truncated
    toward zero and wrap to 32 bits; a quoted number must already be a 32-bit integer.
    """
    return _parse(lines, _build_message_format())


def _is_message_candidate(line: Column) -> Column:
    """True for every message record: the key of its id is required, and is either spelt out or has a Unicode escape."""
    return line.contains(MESSAGE_KEYS[0]) | line.contains(r"\u")


def parse_any_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as a message record, falling back to a file record with an id, and add its ``dialect``.

    The id is required because almost any object parses as a file record of nulls and zeros. Rejecting a line costs
    a full JSON parse, so lines known not to match a format are replaced with null before its parser runs.
    """
    line = F.col("line_text")
    candidates = lines.withColumns(
        {"whole_line": line, "line_text": F.when(_is_message_candidate(line), line)}
    )
    parsed_messages = parse_message_lines(candidates).withColumns(
        {
            "as_message": F.when(F.isnull("error"), F.struct(*FIELDS)),
            "line_text": F.when(F.isnotnull("error"), F.col("whole_line")),
        }
    )
    parsed = parse_file_lines(parsed_messages.drop(*FIELDS, "error")).withColumn(
        "line_text", F.col("whole_line")
    )
    dialect = F.when(F.isnotnull("as_message"), "message").when(
        F.isnotnull("order_id"), "file"
    )
    return parsed.select(
        *lines.columns,
        dialect.alias("dialect"),
        *(
            F.expr(f"if(order_id IS NULL, as_message.{name}, {name}) AS {name}")
            for name in FIELDS
        ),
        F.when(
            dialect.isNull(),
            F.coalesce("error", F.lit("line is in neither order format")),
        ).alias("error"),
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows without an ``error``."""
    return df.where("error IS NULL")


def filter_invalid(df: DataFrame) -> DataFrame:
    """Return the rows with an ``error``."""
    return df.where("error IS NOT NULL")


def alias_fields(names: Sequence[str]) -> list[Column]:
    """Alias the six order fields to ``names``, such as ``TABLE_COLUMNS``, preserving their types."""
    return [F.col(field).alias(name) for field, name in zip(FIELDS, names)]


@cache
def _cast_to_string(name: str, kind: str) -> Column:
    return (
        format_double(F.col(name)) if kind == "double" else F.col(name).cast("string")
    )


def _cast_fields_to_string(orders: DataFrame) -> list[Column]:
    types = dict(orders.dtypes)
    return [_cast_to_string(name, types[name]) for name in FIELDS]


def with_table_row(orders: DataFrame, origin: Sequence[str] = ()) -> DataFrame:
    """Add a ``row`` struct with the ``origin`` columns and the order fields in the all-string order table schema.

    Monetary values are formatted as ``1275.0`` for file records and ``1275`` for message records.
    """
    string_columns = (
        column.alias(name)
        for name, column in zip(TABLE_COLUMNS, _cast_fields_to_string(orders))
    )
    return orders.withColumn("row", F.struct(*origin, *string_columns))


def to_table_rows(df: DataFrame) -> DataFrame:
    """Convert valid orders to rows of the all-string order table."""
    return with_table_row(filter_valid(df)).select("row.*")


def validate_file_records(df: DataFrame) -> DataFrame:
    """Convert all-string order table rows to a typed ``row`` struct keyed by ``FILE_KEYS``, or set an ``error``."""
    fields = {name: F.col(name) for name in TABLE_COLUMNS}
    numbers = {
        name: to_double(fields[name])
        for name in _get_field_keys(NUMBER_FIELDS, TABLE_COLUMNS)
    }
    numbers["Quantity"] = F.when(
        numbers["Quantity"] % 1 == 0, numbers["Quantity"].try_cast("int")
    )
    checks = [
        (F.isnotnull(name) & value.isNull(), f"{name} is no fitting number")
        for name, value in numbers.items()
    ]
    return df.select(
        F.struct(
            *(
                value.alias(key)
                for key, value in zip(FILE_KEYS, (fields | numbers).values())
            )
        ).alias("row"),
        _first_error(checks).alias("error"),
        F.to_json(F.struct(*TABLE_COLUMNS), {"ignoreNullFields": "false"}).alias(
            "line_text"
        ),
    )


def render(orders: DataFrame) -> DataFrame:
    """Add a ``rendered`` column that formats each order as one readable line for logs and spot checks."""
    template = f"OrderDetails({', '.join(f'{key}=%s' for key in FILE_KEYS)})"
    return orders.withColumn(
        "rendered", F.format_string(template, *_cast_fields_to_string(orders))
    )
