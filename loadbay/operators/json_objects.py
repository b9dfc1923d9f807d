"""Extract the top-level members of the JSON object at the start of a line.

``from_json`` validates syntax and resolves escapes, but discards three details that the order formats depend on:
whether a value was quoted, how a number was formatted, and whether text followed the object. These are read from
the line's *outline*, which strips keys and whitespace, reduces each string to one quote and uses only square
brackets: ``{"id": "A", "n": 1.50}`` has the outline ``[',1.50]``.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBER_COLUMNS = ("keys", "contents", "literals", "has_trailing_text")

_JSON_READER_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
# Two limits of Spark's JSON reader are not configurable: the nesting depth it can copy and a key's UTF-16 length.
_MOST_LEVELS, _LONGEST_KEY = 1000, 25_000
# The closing quote is optional so that truncated input is still scanned in linear time.
_STRING_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"?+|'(?:[^'\\]++|\\.)*+'?+)"""
_KEY_PATTERN = rf"(?<=[{{,\s])(?:{_STRING_PATTERN}|[\p{{L}}\p{{Nd}}_]++)\s*+:"
_OUTLINE_STRIP_PATTERN = rf"""{_KEY_PATTERN}|[ \t\r\n]++|(?=(["'])){_STRING_PATTERN}"""
_SEGMENT_PATTERN = rf"""(?s:(?:[^\[\]{{}}"']++|{_STRING_PATTERN})++|.)"""

# Split flat outlines on commas. For nested outlines, quote the literals and parse the result as a JSON array.
_LITERALS_SQL = r"""
    CASE WHEN parsed IS NULL THEN NULL
         WHEN outline RLIKE r'\A\[[^\[\]]*+\]' THEN split(substr(substring_index(outline, ']', 1), 2), ',')
         ELSE from_json(
             regexp_replace(outline, r'[^\[\],]++', '"$0"'), 'array<string>', map('maxStringLen', '2147483647'))
    END"""


def _hash_long_keys(line: Column) -> Column:
    """Replace oversized keys with their digests. They remain unrecognised keys, and uniqueness is preserved."""

    def hash_key(key: Column) -> Column:
        return F.when(
            F.length(key) > _LONGEST_KEY,
            F.format_string('"sha256 %s":', F.sha2(key, 256)),
        )

    def replace_long_key(token: Column) -> Column:
        raw_key = F.regexp_extract(token, rf"\A(?:{_STRING_PATTERN}|[^\s:]++)", 0)
        unquoted = F.get(
            F.from_json(
                F.concat(F.lit("["), raw_key, F.lit("]")),
                "array<string>",
                _JSON_READER_OPTIONS,
            ),
            0,
        )
        key = F.when(raw_key.rlike(r"""\A["']"""), unquoted).otherwise(raw_key)
        is_long_key = (F.octet_length(token) > _LONGEST_KEY) & token.endswith(":")
        return F.coalesce(
            F.when(is_long_key, F.transform(F.array(key), hash_key)[0]), token
        )

    tokens = F.regexp_extract_all(
        line, F.lit(rf"(?s){_KEY_PATTERN}|{_STRING_PATTERN}|\w++|."), 0
    )
    return F.when(
        F.octet_length(line) > _LONGEST_KEY,
        F.array_join(F.transform(tokens, replace_long_key), ""),
    ).otherwise(line)


def _limit_nesting_depth(line: Column) -> Column:
    """Empty the nested values of a well-formed line that may exceed the depth limit. Only their type is needed."""

    def fold_segment(state: Column, segment: Column) -> Column:
        depth = state["depth"] + F.when(segment.isin("[", "{"), 1).when(
            segment.isin("]", "}"), -1
        ).otherwise(0)
        output = F.when(
            F.least(depth, state["depth"]) <= 1, F.concat(state["kept"], segment)
        ).otherwise(state["kept"])
        return F.struct(depth.alias("depth"), output.alias("kept"))

    def fold_chunk(state: Column, chunk: Column) -> Column:
        """Accumulate one chunk at a time to avoid copying the full output for every segment."""
        segments = F.regexp_extract_all(chunk, F.lit(_SEGMENT_PATTERN), 0)
        initial_state = state.withField("kept", F.lit(""))
        return F.aggregate(
            segments,
            initial_state,
            fold_segment,
            lambda acc: acc.withField("kept", F.concat(state["kept"], acc["kept"])),
        )

    chunks = F.regexp_extract_all(line, F.lit(f"{_SEGMENT_PATTERN}{{1,500}}+"), 0)
    pruned = F.aggregate(chunks, F.expr("struct(0 AS depth, '' AS kept)"), fold_chunk)[
        "kept"
    ]
    is_well_formed = F.from_json(line, "_corrupt_record string", _JSON_READER_OPTIONS)[
        "_corrupt_record"
    ].isNull()
    may_exceed_depth = F.regexp_count(line, F.lit(r"[\[{]")) >= _MOST_LEVELS
    return F.when(may_exceed_depth & is_well_formed, pruned).otherwise(line)


@cache
def _apply_parser_limits(line: str) -> Column:
    """Rewrite the line to fit the key length and nesting depth limits of Spark's JSON reader."""
    reduced = F.transform(F.array(_hash_long_keys(F.col(line))), _limit_nesting_depth)[
        0
    ]
    return F.when(F.octet_length(line) > _MOST_LEVELS, reduced).otherwise(F.col(line))


def with_members(lines: DataFrame, line: str = "line_text") -> DataFrame:
    """Add the members of each line's object in reverse order, so lookups find the last occurrence of a duplicate key.

    ``keys`` is null if the line does not start with an object; single quotes and unquoted keys are accepted.
    ``literals`` holds each value in outline form, ``contents`` holds the text of string values,
    and ``has_trailing_text`` indicates whether anything other than whitespace follows the object.
    """
    parsed = lines.withColumn("readable", _apply_parser_limits(line)).select(
        "*",
        F.from_json("readable", "map<string,string>", _JSON_READER_OPTIONS).alias(
            "parsed"
        ),
        F.translate(
            F.regexp_replace("readable", _OUTLINE_STRIP_PATTERN, "$1"), '{}"', "[]'"
        ).alias("outline"),
    )
    outline_body_sql = "replace(array_join(in_order, ','), char(34))"
    return parsed.withColumn("in_order", F.expr(_LITERALS_SQL)).selectExpr(
        *(f"`{name}`" for name in lines.columns),
        # A remaining colon indicates an unquoted key with invalid characters, which Spark would accept.
        f"if(NOT contains({outline_body_sql}, ':'), reverse(map_keys(parsed)), NULL) AS keys",
        "reverse(map_values(parsed)) AS contents",
        "reverse(in_order) AS literals",
        rf"length({outline_body_sql}) + 2 < length(outline) OR NOT {line} RLIKE r'\}}[ \t\r\n]*+\z' AS has_trailing_text",
    )


def index_of(key: Column | str) -> Column:
    """Return the index of the object's last member with ``key``, or a negative value if there is none."""
    return F.array_position("keys", key).cast("int") - 1


def literal_at(index: Column) -> Column:
    """Return a member's value in outline form (numbers, booleans and ``null`` verbatim), or null if missing."""
    return F.get("literals", index)


def string_at(index: Column) -> Column:
    """Return a member's string value, or null if it is not a string."""
    return F.when(literal_at(index) == "'", F.get("contents", index))


def is_number(literal: Column) -> Column:
    return literal.rlike(r"\A[-0-9]")


def is_nested(literal: Column) -> Column:
    return literal.startswith("[")


def type_at(index: Column) -> Column:
    """Return the name of a member's JSON type."""
    literal = literal_at(index)
    return (
        F.when(literal == "'", "string")
        .when(literal == "null", "null")
        .when(literal.isin("true", "false"), "boolean")
        .when(~is_nested(literal), "number")
        .when(F.get("contents", index).startswith("["), "array")
        .otherwise("object")
    )
