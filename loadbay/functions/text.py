"""Column functions that decode bytes and split text into lines and words."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

LINES_PER_BLOCK = 10_000
_LARGE_BODY_BYTES = 1 << 20


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256(value: Column | str) -> Column:
    """Return the lowercase SHA-256 hex digest of bytes or UTF-8 encoded text."""
    return F.sha2(value, 256)


def split_message_blocks(body: Column) -> Column:
    """Split a message body into blocks of LF-delimited lines.

    Lines end at LF or CRLF, and trailing empty lines are dropped. A lone CR is kept as data. A null or empty body has
    one empty line, and a body of only line breaks has none. A typical body is a single block. A large one is split
    every ``LINES_PER_BLOCK`` lines, because an array of all its lines could use 50x the memory of the body itself.
    """
    normalized = F.replace(body, F.lit("\r\n"), F.lit("\n"))
    newline_terminated = F.regexp_replace(normalized, r"(?<!\n)\n*+\z", "\n")
    block_pattern = rf"((?:[^\n]*+\n(?!\z)){{0,{LINES_PER_BLOCK - 1}}}+[^\n]*+)\n"
    return (
        F.when(body.isNull(), F.array(F.lit("")))
        .when(
            body.substr(1, 1).isin("\r", "\n") & body.rlike(r"\A(?:\r?\n)++\z"),
            F.array(),
        )
        .when(
            F.octet_length(body) > _LARGE_BODY_BYTES,
            F.regexp_extract_all(newline_terminated, F.lit(block_pattern)),
        )
        .otherwise(F.array(F.rtrim(normalized, F.lit("\n"))))
    )


def count_message_lines(body: Column) -> Column:
    """Count the lines across all blocks returned by ``split_message_blocks``."""
    return F.aggregate(
        split_message_blocks(body),
        F.lit(0),
        lambda acc, block: acc + F.size(F.split(block, "\n")),
    )


def split_file_lines(text: Column) -> Column:
    """Split file contents on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    lines = F.split(normalized, "\n")
    has_unterminated_line = (text != "") & ~text.endswith("\n") & ~text.endswith("\r")
    return F.slice(lines, 1, F.size(lines) - 1 + has_unterminated_line.cast("int"))


def split_words(text: Column) -> Column:
    """Tokenize text into maximal sequences of Unicode letters, preserving case."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
