"""Exact conversions between strings and numbers.

Spark's casts are too lenient for a loader: they trim whitespace and accept ``NaN`` or ``12d``. These functions
return null for anything but plain numeric strings, and never raise.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMERIC_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
MONEY_TOTAL_TYPE = "decimal(38,2)"


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an ``int`` or ``bigint``; return null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def to_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null if invalid or not finite."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMERIC_PATTERN), F.when(F.abs(number) < math.inf, number))


def to_decimal(text: Column, whole_digits: int, scale: int) -> Column:
    """Parse a decimal with magnitude below ``10 ** whole_digits``, rounding half away from zero to ``scale`` places."""
    decimal_type = f"decimal({min(whole_digits + 1 + scale, 38)},{scale})"
    magnitude = F.abs(text.try_cast("double"))
    limit = float(10**whole_digits)
    # A long run of nines rounds up to the limit as a double even though the exact value is in range.
    in_range = (magnitude < limit) | (
        (magnitude == limit) & text.rlike(r"\A[+-]?[0.]*+9")
    )
    # Skip the cast for near-zero values, since its cost grows with the exponent.
    parsed = F.when(magnitude < 1e-38, F.lit(0).cast(decimal_type)).when(
        in_range, text.try_cast(decimal_type)
    )
    return F.when(text.rlike(NUMERIC_PATTERN), parsed)


def to_money(text: Column) -> Column:
    """Parse a monetary amount with magnitude below 1E15, rounding to cents."""
    return to_decimal(text, whole_digits=15, scale=2)


def truncate_toward_zero(number: Column) -> Column:
    """Drop the fractional part of a double of any magnitude."""
    return number - number % 1


def fits_int32(number: Column) -> Column:
    """Check whether a double is within the signed 32-bit range after truncation toward zero."""
    return (number > float(INT32_MIN - 1)) & (number < float(INT32_MAX + 1))


def _parse_number_literal(literal: Column) -> tuple[Column, Column]:
    """Return a numeric literal's digits and the position of its decimal point after applying the exponent.

    The position is capped at 32 trailing zeros: 2**32 divides 10**32, so further zeros cannot change the low 32 bits.
    """
    mantissa = F.regexp_extract(literal, "[0-9.]+", 0)
    digits = F.replace(mantissa, F.lit("."))
    exponent = F.coalesce(
        F.get(F.split(literal, "[eE]"), 1).try_cast("double"), F.lit(0.0)
    )
    point_pos = F.length(F.substring_index(mantissa, ".", 1)) + exponent
    return digits, F.least(F.greatest(point_pos, F.lit(0)), F.length(digits) + 32).cast(
        "int"
    )


def wrap_to_int32(literal: Column) -> Column:
    """Truncate a JSON number of any size toward zero and wrap it to signed 32 bits, with no intermediate rounding."""
    digits, point_pos = _parse_number_literal(literal)
    sign = F.when(literal.startswith("-"), "-0").otherwise("0")
    low_digits = F.concat(
        sign, F.substr(F.rpad(digits, point_pos, "0"), F.lit(-32))
    ).try_cast("decimal(33,0)")
    wrapped = (F.pmod(low_digits - INT32_MIN, F.lit(2**32)) + INT32_MIN).try_cast("int")
    is_small = literal.rlike(r"\A-?[0-9]{1,9}+(?:\.[0-9]++)?\z")
    return F.when(
        is_small, F.substring_index(literal, ".", 1).try_cast("int")
    ).otherwise(wrapped)


def has_fraction(literal: Column) -> Column:
    """Check whether a JSON number has a non-zero fractional part, at any precision."""
    digits, point_pos = _parse_number_literal(literal)
    return F.substr(digits, point_pos + 1).rlike("[1-9]")


def exceeds_int32(literal: Column) -> Column:
    """Check whether a JSON number is outside the signed 32-bit range after truncation toward zero."""
    digits, point_pos = _parse_number_literal(literal)
    magnitude = F.concat(F.lit("0"), F.rpad(digits, point_pos, "0")).try_cast("double")
    return magnitude > F.when(literal.startswith("-"), float(-INT32_MIN)).otherwise(
        float(INT32_MAX)
    )


def format_double(number: Column) -> Column:
    """Format a double as its shortest round-trip representation: ``6.0``, ``35.849999999999994``, ``1.0E7``.

    Before Java 19, casting to string emits extra digits for some very large and very small values, so those are
    formatted at increasing precision until one candidate round-trips.
    """
    # Java's formatter rounds twice, so try 17 digits with the last one dropped as well as 16 digits.
    formatted = F.format_string("%1$.14E %1$.15E %1$.16E_ %1$.16E", number)
    candidates = F.split(F.regexp_replace(formatted, r"[0-9](E[-+0-9]+)_", "$1"), " ")
    # Doubles are further apart above a power of two, so 16 digits rounded up may round-trip when the nearest do not.
    nearest = F.split(F.format_string("%.15E", number), "E")
    rounded_up = nearest[0].cast("decimal(17,15)") + F.sign(number).cast(
        "int"
    ) * F.expr("0.000000000000001BD")
    candidates = F.array_insert(
        candidates, 4, F.concat_ws("E", rounded_up.cast("string"), nearest[1])
    )
    shortest = F.get(
        candidates,
        F.array_position(candidates.cast("array<double>"), number).cast("int") - 1,
    )
    normalized = F.regexp_replace(shortest, r"(?<=[0-9])0*E\+?(-?)0*", "E$1")
    magnitude = F.abs(number)
    is_extreme = ((magnitude > 1e15) & (magnitude < math.inf)) | (
        (magnitude < 1e-6) & (magnitude > 0)
    )
    return F.coalesce(F.when(is_extreme, normalized), number.cast("string"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def floor_divide(number: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact for any 64-bit integer."""
    return F.call_function("div", number, F.lit(divisor)) - (number % divisor < 0).cast(
        "bigint"
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
