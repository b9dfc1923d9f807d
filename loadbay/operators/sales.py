"""Parse sales export lines: sale number, product, quantity, unit price and timestamp. Extra fields are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.numbers import format_double, to_double, to_integer
from loadbay.operators.frames import with_fields
from loadbay.operators.orders import filter_invalid, filter_valid

_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def _parse_sale_fields(
    lines_df: DataFrame, fields: Column, has_five_fields: Column
) -> DataFrame:
    price_text = F.trim(F.get("fields", 3))
    fields_df = lines_df.withColumn("fields", fields).withColumns(
        {"units": to_integer(F.get("fields", 2)), "price": to_double(price_text)}
    )
    error = (
        F.when(
            ~F.coalesce(has_five_fields, F.lit(False)),
            "line has fewer than five fields",
        )
        .when(F.isnull("units"), "quantity is not an integer within range")
        .when(F.isnull("price"), "unit price is not a number")
    )
    columns = {
        "sale_no": F.get("fields", 0),
        "product": F.get("fields", 1),
        "quantity": F.col("units"),
        "price_text": price_text,
        "unit_price": F.col("price"),
        "total": F.col("units") * F.col("price"),
        "sold_at": F.get("fields", 4),
    }
    validated_columns = (
        F.when(F.isnull("fault"), column).alias(name)
        for name, column in columns.items()
    )
    sale = F.struct(*validated_columns, F.col("fault").alias("error"))
    return with_fields(fields_df.withColumn("fault", error), sale).drop(
        "fields", "units", "price", "fault"
    )


def parse_sale_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed fields and a ``total``. Invalid lines get an ``error`` and null fields.

    Lines are split on every comma, even inside quotes, and trailing empty fields are not counted. Header rows are
    treated as invalid lines.
    """
    has_five_fields = F.expr("get(fields, 4) != '' OR get(fields, 5) RLIKE '[^,]'")
    return _parse_sale_fields(lines_df, F.split("line_text", ",", 6), has_five_fields)


def recover_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Return sales that ``parse_sale_lines`` rejects but that are valid when parsed as quoted CSV."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    line = F.col("line_text")
    is_valid_csv = line.rlike(
        rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    has_five_fields = F.expr(
        "array_join(slice(fields, 5, greatest(size(fields), 0)), '') != ''"
    )
    rejected_df = filter_invalid(
        parse_sale_lines(lines_df.where(line.contains('"')))
    ).select(*lines_df.columns)
    return filter_valid(
        _parse_sale_fields(
            rejected_df,
            F.when(is_valid_csv, F.transform(raw_fields, unquote)),
            has_five_fields,
        )
    )


def format_extract_line() -> Column:
    """Format a parsed sale as ``product,total,time``. The total is quantity times unit price, unrounded."""
    return F.concat_ws(",", "product", format_double(F.col("total")), "sold_at")


def sale_day() -> Column:
    """Parse the MM/DD/YY prefix of ``sold_at`` as a date in 2000-2099, returning null if it is invalid."""
    has_date = F.col("sold_at").rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{2}(?: |\z)")
    iso_text = F.expr(
        "concat_ws('-', '20' || substr(sold_at, 7, 2), substr(sold_at, 1, 2), substr(sold_at, 4, 2))"
    )
    return F.when(has_date, iso_text.try_cast("date"))
