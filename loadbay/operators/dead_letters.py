"""Build dead-letter rows for the error table, which stores rejected records with their failure reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loadbay.functions.text import decode_utf8
from loadbay.operators.orders import filter_invalid

ATTRIBUTES_TYPE = ArrayType(
    StructType([StructField("key", StringType()), StructField("value", StringType())])
)

ERROR_TABLE_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType(), nullable=False),
        StructField("payloadString", StringType(), nullable=False),
        StructField("payloadBytes", BinaryType(), nullable=False),
        StructField("attributes", ATTRIBUTES_TYPE),
        StructField("errorMessage", StringType()),
        StructField("stacktrace", StringType()),
    ]
)

_ORIGIN_COLUMNS = (
    "feed",
    "origin",
    "file_path",
    "message_id",
    "payload_sha256",
    "line_no",
)


def build_dead_letter(df: DataFrame) -> Column:
    """Build the error-table struct for a row with an ``error``, using whichever source columns are available.

    Stores the full corrupt ``payload``, falling back to ``line_text``. Messages also supply their publish time and
    attributes. Errors are column values rather than exceptions, so ``stacktrace`` holds the record's source location.
    """

    def existing_columns(*names: str) -> list[str]:
        return [name for name in names if name in df.columns]

    data = F.coalesce(
        *(
            F.col(name).cast("binary")
            for name in existing_columns("payload", "line_text")
        ),
        F.lit(b""),
    )
    locations = [
        F.concat(F.lit(f"at {name} "), name)
        for name in existing_columns(*_ORIGIN_COLUMNS)
    ]
    return F.struct(
        F.coalesce(*existing_columns("publish_time"), F.current_timestamp()).alias(
            "timestamp"
        ),
        decode_utf8(data).alias("payloadString"),
        data.alias("payloadBytes"),
        F.coalesce(*existing_columns("attributes"), F.array())
        .cast(ATTRIBUTES_TYPE)
        .alias("attributes"),
        F.col("error").alias("errorMessage"),
        F.nullif(F.concat_ws("\n", *locations), F.lit("")).alias("stacktrace"),
    )


def dead_letters(df: DataFrame) -> DataFrame:
    """Convert all rows with an ``error`` to error-table rows."""
    return (
        filter_invalid(df)
        .select(build_dead_letter(df).alias("failure"))
        .select("failure.*")
    )
