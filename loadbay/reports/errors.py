"""Reports on the error table. Payloads are hashed before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import ascii_lower, sha256
from loadbay.functions.times import utc_day


def error_pattern(message: Column) -> Column:
    """Normalize an error message by lowercasing it, masking numbers and collapsing whitespace."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(ascii_lower(message), "[0-9]+", "#"), r"\s+", " "
        )
    )


def triage(failures: DataFrame) -> DataFrame:
    """Count failures and distinct payloads by UTC day, error pattern and client version."""
    client_version = F.get(
        F.filter("attributes", lambda attribute: attribute["key"] == "client_version"),
        0,
    )["value"]
    return failures.groupBy(
        utc_day("timestamp").alias("failed_day"),
        error_pattern(F.col("errorMessage")).alias("error_pattern"),
        client_version.alias("client_version"),
    ).agg(
        F.count("*").alias("failures"),
        F.count_distinct(sha256("payloadBytes")).alias("payloads"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def poison_payloads(failures: DataFrame, *, min_attempts: int = 3) -> DataFrame:
    """Return payloads that failed at ``min_attempts`` or more distinct timestamps, with the latest non-null error."""
    attempts = failures.groupBy(
        sha256("payloadBytes").alias("payload_sha256"),
        F.octet_length("payloadBytes").cast("bigint").alias("size_bytes"),
        "timestamp",
    ).agg(F.min("errorMessage").alias("error"))
    return (
        attempts.groupBy("payload_sha256", "size_bytes")
        .agg(
            F.count("*").alias("attempts"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.max_by("error", F.when(F.isnotnull("error"), F.col("timestamp"))).alias(
                "last_error"
            ),
        )
        .where(F.col("attempts") >= min_attempts)
    )
