"""Compress text columns, and recompress and recover stored payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.decoders import GZIP_MAGIC, GZIP_TAG
from loadbay.functions.numbers import fits_int32
from loadbay.functions.payloads import (
    detect_codec,
    encode_payload,
    payload_size,
    decompress_gzip_layers,
)
from loadbay.functions.text import sha256
from loadbay.operators.frames import rank_within_key, repartition_if_small, with_fields
from loadbay.operators.messages import decode, measure
from loadbay.operators.orders import MESSAGE_KEYS, TEXT_FIELDS, alias_fields

MAX_GZIP_LAYERS = 16


def compress(df: DataFrame, column: str, codec: str | None = None) -> DataFrame:
    """Add a text column's ``payload``, ``codec`` and size per codec. Defaults to the codec with the smallest output."""
    return with_fields(df, encode_payload(F.col(column), codec))


def compare_with_originals(originals: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored ``payload``, its decoded digest and an ``ok`` match flag for each original ``body``.

    Comparing digests avoids shuffling the full text in the join. Messages missing from ``stored`` fail the check.
    """
    decoded = measure(stored).selectExpr(
        "message_id",
        "payload",
        "text_sha256 AS decoded_sha256",
        "read_error IS NULL AS is_readable",
    )
    expected = originals.select(
        "message_id",
        F.octet_length("body").cast("bigint").alias("plain_bytes"),
        sha256("body").alias("body_sha256"),
    )
    is_match = F.coalesce("is_readable", F.lit(False)) & F.equal_null(
        "decoded_sha256", "body_sha256"
    )
    return expected.join(decoded, "message_id", "left").select(
        "message_id", "payload", "plain_bytes", "decoded_sha256", is_match.alias("ok")
    )


def recompress(messages: DataFrame) -> DataFrame:
    """Replace each ``payload`` with its smallest encoding, if that saves space and decodes to the same text.

    Adds ``old_codec``, ``old_bytes`` and ``text_sha256``. Null and corrupt payloads are left unchanged.
    """
    candidates = decode(messages).select(
        *messages.columns,
        F.col("codec").alias("old_codec"),
        payload_size("payload").alias("old_bytes"),
        sha256("body").alias("old_sha256"),
        encode_payload(F.col("body"))["payload"].alias("candidate"),
    )
    smaller = candidates.withColumn(
        "candidate", F.expr("if(octet_length(candidate) < old_bytes, candidate, NULL)")
    )
    verified_payload = F.when(
        F.col("text_sha256") == F.col("old_sha256"), F.col("candidate")
    )
    return (
        measure(smaller, "candidate")
        .withColumns(
            {
                "payload": F.coalesce(verified_payload, "payload"),
                "text_sha256": F.col("old_sha256"),
            }
        )
        .select(*messages.columns, "old_codec", "old_bytes", "text_sha256")
    )


def is_bare_gzip(payload: Column) -> Column:
    return F.substring(payload, 1, len(GZIP_MAGIC)) == F.lit(GZIP_MAGIC)


def tag_bare_gzip(payload: Column) -> Column:
    """Prepend the gzip codec tag to untagged gzip data."""
    return F.when(is_bare_gzip(payload), F.concat(F.lit(GZIP_TAG), payload)).otherwise(
        payload
    )


def recover_nested_gzip(messages: DataFrame) -> DataFrame:
    """Return messages that a single pass cannot fully decode, with all gzip ``layers`` decompressed.

    Each row has the ``inner_codec`` and decoded ``body``, or an ``error`` if it is still unreadable.
    """
    payload = F.col("payload")
    candidates = messages.where(
        detect_codec(payload).isin("gzip", "huffman") | is_bare_gzip(payload)
    )
    decompressed = with_fields(
        candidates, decompress_gzip_layers(payload, MAX_GZIP_LAYERS)
    )
    decoded = decode(decompressed, "remainder")
    expected_layers = (
        (detect_codec(payload) == "gzip") & (F.col("codec") == "plain")
    ).cast("int")
    return (
        decoded.withColumn("error", F.coalesce("error", "read_error"))
        .where(F.isnotnull("error") | (F.col("layers") > expected_layers))
        .withColumnRenamed("codec", "inner_codec")
        .drop("remainder", "read_error")
    )


def validate_publishable(orders: DataFrame) -> DataFrame:
    """Truncate monetary fields to integers and set ``error`` on file records that do not fit the message format."""
    has_null_text = F.array_contains(F.array(*map(F.isnull, TEXT_FIELDS)), True)
    validation_error = F.when(has_null_text, "a text field is null").when(
        ~fits_int32(F.col("amount")) | ~fits_int32(F.col("profit")),
        "amount or profit is out of range",
    )
    truncated = {name: F.col(name).try_cast("int") for name in ("amount", "profit")}
    return orders.withColumns(
        {**truncated, "error": F.coalesce("error", validation_error)}
    )


def encode_order_messages(
    orders: DataFrame, records_per_message: int = 500
) -> DataFrame:
    """Batch each order's records, sorted by ``line_no``, into size-limited messages using the smallest encoding."""
    json_line = F.to_json(F.struct(*alias_fields(MESSAGE_KEYS)))
    records = orders.select("order_id", "line_no", "amount", json_line.alias("line"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    messages = (
        rank_within_key(records, "order_id", "line_no")
        .groupBy(
            "order_id", F.expr(f"rank div {records_per_message} + 1").alias("chunk_no")
        )
        .agg(
            F.count("*").alias("records"),
            F.min("line_no").alias("first_line_no"),
            F.sum("amount").alias("amount"),
            F.array_join(sorted_lines, "\n").alias("body"),
        )
    )
    return (
        repartition_if_small(messages, like=orders)
        .withColumn("payload", encode_payload(F.col("body"))["payload"])
        .drop("body")
    )
