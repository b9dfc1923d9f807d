"""Plans for compressing text and for decoding, measuring and recompressing payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.payloads import (
    CODECS,
    detect_codec,
    encode_with_codec,
    encode_huffman,
    payload_size,
)
from loadbay.jobs import payloads as jobs
from loadbay.learning import codec_choice
from loadbay.operators.frames import with_fields
from loadbay.operators.messages import decode
from loadbay.reports.feeds import codec_usage
from loadbay.reports.sketches import payload_size_quantiles
from loadbay.sources.snapshot import Snapshot


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each delivery in the compressed feed to text, flagging corrupt payloads."""
    decoded_df = decode(Snapshot(spark, folder).table("packed_messages"))
    return decoded_df.selectExpr(
        "message_id", "codec", "read_error IS NULL AS ok", "body", "read_error AS error"
    )


def compress_text_column(spark: SparkSession, folder: str) -> DataFrame:
    """Store each document using the codec with the smallest output, and report its size under all four codecs."""
    snapshot = Snapshot(spark, folder)
    table = jobs.compress_column(
        snapshot.table("documents"), "text", snapshot.scratch("documents")
    )
    return table.read().select(
        "doc_id", "codec", "payload", *(f"{codec}_bytes" for codec in CODECS)
    )


def compress_five_bit(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each sales line with the five-bit codec and report the bytes saved."""
    lines_df = Snapshot(spark, folder).table("sales_csv_lines")
    encoded_df = lines_df.withColumn(
        "payload", encode_with_codec(F.col("line_text"), "five_bit")
    )
    saved_bytes = payload_size("line_text") - payload_size("payload")
    return encoded_df.select("line_no", "payload", saved_bytes.alias("saved_bytes"))


def compress_huffman(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as a Huffman payload with an embedded code table."""
    encoded_df = with_fields(
        Snapshot(spark, folder).table("documents"), encode_huffman(F.col("text"))
    )
    return encoded_df.select("doc_id", "symbols", "code_bits", "payload")


def verify_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Compress the text messages and verify that each stored payload decodes to its original body."""
    snapshot = Snapshot(spark, folder)
    return jobs.compress_and_verify(
        snapshot.scan("text_messages"), snapshot.scratch("packed")
    ).read()


def recompress_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Recompress each backlog payload using the codec with the smallest output, and compare it with the original."""
    snapshot = Snapshot(spark, folder)
    backlog_df = jobs.recompress_backlog(
        snapshot.scan("packed_messages"), snapshot.scratch("backlog")
    ).read()
    new_columns = detect_codec(F.col("payload")).alias("new_codec"), payload_size(
        "payload"
    ).alias("new_bytes")
    return backlog_df.select(
        "message_id", "old_codec", "old_bytes", "payload", *new_columns, "text_sha256"
    )


def rescue_wrapped_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Recover messages that were gzipped without a codec tag or compressed more than once."""
    snapshot = Snapshot(spark, folder)
    return jobs.rescue_payloads(
        snapshot.table("packed_messages"), snapshot.scratch("rescued")
    ).read()


def publish_orders_as_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order export as compressed messages compatible with the message loader."""
    snapshot = Snapshot(spark, folder)
    messages_df = jobs.publish_orders(
        snapshot.table("order_export_lines"), snapshot.scratch("subscription")
    )
    return messages_df.select(
        "order_id", "chunk_no", "records", "first_line_no", "amount", "payload"
    )


def codec_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report codec usage, compression savings and decode failures by publisher."""
    return codec_usage(Snapshot(spark, folder).table("packed_messages"))


def approx_payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate size percentiles per codec, before and after decoding, to set memory and message limits."""
    return payload_size_quantiles(Snapshot(spark, folder).table("packed_messages"))


def learn_codec_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model to predict which codec best compresses each message body, and compare it with the actual best."""
    snapshot = Snapshot(spark, folder)
    return codec_choice.learn_codec_choice(
        snapshot.scan("text_messages"), snapshot.scratch("model")
    )
