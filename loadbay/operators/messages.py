"""Deduplicate message deliveries, decode payloads and split bodies into lines."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.payloads import (
    detect_codec,
    iter_line_blocks,
    payload_size,
    make_readers,
    summarise_payload,
    decompress_payload,
)
from loadbay.functions.text import (
    LINES_PER_BLOCK,
    split_message_blocks,
    decode_utf8,
    sha256,
)
from loadbay.operators.frames import flat_map_rows, repartition_if_small, with_fields
from loadbay.operators.orders import parse_message_lines, filter_valid


def deduplicate_messages(
    deliveries: DataFrame, key: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Return one row per message, treating deliveries with the same key as duplicates.

    Streaming queries keep every key in the state store. No watermark is set, because redeliveries can arrive at
    any time and a watermark would also drop late-arriving first deliveries.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(list(key)).to_pandas().duplicated().to_numpy()
            )

    if not deliveries.isStreaming:
        return repartition_if_small(deliveries.dropDuplicates(list(key)))
    # Streaming deduplication has no map-side step, so a burst of redeliveries of one message would skew a single task.
    return deliveries.mapInArrow(deduplicate_batches, deliveries.schema).dropDuplicates(
        list(key)
    )


def union_feeds(text: DataFrame, packed: DataFrame) -> DataFrame:
    """Union text and packed messages, adding a ``feed`` column. Well-formed text is used as is as a plain payload."""
    encoded_text = text.withColumn(
        "payload", decode_utf8(F.col("body")).cast("binary")
    ).drop("body")
    return encoded_text.withColumn("feed", F.lit("text")).unionByName(
        packed.withColumn("feed", F.lit("packed"))
    )


@cache
def _decode_payload(payload: str) -> Column:
    data = F.coalesce("unpacked.data", F.when(F.isnull("unpacked"), F.col(payload)))
    return F.struct(
        detect_codec(F.col(payload)).alias("codec"),
        decode_utf8(data).alias("body"),
        F.col("unpacked.error").alias("read_error"),
    )


def decode(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add each payload's ``codec`` and full ``body``, or a ``read_error`` and a null body if it is corrupt.

    Rows must be under 2 GiB, so valid text above that limit gets a size error. ``message_lines`` and
    ``measure`` avoid the limit because they do not need the full body in one row.
    """
    decompressed = messages.withColumn("unpacked", decompress_payload(F.col(payload)))
    return with_fields(decompressed, _decode_payload(payload)).drop("unpacked")


def measure(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Like ``decode``, but add ``text_bytes`` and ``text_sha256`` instead of the body, which can be of any size."""
    plain_text = F.when(F.isnull("summary"), decode_utf8(F.col(payload)))
    stats = F.struct(
        detect_codec(F.col(payload)).alias("codec"),
        F.coalesce("summary.size", payload_size(plain_text)).alias("text_bytes"),
        F.coalesce("summary.sha256", sha256(plain_text)).alias("text_sha256"),
        F.col("summary.error").alias("read_error"),
    )
    return with_fields(
        messages.withColumn("summary", summarise_payload(F.col(payload))), stats
    ).drop("summary")


def _decode_payload_blocks(messages: DataFrame) -> DataFrame:
    """Decode each payload into one ``body`` row, or several if it is large. ``payload`` is kept only if corrupt."""

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Iterable[tuple]]:
        for payload, reader in zip(
            batch["payload"].to_numpy(zero_copy_only=False),
            make_readers(batch["payload"]),
        ):
            blocks = iter_line_blocks(reader) if reader else [(payload, None, None)]
            yield (
                (data, line_offset, error, error and payload)
                for data, line_offset, error in blocks
            )

    fields = {
        "body": pa.binary(),
        "lines_before": pa.int32(),
        "read_error": pa.string(),
        "payload": pa.binary(),
    }
    return flat_map_rows(messages, decode_batch, fields).withColumn(
        "body", decode_utf8(F.col("body"))
    )


def message_lines(messages: DataFrame, keep_lineless: bool = False) -> DataFrame:
    """Explode each ``body`` or decoded ``payload`` into rows with a one-based ``line_no`` and ``line_text``.

    A corrupt payload yields one row with a null line, the original ``payload`` and a ``read_error``. With
    ``keep_lineless``, a body of only line breaks yields a placeholder row, so every delivery has at least one row.
    All columns of packed messages are serialised to Python workers, so prune unused columns first.
    """
    blocks = split_message_blocks(F.col("body"))
    if "payload" in messages.columns:
        messages, is_full_body = _decode_payload_blocks(messages), F.isnull(
            "read_error"
        ) & F.isnull("lines_before")
        blocks = F.when(is_full_body, blocks).otherwise(F.array("body"))
    else:
        messages = messages.withColumn("lines_before", F.lit(0))
    retained_columns = [
        name for name in messages.columns if name not in ("body", "lines_before")
    ]
    explode = F.posexplode_outer if keep_lineless else F.posexplode
    offset = F.expr(
        f"coalesce(lines_before, 0) + block_no * {LINES_PER_BLOCK} AS lines_before"
    )
    return (
        messages.select(
            *retained_columns,
            "lines_before",
            explode(blocks).alias("block_no", "block"),
        )
        .select(
            *retained_columns,
            offset,
            F.posexplode_outer(F.split("block", "\n")).alias("place", "line_text"),
        )
        .select(
            *retained_columns,
            F.expr("lines_before + place + 1 AS line_no"),
            "line_text",
        )
    )


def drop_placeholder_lines(lines: DataFrame) -> DataFrame:
    """Drop the placeholder rows added by ``keep_lineless``."""
    return lines.dropna(
        "all",
        subset=[name for name in ("line_no", "read_error") if name in lines.columns],
    )


def is_first_delivery_row() -> Column:
    """Return a predicate matching the first row of each delivery, for lines split with ``keep_lineless``."""
    return F.coalesce("line_no", F.lit(1)) == 1


def extract_message_orders(messages: DataFrame) -> DataFrame:
    """Extract valid orders from text or packed messages, keeping the message columns."""
    return filter_valid(parse_message_lines(message_lines(messages)))
