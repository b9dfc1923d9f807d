"""Column functions that compress and decompress message payloads in Arrow batches.

A payload can expand 1000x when decompressed, so its lines, size and digest are computed block by block. A payload is
rejected as too large only if a single value cannot fit in a Spark row.
"""

import codecs
import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loadbay.functions import decoders
from loadbay.functions.buffers import FLUSH_BYTES, iter_batch_slices
from loadbay.functions.decoders import GZIP_MAGIC, GZIP_TAG, CorruptPayloadError
from loadbay.functions.encoders import ENCODERS, HuffmanEncoder
from loadbay.functions.numbers import INT32_MAX

# Codecs in order of preference, and the leading tag bytes that identify them. Any other first byte means plain text.
CODECS = tuple(ENCODERS)
_CODEC_TAG_RANGES = {
    "five_bit": range(0x80, 0xA0),
    "huffman": range(0xA0, 0xB0),
    "gzip": range(0xBF, 0xC0),
}

# A JVM array holds fewer than 2**31 bytes; leave headroom for the row's other fields.
MAX_VALUE_BYTES = INT32_MAX - (1 << 20)
_PORTION_BYTES = 2 << 20
_TEXT_BYTES = 512 << 10
_LINE_BLOCK_BYTES = 256 << 10
_LEAST_BATCH = 32

# Each call streams a payload's decompressed blocks from the start. Iteration may raise CorruptPayloadError.
PayloadReader = Callable[[], Iterable[bytes]]


class PayloadTooLargeError(ValueError):
    """The payload is valid, but contains a value too large for a Spark row."""


def _make_gzip_reader(data: bytes) -> PayloadReader:
    return lambda: decoders.inflate_blocks(io.BytesIO(data.removeprefix(GZIP_TAG)))


def _make_bitstream_readers(
    payloads: list[bytes], decode_batch: Callable, decode_single: Callable
) -> Iterator[PayloadReader]:
    """Yield a reader per payload. The longest payload sets a batch's step count, so decode the largest individually."""
    cutoff = (
        sorted(map(len, payloads))[-_LEAST_BATCH]
        if len(payloads) >= _LEAST_BATCH
        else 0
    )
    texts = iter(
        decode_batch([payload for payload in payloads if len(payload) <= cutoff])
        if cutoff
        else ()
    )
    for payload in payloads:
        text = next(texts) if len(payload) <= cutoff else None
        yield partial(decode_single, payload) if text is None else partial(iter, [text])


def make_readers(payloads: pa.Array) -> Iterator[PayloadReader | None]:
    """Yield a reader for each compressed payload, and None for each plain or null one."""
    for bounds in iter_batch_slices(
        payloads, _PORTION_BYTES, overhead=_PORTION_BYTES // decoders.MAX_BATCH_ROWS
    ):
        chunk = payloads[bounds].to_numpy(zero_copy_only=False)
        by_codec = {
            codec: [value for value in chunk if value and value[0] in tags]
            for codec, tags in _CODEC_TAG_RANGES.items()
        }
        readers = {
            "five_bit": _make_bitstream_readers(
                by_codec["five_bit"], decoders.unpack_five_bit, decoders.five_bit_blocks
            ),
            "huffman": _make_bitstream_readers(
                by_codec["huffman"], decoders.unpack_huffman, decoders.huffman_blocks
            ),
            "gzip": map(_make_gzip_reader, by_codec["gzip"]),
        }
        readers_by_tag = {
            tag: readers[codec]
            for codec, tags in _CODEC_TAG_RANGES.items()
            for tag in tags
        }
        yield from (
            (
                next(readers_by_tag[value[0]])
                if value and value[0] in readers_by_tag
                else None
            )
            for value in chunk
        )


def _read_with_limit(read: PayloadReader, max_bytes: int) -> bytes | None:
    """Return the decompressed payload, or None as soon as it exceeds ``max_bytes``."""
    buffer = io.BytesIO()
    for block in read():
        buffer.write(block)
        if buffer.tell() > max_bytes:
            return None
    return buffer.getvalue()


def _read_full_payload(read: PayloadReader) -> tuple[bytes | None, str | None]:
    try:
        if (data := _read_with_limit(read, FLUSH_BYTES)) is None and sum(
            map(len, read())
        ) > MAX_VALUE_BYTES:
            raise PayloadTooLargeError(
                "payload is sound, but its text is too large for one row"
            )
        return _read_with_limit(read, MAX_VALUE_BYTES) if data is None else data, None
    except (CorruptPayloadError, PayloadTooLargeError) as error:
        return None, str(error)


def _normalize_line_endings(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Convert each CRLF to LF, including those that span a block boundary."""
    pending_cr = b""
    for block in blocks:
        block = pending_cr + block
        pending_cr = b"\r" if block.endswith(b"\r") else b""
        yield block.removesuffix(b"\r").replace(b"\r\n", b"\n")
    yield pending_cr


def _size_without_trailing_newlines(blocks: Iterable[bytes]) -> int:
    """Return the size excluding trailing newlines, enforcing line size and count limits without buffering lines."""
    offset = size = line_count = line_start = 0
    for block in blocks:
        if trimmed_size := len(block.rstrip(b"\n")):
            size = offset + trimmed_size
            if (
                size - line_start > MAX_VALUE_BYTES
                or line_count + trimmed_size >= INT32_MAX
            ):
                raise PayloadTooLargeError(
                    "payload is sound, but a line is too large for one row or there are too many to number"
                )
        if newline_count := block.count(b"\n"):
            line_count = line_count + newline_count
            line_start = offset + block.rindex(b"\n")
        offset += len(block)
    return size


def iter_line_blocks(
    read: PayloadReader,
) -> Iterator[tuple[bytes | None, int | None, str | None]]:
    """Yield ``(data, lines_before, error)`` once for a small payload, or once per block of lines for a large one.

    A large payload is read twice: the first pass validates it and locates its trailing empty lines.
    """
    try:
        data = _read_with_limit(read, _LINE_BLOCK_BYTES)
        remaining_bytes = (
            _size_without_trailing_newlines(_normalize_line_endings(read()))
            if data is None
            else 0
        )
    except (CorruptPayloadError, PayloadTooLargeError) as error:
        yield None, None, str(error)
        return
    if not remaining_bytes:
        yield b"\n" if data is None else data, None, None
        return
    buffer, lines_before = bytearray(), 0
    for block in _normalize_line_endings(read()):
        buffer += (block := block[:remaining_bytes])
        remaining_bytes -= len(block)
        if len(buffer) >= _LINE_BLOCK_BYTES and b"\n" in block:
            lines, _, buffer = buffer.rpartition(b"\n")
            yield bytes(lines), lines_before, None
            lines_before += lines.count(b"\n") + 1
    yield bytes(buffer), lines_before, None


def _apply_batch_udf(
    values: Column,
    compute: Callable[[pa.Array], Iterable[tuple | None]],
    **fields: pa.DataType,
) -> Column:
    """Compute a struct of ``fields`` per value in an Arrow UDF, flushing on the cumulative size of the first field."""
    result_type = pa.struct(fields)

    def process_payload_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for result in compute(batch):
                size = len(result[0] or b"") if result else 0
                if results and buffered_bytes + size > FLUSH_BYTES:
                    yield pa.array(results, result_type)
                    results, buffered_bytes = [], 0
                results.append(result)
                buffered_bytes += size
            yield pa.array(results, result_type)

    return F.arrow_udf(process_payload_batches, from_arrow_type(result_type))(values)


def _has_codec_tag(payload: Column, codec: str) -> Column:
    tags = bytes(_CODEC_TAG_RANGES[codec])
    return F.substring(payload, 1, 1).between(tags[:1], tags[-1:])


def detect_codec(payload: Column) -> Column:
    """Detect the codec from a payload's first byte. Empty and null payloads are plain."""
    return F.coalesce(
        *(F.when(_has_codec_tag(payload, codec), codec) for codec in _CODEC_TAG_RANGES),
        F.lit("plain"),
    )


def payload_size(payload: Column | str) -> Column:
    """Return the payload size in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(payload), F.lit(0)).cast("bigint")


def _read_compressed(
    payload: Column, consume: Callable[[PayloadReader], tuple], **fields: pa.DataType
) -> Column:
    compressed = F.when(detect_codec(payload) != "plain", payload)
    return _apply_batch_udf(
        compressed,
        lambda batch: (read and consume(read) for read in make_readers(batch)),
        **fields,
    )


def decompress_payload(payload: Column) -> Column:
    """Return the decompressed ``data`` or an ``error``. Plain payloads return null and never leave the JVM."""
    return _read_compressed(
        payload, _read_full_payload, data=pa.binary(), error=pa.string()
    )


def summarise_payload(payload: Column) -> Column:
    """Like ``decompress_payload``, but stream the sanitized UTF-8 text and return only its ``sha256`` and ``size``."""

    def compute_digest_and_size(read: PayloadReader) -> tuple:
        digest, size = hashlib.sha256(), 0
        try:
            for block in map(str.encode, codecs.iterdecode(read(), "utf-8", "replace")):
                digest.update(block)
                size += len(block)
        except CorruptPayloadError as error:
            return None, None, str(error)
        return digest.hexdigest(), size, None

    return _read_compressed(
        payload,
        compute_digest_and_size,
        sha256=pa.string(),
        size=pa.int64(),
        error=pa.string(),
    )


def decompress_gzip_layers(payload: Column, max_layers: int) -> Column:
    """Decompress nested gzip, tagged or untagged. Return the ``remainder`` and ``layers`` count, or an ``error``."""

    def decompress_layers(data: bytes | None) -> tuple:
        for layers in range(max_layers + 1):
            if not data or not data.startswith((GZIP_TAG, GZIP_MAGIC)):
                return data, layers, None
            data, error = _read_full_payload(_make_gzip_reader(data))
            if error:
                return None, layers, error
        return None, max_layers, f"more than {max_layers} gzip layers"

    fields = {"remainder": pa.binary(), "layers": pa.int32(), "error": pa.string()}
    return _apply_batch_udf(
        payload, lambda batch: map(decompress_layers, batch.to_pylist()), **fields
    )


def _encode(
    text: Column, compute: Callable[[pa.Array], list], **fields: pa.DataType
) -> Column:
    """Return a struct of ``fields`` per non-null text. ``compute`` maps a batch of texts to one array per field."""
    result_type = pa.struct(fields)

    def encode_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[bounds]
            for batch in batches
            for bounds in iter_batch_slices(batch, _TEXT_BYTES)
        ):
            computed = zip(compute(texts.fill_null("")), fields.values())
            columns = [
                pa.array(values).cast(data_type) for values, data_type in computed
            ]
            yield pa.StructArray.from_arrays(
                columns, fields=result_type, mask=texts.is_null()
            )

    return F.arrow_udf(encode_text_batches, from_arrow_type(result_type))(text)


def _validate_codec(codec: str) -> None:
    if codec not in CODECS:
        raise ValueError(f"unknown codec {codec!r}; choose from {', '.join(CODECS)}")


def pack_texts(texts: pa.Array, codec: str | None = None) -> list:
    """Encode texts and return the payloads, the selected codecs, and the encoded sizes for every codec."""
    encoders = {name: encoder_cls(texts) for name, encoder_cls in ENCODERS.items()}
    sizes = np.array([encoder.sizes for encoder in encoders.values()])
    codec_indices = (
        sizes.argmin(axis=0)
        if codec is None
        else np.full(len(texts), CODECS.index(codec))
    )

    def build_payloads(name: str, mask: np.ndarray) -> pa.Array:
        return (
            encoders[name].payloads().filter(mask)
            if name == "gzip"
            else ENCODERS[name](texts.filter(mask)).payloads()
        )

    by_codec = pa.concat_arrays(
        [
            build_payloads(CODECS[index], codec_indices == index)
            for index in np.unique(codec_indices)
        ]
    )
    return [
        by_codec.take(codec_indices.argsort(kind="stable").argsort()),
        pa.array(CODECS).take(codec_indices),
        *sizes,
    ]


def encode_payload(text: Column, codec: str | None = None) -> Column:
    """Encode text and return its ``payload``, the selected ``codec``, and the encoded size for every codec.

    If no codec is given, use the one with the smallest output, breaking ties by the order of ``CODECS``.
    """
    _validate_codec(codec or "plain")
    size_fields = {f"{name}_bytes": pa.int64() for name in CODECS}
    return _encode(
        text,
        partial(pack_texts, codec=codec),
        payload=pa.binary(),
        codec=pa.string(),
        **size_fields,
    )


def encode_with_codec(text: Column, codec: str) -> Column:
    """Encode text with the given codec, avoiding the cost of computing sizes for the others."""
    _validate_codec(codec)
    return _encode(
        text, lambda texts: [ENCODERS[codec](texts).payloads()], payload=pa.binary()
    )["payload"]


def encode_huffman(text: Column) -> Column:
    """Huffman-encode text and return its ``payload``, the number of ``symbols`` and their size in ``code_bits``."""

    def encode_batch(texts: pa.Array) -> list:
        encoder = HuffmanEncoder(texts)
        return [encoder.payloads(), encoder.symbols, encoder.code_bits]

    return _encode(
        text,
        encode_batch,
        payload=pa.binary(),
        symbols=pa.int32(),
        code_bits=pa.int64(),
    )
