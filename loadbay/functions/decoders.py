"""Executor-side payload decoding, the only loader step with no built-in Spark function.

Each token's offset depends on the previous token, so decoding is vectorised across payloads instead of within one:
each numpy step reads the next token of every payload in the batch. Long payloads are decoded individually, one
window at a time, and yielded in blocks. See the README for the binary formats.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import BinaryIO

import numpy as np

GZIP_TAG = b"\xbf"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_FRAMING = 16 + zlib.MAX_WBITS

# Batch decoding packs a code and its payload index into one 64-bit search key. Longer codes need per-payload decoding.
_KEY_BITS, MAX_BATCH_ROWS = 48, 1 << 14
_SPELT_BITS = 1 << 17
_WINDOW_BITS = 1 << 16
_BLOCK_BYTES = 1 << 16

# Byte length of a UTF-8 literal, indexed by its lead byte.
_LITERAL_BYTES = np.repeat([1, 2, 3, 4, 1], [0xC0, 0x20, 0x10, 8, 8])
_CASE_FLIP = 0b00000
_SPACE = 0b11011
_FIRST_LITERAL = 0b11100
_BAD_TABLE = "huffman table is cut off or is no prefix code"
_BAD_CODE = "huffman code is unknown or cut off"


class CorruptPayloadError(ValueError):
    """Raised when a payload does not match the format declared by its first byte."""


class _BatchBitReader:
    """Bit reader over concatenated payloads. ``pos`` holds bit positions, and ``row`` the payload index of each."""

    def __init__(self, payloads: Sequence[bytes]):
        self.data = np.frombuffer(b"".join(payloads) + b"\xff" * 8, np.uint8)
        self.words = np.ndarray(len(self.data) - 7, ">i8", self.data, strides=1).astype(
            np.int64
        )
        bounds = 8 * np.cumsum([0, *map(len, payloads)])
        self.starts, self.ends = bounds[:-1], bounds[1:]

    def read(self, pos: np.ndarray, width: int) -> np.ndarray:
        return (self.words.take(pos >> 3, mode="clip") >> (64 - width - (pos & 7))) & (
            (1 << width) - 1
        )

    def literal(
        self, pos: np.ndarray, row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return four bytes per position and each literal's byte length. Truncated bytes are read as zero."""
        truncated_bits = 32 - (np.clip(self.ends[row] - pos, 0, 32) & ~7)
        value = self.read(pos, 32) >> truncated_bits << truncated_bits
        return value, _LITERAL_BYTES[value >> 24]

    def zeros(self, pos: np.ndarray) -> np.ndarray:
        """Count the leading zeros at each position, capped at the maximum code length plus one."""
        return _KEY_BITS + 1 - np.frexp(self.read(pos, _KEY_BITS + 1))[1]

    def texts(
        self, text_starts: np.ndarray, get_widths: Callable, decode_tokens: Callable
    ) -> list[bytes]:
        """Decode each payload from its offset in ``text_starts``, using ``get_widths`` to step between tokens.

        ``decode_tokens`` runs on a few payloads at a time and returns four bytes per token and how many are valid.
        """
        is_token = np.zeros(8 * len(self.data), bool)
        row = np.flatnonzero(text_starts < self.ends)
        pos, texts = text_starts[row], []
        while len(row):
            is_token[pos] = True
            pos = pos + get_widths(pos, row)
            is_active = pos < self.ends[row]
            pos, row = pos[is_active], row[is_active]
        for rows in np.split(
            np.arange(len(text_starts)),
            np.flatnonzero(np.diff(self.starts // _SPELT_BITS)) + 1,
        ):
            pos = self.starts[rows[0]] + np.flatnonzero(
                is_token[self.starts[rows[0]] : self.ends[rows[-1]]]
            )
            token_offsets = np.append(0, pos.searchsorted(self.ends[rows]))
            value, size = decode_tokens(pos, np.repeat(rows, np.diff(token_offsets)))
            data = (
                value.astype(">u4")
                .view(np.uint8)[np.tri(5, 4, -1, bool).take(size, axis=0).ravel()]
                .tobytes()
            )
            texts += [
                data[start:end]
                for start, end in pairwise(
                    np.append(0, size.cumsum())[token_offsets].tolist()
                )
            ]
        return texts


def unpack_five_bit(payloads: Sequence[bytes]) -> list[bytes]:
    """Decode a batch of short five-bit payloads. Every bit sequence is decodable, so none is rejected as corrupt."""
    reader = _BatchBitReader(payloads)
    widths = np.append(np.full(_FIRST_LITERAL << 6, 5), 3 + 8 * _LITERAL_BYTES)
    starts_upper = reader.read(reader.starts + 3, 1)

    def decode_tokens(
        pos: np.ndarray, row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        token = reader.read(pos, 5)
        bits_left = reader.ends[row] - pos
        flips = np.append(0, np.cumsum(token == _CASE_FLIP))
        flips_before_payload = np.maximum.accumulate(
            flips[:-1] * (np.diff(row, prepend=-1) != 0)
        )
        is_upper = (flips[1:] - flips_before_payload + starts_upper[row]) & 1
        value = (
            np.where(token == _SPACE, ord(" "), ord("a") - 1 + token - 32 * is_upper)
            << 24
        )
        size = ((token != _CASE_FLIP) & (bits_left >= 5)).astype(np.int64)
        literals = np.flatnonzero((token >= _FIRST_LITERAL) & (bits_left >= 3))
        value[literals], size[literals] = reader.literal(
            pos[literals] + 3, row[literals]
        )
        return value, size

    return reader.texts(
        reader.starts + 4, lambda pos, _: widths[reader.read(pos, 11)], decode_tokens
    )


def _parse_code_tables(reader: _BatchBitReader) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit offset of each payload's encoded text, and all code table entries sorted by search key.

    The offset is -1 if the table is invalid or its codes are too long. Each entry holds a key, a code length, and its
    literal's value and size; the escape symbol has size zero. The first entry is a sentinel below all keys.
    ``allocated`` tracks how much of each payload's code space is in use.
    """
    padding = reader.zeros(reader.starts + 4)
    row = np.flatnonzero(padding <= _KEY_BITS)
    pos = (reader.starts + 5 + padding)[row]
    length = np.zeros_like(row)
    allocated = np.zeros_like(row)
    text_starts = np.full(len(reader.starts), -1)
    entries = [np.array([[-1], [_KEY_BITS], [0], [1]])]
    while len(row):
        is_table_end = (reader.read(pos, 2) == 0b11) & (pos + 2 <= reader.ends[row])
        text_starts[row[is_table_end]] = pos[is_table_end] + 2
        length_delta = reader.zeros(pos)
        length = length + length_delta
        pos = pos + np.maximum(length_delta, 1) + 1 + length
        code_fits = (length > 0) & (length <= _KEY_BITS) & (allocated < 1 << _KEY_BITS)
        is_active = ~is_table_end & code_fits & (pos < reader.ends[row])
        row = row[is_active]
        pos = pos[is_active]
        length = length[is_active]
        allocated = allocated[is_active]

        span = 1 << (_KEY_BITS - length)
        value, size = reader.literal(pos, row)
        size[reader.read(pos, 2) == 0b10] = 0
        key = (row << _KEY_BITS) | (reader.read(pos - length, _KEY_BITS) & -span)
        entries.append(np.array([key, length, value, size]))
        pos = pos + np.maximum(8 * size, 2)
        allocated = allocated + span
    entries = np.hstack(entries)
    return text_starts, entries[:, entries[0].argsort()]


def unpack_huffman(payloads: Sequence[bytes]) -> list[bytes | None]:
    """Decode a batch of short Huffman payloads.

    A None result means the caller should fall back to ``huffman_blocks``, which decodes or rejects that payload.
    """
    reader = _BatchBitReader(payloads)
    text_starts, entries = _parse_code_tables(reader)
    keys, lengths, values, sizes = np.ascontiguousarray(entries)
    # A code covers all keys it is a prefix of, so overlapping ranges mean the table is not prefix-free.
    key_ends = keys + (1 << (_KEY_BITS - lengths))
    text_starts[keys[1:][keys[1:] < key_ends[:-1]] >> _KEY_BITS] = -1

    # Most codes resolve through a first-byte lookup table; only longer ones need a binary search.
    suffix_bits = _KEY_BITS - 8
    entry_by_prefix = np.repeat(
        np.arange(len(keys)),
        np.diff(-(-keys >> suffix_bits), append=len(payloads) << 8),
    )

    def find_entries(pos: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = row << _KEY_BITS | reader.read(pos, _KEY_BITS)
        entry = entry_by_prefix[key >> suffix_bits]
        misses = (key >= key_ends[entry]).nonzero()
        entry[misses] = keys.searchsorted(key[misses], "right") - 1
        return key, entry

    def get_widths(pos: np.ndarray, row: np.ndarray) -> np.ndarray:
        _, entry = find_entries(pos, row)
        width = lengths[entry]
        escapes = (sizes[entry] == 0).nonzero()
        width[escapes] += (
            8 * _LITERAL_BYTES[reader.read(pos[escapes] + width[escapes], 8)]
        )
        return width

    def decode_tokens(
        pos: np.ndarray, row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        key, entry = find_entries(pos, row)
        value = values[entry]
        size = sizes[entry]
        code_ends = pos + lengths[entry]
        escapes = np.flatnonzero(size == 0)
        value[escapes], size[escapes] = reader.literal(code_ends[escapes], row[escapes])
        text_starts[row[(key >= key_ends[entry]) | (code_ends > reader.ends[row])]] = -1
        return value, size

    texts = reader.texts(
        np.where(text_starts < 0, reader.ends, text_starts), get_widths, decode_tokens
    )
    return [data if start >= 0 else None for data, start in zip(texts, text_starts)]


def _read_bits(payload: bytes, pos: int, width: int) -> str:
    """Read up to ``width`` bits starting at bit ``pos``, as a string of zeros and ones."""
    return bin(int.from_bytes(b"\1" + payload[pos >> 3 : (pos + width + 7) >> 3]))[
        3 + (pos & 7) :
    ][:width]


def _read_literal(bits: str, pos: int) -> bytes:
    lead_byte = int(bits[pos : pos + 8], 2) if pos + 8 <= len(bits) else 0
    if lead_byte < 0xC0:
        return lead_byte.to_bytes()
    size = int(_LITERAL_BYTES[lead_byte])
    available_bytes = min(size, (len(bits) - pos) // 8)
    return (
        int(bits[pos : pos + 8 * available_bytes], 2)
        .to_bytes(available_bytes)
        .ljust(size, b"\0")
    )


def five_bit_blocks(payload: bytes) -> Iterator[bytes]:
    """Decode a single five-bit payload of any length, yielding size-limited blocks."""
    start = 4
    letter_base = ord("A" if payload[0] & 0x10 else "a") - 1
    while bits := _read_bits(payload, start, _WINDOW_BITS + 64):
        block = bytearray()
        pos = 0
        stop = min(len(bits), _WINDOW_BITS)
        while pos < stop:
            if bits.startswith("111", pos):
                block += (literal := _read_literal(bits, pos + 3))
                pos += 3 + 8 * len(literal)
            elif (pos := pos + 5) <= len(bits):
                if token := int(bits[pos - 5 : pos], 2):
                    block.append(ord(" ") if token == _SPACE else letter_base + token)
                else:
                    letter_base ^= 0x20
        yield bytes(block)
        start += pos


def _parse_code_table(payload: bytes) -> tuple[dict[str, bytes], int]:
    """Return the code-to-literal table and the bit offset of the encoded text. The escape symbol maps to ``b""``."""

    def count_leading_zeros(pos: int) -> int:
        for start in range(pos, 8 * len(payload), 64):
            if (first_set_bit := _read_bits(payload, start, 64).find("1")) >= 0:
                return start + first_set_bit - pos
        raise CorruptPayloadError(_BAD_TABLE)

    table, length, pos = {}, 0, 5 + count_leading_zeros(4)
    while _read_bits(payload, pos, 2) != "11":
        length += (length_delta := count_leading_zeros(pos))
        pos += max(length_delta, 1) + 1
        entry = _read_bits(payload, pos, length + 32)
        if not length or entry[:length] in table:
            raise CorruptPayloadError(_BAD_TABLE)
        table[entry[:length]] = literal = (
            b"" if entry.startswith("10", length) else _read_literal(entry, length)
        )
        pos += length + (8 * len(literal) or 2)
    if any(next_code.startswith(code) for code, next_code in pairwise(sorted(table))):
        raise CorruptPayloadError(_BAD_TABLE)
    return table, pos + 2


def huffman_blocks(payload: bytes) -> Iterator[bytes]:
    """Decode a single Huffman payload, yielding size-limited blocks. Supports any payload or code length."""
    table, start = _parse_code_table(payload)
    lengths = sorted({*map(len, table)})
    while bits := _read_bits(
        payload, start, _WINDOW_BITS + max(lengths, default=0) + 32
    ):
        block = bytearray()
        pos = 0
        stop = min(len(bits), _WINDOW_BITS)
        while pos < stop:
            for length in lengths:
                if (literal := table.get(bits[pos : pos + length])) is not None:
                    break
            else:
                raise CorruptPayloadError(_BAD_CODE)
            pos += length
            if not literal:
                pos += 8 * len(literal := _read_literal(bits, pos))
            block += literal
        yield bytes(block)
        start += pos


def inflate_blocks(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress one or more gzip members, yielding size-limited blocks. Trailing non-gzip bytes are ignored."""
    chunk_size = 1 << 14
    data = stream.read(chunk_size)
    if not data.startswith(GZIP_MAGIC):
        raise CorruptPayloadError("gzip data has no member")
    while data.startswith(GZIP_MAGIC):
        decompressor = zlib.decompressobj(GZIP_FRAMING)
        while not decompressor.eof:
            if not (data := data or stream.read(chunk_size)):
                raise CorruptPayloadError("gzip data ends early")
            try:
                yield decompressor.decompress(data, _BLOCK_BYTES)
            except zlib.error as error:
                raise CorruptPayloadError(f"gzip data is damaged: {error}") from error
            data = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        if len(data) < len(GZIP_MAGIC):
            data += stream.read(chunk_size)
