"""Executor-side text encoding, one Arrow array at a time. See the README for the binary formats.

Each encoder exposes its payload ``sizes`` before bit packing, so only the selected codec's payloads need packing.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.functions.buffers import (
    from_bytes,
    sizes_to_offsets,
    segment_sums,
    get_utf8_buffers,
)
from loadbay.functions.decoders import GZIP_FRAMING, GZIP_TAG

_SPACE, _LITERAL_MARK = 0b11011, 0b111
_STEP = 1 << 16


def _pack_bit_fields(
    sizes: np.ndarray, *fields: tuple[np.ndarray | int, np.ndarray]
) -> pa.Array:
    """Pack bit fields into zero-initialized payloads of the given sizes.

    Each field pairs values below 2**32 with their exclusive end offsets in bits.
    """
    words = np.zeros(sizes.sum() // 4 + 2, np.uint64)
    for values, ends in fields:
        for start in range(0, len(ends), _STEP):
            value = np.broadcast_to(values, ends.shape)[start : start + _STEP]
            end = ends[start : start + _STEP]
            np.add.at(
                words,
                (end - 1) >> 5,
                value.astype(np.uint64) << (-end & 31).astype(np.uint64),
            )
    data = (words[:-1] & 0xFFFFFFFF | words[1:] >> 32).astype(">u4")
    return from_bytes(data.view(np.uint8), sizes_to_offsets(sizes))


def _field_end_offsets(
    widths: np.ndarray, offsets: np.ndarray, starts: np.ndarray | int
) -> np.ndarray:
    """Return the end offsets of consecutive fields. Each segment in ``offsets`` begins at its entry in ``starts``."""
    cumulative_widths = sizes_to_offsets(widths)
    return cumulative_widths[1:] + np.repeat(
        starts - cumulative_widths[offsets[:-1]], np.diff(offsets)
    )


class PlainEncoder:
    def __init__(self, texts: pa.Array):
        self._payloads = texts.cast(pa.large_binary())
        self.sizes = pc.binary_length(self._payloads).to_numpy()

    def payloads(self) -> pa.Array:
        return self._payloads


class GzipEncoder(PlainEncoder):
    def __init__(self, texts: pa.Array):
        members = (
            zlib.compress(text, wbits=GZIP_FRAMING)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        super().__init__(
            pa.array([GZIP_TAG + member for member in members], pa.large_binary())
        )


class FiveBitEncoder:
    """Encode one token per byte. A letter sets the current case unless the next byte is an opposite-case letter."""

    def __init__(self, texts: pa.Array):
        data, offsets = self._data, self._offsets = get_utf8_buffers(texts)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_upper = data & 0x20 == 0
        next_case_differs = np.roll(is_letter, -1) & (np.roll(is_upper, -1) != is_upper)
        next_case_differs[offsets[offsets > 0] - 1] = False
        first_letter = pc.find_substring_regex(
            texts.cast(pa.large_binary()), "[A-Za-z]"
        ).to_numpy()
        first_letter_offsets = (offsets[:-1] + first_letter)[first_letter >= 0]
        self._starts_upper = np.zeros(len(texts), bool)
        self._starts_upper[first_letter >= 0] = is_upper[first_letter_offsets]

        sets_case = is_letter & ~next_case_differs
        flips = np.zeros(len(data), bool)
        sets_case[first_letter_offsets] = True
        flips[sets_case] = np.diff(is_upper[sets_case], prepend=False)
        self._is_short = is_letter & (is_upper == np.logical_xor.accumulate(flips)) | (
            data == ord(" ")
        )
        flips[first_letter_offsets] = False
        # A case flip is five zero bits, so it just widens the next letter. Only a literal's lead byte has the marker.
        self._is_lead = data & 0xC0 != 0x80
        self._widths = np.where(
            self._is_short, 5 + flips * np.uint8(5), 8 + self._is_lead * np.uint8(3)
        )
        self.sizes = (4 + segment_sums(self._widths, offsets) + 7) // 8

    def payloads(self) -> pa.Array:
        short_tokens = np.where(
            self._data == ord(" "), np.uint8(_SPACE), self._data & 0x1F
        )
        tokens = np.where(
            self._is_short,
            short_tokens,
            self._data | self._is_lead * np.uint16(_LITERAL_MARK << 8),
        )
        starts = 8 * sizes_to_offsets(self.sizes)[:-1] + 4
        ends = _field_end_offsets(self._widths, self._offsets, starts)
        return _pack_bit_fields(
            self.sizes, (0b1000 + self._starts_upper, starts), (tokens, ends)
        )


def _compute_code_lengths(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute optimal Huffman code lengths for each segment of ``weights``, which must be in ascending order.

    All trees are built together using the two-queue algorithm. Merged nodes are also created in ascending order, so
    a tree's two lowest-weight nodes are always at the heads of its queues.
    """
    count, sizes = len(weights), np.diff(offsets)
    nodes = np.append(weights, np.full(count, np.iinfo(np.int64).max))
    parents = np.arange(2 * count)
    next_leaf = offsets[:-1].copy()
    next_merged = offsets[:-1] + count
    for step in range(sizes.max(initial=0) - 1):
        trees, total = np.flatnonzero(sizes > step + 1), 0
        parent = count + offsets[trees] + step
        for _ in range(2):
            leaf = next_leaf[trees]
            merged = next_merged[trees]
            is_leaf = (leaf < offsets[trees + 1]) & (nodes[leaf] <= nodes[merged])
            child = np.where(is_leaf, leaf, merged)
            parents[child], total = parent, total + nodes[child]
            next_leaf[trees], next_merged[trees] = leaf + is_leaf, merged + ~is_leaf
        nodes[parent] = total
    current = np.arange(count)
    depths = np.zeros(count, np.int64)
    while (has_parent := parents[current] != current).any():
        current = parents[current]
        depths = depths + has_parent
    return np.maximum(depths, 1)


def _literals(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code point's UTF-8 encoding as an integer, and its width in bits."""
    distinct, inverse = np.unique(code_points, return_inverse=True)
    encoded = [chr(code_point).encode() for code_point in distinct.tolist()]
    return (
        np.int64([*map(int.from_bytes, encoded)])[inverse],
        8 * np.int64([*map(len, encoded)])[inverse],
    )


class HuffmanEncoder:
    """Encode each text with its own optimal prefix code. Characters that occur once in it share the escape symbol.

    A *key* identifies a (text, character) pair, and an *entry* is one row of a text's code table. ``_kinds`` maps
    each character position to its index in the unique keys.
    """

    def __init__(self, texts: pa.Array):
        self._offsets = sizes_to_offsets(pc.utf8_length(texts))
        rows = np.arange(len(texts) + 1)
        code_points = np.frombuffer(
            str(get_utf8_buffers(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        encoded_keys = pa.array(
            np.repeat(rows[:-1] << 21, np.diff(self._offsets)) | code_points
        ).dictionary_encode()
        self._kinds = encoded_keys.indices.to_numpy()
        keys = encoded_keys.dictionary.to_numpy()
        counts = np.bincount(self._kinds)
        self._literals, literal_bits = _literals(keys & 0x1FFFFF)
        self._escaped_bits = literal_bits * (counts == 1)

        symbols = np.where(counts == 1, keys | 0x1FFFFF, keys)
        symbols, first_indices, self._entries = np.unique(
            symbols, return_index=True, return_inverse=True
        )
        self._owners, weights = symbols >> 21, np.bincount(
            self._entries, counts
        ).astype(np.int64)
        self._tables, weight_order = self._owners.searchsorted(rows), np.lexsort(
            (weights, self._owners)
        )
        self.lengths = np.empty(len(symbols), np.int64)
        self.lengths[weight_order] = _compute_code_lengths(
            weights[weight_order], self._tables
        )
        is_escape = counts[first_indices] == 1
        self._names = np.where(is_escape, 0b10, self._literals[first_indices])
        self._name_bits = np.where(is_escape, 2, literal_bits[first_indices])

        self._order = np.lexsort((self.lengths, self._owners))
        lengths = self.lengths[self._order]
        self._growth = lengths - np.roll(lengths, 1) * (
            np.diff(self._owners, prepend=-1) == 0
        )
        self._entry_bits = (
            np.maximum(self._growth, 1) + 1 + lengths + self._name_bits[self._order]
        )
        self.symbols, self.code_bits = np.diff(self._tables), segment_sums(
            weights * self.lengths, self._tables
        )
        self._text_bits = self.code_bits + np.bincount(
            keys >> 21, self._escaped_bits, len(texts)
        ).astype(np.int64)
        self._table_bits = segment_sums(self._entry_bits, self._tables)
        self.sizes = (
            (len("1010" + "1" + "11") + self._table_bits + self._text_bits + 7)
            // 8
            * (self.symbols > 0)
        )

    def _codes(self) -> np.ndarray:
        """Assign codes longest first, which keeps values below the symbol count. A single-symbol table uses code 1."""
        order = np.lexsort((-self.lengths, self._owners))
        codes = np.empty_like(self.lengths)
        spans = 1 << 62 - self.lengths[order]
        codes[order] = _field_end_offsets(spans, self._tables, 0) // spans - (
            self.symbols[self._owners] > 1
        )
        return codes

    def payloads(self) -> pa.Array:
        bounds = 8 * sizes_to_offsets(self.sizes)
        codes = self._codes()
        order = self._order
        nonempty = self.sizes > 0
        text_starts = bounds[1:] - self._text_bits
        table_starts = text_starts - 2 - self._table_bits
        entry_ends = _field_end_offsets(self._entry_bits, self._tables, table_starts)
        code_ends = entry_ends - self._name_bits[order]
        widths = (self.lengths[self._entries] + self._escaped_bits).astype(np.uint8)
        ends = _field_end_offsets(widths[self._kinds], self._offsets, text_starts)
        escapes = np.flatnonzero((self._escaped_bits > 0)[self._kinds])
        literal_ends = ends[escapes]
        ends[escapes] -= self._escaped_bits[self._kinds[escapes]]
        return _pack_bit_fields(
            self.sizes,
            (0b1010, bounds[:-1][nonempty] + 4),
            (0b1, table_starts[nonempty]),
            (np.where(self._growth > 0, 0b1, 0b10), code_ends - self.lengths[order]),
            (codes[order], code_ends),
            (self._names[order], entry_ends),
            (0b11, text_starts[nonempty]),
            (codes[self._entries].astype(np.uint32)[self._kinds], ends),
            (self._literals[self._kinds[escapes]], literal_ends),
        )


# In order of preference. Each encoder takes a string array without nulls.
ENCODERS = {
    "plain": PlainEncoder,
    "five_bit": FiveBitEncoder,
    "huffman": HuffmanEncoder,
    "gzip": GzipEncoder,
}
