"""Digests of fixed-size sliding word windows, and anchors for finding candidate duplicates.

A window's anchor is its minimizer: the word n-gram, a quarter of the window long, with the smallest digest. It depends
only on the window, so identical windows have the same anchor however short or repetitive their words are, and adjacent
windows usually share one.
"""

import numpy as np

from loadbay.functions.buffers import from_bytes, sizes_to_offsets, get_utf8_buffers
from loadbay.llm.chunking import digests

_WHITESPACE_BYTES = [
    character.encode() for character in map(chr, range(0x3001)) if character.isspace()
]
_IS_WHITESPACE = np.array([bytes([byte]) in _WHITESPACE_BYTES for byte in range(256)])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to whitespace characters, as defined by ``str.split``."""
    is_whitespace = _IS_WHITESPACE[data]
    lead_offsets = np.flatnonzero(data >= 0xC2)
    lead_offsets = lead_offsets[
        np.isin(data[lead_offsets], [space[0] for space in _WHITESPACE_BYTES])
    ]
    for space in _WHITESPACE_BYTES:
        matches = lead_offsets[lead_offsets + len(space) <= len(data)]
        for offset, byte in enumerate(space):
            matches = matches[data[matches + offset] == byte]
        is_whitespace[matches[:, None] + np.arange(len(space))] = True
    return is_whitespace


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER + right


def _rolling_reduce(combine, values: np.ndarray, length: int) -> np.ndarray:
    """Reduce each sliding window of ``length`` values with ``combine``, by repeatedly doubling the window width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


class WordWindows:
    """Sliding windows of ``size`` words over each text in a concatenated buffer, ignoring whitespace differences.

    For each window, ``owners`` holds the index of its text, and ``starts`` and ``ends`` its byte range in that text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int):
        is_word_byte = ~_whitespace_mask(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        words = from_bytes(
            data[is_word_byte], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        vocab_data, vocab_offsets = get_utf8_buffers(words.dictionary)
        self._size = size
        self._words = digests(vocab_data, vocab_offsets[:-1], vocab_offsets[1:]).view(
            np.uint64
        )[words.indices]
        doc_indices = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
        )
        end_doc_indices = doc_indices[size - 1 :]
        self._firsts = np.flatnonzero(
            doc_indices[: len(end_doc_indices)] == end_doc_indices
        )
        self.owners = doc_indices[self._firsts]
        self.starts = starts[self._firsts] - offsets[self.owners]
        self.ends = ends[self._firsts + size - 1] - offsets[self.owners]

    def digests(self) -> np.ndarray:
        """Return a 64-bit digest of each window."""
        return _rolling_reduce(_combine_hashes, self._words, self._size)[
            self._firsts
        ].view(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's digest and the indices of the first and last windows that share it."""
        ngram_size = (self._size + 3) // 4
        ngram_hashes = _rolling_reduce(_combine_hashes, self._words, ngram_size)
        sort_keys = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        anchor_indices = (
            _rolling_reduce(np.minimum, sort_keys, self._size - ngram_size + 1)[
                self._firsts
            ].view(np.int64)
            & 0xFFFFFFFF
        )
        first_windows = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
        last_windows = np.flatnonzero(np.diff(anchor_indices, append=-1))
        return (
            ngram_hashes[anchor_indices[first_windows]].view(np.int64),
            first_windows,
            last_windows,
        )
