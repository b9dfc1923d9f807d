"""Content-defined chunking of texts with a gear rolling hash.

The gear hash shifts its state and adds a random word for each byte, so it depends only on the last 16 bytes. A chunk
boundary is placed at the minimum hash of each sliding window. The usual bit mask test can leave long ranges without a
boundary; this approach places one in every window, so two copies of a passage resynchronize within one window of its
start, regardless of their offsets or any text inserted before them.
"""

import hashlib

import numpy as np
import xxhash

CONTEXT_BYTES = 16

_SHIFT = 32 // CONTEXT_BYTES
_SHORTEST_CHUNK = 8
_STEP = 1 << 15
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``(state << 2) + gear[byte]`` at every byte, doubling the summed span on each pass."""
    hashes, span = _GEAR_TABLE.take(data), 1
    while span < CONTEXT_BYTES:
        hashes[span:] += hashes[:-span] << _SHIFT * span
        span *= 2
    return hashes


def _window_minima(data: np.ndarray, window: int) -> np.ndarray:
    """Return the offset just after the leftmost minimum hash of each window, indexed by the window's first byte.

    Only hashes that cover a full ``CONTEXT_BYTES`` of input are considered.
    """
    packed = compute_gear_hashes(data).astype(np.uint64) << 32 | np.arange(
        1, len(data) + 1, dtype=np.uint64
    )
    minima, span = packed[CONTEXT_BYTES - 1 :], 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima.astype(np.uint32)


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the chunk boundary offsets for a buffer of concatenated texts. Each text is chunked independently."""
    window_bytes = CONTEXT_BYTES + window - 1
    cuts = [np.empty(0, np.int64)]
    for start in range(0, len(data) - window_bytes + 1, _STEP):
        candidates = _window_minima(
            data[start : start + _STEP + window_bytes - 1], window
        )
        text_ends = np.repeat(
            offsets[1:] - start, np.diff(np.clip(offsets - start, 0, len(candidates)))
        )
        candidates = candidates[
            np.arange(window_bytes, len(candidates) + window_bytes) <= text_ends
        ]
        cuts.append(
            start
            + candidates[np.diff(candidates, prepend=np.uint32(0)) != 0].astype(
                np.int64
            )
        )
    cuts = np.concatenate(cuts)
    # Keep every eighth cut in a run of closely spaced cuts, to avoid one chunk per repetition of a word or byte.
    indices = np.arange(len(cuts))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(cuts, prepend=0) >= _SHORTEST_CHUNK, indices, 0)
    )
    boundaries = np.sort(
        np.concatenate([offsets, cuts[(indices - run_starts) % _SHORTEST_CHUNK == 0]]),
        kind="stable",
    )
    return boundaries[np.diff(boundaries, prepend=-1) > 0]


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 64-bit XXH3 digest of each byte range."""
    chunks = map(
        data.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(starts)
    ).view(np.int64)
