"""Remove passages that occur earlier in the corpus, detected as runs of content-defined chunks with duplicate digests.

Chunk matching misses the ends of a passage, so it can entirely miss a passage of short words. Sliding word windows
cover that case. Consecutive windows that share an anchor form an anchored span, and a span that occurs earlier is a
duplicate as a whole. When different spans share an anchor, as at the ends of a passage, their windows become candidates
and are compared individually.

Chunks, anchored spans and candidates are shuffled once, as digests. Each batch is deduplicated locally first, so a
passage shared by a third of all documents reaches its reducer once per batch, not once per document.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.buffers import iter_batch_slices, get_utf8_buffers
from loadbay.llm.batches import spare_name, with_arrow_columns
from loadbay.llm.chunking import CONTEXT_BYTES, find_chunk_boundaries, digests
from loadbay.llm.word_windows import WordWindows
from loadbay.operators.frames import join_summary

_BATCH_BYTES = 16 << 20
_WORD_BATCH_BYTES = 2 << 20
_LONGEST_WORD = 32
_REST_OF_WORD_PATTERN = re.compile(
    rb"(?<!\S)(?=\S)|\S{0,%d}\s+|[\x80-\xbf]*" % _LONGEST_WORD
)
_LAST_WORD_PATTERN = re.compile(rb"(?<=\s)\S*\Z")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()}))


def _pack_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack each byte range into one long that sorts by start offset."""
    return starts << 32 | ends


def _deduplicate_documents(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the sorted distinct (``doc``, ``content``) keys and one row per key."""
    keys, row_indices = np.unique(
        np.stack([batch["doc"], batch["content"]], axis=1), axis=0, return_index=True
    )
    return keys, batch.take(row_indices)


def _rows(hashes: pa.Array, keys: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"digest": hashes, "doc": keys[:, 0], "content": keys[:, 1], "span": spans}
    )


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Return a mask that is true for all but the first occurrence of each digest."""
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return is_duplicate


def _deduplicate_ranges(
    keys: np.ndarray,
    hashes: np.ndarray,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's first range for each digest, then the duplicate ranges merged into runs with null digests."""
    is_duplicate = _duplicate_mask(hashes)
    yield _rows(
        pa.array(hashes[~is_duplicate]),
        keys[doc_indices[~is_duplicate]],
        _pack_ranges(starts, ends)[~is_duplicate],
    )
    extends_run = (
        is_duplicate
        & np.roll(is_duplicate, 1)
        & (np.diff(doc_indices, prepend=-1) == 0)
        & (starts <= np.roll(ends, 1))
    )
    is_run_start = is_duplicate & ~extends_run
    is_run_end = is_duplicate & ~np.roll(extends_run, -1)
    yield _rows(
        pa.nulls(is_run_start.sum(), pa.int64()),
        keys[doc_indices[is_run_start]],
        _pack_ranges(starts[is_run_start], ends[is_run_end]),
    )


def _hash_chunks(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Hash content-defined chunks and deduplicate them within the batch."""
    keys, batch = _deduplicate_documents(batch)
    data, offsets = get_utf8_buffers(batch["text"])
    bounds = find_chunk_boundaries(data, offsets, window)
    doc_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    # Include the context bytes that determined the preceding boundary, so short chunks do not match by chance.
    starts = np.maximum(bounds[:-1] - CONTEXT_BYTES, offsets[doc_indices])
    ends = bounds[1:]
    return _deduplicate_ranges(
        keys,
        digests(data, starts, ends),
        doc_indices,
        starts - offsets[doc_indices],
        ends - offsets[doc_indices],
    )


def _hash_anchored_spans(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Hash anchored spans and deduplicate them within the batch, setting ``anchor`` on the first span per anchor.

    Different spans that share an anchor within the batch are already candidates, so each gets a row with a null anchor.
    """
    keys, batch = _deduplicate_documents(batch)
    windows = WordWindows(*get_utf8_buffers(batch["text"]), min_words)
    anchors, first_windows, last_windows = windows.anchors()
    hashes = np.add.reduceat(windows.digests(), first_windows)
    distinct, duplicates = _deduplicate_ranges(
        keys,
        hashes,
        windows.owners[first_windows],
        windows.starts[first_windows],
        windows.ends[last_windows],
    )
    anchors, first_indices, inverse, counts = np.unique_all(
        anchors[~_duplicate_mask(hashes)]
    )
    yield distinct.take(first_indices).append_column("anchor", pa.array(anchors))
    for rows in (distinct.filter(counts[inverse] > 1), duplicates):
        yield rows.append_column("anchor", pa.nulls(len(rows), pa.int64()))


def _hash_candidate_windows(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Hash the windows in each document's candidate spans (``stretches``) and deduplicate them within the batch."""
    keys, batch = _deduplicate_documents(batch)
    windows = WordWindows(*get_utf8_buffers(batch["text"]), min_words)
    spans = batch["stretches"].flatten().to_numpy()
    doc_indices = batch["stretches"].value_parent_indices().to_numpy()
    span_starts, span_ends = (
        np.sort(_pack_ranges(doc_indices.astype(np.int64), offsets))
        for offsets in (spans >> 32, spans & 0xFFFFFFFF)
    )
    num_started = span_starts.searchsorted(
        _pack_ranges(windows.owners, windows.starts), "right"
    )
    in_span = num_started > span_ends.searchsorted(
        _pack_ranges(windows.owners, windows.ends)
    )
    columns = windows.digests(), windows.owners, windows.starts, windows.ends
    return _deduplicate_ranges(keys, *(column[in_span] for column in columns))


def _compute_batch_digests(
    docs: DataFrame, hash_fn: Callable, batch_bytes: int, key: str = "digest"
) -> DataFrame:
    """Apply ``hash_fn`` to every batch, flagging output rows with a null ``key`` as ``settled`` (resolved locally)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], batch_bytes):
                yield from hash_fn(batch[batch_slice])

    # Sort so that a retried task builds the same batches and sends the same rows to each reducer.
    sorted_docs = docs.withColumn(
        "text", F.col("text").cast("binary")
    ).sortWithinPartitions("doc", "content")
    column_names = dict.fromkeys(["digest", "doc", "content", "span", key])
    ranges = sorted_docs.mapInArrow(
        hash_batches, ", ".join(f"{name} bigint" for name in column_names)
    )
    # Locally resolved rows only pass through the shuffle, so give them a synthetic key to avoid skew.
    return ranges.withColumns(
        {
            "settled": F.isnull(key),
            key: F.coalesce(key, F.xxhash64("doc", "content", "span")),
        }
    )


def _find_duplicate_ranges(docs: DataFrame, window: int, min_words: int) -> DataFrame:
    """Return packed byte ranges of duplicate chunks and word windows for each (``doc``, ``content``) that has any.

    ``docs`` is read by column position, not name: id, text, ``doc``, ``content``.
    """

    def rank_occurrences(ranges: DataFrame, *partition_cols: str) -> DataFrame:
        return ranges.withColumn(
            "place",
            F.rank().over(
                Window.partitionBy(*partition_cols).orderBy("doc", "content", "span")
            ),
        )

    def select_duplicates(ranges: DataFrame) -> DataFrame:
        return (
            rank_occurrences(ranges, "digest")
            .where("settled OR place > 1")
            .select("doc", "content", "span")
        )

    column_names = ("id", "text", "doc", "content")
    join_keys = docs.columns[2:]
    chunk_ranges = select_duplicates(
        _compute_batch_digests(
            docs.toDF(*column_names).drop("id"),
            partial(_hash_chunks, window=window),
            _BATCH_BYTES,
        )
    )
    hash_spans, hash_windows = (
        partial(hash_fn, min_words=min_words)
        for hash_fn in (_hash_anchored_spans, _hash_candidate_windows)
    )
    spans = _compute_batch_digests(
        docs.toDF(*column_names).drop("id"), hash_spans, _WORD_BATCH_BYTES, "anchor"
    )
    # Duplicates and candidates both reuse this shuffle.
    spans = spans.repartition("anchor")
    anchor_window = Window.partitionBy("anchor")
    spans = spans.withColumn(
        "unlike",
        F.min("digest").over(anchor_window) < F.max("digest").over(anchor_window),
    )
    spans = rank_occurrences(spans, "anchor", "digest")
    is_duplicate = F.expr("settled AND digest IS NULL OR place > 1")
    candidate_spans = (
        spans.where(~is_duplicate)
        .where("settled OR unlike")
        .groupBy("doc", "content")
        .agg(F.collect_set("span"))
    )
    # A table of ids and texts has the same plan here as in the final join, so both joins reuse one shuffle of it.
    candidate_docs = join_summary(
        docs, candidate_spans.toDF(*join_keys, spare_name("stretches")), join_keys
    ).toDF(*column_names, "stretches")
    word_ranges = select_duplicates(
        _compute_batch_digests(candidate_docs, hash_windows, _WORD_BATCH_BYTES)
    )
    word_ranges = word_ranges.union(
        spans.where(is_duplicate).select(word_ranges.columns)
    ).withColumnRenamed("span", "words")
    duplicates = chunk_ranges.unionByName(word_ranges, allowMissingColumns=True)
    return duplicates.groupBy("doc", "content").agg(
        F.collect_set("span"), F.collect_set("words")
    )


def _merge_ranges(ranges: np.ndarray, min_bytes: int = 0) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and return the (start, end) of those at least ``min_bytes`` long."""
    if not len(ranges):
        return []
    ranges = np.sort(ranges)
    starts = ranges >> 32
    ends = np.maximum.accumulate(ranges & 0xFFFFFFFF)
    gaps = starts[1:] > ends[:-1]
    starts = starts[np.append(True, gaps)]
    ends = ends[np.append(gaps, True)]
    return np.stack([starts, ends], axis=1)[ends - starts >= min_bytes].tolist()


def _find_aligned_passages(
    text: bytes, ranges: np.ndarray, min_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield merged ranges of at least ``min_bytes``, trimmed to whole words, or characters if no space is nearby."""
    for start, end in _merge_ranges(ranges, min_bytes):
        if start:
            start = _REST_OF_WORD_PATTERN.match(text, start).end()
        if end < len(text) and (
            last_word := _LAST_WORD_PATTERN.search(
                text, max(0, end - _LONGEST_WORD), end
            )
        ):
            end = last_word.start()
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if start < end:
            yield start, end


def _remove_passages(
    text: bytes, passages: list[tuple[int, int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    retained_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in passages:
        retained_parts.append(text[byte_offset:start])
        retained_chars, removed_chars = (
            len(part.decode(errors="replace"))
            for part in (retained_parts[-1], text[start:end])
        )
        spans.append((char_offset + retained_chars, removed_chars))
        byte_offset = end
        char_offset = char_offset + retained_chars + removed_chars
    return b"".join([*retained_parts, text[byte_offset:]]), spans


def remove_repeated_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_bytes: int = 192,
    window: int = 48,
    min_words: int = 51,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add or overwrite ``removed_spans`` and ``removed_chars``.

    A passage is a duplicate if it also starts earlier in the same text or occurs in a document with a smaller integer
    id. Every duplicate of at least ``min_words`` words is removed in full, ignoring whitespace differences. Runs of
    duplicate chunks of at least ``min_bytes`` are also removed, which covers long words and text without spaces. With
    the defaults, this applies from about 290 bytes and leaves up to about ``window`` bytes at each end. The first
    occurrence of a passage is kept unless it overlaps the next, and short common phrases are kept everywhere. Spans
    give a zero-based ``start`` and a ``length`` in code points of the original text.

    No rows are dropped, even if their text becomes empty. Null and empty texts are returned unchanged with no spans.
    Null ids sort last, and texts that share an id are ordered by hash. Rows with the same id and text are treated as
    one document and get the same result.
    """
    doc_col, content_col, chunks_col, windows_col = map(
        spare_name, ("doc", "content", "chunks", "windows")
    )
    sort_key = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(2**63 - 1))
    keyed = docs.withColumns({doc_col: sort_key, content_col: F.xxhash64(text)})
    text_bytes = F.col(text).cast("binary")
    duplicates = _find_duplicate_ranges(
        keyed.select(doc_id, text, doc_col, content_col), window, min_words
    )
    joined = join_summary(
        keyed,
        duplicates.toDF(doc_col, content_col, chunks_col, windows_col),
        [doc_col, content_col],
        "left",
    )

    def deduplicate_text(
        value: bytes, chunk_ranges: np.ndarray, window_ranges: np.ndarray
    ) -> tuple[bytes, list[tuple[int, int]]]:
        passages = np.array(
            [
                _pack_ranges(*passage)
                for passage in _find_aligned_passages(value, chunk_ranges, min_bytes)
            ],
            np.int64,
        )
        return _remove_passages(
            value, _merge_ranges(np.concatenate([passages, window_ranges]))
        )

    def deduplicate_batch(
        texts: pa.Array, *range_arrays: pa.ListArray
    ) -> list[pa.Array]:
        results = [
            (
                deduplicate_text(
                    value, *(ranges.values.to_numpy() for ranges in doc_ranges)
                )
                if value and doc_ranges[0].is_valid
                else (value, [])
            )
            for value, *doc_ranges in zip(texts.to_pylist(), *range_arrays)
        ]
        cleaned_texts, spans = zip(*results)
        removed_chars = [sum(length for _, length in doc_spans) for doc_spans in spans]
        return [
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            pa.array(spans, _SPANS_TYPE),
            pa.array(removed_chars),
        ]

    fields = {
        text: pa.string(),
        "removed_spans": _SPANS_TYPE,
        "removed_chars": pa.int64(),
    }
    input_cols = [text_bytes, F.col(chunks_col), F.col(windows_col)]
    return with_arrow_columns(joined, input_cols, deduplicate_batch, fields).drop(
        doc_col, content_col, chunks_col, windows_col
    )
