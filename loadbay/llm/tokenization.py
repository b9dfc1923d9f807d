"""SentencePiece encoding and decoding of a text column, using the ``tokenizers`` library.

The model file is parsed and rebuilt once, then broadcast; its size depends on the vocabulary. When the vocabulary
guarantees that no piece spans two words, each task caches its common words and encodes them only once. Each text's
concatenated ids are checked against the ``sentencepiece`` library's output for the whole text.
"""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loadbay.functions.buffers import (
    from_bytes,
    sizes_to_offsets,
    iter_batch_slices,
    get_utf8_buffers,
)
from loadbay.functions.text import decode_utf8
from loadbay.llm.batches import with_arrow_columns
from loadbay.llm.piece_model import METASPACE, PieceModel

_BATCH_BYTES = 4 << 20
_REMEMBERED_BYTES = 4 << 20
_CALL_BYTES = 32 << 10
_DECODED_IDS = 1 << 17
_INVALID_UTF8_BYTE = b"\xff"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts at the first space of each interior run of spaces. The normaliser restores that space."""
    data, offsets = get_utf8_buffers(texts)
    is_separator = data == ord(" ")
    is_separator[1:] &= (data[:-1] != ord(" ")) & (data[:-1] != METASPACE.encode()[-1])
    non_empty = np.diff(offsets) > 0
    is_separator[offsets[:-1][non_empty]] = is_separator[offsets[1:][non_empty] - 1] = (
        False
    )
    delimited = np.where(is_separator, np.uint8(_INVALID_UTF8_BYTE[0]), data)
    return pc.split_pattern(from_bytes(delimited, offsets), _INVALID_UTF8_BYTE)


class _CachingEncoder:
    """Encodes words or whole texts. Each task caches the ids for its first few megabytes of distinct inputs."""

    def __init__(self, libraries: Broadcast, threads: int):
        self._libraries = libraries
        self._threads = threads
        self._known = pa.array([], pa.large_binary()), pa.array([], _TOKEN_IDS_TYPE)

    def _encode(self, texts: list[str]) -> pa.ListArray:
        # The library sizes its thread pool from these variables when a worker first uses it.
        os.environ.update(
            TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(self._threads)
        )
        tokenizer, _ = self._libraries.value
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def __call__(self, units: pa.Array) -> pa.ListArray:
        """Return the token ids of each word or text in ``units``."""
        cached_units, cached_ids = self._known
        distinct = pa.concat_arrays(
            [cached_units, units.cast(cached_units.type)]
        ).dictionary_encode()
        cache_misses = distinct.dictionary[len(cached_units) :].cast(pa.large_string())
        new_ids = (
            self._encode(cache_misses[batch_slice].to_pylist())
            for batch_slice in iter_batch_slices(cache_misses, _CALL_BYTES)
        )
        ids = pa.concat_arrays([cached_ids, *new_ids])
        cache_slice = next(iter_batch_slices(distinct.dictionary, _REMEMBERED_BYTES))
        self._known = distinct.dictionary[cache_slice], ids[cache_slice]
        return ids.take(distinct.indices[len(cached_units) :].to_numpy())


def _check_parity(
    texts: pa.Array, ids: pa.ListArray, reference: SentencePieceProcessor
) -> pa.Array:
    """Check whether each row's ids match the reference tokenizer's output for the whole text."""
    pairs = zip(texts.to_pylist(), ids)
    return pa.array(
        [
            text is None or reference.encode(text) == row_ids.values.to_numpy().tolist()
            for text, row_ids in pairs
        ]
    )


def _decode(ids: pa.ListArray, surfaces: pa.Array, padding: str | None) -> pa.Array:
    """Concatenate the tokens' bytes and strip leading ``padding``. Ids without a piece use the last surface form."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    in_range = (flat_ids >= 0) & (flat_ids < len(surfaces))
    data, piece_offsets = get_utf8_buffers(
        surfaces.take(np.where(in_range, flat_ids, len(surfaces) - 1))
    )
    joined = from_bytes(
        data, piece_offsets[sizes_to_offsets(ids.value_lengths().fill_null(0))]
    )
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in joined.to_pylist()
        )
        texts = pa.array(
            [_ESCAPED_BYTE_PATTERN.sub("�", text) for text in escaped], pa.string()
        )
    if padding:
        # Preserve the leading space that is part of the unknown token's surface form.
        prefix_pattern = (
            rf"^(?:{padding}(\Q{surfaces[-1].as_py().decode()}\E)|{padding})"
        )
        texts = pc.replace_substring_regex(texts, prefix_pattern, r"\1")
    return pc.if_else(ids.is_valid(), texts, None)


class PieceCodec:
    """Encodes and decodes columns with a serialized unigram or BPE model."""

    def __init__(self, spark: SparkSession, serialized_model: bytes):
        model = PieceModel.parse(serialized_model)
        broadcast = spark.sparkContext.broadcast
        self._libraries = broadcast(
            (model.tokenizer(), SentencePieceProcessor(model_proto=serialized_model))
        )
        self._surfaces = broadcast(
            pa.array([*model.surfaces(), model.unknown_surface], pa.large_binary())
        )
        self._by_word = model.encodes_words_alone
        self._padding = (
            " *"
            if model.collapses_spaces
            else " ?" if model.adds_leading_space else None
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "PieceCodec":
        """Load the model from a local file on the driver. Executors do not need the file."""
        return cls(spark, Path(path).read_bytes())

    def encode(
        self, docs: DataFrame, text: str = "text", threads: int = 2
    ) -> DataFrame:
        """Tokenize ``text`` and add or overwrite ``token_ids``, ``n_tokens``, ``parity`` and ``round_trip``.

        ``parity`` is true if the ``sentencepiece`` library returns the same ids for the whole text. ``round_trip`` is
        true if the ids decode to the exact input, which the model's normaliser or a literal ``▁`` can
        legitimately prevent. No BOS or EOS token is added and nothing is truncated. An empty text has no ids; a null
        text has null ids and 0 tokens; both pass both checks. Rows are encoded independently, so duplicates are kept.
        Each task uses ``threads`` threads.
        """
        libraries = self._libraries
        surfaces = self._surfaces
        by_word = self._by_word
        padding = self._padding
        encode_units = _CachingEncoder(libraries, threads)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            row_offsets = np.arange(len(texts) + 1)
            units = (
                _split_words(texts)
                if by_word
                else pa.ListArray.from_arrays(row_offsets, texts.fill_null(""))
            )
            unit_ids = encode_units(units.flatten())
            unit_offsets = units.offsets.to_numpy()
            token_offsets = unit_ids.offsets.to_numpy()[unit_offsets]
            ids = pa.ListArray.from_arrays(
                token_offsets, unit_ids.values, mask=texts.is_null()
            )
            parity = _check_parity(texts, ids, libraries.value[1])
            decoded = [
                _decode(ids[batch_slice], surfaces.value, padding)
                for batch_slice in iter_batch_slices(ids, _DECODED_IDS)
            ]
            round_trip = pc.equal(pa.concat_arrays(decoded), texts).fill_null(True)
            return [ids, pa.array(np.diff(token_offsets)), parity, round_trip]

        fields = {
            "token_ids": _TOKEN_IDS_TYPE,
            "n_tokens": pa.int64(),
            "parity": pa.bool_(),
            "round_trip": pa.bool_(),
        }
        return with_arrow_columns(
            docs, [decode_utf8(F.col(text))], encode_batch, fields, _BATCH_BYTES
        )

    def decode(
        self, df: DataFrame, token_ids: str = "token_ids", output: str = "text"
    ) -> DataFrame:
        """Decode each row's token ids into the ``output`` column, overwriting it if it exists.

        A null list decodes to null and an empty list to an empty string. Control ids are skipped, null and
        out-of-vocabulary ids decode to the unknown token's surface form, and each invalid UTF-8 byte becomes U+FFFD.
        """
        surfaces, padding = self._surfaces, self._padding
        input_cols = [F.col(token_ids).cast("array<bigint>")]
        fields = {output: pa.string()}
        return with_arrow_columns(
            df,
            input_cols,
            lambda ids: [_decode(ids, surfaces.value, padding)],
            fields,
            _DECODED_IDS,
        )
