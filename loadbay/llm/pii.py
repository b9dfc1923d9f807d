"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value, so it is consistent across documents, tasks and runs without a
lookup table or a shuffle. The mapping is collision-free within each format and can be reversed with the key.
"""

import re
from collections.abc import Collection, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import decode_utf8
from loadbay.llm.batches import with_arrow_columns
from loadbay.llm.feistel import FeistelCipher
from loadbay.llm.pii_formats import PII_FORMATS, PREFILTER_PATTERN, PiiFormat

PII_KINDS = frozenset(fmt.kind for fmt in PII_FORMATS)

# Only text within _MARGIN characters of a prefilter match is searched.
_SIGN = re.compile(PREFILTER_PATTERN)
_MARGIN = 300
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})
)


def _find_replacements(
    text: str, start: int, end: int, formats: list[PiiFormat], cipher: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(start, end, kind, pseudonym)`` for each valid value in the range, in order.

    Later formats only search the gaps between values matched by earlier formats.
    """
    if not formats:
        return
    fmt, *remaining_formats = formats
    for match in fmt.pattern.finditer(text, start, end):
        if pseudonym := fmt.replace(match, cipher):
            yield from _find_replacements(
                text, start, match.start("value"), remaining_formats, cipher
            )
            yield *match.span("value"), fmt.kind, pseudonym
            start = match.end("value")
    yield from _find_replacements(text, start, end, remaining_formats, cipher)


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans around prefilter matches in order, merging any that overlap."""
    start = end = 0
    for match in _SIGN.finditer(text):
        if match.start() - _MARGIN > end:
            yield start, end
            start = match.start() - _MARGIN
        end = match.end() + _MARGIN
    yield start, end


def _rewrite(
    text: str, formats: list[PiiFormat], cipher: FeistelCipher
) -> tuple[str, list[tuple]]:
    parts, spans, read_pos, write_pos = [], [], 0, 0
    replacements = chain.from_iterable(
        _find_replacements(text, *span, formats, cipher)
        for span in _find_candidate_spans(text)
    )
    for start, end, kind, pseudonym in replacements:
        parts += text[read_pos:start], pseudonym
        spans.append((kind, write_pos + start - read_pos, len(pseudonym)))
        read_pos, write_pos = end, write_pos + start - read_pos + len(pseudonym)
    return "".join([*parts, text[read_pos:]]), spans


def _permute_values(
    docs: DataFrame, key: bytes, step: int, text: str, kinds: Collection[str]
) -> DataFrame:
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    if unknown_kinds := set(kinds) - PII_KINDS:
        raise ValueError(f"unknown kinds of personal data: {sorted(unknown_kinds)}")
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    cipher = FeistelCipher(key, step)

    def rewrite_batch(texts: pa.Array) -> list[pa.Array]:
        candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(
            False
        )
        rewritten = [
            _rewrite(value, formats, cipher)
            for value in texts.filter(candidate_mask).to_pylist()
        ]
        spans = (row_spans for _, row_spans in rewritten)
        return [
            pc.replace_with_mask(
                texts,
                candidate_mask,
                pa.array([value for value, _ in rewritten], texts.type),
            ),
            pa.array(
                [
                    next(spans) if is_candidate else []
                    for is_candidate in candidate_mask.to_pylist()
                ],
                _SPANS_TYPE,
            ),
        ]

    return with_arrow_columns(
        docs,
        [decode_utf8(F.col(text))],
        rewrite_batch,
        {text: pa.string(), "pii_spans": _SPANS_TYPE},
    )


def pseudonymize(
    docs: DataFrame, key: bytes, text: str = "text", kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Pseudonymize PII in the full ``text`` of every row, and add or overwrite the ``pii_spans`` column.

    Each span holds the ``kind``, zero-based ``start`` and ``length`` of a pseudonym, in code points of the new text.
    Only valid values are replaced, and pseudonyms are valid values with the same separators: card numbers pass Luhn
    and keep their first digit, IBANs pass mod 97 and keep their country, social security numbers are issuable, IP
    addresses are in range, and dates are calendar dates from 1900 to 2099. Phone numbers keep their zone, and email
    addresses keep their top-level domain. MAC addresses, credentials and private keys keep their pattern of letters
    and digits. Ambiguous dates such as ``3/4/2020`` are parsed month first.

    Null, empty and PII-free texts are returned unchanged with no spans. Rows are processed independently, so
    duplicates are preserved. Names and postal addresses have no format to validate and are not detected.
    """
    return _permute_values(docs, key, 1, text, kinds)


def depseudonymize(
    docs: DataFrame, key: bytes, text: str = "text", kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse ``pseudonymize`` with the same key and kinds. A date's zero padding or month abbreviation may change."""
    return _permute_values(docs, key, -1, text, kinds)
