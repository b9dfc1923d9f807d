"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated first, so a large group of copies becomes one
node. Vantage-point trees find edges between the distinct fingerprints, and each connected component is a group.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.batches import spare_name, with_arrow_columns
from loadbay.llm.lookups import materialize_lookup_table
from loadbay.llm.vantage_trees import find_similarity_edges
from loadbay.operators.components import connected_components
from loadbay.operators.frames import join_summary
from loadbay.session import materialize

_SEED, _WINDOW_BYTES = 42, 1 << 18
_WORD_END_PATTERN = re.compile(rb"\s|\Z")


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text, including duplicates, one window at a time."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        stop = _WORD_END_PATTERN.search(
            text, min(start + _WINDOW_BYTES, len(text))
        ).end()
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:stop].lower().split()
        )
        start = stop
        has_full_shingle = has_full_shingle or len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def with_fingerprint(
    docs: DataFrame, text: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add or overwrite ``fingerprint``, a long column holding the 64-bit SimHash of each full text.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than half
    of the shingles. A text with fewer than ``shingle_words`` words is one shingle; a null or blank text has
    fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    _compute_fingerprint(value or b"", shingle_words)
                    for value in texts.to_pylist()
                ],
                pa.int64(),
            )
        ]

    return with_arrow_columns(
        docs, [F.col(text).cast("binary")], hash_batch, {"fingerprint": pa.int64()}
    )


def _with_group_representative(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None
) -> DataFrame:
    """Add ``leader``, the minimum member of each group, to materialized rows of ``member`` and ``fingerprint``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("least"))
    )
    components = connected_components(
        find_similarity_edges(distinct.select("fingerprint"), max_distance, shard_size)
    )
    connected = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives = join_summary(
        connected,
        connected.groupBy("component").agg(F.min("least").alias("leader")),
        ["component"],
    )
    by_fingerprint = distinct.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    by_fingerprint = by_fingerprint.select(
        "fingerprint", F.coalesce("leader", "least").alias("leader")
    )
    return join_summary(fingerprints, by_fingerprint, ["fingerprint"])


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int | None = None,
) -> DataFrame:
    """Return each input row's id, its ``fingerprint``, and the minimum id in its group as ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is a group.
    Null and blank texts have fingerprint 0 and are grouped as usual. Duplicate rows are preserved. Rows with a null
    id are also grouped as usual, but ``component_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input produces empty output.
    """
    fingerprints = with_fingerprint(
        docs.select(doc_id, text).toDF("member", "text"), "text", shingle_words
    )
    grouped = _with_group_representative(
        materialize(fingerprints.drop("text")), max_distance, shard_size
    )
    return grouped.select("member", "fingerprint", "leader").toDF(
        doc_id, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the minimum id is kept, with null ids ordered last. Ties are broken by a hash of the text, and rows
    with the same id and hash are deduplicated. Null and blank texts form one group.
    """
    member = F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("content"),
    )
    fingerprints = with_fingerprint(
        docs.select(member, text).toDF("member", "text"), "text", shingle_words
    )
    grouped = _with_group_representative(
        materialize(fingerprints.drop("text")), max_distance, None
    )
    member_stats = grouped.groupBy("member").agg(
        F.min("leader").alias("leader"), F.count("*").alias("rows")
    )
    member_stats = member_stats.selectExpr("member", "member = leader AS leads", "rows")
    duplicate_members = materialize(member_stats.where("NOT leads OR rows > 1"))

    join_key = spare_name("member")
    keyed_docs = docs.withColumn(join_key, member)

    def join_members(members: DataFrame, how: str) -> DataFrame:
        return keyed_docs.join(
            materialize_lookup_table(
                members.select(F.col("member").alias(join_key)), F.to_json(join_key)
            ),
            join_key,
            how,
        )

    deduplicated = join_members(duplicate_members, "left_anti")
    if not (duplicate_representatives := duplicate_members.where("leads")).isEmpty():
        deduplicated = deduplicated.union(
            join_members(duplicate_representatives, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return deduplicated.drop(join_key)
