"""Euclidean nearest-neighbour search using a block matrix join on int8-quantised vectors.

Each vector is quantised to int8 with a per-vector scale and stored with its quantisation error. Multiplying two int8
tiles gives the distances between the quantised vectors, and by the triangle inequality the true distance differs by
at most the sum of the two errors. Pairs whose lower bound exceeds the query's k-th smallest upper bound are pruned;
the few that remain are rescored in double precision. The sorted per-tile results are heap-merged for each query.

The bounds always hold, so quantisation does not reduce recall.
"""

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.functions.buffers import sizes_to_offsets
from loadbay.llm.vector_tiles import Block, is_finite, search_tiles

_TILE_CELLS, _OUTPUT_ROWS = 1 << 20, 1 << 14
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def quantise(vectors: np.ndarray) -> Block:
    """Quantise vectors to int8 ``codes``, with their ``scales``, squared norms (``squares``) and ``errors``."""
    exact = vectors.astype(float)
    scales = np.maximum(abs(exact).max(axis=1) / 127, np.finfo(float).tiny)
    codes = np.rint(exact / scales[:, None]).astype(np.int8)
    rounded = codes * scales[:, None]
    # The second term allows for floating-point cancellation when nearly equal squares are subtracted.
    errors = np.linalg.norm(exact - rounded, axis=1) + 1e-6 * np.linalg.norm(
        exact, axis=1
    )
    return {
        "vectors": vectors,
        "codes": codes,
        "scales": scales,
        "squares": (rounded**2).sum(axis=1),
        "errors": errors,
    }


def _compute_exact_distances(
    left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute distances in double precision, summing components in order so results are independent of block size."""
    distances = np.empty(len(pairs[0]))
    chunk_size = max(1, _TILE_CELLS // left.shape[1])
    for start in range(0, len(distances), chunk_size):
        diffs = (
            left[pairs[0][start : start + chunk_size]].astype(float)
            - right[pairs[1][start : start + chunk_size]]
        )
        distances[start : start + chunk_size] = np.sqrt(
            np.cumsum(diffs * diffs, axis=1)[:, -1]
        )
    return distances


def search_block(queries: Block, candidates: Block, k: int) -> pa.Table:
    """Return each query's top-k ``ids`` and ``distances`` in one block, and its rescored pair count (``measured``)."""
    # NumPy matrix multiplication is only fast for floats; this dtype represents every int8 dot product exactly.
    acc_dtype = (
        np.float32 if candidates["codes"].shape[1] * 127**2 < 2**24 else np.float64
    )
    codes = candidates["codes"].T.astype(acc_dtype)
    tables = []
    tile_rows = max(1, _TILE_CELLS // len(candidates["ids"]))
    kth = min(k, len(candidates["ids"])) - 1
    for start in range(0, len(queries["ids"]), tile_rows):
        tile = {
            name: values[start : start + tile_rows] for name, values in queries.items()
        }
        dot_products = (
            (tile["codes"].astype(acc_dtype) @ codes)
            * tile["scales"][:, None]
            * candidates["scales"]
        )
        approx_dists = np.sqrt(
            np.maximum(
                tile["squares"][:, None] + candidates["squares"] - 2 * dot_products, 0
            )
        )
        errors = tile["errors"][:, None] + candidates["errors"]
        not_self = tile["ids"][:, None] != candidates["ids"]
        cutoffs = np.partition(
            np.where(not_self, approx_dists + errors, np.inf), kth, axis=1
        )[:, kth, None]
        query_idx, cand_idx = np.nonzero(
            not_self & ~(np.isfinite(approx_dists) & (approx_dists - errors > cutoffs))
        )

        distances = _compute_exact_distances(
            tile["vectors"], candidates["vectors"], (query_idx, cand_idx)
        )
        counts = np.bincount(query_idx, minlength=len(tile["ids"]))
        top_k = np.lexsort((distances, query_idx))[
            np.arange(len(query_idx)) - sizes_to_offsets(counts)[query_idx] < k
        ]
        offsets = sizes_to_offsets(np.minimum(counts, k))
        lists = [
            pa.ListArray.from_arrays(offsets, values[top_k])
            for values in (candidates["ids"][cand_idx], distances)
        ]
        tables.append(
            pa.table(
                [tile["ids"], *lists, counts],
                ["query_id", "ids", "distances", "measured"],
            )
        )
    return pa.concat_tables(tables)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Merge each query's sorted partial results into its top k. Rows for the same query must be contiguous."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for query_id, query_rows in groupby(rows, key=lambda row: row["query_id"]):
        sorted_runs = (zip(row["distances"], row["ids"]) for row in query_rows)
        top_k = reduce(
            lambda acc, run: list(islice(heapq.merge(acc, run), k)), sorted_runs, []
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(top_k, 1)
        )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``query_id``, ``rank``, ``vec_id`` and ``score`` (the distance).

    Ranks start at 1. Candidates with the same id as the query are excluded, ties are broken by the smaller id, and all
    candidates are returned if there are fewer than ``k``. Rows are dropped if the id is null, or if the vector is null,
    empty, all zeros or contains a null, infinite or NaN component. Ids are deduplicated by keeping the smallest vector,
    and short vectors are zero-padded. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        df = df.where(
            is_finite(F.col(vector))
            & F.exists(vector, lambda component: component != 0)
        )
        is_float32 = df.select(vector).dtypes[0][1] == "array<float>"
        return df.select(
            vec_id, F.col(vector) if is_float32 else F.col(vector).cast("array<double>")
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked_rows = _merge_top_k(batches, k)
        while rows := list(islice(ranked_rows, _OUTPUT_ROWS)):
            yield pa.record_batch([*map(list, zip(*rows))], _RESULT_SCHEMA)

    tile_results_df = search_tiles(
        select_valid_vectors(queries),
        select_valid_vectors(candidates),
        quantise,
        quantise,
        lambda query_block, candidate_block: search_block(
            query_block, candidate_block, k
        ),
        "query_id bigint, ids array<bigint>, distances array<double>, measured bigint",
        k,
        block_rows,
    )
    partitioned_df = (
        tile_results_df.drop("measured")
        .repartition("query_id")
        .sortWithinPartitions("query_id")
    )
    return partitioned_df.mapInArrow(merge_partition, from_arrow_schema(_RESULT_SCHEMA))
