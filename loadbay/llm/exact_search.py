"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott, VLDB 1998).

Each block of candidates cuts every dimension into equally full cells and notes each vector's cells. A scan of the
cells bounds every distance, which here is the negated inner product, from both sides. Exact vectors are then read in
order of their lower bound, until the next bound shows that the k-th result is certain.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.vector_tiles import Block, is_finite, search_tiles

_SCANNED_PAIRS, _LONGEST_READ = 1 << 20, 1 << 12
_MAX_INT64 = 2**63 - 1


def fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``. Return null if any component is null, infinite or NaN."""
    return F.when(
        is_finite(vector),
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def build_approximation_file(vectors: np.ndarray, bits: int) -> Block:
    """Build a block's approximation file, with each component's cell and the minimum and maximum of every cell."""
    cells = np.empty(vectors.shape, np.uint8)
    lows, highs = np.zeros((2, 1 << bits, vectors.shape[1]))
    for dimension, values in enumerate(np.sort(vectors.T)):
        edges = np.unique(values[np.arange(1 << bits) * len(values) >> bits])
        cells[:, dimension] = (
            np.searchsorted(edges, vectors[:, dimension], side="right") - 1
        )
        lows[: len(edges), dimension] = edges
        highs[: len(edges), dimension] = values[
            np.append(np.searchsorted(values, edges[1:]), len(values)) - 1
        ]
    smallest_dtype = np.min_scalar_type(
        min(int(vectors.min()), -int(vectors.max()) - 1)
    )
    return {
        "cells": cells,
        "lows": lows,
        "highs": highs,
        "vectors": vectors.astype(smallest_dtype),
    }


def _compute_distances(
    vectors: np.ndarray, query: np.ndarray, may_overflow: bool
) -> np.ndarray:
    if may_overflow:
        return np.clip(
            -(vectors.astype(object) @ query.astype(object)), -_MAX_INT64, _MAX_INT64
        ).astype(np.int64)
    return -(vectors @ query)


def _refine_candidates(
    vectors: np.ndarray,
    query: np.ndarray,
    rows: np.ndarray,
    lower_bounds: np.ndarray,
    k: int,
    may_overflow: bool,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the k nearest candidate rows, their exact distances and the number of vectors read.

    ``rows`` must be in ascending order and aligned with ``lower_bounds``.
    """
    order = np.argsort(lower_bounds, kind="stable")
    rows = rows[order]
    lower_bounds = lower_bounds[order]
    top_k = rows[:0]
    distances = np.empty(0, np.int64)
    num_read = 0
    while num_read < len(rows):
        if num_read >= k and (float(lower_bounds[num_read]), rows[num_read]) > (
            int(distances[-1]),
            top_k[-1],
        ):
            break
        batch = rows[num_read : num_read + max(k, min(num_read // 2, _LONGEST_READ))]
        top_k = np.append(top_k, batch)
        distances = np.append(
            distances, _compute_distances(vectors[batch], query, may_overflow)
        )
        nearest = np.lexsort((top_k, distances))[:k]
        top_k = top_k[nearest]
        distances = distances[nearest]
        num_read = num_read + len(batch)
    return top_k, distances, num_read


def search_block(queries: Block, va_file: Block, k: int) -> pa.Table:
    """Search one approximation file for each query's top-k ``ids`` and ``scores``, counting exact vectors ``read``."""
    lows, highs = (
        np.take_along_axis(va_file[edge], va_file["cells"], axis=0).T
        for edge in ("lows", "highs")
    )
    centres = (lows + highs) / 2
    radii = (highs - lows) / 2
    max_abs_values = np.maximum(abs(va_file["lows"]), abs(va_file["highs"])).max(axis=0)
    results = []
    batch_size = max(1, _SCANNED_PAIRS // len(va_file["ids"]))
    for start in range(0, len(queries["ids"]), batch_size):
        ids = queries["ids"][start : start + batch_size]
        vectors = queries["vectors"][start : start + batch_size]
        abs_vectors = abs(vectors.astype(float))
        max_scores = abs_vectors @ max_abs_values
        # Doubles represent these sums exactly up to 2^51. Beyond that, widen the bounds to cover any rounding error.
        estimates = -(vectors @ centres)
        errors = (
            abs_vectors @ radii
            + np.where(max_scores < 2**51, 0, max_scores * 1e-9)[:, None]
        )
        non_self_mask = ids[:, None] != va_file["ids"]
        lower = np.clip(estimates - errors, -(2.0**63), np.nextafter(2.0**63, 0))
        upper = np.where(
            non_self_mask,
            np.maximum(estimates + errors, np.nextafter(-(2.0**63), 0)),
            np.inf,
        )
        kth = min(k, len(va_file["ids"])) - 1
        candidate_masks = non_self_mask & (
            lower <= np.partition(upper, kth, axis=1)[:, kth, None]
        )
        for query, bounds, candidate_mask, max_score in zip(
            vectors, lower, candidate_masks, max_scores
        ):
            rows = np.flatnonzero(candidate_mask)
            results.append(
                _refine_candidates(
                    va_file["vectors"], query, rows, bounds[rows], k, max_score >= 2**62
                )
            )
    return pa.table(
        {
            "query_id": queries["ids"],
            "ids": pa.array(
                [va_file["ids"][top_k] for top_k, _, _ in results], pa.list_(pa.int64())
            ),
            "scores": pa.array(
                [-distances for _, distances, _ in results], pa.list_(pa.int64())
            ),
            "read": [num_read for _, _, num_read in results],
        }
    )


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_bits: int = 6,
    block_rows: int | None = None,
) -> DataFrame:
    """Each query's ``k`` highest inner products as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Vectors hold integers, as ``fixed_point`` makes them, so scores are exact; those beyond a long stop at its limit.
    A candidate with the query's own id is passed over, ties go to the smaller id, and a query with fewer than ``k``
    candidates gets them all. Null ids, null vectors and vectors with a null take no part. A repeated id counts once,
    with its least vector, and a short vector is padded with zeros. Other columns are ignored, and an empty side gives
    no rows. ``cell_bits``, from 1 to 8, changes how many exact vectors are read but never the result.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError("k must be positive and cell_bits between 1 and 8")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        if df.select(vector_col).dtypes[0][1] in ("array<float>", "array<double>"):
            raise TypeError(f"column {vector_col} must hold integers; see fixed_point")
        return df.where(is_finite(F.col(vector_col))).select(
            id_col, F.col(vector_col).cast("array<bigint>")
        )

    matches_df = search_tiles(
        select_valid_vectors(queries_df),
        select_valid_vectors(candidates_df),
        lambda vectors: {"vectors": vectors},
        lambda vectors: build_approximation_file(vectors, cell_bits),
        lambda query_block, va_file: search_block(query_block, va_file, k),
        "query_id bigint, ids array<bigint>, scores array<bigint>, read bigint",
        k,
        block_rows,
    )
    scores_df = matches_df.select(
        "query_id", F.inline(F.arrays_zip("ids", "scores"))
    ).toDF("query_id", "vec_id", "score")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
