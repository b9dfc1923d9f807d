"""Cross join blocks of query vectors with blocks of candidates, processing one pair of blocks (a tile) per task.

Neither side is broadcast or collected, so both can scale. Rows are hash-partitioned into blocks by id, so identical
vectors do not cause skew. Each block is prepared once, regardless of how many tiles use it.
"""

import io
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.session import materialize

Block = dict[str, np.ndarray]

_BLOCK_COMPONENTS = 1 << 21
_LEAST_BLOCK_ROWS = 1 << 10
_MOST_TASKS = 1 << 17


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component."""
    all_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    return F.coalesce(all_finite, F.lit(False))


def _materialize_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the minimum vector per non-null id and return the result, its row count and maximum dimension."""
    df = (
        df.toDF("id", "vector").dropna().groupBy(F.col("id").cast("bigint").alias("id"))
    )
    df = materialize(df.agg(F.min("vector").alias("vector")))
    count, dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return df, count, dim or 0


def _limit_duplicates(vectors: np.ndarray, copies: int) -> np.ndarray:
    """Return the sorted row indices of the first ``copies`` occurrences of each distinct vector."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = group_ids.argsort(kind="stable")
    return np.sort(
        order[
            np.arange(len(order)) - group_ids[order].searchsorted(group_ids[order])
            < copies
        ]
    )


def _build_blocks(
    df: DataFrame,
    num_blocks: int,
    dim: int,
    prepare: Callable[[np.ndarray], Block],
    copies: int | None = None,
) -> DataFrame:
    def serialize_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vector_lists = table["vector"].combine_chunks()
        values = vector_lists.flatten().to_numpy()
        vectors = np.zeros((len(table), dim), values.dtype)
        vectors[np.arange(dim) < vector_lists.value_lengths().to_numpy()[:, None]] = (
            values
        )
        selected_rows = _limit_duplicates(vectors, copies) if copies else slice(None)
        np.savez(
            buffer := io.BytesIO(),
            ids=table["id"].to_numpy()[selected_rows],
            **prepare(vectors[selected_rows]),
        )
        return pa.table({"block": table["block"][:1], "arrays": [buffer.getvalue()]})

    with_block_id = df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)))
    return with_block_id.groupBy("block").applyInArrow(
        serialize_block, "block bigint, arrays binary"
    )


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    prepare_queries: Callable[[np.ndarray], Block],
    prepare_candidates: Callable[[np.ndarray], Block],
    search: Callable[[Block, Block], pa.Table],
    schema: str,
    k: int,
    block_rows: int | None = None,
) -> DataFrame:
    """Apply ``search`` to every pair of query block and candidate block as part of a top-``k`` search.

    Both inputs have an integer id and a vector column. Rows with a null in either are dropped, duplicate ids keep
    their minimum vector, and shorter vectors are zero-padded. A block holds sorted ``ids`` and the arrays that its
    side's prepare function returns for their vectors. It has about ``block_rows`` rows: by default two million
    components, or fewer if that would leave cores idle. Ties go to the smaller id, so only the first ``k`` + 1
    identical candidates in a block are kept, which avoids an all-pairs comparison within a large group of duplicates.
    """
    (queries, query_count, query_dim), (candidates, candidate_count, dim) = (
        _materialize_vectors(queries),
        _materialize_vectors(candidates),
    )
    dim = max(1, dim, query_dim)
    max_rows = block_rows or max(1, _BLOCK_COMPONENTS // dim)
    min_blocks = min(
        candidates.sparkSession.sparkContext.defaultParallelism,
        candidate_count // _LEAST_BLOCK_ROWS,
    )
    grid_rows = max(1, math.ceil(query_count / max_rows))
    grid_cols = max(1, math.ceil(candidate_count / max_rows), min_blocks)

    block = F.col("block")
    row_tiles = F.sequence(block * grid_cols, (block + 1) * grid_cols - 1)
    column_tiles = F.sequence(
        block,
        F.lit(grid_rows * grid_cols - 1).cast("bigint"),
        F.lit(grid_cols).cast("bigint"),
    )
    query_blocks = _build_blocks(queries, grid_rows, dim, prepare_queries).select(
        F.explode(row_tiles), F.lit(0), "arrays"
    )
    candidate_blocks = _build_blocks(
        candidates, grid_cols, dim, prepare_candidates, copies=k + 1
    )
    candidate_blocks = candidate_blocks.select(
        F.explode(column_tiles), F.lit(1), "arrays"
    )

    def search_tile(table: pa.Table) -> pa.Table:
        blocks = [
            dict(np.load(io.BytesIO(serialized.as_py())))
            for serialized in table.sort_by("side")["arrays"]
        ]
        return search(*blocks) if len(blocks) == 2 else pa.table({})

    # Tiles are small but compute-heavy, so set the partition count explicitly instead of by data size.
    num_tasks = min(grid_rows * grid_cols, _MOST_TASKS)
    tile_inputs = (
        query_blocks.union(candidate_blocks)
        .toDF("tile", "side", "arrays")
        .withColumn("task", (F.col("tile") % num_tasks).cast("int"))
    )
    return (
        tile_inputs.repartitionById(num_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(search_tile, schema)
    )
