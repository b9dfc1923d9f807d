"""DataFrame utilities for keeping query plans efficient and handling data skew."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from loadbay.functions.buffers import FLUSH_BYTES
from loadbay.functions.numbers import floor_divide

_OVERHEAD_BYTES = 20_000
_LEAST_PACKED_BYTES = 1 << 20


def with_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, preventing downstream filters from re-evaluating it.

    Catalyst pushes a filter through a projection by inlining the projection's expressions, which would parse or
    decode each row several times. A generator acts as a barrier to this predicate pushdown.
    """
    return rows.select("*", F.inline(F.array(record)))


def flat_map_rows(
    rows: DataFrame,
    expand: Callable[[pa.RecordBatch], Iterable[Iterable[tuple]]],
    fields: dict[str, pa.DataType],
) -> DataFrame:
    """Emit each row once per ``fields`` tuple that ``expand`` yields for it, replacing columns of the same name.

    Output is flushed whenever the buffer exceeds ``FLUSH_BYTES``, so a single row can expand to any size.
    """
    added_schema = pa.schema(fields)
    retained_fields = [field for field in rows.schema if field.name not in fields]

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        columns = [
            batch[field.name].take(row_indices) for field in retained_fields
        ] + pa.array(results, pa.struct(added_schema)).flatten()
        return pa.RecordBatch.from_arrays(
            columns, [field.name for field in (*retained_fields, *added_schema)]
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_bytes = [], [], 0
            for row_index, row_results in enumerate(expand(batch)):
                for result in row_results:
                    row_indices.append(row_index)
                    results.append(result)
                    buffered_bytes += 256 + sum(
                        [len(value) for value in result if isinstance(value, bytes)]
                    )
                    if buffered_bytes > FLUSH_BYTES:
                        yield build_batch(batch, row_indices, results)
                        row_indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_batch(batch, row_indices, results)

    return rows.mapInArrow(
        expand_batches, StructType([*retained_fields, *from_arrow_schema(added_schema)])
    )


def compute_dataframe_digest(rows: DataFrame) -> str:
    """Return a short digest of the rows that is independent of their order and partitioning."""
    row_count, hash_sum = rows.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(20,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is based on source file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_parallelism(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the task count for CPU-heavy work: about 8 for 1 MB and 80 for 100 MB, up to the default parallelism.

    Each task adds overhead and writes its own file, so a small batch should not use the whole cluster.
    """
    return min(
        spark.sparkContext.defaultParallelism,
        math.isqrt(size_bytes // _OVERHEAD_BYTES) + 1,
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan of a few files to parallelise expensive per-row work. Large scans are not shuffled."""
    num_tasks = estimate_parallelism(scan.sparkSession, estimate_size_bytes(scan))
    num_splits = scan.rdd.getNumPartitions()
    # Spark creates one split per core even for a single file, but only splits that start a row group have rows.
    if num_splits < num_tasks or (
        num_splits == num_tasks and 0 < len(scan.inputFiles()) < num_tasks
    ):
        return scan.repartition(num_tasks)
    return scan


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition small shuffle output that AQE would coalesce into one task regardless of per-row cost.

    Spark cannot estimate the size of a join, so ``like`` can supply an upstream DataFrame of similar size.
    """
    size_bytes = estimate_size_bytes(df if like is None else like)
    num_tasks = estimate_parallelism(df.sparkSession, size_bytes)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_tasks * _LEAST_PACKED_BYTES
        else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved, so blocks are recomputed after executor loss."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary with one row per key, using null-safe equality.

    A plain join would reuse the partitioning of the summary's aggregation, but AQE can only split a skewed
    partition when both sides come directly from a shuffle. Null-safe join keys give each side its own shuffle.
    """
    renamed = summary.withColumnsRenamed({key: f"summary_{key}" for key in keys})
    join_conditions = [F.col(key).eqNullSafe(F.col(f"summary_{key}")) for key in keys]
    return rows.join(renamed, join_conditions, how).drop(
        *(f"summary_{key}" for key in keys)
    )


def rank_within_key(
    rows: DataFrame, key: str, order_column: str, stretch: int = 1 << 16
) -> DataFrame:
    """Add a zero-based ``rank`` within each non-null ``key``, sorted by the unique integer ``order_column``.

    A window partitioned by key alone would sort a hot key in one task. Instead, rows are bucketed into ranges of
    width ``stretch``, ranked within each bucket and offset by the row count of the key's preceding buckets.
    """
    rows = rows.withColumn("stretch", floor_divide(F.col(order_column), stretch))
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("stretch"))
    offsets = (
        rows.groupBy(key, "stretch")
        .count()
        .select(key, "stretch", (running_count - F.col("count")).alias("offset"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(key, "stretch").orderBy(order_column))
        - 1
    )
    return (
        rows.withColumn("rank", local_rank)
        .join(offsets, [key, "stretch"])
        .withColumn("rank", F.col("offset") + F.col("rank"))
        .drop("stretch", "offset")
    )


def repeat_rows(
    rows: DataFrame, count_column: str, portion: int = 100_000
) -> DataFrame:
    """Replicate each row by its positive ``count_column`` value, splitting large counts across tasks."""
    chunks = rows.withColumn(
        "done", F.explode(F.sequence(F.lit(0), F.col(count_column) - 1, F.lit(portion)))
    )
    num_tasks = rows.sparkSession.sparkContext.defaultParallelism
    copies = F.array_repeat(
        F.lit(True),
        F.least(F.col(count_column) - F.col("done"), F.lit(portion)).cast("int"),
    )
    return (
        chunks.repartition(num_tasks)
        .withColumn("copy", F.explode(copies))
        .drop(count_column, "done", "copy")
    )
