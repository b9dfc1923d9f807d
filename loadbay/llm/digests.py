"""SHA-256 of arbitrarily long texts split across many rows, implemented with column expressions.

Pieces are concatenated into segments of bounded size. A text that fits in one segment is hashed with Spark's ``sha2``.
That function cannot hash incrementally, so longer texts use a much slower implementation of FIPS 180-4 that processes
one segment at a time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.numbers import floor_divide
from loadbay.llm.lookups import materialize_lookup_table
from loadbay.session import materialize, new_workspace_path

SEGMENT_BYTES = 16 << 20

_BLOCK_BYTES, _WORD_MASK = 64, 2**32 - 1
_PRIMES = [
    number
    for number in range(2, 312)
    if all(number % divisor for divisor in range(2, number))
]
_INITIAL_STATE = [int(prime ** (1 / 2) % 1 * 2**32) for prime in _PRIMES[:8]]
_ROUND_CONSTANTS = [int(prime ** (1 / 3) % 1 * 2**32) for prime in _PRIMES]


def _words(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")


def _xor_rotations(word: Column, *rotations: int) -> Column:
    """XOR the right rotations of a 32-bit word. Only the low 32 bits matter; the high bits cannot overflow a sum."""
    shifted = [
        part
        for bits in rotations
        for part in (F.shiftright(word, bits), F.shiftleft(word, 32 - bits))
    ]
    return reduce(lambda left, right: left.bitwiseXOR(right), shifted)


def _step(words: Column, constant: Column) -> Column:
    """Run one SHA-256 round. ``words`` holds the eight working variables, then the next 16 message schedule words."""
    a, b, c, d, e, f, g, h, *schedule = (words[index] for index in range(24))
    choice = g.bitwiseXOR(e.bitwiseAND(f.bitwiseXOR(g)))
    majority = a.bitwiseAND(b).bitwiseOR(c.bitwiseAND(a.bitwiseOR(b)))
    t1 = h + _xor_rotations(e, 6, 11, 25) + choice + constant + schedule[0]
    sigma0 = _xor_rotations(schedule[1], 7, 18).bitwiseXOR(F.shiftright(schedule[1], 3))
    sigma1 = _xor_rotations(schedule[14], 17, 19).bitwiseXOR(
        F.shiftright(schedule[14], 10)
    )
    sums = (
        t1 + _xor_rotations(a, 2, 13, 22) + majority,
        d + t1,
        schedule[0] + sigma0 + schedule[9] + sigma1,
    )
    new_a, new_e, next_word = (total.bitwiseAND(_WORD_MASK) for total in sums)
    return F.array(new_a, a, b, c, new_e, e, f, g, *schedule[1:], next_word)


def _update_sha256_state(state: Column, data: Column) -> Column:
    """Return the hash state after processing ``data``, which must consist of one or more complete blocks."""

    def split_into_hex_blocks(payload: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(payload), F.lit(_BLOCK_BYTES))
        return F.transform(
            starts, lambda start: F.hex(F.substr(payload, start, F.lit(_BLOCK_BYTES)))
        )

    def compress(prev_state: Column, block: Column) -> Column:
        message = F.array(
            *(
                F.conv(F.substring(block, 8 * index + 1, 8), 16, 10).cast("bigint")
                for index in range(16)
            )
        )
        working_vars = F.slice(
            F.aggregate(_words(_ROUND_CONSTANTS), F.concat(prev_state, message), _step),
            1,
            8,
        )
        return F.zip_with(
            prev_state,
            working_vars,
            lambda old, new: (old + new).bitwiseAND(_WORD_MASK),
        )

    # Binding the data to a lambda variable copies it out of the row once instead of once per block.
    return F.aggregate(
        F.flatten(F.transform(F.array(data), split_into_hex_blocks)), state, compress
    )


def _compute_incremental_digests(
    segments_df: DataFrame, max_segments: int
) -> DataFrame:
    """Compute the digests of texts with up to ``max_segments`` segments, hashing one segment of every text per pass."""
    spark = segments_df.sparkSession
    size = F.col("size")
    zeros = F.repeat(F.lit("00"), F.pmod(-size - 9, F.lit(_BLOCK_BYTES)).cast("int"))
    padding = F.unhex(F.concat(F.lit("80"), zeros, F.lpad(F.hex(8 * size), 16, "0")))
    padded_df = segments_df.withColumn(
        "data",
        F.when(F.col("is_last"), F.concat("data", padding)).otherwise(F.col("data")),
    )
    staging_path = new_workspace_path(spark, "segments")
    padded_df.write.partitionBy("segment").parquet(staging_path)
    staged_df = spark.read.schema(padded_df.schema).parquet(staging_path)
    states_df = staged_df.where("segment = 0").select(
        "key", _words(_INITIAL_STATE).alias("state")
    )
    next_state = F.when(F.isnull("data"), F.col("state")).otherwise(
        _update_sha256_state(F.col("state"), F.col("data"))
    )
    num_partitions = spark.sparkContext.defaultParallelism
    for segment in range(max_segments):
        batch_df = (
            staged_df.where(F.col("segment") == segment)
            .repartition(num_partitions, "key")
            .hint("merge")
        )
        states_df = materialize(
            states_df.join(batch_df, "key", "left").select(
                "key", next_state.alias("state")
            )
        )
    digest = F.format_string("%08x" * 8, *(F.col("state")[index] for index in range(8)))
    return states_df.select("key", digest.alias("sha256"))


def sha256_of_pieces(
    pieces_df: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return the lowercase hex ``sha256`` for each ``key``, concatenating its ``piece`` values in ``position`` order.

    All three input columns must be non-null, though the fields of a struct key may be null, and positions must be
    unique per key. ``pieces_df`` is read more than once, so it should be materialized. No group aggregates more than
    ``segment_bytes`` bytes.
    """
    if segment_bytes <= 0 or segment_bytes % _BLOCK_BYTES:
        raise ValueError(f"segment_bytes must be a positive multiple of {_BLOCK_BYTES}")
    pieces_df = pieces_df.select(
        "key", "position", F.col("piece").cast("binary").alias("piece")
    )
    start = F.col("start")
    end = F.col("end")
    segment = F.col("segment")
    key_window = Window.partitionBy("key")
    # Apply the window to piece lengths only, to avoid shuffling a whole text to one task.
    offsets_df = pieces_df.select(
        "key", "position", F.length("piece").alias("length")
    ).select(
        "key",
        "position",
        F.sum("length").over(key_window.orderBy("position")).alias("end"),
        F.sum("length").over(key_window).alias("size"),
    )
    offsets_df = materialize_lookup_table(offsets_df, F.col("key").cast("string"))
    segment_ids = F.sequence(
        floor_divide(start, segment_bytes), floor_divide(end, segment_bytes)
    )
    joined_df = pieces_df.join(offsets_df, ["key", "position"]).withColumn(
        "start", end - F.length("piece")
    )
    low = F.greatest(start, segment * segment_bytes)
    high = F.least(end, (segment + 1) * segment_bytes)
    split_df = joined_df.withColumn("segment", F.explode(segment_ids))
    split_df = split_df.withColumn(
        "piece",
        F.substr("piece", (low - start + 1).cast("int"), (high - low).cast("int")),
    )
    segment_data = F.expr("listagg(piece) WITHIN GROUP (ORDER BY position)")
    segments_df = split_df.groupBy("key", "size", "segment").agg(
        segment_data.alias("data")
    )
    is_short = F.col("size") < segment_bytes
    digests_df = segments_df.where(is_short).select(
        "key", F.sha2("data", 256).alias("sha256")
    )
    max_segments = (offsets_df.agg(F.max("size")).first()[0] or 0) // segment_bytes + 1
    if max_segments == 1:
        return digests_df
    long_df = segments_df.where(~is_short).withColumn(
        "is_last", segment == floor_divide(F.col("size"), segment_bytes)
    )
    return digests_df.union(_compute_incremental_digests(long_df, max_segments))
