"""Approximate reports built on compact, mergeable sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.payloads import payload_size
from loadbay.functions.times import utc_day
from loadbay.operators.messages import measure
from loadbay.operators.words import explode_words

# 2**14 HyperLogLog buckets use at most 16 KB per day, with an average error of 0.8%.
_HLL_PRECISION = 14
# A Bloom filter block has four 64-bit words. Twelve ids per block keep the false positive rate below 0.1%.
_BLOCK_WORDS, _IDS_PER_BLOCK = 4, 12
_MERGE_GROUPS = 256
_PERCENTILES = (50, 90, 99)


def build_daily_order_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of order ids per UTC day. Ids are hashed so that empty strings are not skipped."""
    sketch = F.hll_sketch_agg(F.xxhash64("order_id"), _HLL_PRECISION)
    return orders.groupBy(utc_day("publish_time").alias("publish_day")).agg(
        sketch.alias("sketch")
    )


def distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders for each day that has a sketch, and for the seven-day window ending on that day."""
    shifted = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    same_day_sketch = F.when(F.col("age") == 0, F.col("sketch"))
    return (
        shifted.groupBy(F.date_add("publish_day", "age").alias("publish_day"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg(same_day_sketch)).alias("day_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_orders"),
        )
        .where("day_orders > 0")
    )


def payload_size_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate size percentiles of readable payloads before and after decoding. ``pct`` 100 is the exact maximum."""

    def compute_quantiles(size: Column | str) -> Column:
        return F.array_append(
            F.percentile_approx(
                size, [percent / 100 for percent in _PERCENTILES], 2000
            ),
            F.max(size),
        )

    return (
        measure(messages.where("payload IS NOT NULL"))
        .where("read_error IS NULL")
        .groupBy("codec")
        .agg(
            compute_quantiles(payload_size("payload")).alias("payload_bytes"),
            compute_quantiles("text_bytes").alias("text_bytes"),
        )
        .withColumn("pct", F.lit([*_PERCENTILES, 100]))
        .select("codec", F.inline(F.arrays_zip("pct", "payload_bytes", "text_bytes")))
    )


def find_frequent_words(
    texts: DataFrame, column: str, *, one_in: int = 1000
) -> DataFrame:
    """Find words with a relative frequency of at least ``1 / one_in``, without counting the whole vocabulary.

    Per-task frequent-items sketches are merged in two stages. They never underestimate, and overestimate by less
    than a third of the threshold, so no frequent word is missed and no word below half the threshold is reported.
    """
    max_items_tracked = 12 * one_in
    sketches = (
        explode_words(
            texts.withColumn("task", F.spark_partition_id()), column, keep=["task"]
        )
        .groupBy(F.col("task") % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("words"),
        )
    )
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (word, estimate)",
        "total_words",
    )
    return estimates.where(F.col("estimate") * one_in >= F.col("total_words"))


def _bloom_block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(num_blocks)).alias("block")


def _bloom_bit_mask(word_index: int) -> Column:
    """Return a mask of the two bits that an id sets in one word of its block."""
    bit_template = "shiftleft(1L, int(shiftright(xxhash64('bits', order_id), {}) & 63))"
    return F.expr(
        f"{bit_template.format(12 * word_index)} | {bit_template.format(12 * word_index + 6)}"
    )


def build_order_id_bloom_filter(orders: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the order ids, with one row per block and under three bytes per id.

    The filter grows with the table, so it stays distributed: it is built by aggregation and probed with a join.
    """
    ids = orders.select("order_id").dropna()
    num_blocks = (
        math.ceil(
            ids.agg(F.approx_count_distinct("order_id")).first()[0] / _IDS_PER_BLOCK
        )
        or 1
    )
    word_aggs = (
        F.bit_or(_bloom_bit_mask(i)).alias(f"word_{i}") for i in range(_BLOCK_WORDS)
    )
    return (
        ids.groupBy(_bloom_block_index(num_blocks))
        .agg(*word_aggs)
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def screen_order_ids(orders: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Probe the Bloom filter for each distinct ``order_id``. The ``maybe_loaded`` flag has no false negatives."""
    first_block = id_filter.select("blocks").first()
    word_matches = [
        F.col(f"word_{i}").bitwiseAND(_bloom_bit_mask(i)) == _bloom_bit_mask(i)
        for i in range(_BLOCK_WORDS)
    ]
    return (
        orders.select("order_id")
        .distinct()
        .select(
            "order_id", _bloom_block_index(first_block.blocks if first_block else 1)
        )
        .join(id_filter, "block", "left")
        .select(
            "order_id",
            F.coalesce(F.least(*word_matches), F.lit(False)).alias("maybe_loaded"),
        )
    )
