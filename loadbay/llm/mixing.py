"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is filled with as many full epochs as fit, followed by a partial epoch. For the partial epoch,
each document gets an exponential sampling key divided by its quality, and documents are selected in key order until
their cumulative size reaches the remaining target. Keys are derived from hashes, so results are deterministic across
reruns and task retries. Everything runs in the JVM.

To avoid sorting a whole source in one task, its n keys are bucketed into about sqrt(n) ordered ranges. A prefix sum
finds the range where the budget is exhausted, and only that range is sorted. The result is one cutoff key per source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.batches import spare_name
from loadbay.llm.lookups import materialize_lookup_table
from loadbay.session import materialize

_QUALITY_RANGE = (1e-9, 1e9)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def prose_ratio(text: Column) -> Column:
    """Return the fraction of letters and whitespace as a simple quality score, or null for null or empty text."""
    return 1 - F.try_divide(
        F.length(F.regexp_replace(text, r"[a-z \p{L}\s]+", "")), F.length(text)
    )


def assign_round_robin_weights(
    docs: DataFrame, weights: list[float], source: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, null last."""
    sorted_df = (
        docs.select(F.col(source).alias("source"))
        .distinct()
        .sort(F.asc_nulls_last("source"))
    )
    partitioned_df = materialize(sorted_df.withColumn("part", F.spark_partition_id()))
    sizes_df = partitioned_df.groupBy("part").count()
    offsets_df = sizes_df.select(
        "part",
        (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("offset"),
    )
    rank = (
        F.col("offset")
        + F.row_number().over(
            Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
        )
        - 1
    )
    weight = F.array(*(F.lit(float(value)) for value in weights))[
        (rank % len(weights)).cast("int")
    ]
    return partitioned_df.join(offsets_df, "part").select(
        "source", weight.alias("weight")
    )


def _join_on_source(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per source, using null-safe equality on ``source``."""
    lookup_df = materialize_lookup_table(
        lookup_df.withColumnRenamed("source", "known"), F.col("known").cast("string")
    )
    return df.join(lookup_df, F.col("source").eqNullSafe(F.col("known")), how).drop(
        "known"
    )


def _solve_water_filling(sources_df: DataFrame, budget: float) -> float:
    """Return the size per unit of weight that exhausts the budget, with each source capped at its ``most`` value."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("most")
        agg_exprs = F.sum(F.when(is_capped, F.col("most"))), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_size, uncapped_weight = sources_df.agg(*agg_exprs).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_size or 0)) / uncapped_weight) <= level
        ):
            return level
        level = next_level


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Return each source's ``order_col`` value where cumulative ``size`` exceeds ``rest``, and the remaining budget."""
    grouped_df = df.groupBy("source", order_col).agg(
        F.sum("size").alias("size"), F.max("rest").alias("rest")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("size")
    return grouped_df.withColumn("rest", F.col("rest") - preceding_size).where(
        "rest >= 0 AND rest < size"
    )


@dataclass(frozen=True)
class CorpusMixer:
    """Mixes documents using the configured id, source, size (in tokens or words) and quality weight columns.

    A null source is treated as a separate source, and a null or negative size as 0. A null, NaN or non-positive
    quality is clamped to nearly 0, so the document is sampled last. Rows with the same id (including null), size and
    quality get the same sampling key and are included or excluded together.
    """

    doc_id: str = "doc_id"
    source: str = "source"
    size: str = "size"
    quality: str = "quality"
    max_epochs: int = 3
    seed: int = 0

    def _size(self) -> Column:
        return F.greatest(F.col(self.size).cast("bigint"), F.lit(0))

    def _quality(self) -> Column:
        lower, upper = map(F.lit, _QUALITY_RANGE)
        return F.least(
            F.greatest(F.nanvl(F.col(self.quality).cast("double"), lower), lower), upper
        )

    def _key(self) -> Column:
        hash_value = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), self.doc_id, self._size()), 12
        )
        return -F.log((hash_value + 0.5) / 2.0**52) / self._quality()

    def plan(
        self, docs: DataFrame, weights: DataFrame, budget: float | None = None
    ) -> DataFrame:
        """Return one row per ``source`` with its ``source_size``, ``target``, full ``epochs`` and partial-epoch cutoff.

        ``weights`` has ``source`` and ``weight`` columns; a source without a positive, finite weight gets a target of
        0. ``budget`` defaults to the total size of all documents and is allocated by weight. Each target is capped at
        ``max_epochs`` times the source size, and the excess is redistributed. The document at the cutoff is included
        if at least half of it fits, so each source is within half a document of its target.
        """
        columns = F.col(self.source), self._size(), self._quality(), self._key()
        keyed_df = materialize(
            docs.select(*columns).toDF("source", "size", "quality", "key")
        )
        totals_df = keyed_df.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        valid_weights_df = weights.where(
            (F.col("weight") > 0) & (F.col("weight") < float("inf"))
        )
        valid_weights_df = valid_weights_df.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources_df = _join_on_source(totals_df, valid_weights_df, "left").withColumn(
            "most", F.col("source_size") * float(self.max_epochs)
        )
        sources_df = materialize(sources_df)
        if budget is None:
            budget = sources_df.agg(F.sum("source_size")).first()[0] or 0
        target = F.least(
            "most",
            F.coalesce("weight", F.lit(0.0)) * _solve_water_filling(sources_df, budget),
        )
        epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
        remainder = F.greatest(target - epochs * F.col("source_size"), F.lit(0.0))
        sources_df = sources_df.withColumns(
            {"target": target, "epochs": epochs, "rest": remainder}
        )

        # Quality only shifts log(key), so no quality distribution can skew a range beyond 3 sqrt(n) keys.
        bucketed_df = _join_on_source(
            keyed_df, sources_df.select("source", "documents", "rest")
        )
        bucketed_df = bucketed_df.withColumn(
            "range", F.floor(F.log("key") * F.sqrt("documents") / 8)
        )
        last_range_df = _find_budget_cutoff(bucketed_df, "range").selectExpr(
            "source", "range AS last_range", "rest"
        )
        last_key_df = _find_budget_cutoff(
            _join_on_source(bucketed_df.drop("rest"), last_range_df).where(
                "range = last_range"
            ),
            "key",
        )
        cutoffs_df = last_key_df.selectExpr(
            "source", "key AS last_key", "2 * rest >= size AS takes_last"
        )
        return _join_on_source(
            sources_df.select("source", "source_size", "target", "epochs"),
            cutoffs_df,
            "left",
        )

    def assign(self, docs: DataFrame, plan: DataFrame) -> DataFrame:
        """Add or replace ``source_size``, ``target`` and the number of ``copies`` on every row.

        Sources missing from the plan get nulls and zero copies. Documents are not shuffled unless the plan is
        too large to broadcast.
        """
        plan_col, key = spare_name("plan"), self._key()
        plan_struct = F.col(plan_col)
        lookup_df = materialize_lookup_table(
            plan.select(F.struct("*").alias(plan_col)), F.to_json(plan_struct)
        )
        is_sampled = (key < plan_struct["last_key"]) | (
            (key == plan_struct["last_key"]) & plan_struct["takes_last"]
        )
        copies = F.coalesce(plan_struct["epochs"], F.lit(0)) + F.when(
            is_sampled, 1
        ).otherwise(0)
        new_columns = {
            "source_size": plan_struct["source_size"],
            "target": plan_struct["target"],
            "copies": copies.cast("int"),
        }
        return (
            docs.join(
                lookup_df, F.col(self.source).eqNullSafe(plan_struct["source"]), "left"
            )
            .withColumns(new_columns)
            .drop(plan_col)
        )


def expand_epochs(assigned_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding or replacing a zero-based ``epoch`` column."""
    temp_col = spare_name("epoch")
    exploded_df = assigned_df.where("copies > 0").withColumn(
        temp_col, F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    return exploded_df.withColumn("epoch", F.col(temp_col)).drop(temp_col)
