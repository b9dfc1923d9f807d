"""Statistical profiles of order lines by category, used for sub-category imputation, profit imputation and
anomaly detection.

A *profile* holds the median and a robust scale estimate of three features for a group of lines: unit price, margin
and quantity. Medians are robust to the overflowed and mistyped values in the table, and missing features are ignored.
Profiles are saved as a table and joined back, so the model does not have to fit in one process's memory.
"""

from collections.abc import Callable, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.numbers import to_double, to_money
from loadbay.learning.evaluation import build_holdout_condition, save_report
from loadbay.operators.frames import (
    cached,
    join_summary,
    repartition_if_small,
    with_fields,
)
from loadbay.operators.orders import FIELDS, NUMBER_FIELDS
from loadbay.session import materialize
from loadbay.sinks.tables import Table

# Feature names and the lower bound on each feature's scale estimate.
_MIN_FEATURE_SCALE = {"unit_price": 0.1, "margin": 0.03, "quantity": 0.4}
_CATEGORY_COLUMNS = ("category", "sub_category")
# Pseudo-count, in lines, used to shrink a group's profile toward its parent's.
_PRIOR_LINES = 4
_LABELS_PER_BLOCK = 256
_STUDENT_T_DOF = 4


def _money_as_double(text: Column) -> Column:
    return to_money(text).cast("double")


def _with_features(
    orders: DataFrame, parse_number: Callable[[Column], Column]
) -> DataFrame:
    """Add the ``numbers`` parsed by ``parse_number`` and the ``features`` derived from them.

    ``asinh`` acts as a log transform that also handles zero and negative values, mapping them far from typical ones.
    """
    numbers = F.struct(
        *(parse_number(F.col(name)).alias(name) for name in NUMBER_FIELDS)
    )
    raw_features = {
        "unit_price": "100 * numbers.amount / if(abs(numbers.quantity) < 1, 1, abs(numbers.quantity))",
        "margin": "try_divide(numbers.profit, numbers.amount)",
        "quantity": "100 * numbers.quantity",
    }
    scaled_features = (
        f"asinh(sign({expr}) * least(abs({expr}), 1E30D)) AS {name}"
        for name, expr in raw_features.items()
    )
    parsed_df = with_fields(orders.select(*FIELDS), F.struct(numbers.alias("numbers")))
    return parsed_df.selectExpr(
        "*", f"struct({', '.join(scaled_features)}) AS features"
    )


def _fit_profiles(
    lines: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute the line count (``lines``) and ``profile`` of each group at each grouping ``level``.

    Lines are aggregated once into histograms of bounded size, which are reused for the percentiles at every level.
    """

    def build_group_key(level: int, group_columns: Sequence[str]) -> Column:
        keys = (
            f"{name if name in group_columns else 'NULL'} AS {name}"
            for name in _CATEGORY_COLUMNS
        )
        return F.expr(f"struct({level} AS level, {', '.join(keys)})")

    def build_feature_stats(index: int, name: str) -> Column:
        p10, median, p90 = (F.col("marks")[i] for i in range(3))
        # The middle 80% of a normal distribution spans 2.563 standard deviations.
        scale = F.greatest((p90 - p10) / 2.563, F.lit(_MIN_FEATURE_SCALE[name]))
        return F.max(
            F.when(
                F.col("feature") == index,
                F.struct(median.alias("centre"), scale.alias("spread")),
            )
        )

    profile = F.struct(
        *(
            build_feature_stats(index, name).alias(name)
            for index, name in enumerate(_MIN_FEATURE_SCALE)
        )
    )
    return (
        lines.select(
            *_CATEGORY_COLUMNS,
            F.posexplode(F.array("features.*")).alias("feature", "value"),
        )
        .groupBy(
            *_CATEGORY_COLUMNS,
            "feature",
            F.expr("rint(value * 200) / 200").alias("value"),
        )
        .count()
        .select(
            F.inline(F.array(*starmap(build_group_key, enumerate(grouping_sets)))),
            "feature",
            "value",
            "count",
        )
        .groupBy("level", *_CATEGORY_COLUMNS, "feature")
        .agg(
            F.sum("count").alias("lines"),
            F.percentile("value", [0.1, 0.5, 0.9], F.col("count")).alias("marks"),
        )
        .groupBy("level", *_CATEGORY_COLUMNS)
        .agg(F.max("lines").alias("lines"), profile.alias("profile"))
    )


def _compute_z_scores(profile: Column) -> dict[str, Column]:
    """Return each feature's robust z-score, or null if the feature or its profile is missing."""
    return {
        name: (F.col(f"features.{name}") - profile[name]["centre"])
        / profile[name]["spread"]
        for name in _MIN_FEATURE_SCALE
    }


def _save_hierarchical_profiles(lines: DataFrame, model: str) -> None:
    profiles = _fit_profiles(lines, [(), _CATEGORY_COLUMNS[:1], _CATEGORY_COLUMNS])
    Table(lines.sparkSession, f"{model}/profiles").replace(profiles)


def _shrink_toward_parent(
    child_column: str, parent_column: str, count_column: str
) -> Column:
    def shrink_stat(feature: str, stat: str) -> str:
        child = f"{child_column}.{feature}.{stat}"
        parent = f"{parent_column}.{feature}.{stat}"
        return f"coalesce({parent} + ({child} - {parent}) * {count_column} / ({count_column} + {_PRIOR_LINES}), {parent}) AS {stat}"

    feature_stats = (
        f"struct({shrink_stat(name, 'centre')}, {shrink_stat(name, 'spread')}) AS {name}"
        for name in _MIN_FEATURE_SCALE
    )
    return F.when(
        F.isnotnull(parent_column), F.expr(f"struct({', '.join(feature_stats)})")
    )


def _with_smoothed_profile(lines: DataFrame, model: str) -> DataFrame:
    """Add each line's sub-category ``profile``, shrunk toward the category and global profiles based on group size."""
    profiles = Table(lines.sparkSession, f"{model}/profiles").read()
    lines = lines.withColumn(
        "profile", profiles.where("level = 0").select("profile").scalar()
    )
    for level in (1, 2):
        join_keys = list(_CATEGORY_COLUMNS[:level])
        child_profiles = profiles.where(F.col("level") == level).selectExpr(
            *join_keys, "lines", "profile AS closer"
        )
        lines = join_summary(lines, child_profiles, join_keys, "left")
        lines = lines.withColumn(
            "profile", _shrink_toward_parent("closer", "profile", "lines")
        ).drop("closer", "lines")
    return lines


def _with_predicted_profit(lines: DataFrame, model: str) -> DataFrame:
    quantity = "coalesce(numbers.quantity, sinh(profile.quantity.centre) / 100, 1)"
    amount = (
        f"coalesce(numbers.amount, sinh(profile.unit_price.centre) / 100 * {quantity})"
    )
    profit = F.expr(
        f"if(profile IS NULL, NULL, coalesce({amount} * sinh(profile.margin.centre), 0))"
    )
    return _with_smoothed_profile(lines, model).withColumn("predicted_profit", profit)


def predict_profit(orders: DataFrame, model: str) -> DataFrame:
    """Add ``predicted_profit`` using a saved model: the line's amount times its group's typical margin."""
    return _with_predicted_profit(
        _with_features(orders, _money_as_double), model
    ).select(*FIELDS, "predicted_profit")


def learn_profit(orders: DataFrame, model: str, *, seed: int = 0) -> DataFrame:
    """Train and save a model that estimates profit from a line's other fields, and return predictions for all lines.

    The report compares median absolute error on the holdout set against a baseline that predicts the median profit.
    """
    is_labelled = F.expr("numbers.amount IS NOT NULL AND numbers.profit IS NOT NULL")
    lines = _with_features(orders, _money_as_double)
    with cached(lines):
        lines = lines.withColumn(
            "held_out",
            is_labelled
            & build_holdout_condition(
                lines.where(is_labelled), list(FIELDS), seed=seed
            ),
        )
        train_df = lines.where(is_labelled & ~F.col("held_out"))
        _save_hierarchical_profiles(train_df, model)
        predictions = _with_predicted_profit(lines, model)

        profit = F.col("numbers.profit")
        median_profit = train_df.agg(F.percentile_approx(profit, 0.5)).scalar()
        holdout_df = predictions.where("held_out").withColumn("guess", median_profit)
        metrics = holdout_df.agg(
            F.count("*").alias("held_out_rows"),
            F.percentile_approx(F.abs(F.col("predicted_profit") - profit), 0.5).alias(
                "median_error"
            ),
            F.percentile_approx(F.abs(F.col("guess") - profit), 0.5).alias(
                "baseline_median_error"
            ),
        )
        save_report(metrics, model)
    return predictions.select(*FIELDS, "held_out", "predicted_profit")


def _save_label_candidates(train_df: DataFrame, model: str) -> None:
    """Save the candidate sub-category profiles per category (level 1) and globally (level 0).

    All labels are retained, split into blocks of bounded size.
    """
    profiles = materialize(
        _fit_profiles(train_df, [_CATEGORY_COLUMNS[1:], _CATEGORY_COLUMNS])
    )
    most_frequent_label = F.min(
        F.struct((-F.col("lines")).alias("rank"), "sub_category")
    )["sub_category"]
    label_stats = profiles.groupBy("level", "category").agg(
        F.count("*").alias("labels"), most_frequent_label.alias("commonest")
    )
    block = F.pmod(
        F.xxhash64("sub_category"), F.ceil(F.col("labels") / _LABELS_PER_BLOCK)
    ).alias("block")
    candidates = (
        join_summary(profiles, label_stats, ["level", "category"])
        .groupBy("level", "category", "commonest", block)
        .agg(
            F.collect_list(F.struct("sub_category", "lines", "profile")).alias(
                "choices"
            )
        )
    )
    Table(train_df.sparkSession, f"{model}/choices").replace(candidates)


def _with_predicted_label(lines: DataFrame, model: str) -> DataFrame:
    """Predict labels using naive Bayes with heavy-tailed Student-t likelihoods, so one outlier cannot dominate."""

    def score_candidate(candidate: Column) -> Column:
        score = F.log(candidate["lines"])
        for name, z_score in _compute_z_scores(candidate["profile"]).items():
            penalty = (_STUDENT_T_DOF + 1) / 2 * F.log1p(z_score**2 / _STUDENT_T_DOF)
            score -= F.coalesce(
                penalty + F.log(candidate["profile"][name]["spread"]), F.lit(0.0)
            )
        return F.struct(score.alias("score"), candidate["sub_category"].alias("label"))

    candidates = Table(lines.sparkSession, f"{model}/choices").read()
    categories = (
        candidates.where("level = 1").select("category", "commonest").distinct()
    )
    distinct_inputs = join_summary(
        lines.select("category", "features").distinct(),
        categories,
        ["category"],
        "left",
    )
    # For categories not seen in training, fall back to the global set of labels.
    distinct_inputs = distinct_inputs.withColumn(
        "group", F.when(F.isnotnull("commonest"), F.struct("category"))
    )
    blocks = candidates.select(
        F.when(F.col("level") == 1, F.struct("category")).alias("group"), "choices"
    )
    predictions = (
        join_summary(
            repartition_if_small(distinct_inputs, like=lines), blocks, ["group"]
        )
        .withColumn("best", F.array_max(F.transform("choices", score_candidate)))
        .groupBy("category", "features", "commonest")
        .agg(F.max("best")["label"].alias("predicted"))
    )
    return join_summary(
        lines, materialize(predictions), ["category", "features"], "left"
    )


def predict_sub_category(orders: DataFrame, model: str) -> DataFrame:
    """Add the ``predicted`` sub-category using a saved model."""
    return _with_predicted_label(_with_features(orders, to_double), model).select(
        *FIELDS, "predicted"
    )


def learn_sub_category(orders: DataFrame, model: str, *, seed: int = 0) -> DataFrame:
    """Train and save a sub-category classifier on category and numeric fields, and return predictions for all lines.

    The report compares holdout accuracy against a baseline that predicts each category's most frequent label.
    """
    is_labelled = F.isnotnull("sub_category")
    is_holdout = is_labelled & build_holdout_condition(
        orders.where(is_labelled), list(FIELDS), seed=seed
    )
    lines = _with_features(orders, to_double).withColumn("held_out", is_holdout)
    _save_label_candidates(lines.where(is_labelled & ~F.col("held_out")), model)
    predictions = _with_predicted_label(lines, model)

    def compute_accuracy(prediction_column: str) -> Column:
        return F.avg(F.equal_null(prediction_column, "sub_category").cast("int"))

    metrics = predictions.where("held_out").agg(
        F.count("*").alias("held_out_rows"),
        compute_accuracy("predicted").alias("accuracy"),
        compute_accuracy("commonest").alias("baseline_accuracy"),
    )
    save_report(metrics, model)
    return predictions.select(*FIELDS, "held_out", "predicted")


def score_anomalies(
    orders: DataFrame, model: str, *, threshold: float = 6.0
) -> DataFrame:
    """Add an anomaly ``score`` using a saved model: the largest absolute z-score among each line's features.

    ``reason`` names that feature. Lines with no parseable numbers have a null score.
    """
    lines = _with_smoothed_profile(_with_features(orders, to_double), model)
    z_scores = _compute_z_scores(F.col("profile"))
    # If quantity is missing, assume the typical quantity and combine the scales of unit price and quantity.
    fallback_z_score = F.expr("""
        (asinh(numbers.amount / greatest(sinh(profile.quantity.centre) / 100, 1) * 100) - profile.unit_price.centre)
        / hypot(profile.unit_price.spread, profile.quantity.spread)""")
    z_scores["unit_price"] = F.coalesce(z_scores["unit_price"], fallback_z_score)
    # Lenient loads default missing profit to zero, so double the margin z-score when profit is exactly zero.
    z_scores["margin"] *= F.when(F.col("numbers.profit") == 0, 2).otherwise(1)
    feature_scores = [
        F.struct(F.abs(z_score).alias("score"), F.lit(name).alias("reason"))
        for name, z_score in z_scores.items()
    ]
    return lines.withColumn("oddest", F.greatest(*feature_scores)).select(
        *FIELDS,
        "oddest.score",
        F.when(F.isnotnull("oddest.score"), F.col("oddest.reason")).alias("reason"),
        F.coalesce(F.col("oddest.score") >= threshold, F.lit(False)).alias("unusual"),
    )


def learn_unusual(
    orders: DataFrame, model: str, *, threshold: float = 6.0
) -> DataFrame:
    """Fit and save group profiles, then score every line to detect overflowed, defaulted or mistyped numbers."""
    _save_hierarchical_profiles(
        _with_features(orders, to_double).where("numbers.amount != 0"), model
    )
    return score_anomalies(orders, model, threshold=threshold)
