"""Predict the codec with the smallest output from count features, so a sender need not try all four."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.payloads import CODECS
from loadbay.learning.evaluation import build_holdout_condition, save_report
from loadbay.operators.compression import compress
from loadbay.operators.messages import deduplicate_messages
from loadbay.session import materialize


def _extract_count_features(body: Column) -> Column:
    """Build the feature array for a message body.

    Length and line count favour gzip, a dominant character favours Huffman, and lowercase letters favour five-bit.
    """

    def count_chars(char_class: str) -> Column:
        return F.length(body) - F.length(F.regexp_replace(body, f"[{char_class}]+", ""))

    length = F.length(body)
    letter_score = (
        2 * count_chars("A-Za-z ") - length - 2 * F.regexp_count(body, F.lit("[A-Z]+"))
    )
    first_char_ratio = 1 - F.length(
        F.replace(body, F.substring(body, 1, 1))
    ) / F.greatest(length, F.lit(1))
    return F.array(
        F.octet_length(body),
        count_chars("\n"),
        count_chars("{"),
        letter_score,
        first_char_ratio,
    )


def _with_predicted_codec(features_df: DataFrame, model: str) -> DataFrame:
    tree = DecisionTreeClassificationModel.load(f"{model}/tree")
    predictions = tree.transform(
        features_df.withColumn("features", array_to_vector("counts"))
    )
    codec = F.lit(list(CODECS))[F.col("prediction").cast("int")]
    return predictions.select(
        *features_df.columns, codec.alias("predicted_codec")
    ).drop("counts")


def predict_codec(texts: DataFrame, model: str, *, column: str = "body") -> DataFrame:
    """Add ``predicted_codec`` using a saved model, without encoding the text."""
    return _with_predicted_codec(
        texts.withColumn(
            "counts", _extract_count_features(F.coalesce(column, F.lit("")))
        ),
        model,
    )


def learn_codec_choice(messages: DataFrame, model: str, *, seed: int = 0) -> DataFrame:
    """Train a decision tree on message bodies, save it to a new folder, and compare predicted and optimal codecs."""
    bodies = deduplicate_messages(messages.select("message_id", "body")).where(
        "body != ''"
    )
    labelled_df = compress(bodies, "body").withColumns(
        {"counts": _extract_count_features(F.col("body")), "body": F.xxhash64("body")}
    )
    labelled_df = materialize(labelled_df.drop("payload"))
    labelled_df = labelled_df.withColumn(
        "held_out", build_holdout_condition(labelled_df, ["body"], seed=seed)
    )

    def get_codec_index(codec_column: str) -> Column:
        return (
            F.array_position(F.lit(list(CODECS)), F.col(codec_column)).cast("int") - 1
        )

    if labelled_df.isEmpty():
        predictions = labelled_df.withColumn("predicted_codec", F.col("codec"))
    else:
        label = get_codec_index("codec").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": list(CODECS)}}
        )
        train_df = labelled_df.where("NOT held_out").select(
            array_to_vector("counts").alias("features"), label
        )
        DecisionTreeClassifier(maxDepth=6, maxBins=128, seed=seed).fit(train_df).save(
            f"{model}/tree"
        )
        predictions = _with_predicted_codec(labelled_df, model)

    encoded_sizes = F.array(*(f"{codec}_bytes" for codec in CODECS))
    comparison_df = predictions.select(
        "message_id",
        "plain_bytes",
        F.col("codec").alias("best_codec"),
        F.array_min(encoded_sizes).alias("best_bytes"),
        "held_out",
        "predicted_codec",
        encoded_sizes[get_codec_index("predicted_codec")].alias("predicted_bytes"),
    )
    metrics = comparison_df.where("held_out").selectExpr(
        "count(*) AS held_out_rows",
        "avg(int(predicted_codec = best_codec)) AS accuracy",
        "sum(predicted_bytes) / sum(best_bytes) AS size_over_best",
        "sum(plain_bytes) / sum(best_bytes) AS plain_size_over_best",
    )
    save_report(metrics, model)
    return comparison_df
