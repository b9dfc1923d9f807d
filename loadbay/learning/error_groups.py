"""Cluster dead letters by likely root cause.

Each failure has up to three *features*: its error message pattern, its top stack frame, and the problem found when
its payload is parsed again. Features with the same cause tend to co-occur, so each is linked to its most strongly
associated feature, and each connected component forms a cluster (first-neighbour clustering; Sarfraz, Sharma and
Stiefelhagen, CVPR 2019). This needs no preset cluster count, merges different messages for the same fault, and
assigns failures with no error message based on their payload.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import sha256
from loadbay.operators.components import connected_components
from loadbay.operators.compression import is_bare_gzip
from loadbay.operators.frames import join_summary
from loadbay.operators.messages import decode
from loadbay.operators.orders import FILE_KEYS, MESSAGE_KEYS, parse_message_lines
from loadbay.reports.errors import error_pattern
from loadbay.session import materialize

_ERROR_FEATURES = ("wording", "symptom", "thrown_at")


def _with_error_features(failures: DataFrame) -> DataFrame:
    def extract_from_stacktrace(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("stacktrace", pattern, 1), F.lit(""))

    text = F.col("line_text")
    features = {
        "wording": F.coalesce(
            F.nullif(F.trim("errorMessage"), F.lit("")),
            extract_from_stacktrace(r"\A[\w.$]+: (.+)"),
        ),
        "symptom": F.when(F.isnull("error"), "sound record")
        .when(is_bare_gzip(F.col("payloadBytes")), "gzip without its tag")
        .when(F.isnotnull("read_error"), F.col("read_error"))
        .when(~text.rlike(r"\A\s*\{"), "no object")
        .when(
            F.col("error").endswith("is missing") & text.contains(FILE_KEYS[0]),
            "record in the file format",
        )
        .otherwise(
            F.regexp_replace("error", rf"\A(?:{'|'.join(MESSAGE_KEYS)}) ", "a field ")
        ),
        "thrown_at": extract_from_stacktrace(r"\n\s+at ([^(\n]+)"),
    }
    reparsed_df = parse_message_lines(
        decode(failures, "payloadBytes").withColumnRenamed("body", "line_text")
    )
    return reparsed_df.select(
        F.col("timestamp").alias("failed_at"),
        sha256("payloadBytes").alias("payload_sha256"),
        F.col("errorMessage").alias("error_message"),
        *(
            F.concat(F.lit(f"{name}: "), error_pattern(features[name])).alias(name)
            for name in _ERROR_FEATURES
        ),
    )


def _link_nearest_neighbours(signatures: DataFrame) -> DataFrame:
    """Link each feature ``a`` to the feature ``b`` with the highest cosine similarity.

    Only features present in at least half of the occurrences of ``a`` are considered.
    """
    feature_counts = (
        signatures.select(
            F.explode(F.array(*_ERROR_FEATURES)).alias("clue"), "payloads"
        )
        .groupBy("clue")
        .sum("payloads")
    )
    feature_pairs = F.array(
        *(
            F.expr(f"struct({a} AS a, {b} AS b)")
            for a in _ERROR_FEATURES
            for b in _ERROR_FEATURES
            if a != b
        )
    )
    pairs_df = signatures.select(F.inline(feature_pairs), "payloads").dropna()
    cooccurrences = pairs_df.groupBy("a", "b").agg(F.sum("payloads").alias("both"))
    for side in "ab":
        cooccurrences = join_summary(
            cooccurrences, feature_counts.toDF(side, f"all_{side}"), [side]
        )
    nearest_neighbour = F.max(
        F.struct(F.expr("both / sqrt(all_b)").alias("closeness"), "b")
    )["b"]
    return (
        cooccurrences.where("2 * both >= all_a")
        .groupBy("a")
        .agg(nearest_neighbour.alias("b"))
    )


def group_by_cause(failures: DataFrame) -> DataFrame:
    """Label each failure with its cluster's most frequent error pattern (``cause``) and size (``group_failures``)."""
    features_df = materialize(_with_error_features(failures))
    # Measure association over distinct payloads so that retries of one poison payload do not skew it.
    signatures = materialize(
        features_df.groupBy(*_ERROR_FEATURES).agg(
            F.count_distinct("payload_sha256").alias("payloads"),
            F.count("*").alias("failures"),
        )
    )
    primary_feature = F.coalesce("wording", "symptom")
    nodes = signatures.groupBy(primary_feature.alias("node")).agg(
        F.sum("failures").alias("failures")
    )
    nodes = nodes.join(
        connected_components(_link_nearest_neighbours(signatures)), "node", "left"
    )
    nodes = materialize(nodes.withColumn("component", F.coalesce("component", "node")))

    cluster_name = F.max(
        F.struct(
            F.col("node").startswith("wording").alias("is_wording"), "failures", "node"
        )
    )["node"]
    clusters = nodes.groupBy("component").agg(
        cluster_name.alias("name"), F.sum("failures").alias("group_failures")
    )
    causes = join_summary(nodes.drop("failures"), clusters, ["component"])
    return join_summary(
        features_df.withColumn("node", primary_feature), causes, ["node"]
    ).select(
        "failed_at",
        "payload_sha256",
        "error_message",
        F.xxhash64("name").alias("group_id"),
        F.regexp_replace("name", r"\A\w+: ", "").alias("cause"),
        F.regexp_replace("symptom", r"\A\w+: ", "").alias("payload_symptom"),
        "group_failures",
    )
