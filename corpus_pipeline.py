"""Turn raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the columns of ``documents``; other columns are dropped. ``run`` checkpoints each stage's output as Parquet in
shared storage, so losing an executor recomputes at most part of one stage and an interrupted run can be resumed.
Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from loadbay.llm.mixing import CorpusMixer, assign_round_robin_weights, expand_epochs
from loadbay.llm.pii import pseudonymize
from loadbay.llm.plans import (
    SOURCE_WEIGHTS,
    load_piece_codec,
    get_pseudonym_key,
    with_size_and_quality,
)
from loadbay.llm.simhash import drop_near_duplicates
from loadbay.operators.frames import spread
from loadbay.session import (
    build_session,
    materialize,
    new_workspace_path,
    generate_unique_name,
)
from loadbay.storage import Location

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one known language, and set ``lang`` to the predicted language.

    The model is trained on the labelled documents; a null ``lang`` only excludes a document from training. Null texts
    and texts without letters are dropped. If no document is labelled, all remaining rows pass through unchanged.
    """
    docs = spread(docs.select(DOCUMENT_COLUMNS))
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    filtered_df = identify_languages(docs, model).where(is_known_language)
    return filtered_df.withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping exactly one row per group: the one with the lowest id (nulls last)."""
    return drop_near_duplicates(
        spread(docs.select(DOCUMENT_COLUMNS)), shingle_words=4, max_distance=4
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII. No rows are dropped, and rows without PII, including null texts, are unchanged."""
    pseudonymized_df = pseudonymize(
        docs.select(DOCUMENT_COLUMNS), get_pseudonym_key(spark)
    )
    n_chars = F.when(F.size("pii_spans") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents into a weighted mix with the same total word count. Each row appears zero to three times.

    Sources get weights 1, 2, 3 round-robin, with the null source last. A null text counts as zero words.
    """
    docs = with_size_and_quality(docs.select(DOCUMENT_COLUMNS))
    mixer = CorpusMixer()
    metrics_df = materialize(docs.select("doc_id", "source", "size", "quality"))
    plan = mixer.plan(
        metrics_df, assign_round_robin_weights(metrics_df, SOURCE_WEIGHTS)
    )
    return expand_epochs(mixer.assign(docs, plan)).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its verified token ids: null for null text, an empty array for empty text."""
    return (
        load_piece_codec(spark)
        .encode(spread(docs.select(DOCUMENT_COLUMNS)))
        .drop("text")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("pii", replace_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``.

    Results are stored in ``workspace``, by default a new folder under ``spark.checkpoint.dir``. Pass the workspace of
    an earlier run with the same documents and settings to resume after its last completed stage. Each stage attempt
    writes to its own folder, which is committed only once its ``.finished`` marker exists.
    """
    workspace_dir = Location(spark, workspace or new_workspace_path(spark, "corpus"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        if markers := workspace_dir.names(f"{name}-*.finished"):
            docs = spark.read.parquet(
                (workspace_dir / markers[0].removesuffix(".finished")).path
            )
            continue
        attempt_dir = workspace_dir / generate_unique_name(name)
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(attempt_dir.path)
        (workspace_dir / f"{attempt_dir.name}.finished").write_text("")
        docs = spark.read.schema(result_df.schema).parquet(attempt_dir.path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenized documents")
    parser.add_argument(
        "--workspace",
        help="a shared folder for the stages' results; name it again to resume",
    )
    args = parser.parse_args()
    run(build_session(), args.folder, args.workspace).write.parquet(args.output)


if __name__ == "__main__":
    main()
