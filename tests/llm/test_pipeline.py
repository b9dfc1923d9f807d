import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadbay.llm.plans import load_piece_codec
from tests.llm.corpus import create_df, generate_text
from tests.support import assert_rows, group_by

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Synthetic email address for testing.
ADDRESS = "jo.doe@example.com"


def test_pipeline_applies_all_stages(spark, tmp_path):
    labels = enumerate(["aa", "bb"] * 45)
    rows = [
        (n, generate_text(n, 60, language), language, "big" if n > 9 else "small", 0)
        for n, language in labels
    ]
    near_duplicate_text = rows[0][1].upper()
    numeric_text = "12 345"
    unknown_language_text = generate_text(103, 60, "cc")
    extra_texts = [
        near_duplicate_text,
        numeric_text,
        f"{generate_text(102, 59, 'bb')} {ADDRESS}",
        unknown_language_text,
    ]
    rows += [(n, text, None, "small", 0) for n, text in enumerate(extra_texts, 100)]
    create_df(spark, rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")

    result = (
        load_piece_codec(spark)
        .decode(corpus_pipeline.run(spark, str(tmp_path)))
        .collect()
    )
    rows_by_doc_id = group_by(result, lambda row: row.doc_id)
    assert all(row.parity and row.round_trip for row in result)
    assert {
        doc_id: len(doc_rows)
        for doc_id, doc_rows in rows_by_doc_id.items()
        if doc_rows[0].source == "small"
    } == dict.fromkeys([*range(10), 102], 3)
    assert sum(row.source == "big" for row in result) == 91 - 33
    assert all(row.text == rows[row.doc_id][1] for row in result if row.doc_id < 100)
    pii_row = rows_by_doc_id[102][0]
    assert (pii_row.lang, pii_row.n_chars) == (
        "bb",
        len(pii_row.text),
    ) and "@" in pii_row.text
    assert ADDRESS not in pii_row.text


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_append_stage(name, suffix):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.withColumn("text", F.concat("text", suffix))

        return name, stage

    def run_pipeline(second_suffix):
        stages = [
            make_append_stage("first", F.lit("1")),
            make_append_stage("second", second_suffix),
            make_append_stage("third", F.lit("3")),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/workspace"
        ).select("doc_id", "text")

    create_df(
        spark, [(1, "a", "aa", "web", 1), (2, "b", "aa", "web", 1)], COLUMNS
    ).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="stopped while writing"):
        run_pipeline(
            F.when(F.col("doc_id") == 1, "?").otherwise(
                F.raise_error(F.lit("stopped while writing"))
            )
        )
    for _ in range(2):
        assert_rows(run_pipeline(F.lit("2")), [(1, "a123"), (2, "b123")])
        assert started_stages == ["first", "second", "second", "third"]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_known_languages, [1, 1, None, 4]),
        (corpus_pipeline.keep_one_of_near_duplicates, [1, None, 2, 4]),
        (corpus_pipeline.replace_personal_data, [1, 1, None, 2, 3, 4, None]),
        (corpus_pipeline.mix_sources, [1, 1, None, 2, 3, 4, None]),
        (corpus_pipeline.tokenize, [1, 1, None, 2, 3, 4, None]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, stage, kept):
    rows = [(1, generate_text(1, 50), "aa", None, 1)] * 2 + [
        (None, generate_text(2, 50), None, None, None),
        (2, "", "aa", None, 0),
    ]
    rows += [
        (3, None, "aa", None, 0),
        (4, generate_text(3, 200_000), "aa", None, 0),
        (None,) * 5,
    ]
    conflicting_columns = dict.fromkeys(
        ["score", "size", "copies", "fingerprint", "pii_spans", "token_ids"],
        F.lit("clash"),
    )
    docs_df = create_df(spark, rows, COLUMNS).withColumns(conflicting_columns)
    result_df = stage(spark, docs_df, "unused")
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs_df.dtypes[:5]
    assert_rows(result_df.select("doc_id"), zip(kept))
    assert stage(spark, docs_df.limit(0), "unused").collect() == []
