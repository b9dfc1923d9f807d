import pytest
from pyspark.sql import functions as F

from loadbay.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    create_df,
    collect_sorted_by_id,
    find_plan_nodes,
    generate_text,
    texts,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 80, language), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    rows += [(generate_text(seed, 80), "aa") for seed in range(20, 400)] + [
        (None, "xx"),
        ("123", "yy"),
        ("words", None),
    ]
    return train_language_model(create_df(spark, rows, "text string, lang string"))


def test_identifies_unseen_short_texts_despite_class_imbalance(spark, model):
    expected_languages = [language for language in SYLLABLES for _ in range(100)]
    samples = [
        generate_text(1000 + seed, 3, language).upper()
        for seed, language in enumerate(expected_languages)
    ]
    assert model.languages == list(SYLLABLES)
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(
            identify_languages(texts(spark, samples), model)
        )
    ] == expected_languages


def test_reports_languages_and_proportions_for_multilingual_texts(spark, model):
    mixes = [
        {"bb": 1000},
        {"aa": 700, "bb": 300},
        {"cc": 500, "bb": 300, "aa": 200},
        {"bb": 970, "cc": 30},
    ]
    samples = [
        "\n".join(
            generate_text(2000, num_words, language)
            for language, num_words in mix.items()
        )
        for mix in mixes
    ]
    for row, mix in zip(
        collect_sorted_by_id(identify_languages(texts(spark, samples), model)), mixes
    ):
        assert (row.lang_pred, row.languages) == (next(iter(mix)), list(mix))
        assert row.proportions == pytest.approx(
            [num_words / 1000 for num_words in mix.values()], abs=0.05
        )
        assert row.score == pytest.approx(row.proportions[0], abs=0.001)
    assert identify_languages(
        texts(spark, samples[3:]), model, penalty=100
    ).first().languages == ["bb"]


def test_does_not_truncate_long_texts(spark, model):
    text = generate_text(1, 2000, "aa") * 150 + generate_text(2, 2000, "bb") * 350
    (row,) = identify_languages(texts(spark, [text]), model).drop("text").collect()
    assert (row.languages, row.proportions) == (
        ["bb", "aa"],
        pytest.approx([0.7, 0.3], abs=0.03),
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = texts(
        spark,
        [None, "", "12 !? €🪁", "日本語"] + [generate_text(3, 500_000 // 7, "bb")] * 6,
        partitions=1,
    )
    predictions_df = identify_languages(
        docs_df.withColumn("score", F.lit("clash")), model
    )
    rows = [
        (row.lang_pred, row.score, row.languages)
        for row in collect_sorted_by_id(predictions_df.drop("text"))
    ]
    unseen_script_prediction, score, _ = rows.pop(3)
    assert unseen_script_prediction in SYLLABLES and score < 0.1
    assert rows == [("und", 0, [])] * 3 + [("bb", 1, ["bb"])] * 6
    assert (
        len(find_plan_nodes(predictions_df.where("score > 0.5"), "ArrowEvalPython"))
        == 1
    )
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_training_accepts_empty_input_and_enforces_max_languages(spark):
    docs_df = texts(spark, ["some words", "others"])
    empty_model = train_language_model(docs_df.limit(0), label="doc_id")
    assert (
        identify_languages(docs_df, empty_model).select("lang_pred", "score").collect()
        == [("und", 0)] * 2
    )
    with pytest.raises(ValueError, match="more than 1 distinct"):
        train_language_model(docs_df, label="doc_id", max_languages=1)
