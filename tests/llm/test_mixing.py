import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadbay.llm import lookups
from loadbay.llm.mixing import (
    CorpusMixer,
    assign_round_robin_weights,
    expand_epochs,
    prose_ratio,
    word_count,
)
from tests.llm.corpus import create_df, collect_sorted_by_id, find_plan_nodes, texts
from tests.support import assert_rows, group_by

COLUMNS = "doc_id bigint, source string, size bigint, quality double"


def run_mixer(spark, rows, weights, mixer=CorpusMixer(), budget=None, partitions=3):
    docs_df = create_df(spark, rows, COLUMNS, partitions)
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            ["key", "known", "target", "epochs", "epoch", "copies"], F.lit("clash")
        )
    )
    return mixer.assign(
        docs_df,
        mixer.plan(
            docs_df,
            create_df(spark, weights.items(), "source string, weight double"),
            budget,
        ),
    )


def test_selection_matches_per_source_sort_and_prefix_sum(spark, monkeypatch):
    rng = random.Random(1)
    weights = {"hot": 1, "b": 2, "tiny": 3, None: 2}
    sources = rng.choices(list(weights), (70, 15, 1, 14), k=3000)
    rows = [
        (doc_id, source, rng.randrange(300), rng.random())
        for doc_id, source in enumerate(sources)
    ]
    mixed_df = run_mixer(spark, rows, weights).withColumn("key", CorpusMixer()._key())
    assert not find_plan_nodes(mixed_df, "EvalPython|InPandas|MapInArrow")
    docs_by_source = group_by(mixed_df.collect(), lambda row: row.source)

    sizes = {
        source: sum(row.size for row in docs) for source, docs in docs_by_source.items()
    }
    budget_per_weight = (sum(sizes.values()) - 3 * sizes["tiny"]) / 5
    for source, docs in docs_by_source.items():
        target = (
            3 * sizes["tiny"]
            if source == "tiny"
            else budget_per_weight * weights[source]
        )
        epochs, remainder = divmod(target, sizes[source])
        for row in sorted(docs, key=lambda row: row.key):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.size == 0 or row.copies == epochs + (2 * remainder >= row.size)
            remainder -= row.size

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    rerun_df = run_mixer(spark, rows[::-1], weights, partitions=5).select(
        "doc_id", "copies"
    )
    assert_rows(
        rerun_df,
        [(row.doc_id, row.copies) for docs in docs_by_source.values() for row in docs],
    )


def test_sampling_favours_higher_quality_documents(spark):
    rows = [(doc_id, "web", 1, [1.0, 4.0][doc_id % 2]) for doc_id in range(8000)]
    counts_by_quality = Counter(
        row.quality
        for row in expand_epochs(
            run_mixer(spark, rows, {"web": 1}, budget=800)
        ).collect()
    )
    assert (
        counts_by_quality.total() == 800
        and 3 < counts_by_quality[4.0] / counts_by_quality[1.0] < 5
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "full", 5, 1.0),
        (1, "full", 5, 1.0),
        (None, "full", None, None),
        (2, "unweighted", 7, 1.0),
    ]
    rows += [
        (3, "wordless", -1, math.nan),
        (4, "half", 10, 1.0),
        (5, "half", 5, 0.0),
        (6, "half", 5, None),
    ]
    weights = {
        "full": 1000,
        "half": 1,
        "wordless": 1,
        "absent": 5,
        "unweighted": math.nan,
    }
    mixed_df = run_mixer(spark, rows, weights, CorpusMixer(max_epochs=2), budget=30)
    expected = [
        (1, 20, 2),
        (1, 20, 2),
        (None, 20, 2),
        (2, 0, 0),
        (3, 0, 0),
        (4, 10, 1),
        (5, 10, 0),
        (6, 10, 0),
    ]
    assert_rows(mixed_df.select("doc_id", "target", "copies"), expected)
    assert_rows(
        expand_epochs(mixed_df).where("doc_id > 0").select("doc_id", "epoch"),
        [(1, 0), (1, 1)] * 2 + [(4, 0)],
    )


def test_handles_budget_above_epoch_caps_and_empty_input(spark):
    assert run_mixer(spark, [(1, "a", 4, 1.0)], {"a": 1}, budget=1e9).select(
        "target", "copies"
    ).collect() == [(12, 3)]
    assert run_mixer(spark, [], {}).collect() == []


def test_assigns_source_weights_in_code_point_order(spark):
    sources = ["B", "a", "a1", "é", "￿", "🪁", None]
    docs_df = create_df(
        spark, [(source,) for source in sources[::-1] * 2], "source string"
    )
    assert_rows(
        assign_round_robin_weights(docs_df, [1, 2, 3]), zip(sources, [1, 2, 3] * 3)
    )


def test_computes_word_count_and_prose_ratio(spark):
    docs_df = texts(
        spark, [None, "", " \t\x0b\f\r\n", "a b c", "ab!!", "long " * 500_000]
    )
    metrics = collect_sorted_by_id(
        docs_df.select("doc_id", word_count(docs_df.text), prose_ratio(docs_df.text))
    )
    assert [row[1:] for row in metrics] == [
        (0, None),
        (0, None),
        (0, 1),
        (2, 0.8),
        (1, 0.5),
        (500_000, 1),
    ]
