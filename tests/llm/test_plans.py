"""Test the LLM plans on full snapshot tables against SQL or plain Python reference implementations."""

import html
import os
import re
import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loadbay.llm import plans
from loadbay.llm.pii import depseudonymize
from tests.llm.test_simhash import cluster_by_hamming_distance, simhash
from tests.support import SnapshotTables, assert_rows, group_by, collect_rows


@pytest.fixture(scope="module")
def given(request):
    return SnapshotTables(
        Path(
            os.environ["TEST_DATA_DIR"],
            request.config.getoption("--snapshot", None) or "sf0.01",
        )
    )


@pytest.fixture(scope="module")
def documents(given):
    return {document.doc_id: document for document in given.documents}


@pytest.fixture
def result(spark, given):
    return lambda plan: sorted(collect_rows(plan(spark, str(given.folder))))


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.exact_top_k, plans.EXACT_TOP_K_SQL),
        (plans.nearest_embeddings, plans.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["inner product", "distance"],
)
def test_vector_searches_have_full_recall(result, given, plan, sql):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW embeddings AS FROM '{given.folder}/embeddings.parquet'")
        assert_rows(result(plan), conn.sql(sql).fetchall(), digits=12)


def test_sentencepiece_tokens(result, documents):
    reference = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    ids_by_doc = {
        doc_id: None if doc.text is None else reference.encode(doc.text)
        for doc_id, doc in documents.items()
    }
    assert_rows(
        result(plans.sentencepiece_tokens),
        [
            (doc_id, ids, len(ids or []), True, True)
            for doc_id, ids in ids_by_doc.items()
        ],
    )


def test_source_mixture(result, documents):
    rows = result(plans.source_mixture)
    word_counts = [
        (doc_id, len((document.text or "").encode().split()))
        for doc_id, document in documents.items()
    ]
    assert [row[:2] for row in rows] == sorted(word_counts)
    sources = group_by(rows, lambda row: row.source)
    weights = {
        name: index % 3 + 1
        for index, name in enumerate(
            sorted(sources, key=lambda name: (name is None, name))
        )
    }
    caps = {
        name: 3 * sum(row.size for row in source_rows)
        for name, source_rows in sources.items()
    }
    capped = set()
    for _ in sources:
        budget_per_weight = (sum(caps.values()) / 3 - sum(map(caps.get, capped))) / sum(
            map(weights.get, weights.keys() - capped)
        )
        capped |= {
            name for name in sources if budget_per_weight * weights[name] > caps[name]
        }
    for name, source_rows in sources.items():
        target = min(caps[name], budget_per_weight * weights[name])
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_language_mixtures(result, documents):
    rows = result(plans.language_mixtures)
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(documents)
    ]
    held_out = [(row, documents[row.doc_id]) for row in rows if row.held_out]
    correct = [
        row.lang_pred == document.lang
        for row, document in held_out
        if document.text and document.lang
    ]
    assert sum(correct) >= 0.98 * len(correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_simhash_groups(result, documents):
    fingerprints = {
        doc_id: simhash(document.text) for doc_id, document in documents.items()
    }
    groups = cluster_by_hamming_distance(fingerprints.values(), 4)
    ids_by_fingerprint = group_by(fingerprints, fingerprints.get)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(min(ids_by_fingerprint[v]) for v in groups[value]),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(result(plans.simhash_groups), expected)


def test_pii_pseudonyms(spark, given, documents):
    pseudonymized_df = plans.pii_pseudonyms(spark, str(given.folder))
    for row in collect_rows(pseudonymized_df):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+",
            documents[row.doc_id].text or "",
        )
        assert row.n_pii >= len(pii_values) and not any(
            value in row.text for value in pii_values
        )
    restored_df = depseudonymize(
        pseudonymized_df, plans.get_pseudonym_key(spark)
    ).select("doc_id", "text")
    assert_rows(restored_df, [document[:2] for document in documents.values()])


def test_substring_dedup(result, documents):
    rows, seen_text, doc_id_by_passage = result(plans.substring_dedup), "", {}
    assert [row.doc_id for row in rows] == sorted(documents)
    for row in rows:
        text, words = documents[row.doc_id].text or "", (row.text or "").split()
        assert len(row.text or "") == len(text) - row.removed_chars
        for start, length in map(dict.values, row.removed_spans):
            assert all(
                text[i : i + 8] in seen_text + text[: i + 7]
                for i in range(start, start + length - 8, 400)
            )
        seen_text += text
        for passage in (" ".join(words[i : i + 60]) for i in range(len(words) - 59)):
            assert (
                doc_id_by_passage.setdefault(passage, row.doc_id) == row.doc_id
                or len(passage) < 300
            )


def test_html_main_text(result, given):
    expected = []
    for page in given.pages:
        article = "".join(re.findall("(?s)<article>(.*)</article>", page.html or ""))
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        expected.append(
            (page.page_id, page.url, text := "\n".join(filter(None, blocks)), len(text))
        )
    assert_rows([row[:4] for row in result(plans.html_main_text)], expected)


@pytest.mark.parametrize(
    ("plan", "table", "rows"),
    [
        (plans.sentencepiece_tokens, "documents", 6),
        (plans.source_mixture, "documents", 6),
        (plans.language_mixtures, "documents", 6),
        (plans.simhash_groups, "documents", 6),
        (plans.pii_pseudonyms, "documents", 6),
        (plans.substring_dedup, "documents", 6),
        (plans.html_main_text, "pages", 6),
        (plans.exact_top_k, "embeddings", 1),
        (plans.nearest_embeddings, "embeddings", 1),
    ],
)
def test_plans_handle_edge_cases_and_empty_tables(
    spark, given, tmp_path, plan, table, rows
):
    sample_df = spark.read.parquet(f"{given.folder}/{table}.parquet")
    sample_df = sample_df.where(F.col(sample_df.columns[0]) < 2)
    # Append a synthetic suffix that is not valid UTF-8.
    malformed_columns = {
        name: F.concat(name, F.lit(b" 1\xff\xc3").cast("string"))
        for name in {"text", "html"} & {*sample_df.columns}
    }
    edge_case_df = sample_df.withColumns(malformed_columns).union(
        spark.range(1).select(*(F.lit(None) for _ in sample_df.columns))
    )
    conflicting_columns = dict.fromkeys(
        ["size", "score", "rank", "held_out", "taken", "n_pii", "n_blocks", "a.b"],
        F.lit("clash"),
    )
    for name, df, expected in (
        ("odd", edge_case_df.union(edge_case_df), rows),
        ("empty", edge_case_df.limit(0), 0),
    ):
        df.withColumns(conflicting_columns).write.parquet(
            f"{tmp_path}/{name}/{table}.parquet"
        )
        assert len(plan(spark, f"{tmp_path}/{name}").collect()) == expected
