import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadbay.functions.buffers import get_utf8_buffers
from loadbay.llm import chunking
from loadbay.llm.substring_dedup import _hash_chunks, remove_repeated_passages
from tests.llm.corpus import create_df, collect_sorted_by_id, generate_text, texts
from tests.support import assert_rows


def split_into_chunks(*values):
    data, offsets = get_utf8_buffers(pa.array(values, pa.string()))
    boundaries = chunking.find_chunk_boundaries(data, offsets, 48).tolist()
    return [data[start:end].tobytes() for start, end in zip(boundaries, boundaries[1:])]


def test_gear_hashes_match_reference_recurrence():
    data = random.Random(1).randbytes(500)
    state = 0
    expected = []
    for byte in data:
        expected.append(
            state := ((state << 2) + int(chunking._GEAR_TABLE[byte])) % 2**32
        )
    assert (
        chunking.compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected
    )


def test_chunks_are_stable_under_insertions_and_independent_of_adjacent_texts():
    text = generate_text(1, 20_000)
    chunks = split_into_chunks(text)
    assert b"".join(chunks) == text.encode() and max(map(len, chunks)) < 128
    assert (
        len(
            set(chunks)
            - set(
                split_into_chunks("shift " + text[:70_000] + "inserted" + text[70_000:])
            )
        )
        <= 10
    )
    other_texts = ["", "short", "a" * 500, generate_text(2, 30)]
    assert split_into_chunks(*other_texts, None, text) == [
        chunk for value in (*other_texts, text) for chunk in split_into_chunks(value)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_removes_only_later_occurrences_of_a_passage(spark, partitions):
    passages = [generate_text(-seed, 55) for seed in range(1, 41)]
    boilerplate = generate_text(-99, 15)
    parts = [
        (
            generate_text(seed, seed % 50),
            passages[seed % 40],
            generate_text(1000 + seed, 30, "bb"),
        )
        for seed in range(160)
    ]
    unique_texts = [
        f"{generate_text(seed, 200)}\n{boilerplate}" for seed in range(2000, 2050)
    ]
    values = [*map(" | ".join, parts), *unique_texts]
    rows = collect_sorted_by_id(
        remove_repeated_passages(texts(spark, values, partitions))
    )
    assert [row.text for row in rows[:40] + rows[160:]] == values[:40] + unique_texts
    for row, value, (prefix, passage, suffix) in zip(
        rows[40:], values[40:], parts[40:]
    ):
        ((start, length),) = row.removed_spans
        assert (row.text, row.removed_chars) == (
            value[:start] + value[start + length :],
            length,
        )
        assert (
            row.text.startswith(prefix[:-8])
            and row.text.endswith(suffix[8:])
            and length > len(passage) - 140
        )


def test_removes_repeats_within_a_document_at_word_or_character_boundaries(spark):
    unspaced = "".join(random.Random(3).choices("日本語の文章🪁é", k=300))
    values = [f"{generate_text(5, 100)}\n" * 5000, "la " * 50_000, unspaced * 3]
    deduped_passages, deduped_words, deduped_unspaced = (
        row.text
        for row in collect_sorted_by_id(remove_repeated_passages(texts(spark, values)))
    )
    assert (
        deduped_passages.startswith(generate_text(5, 100))
        and len(deduped_passages) < len(generate_text(5, 100)) + 150
    )
    assert set(deduped_words.split()) == {"la"} and len(deduped_words) < 200
    assert deduped_unspaced.startswith(unspaced) and len(deduped_unspaced) < 360


@pytest.mark.parametrize("letters", [(1, 1), (2, 4)])
def test_removes_entire_duplicate_passage_of_51_short_words(spark, letters):
    rng = random.Random(4)

    def generate_words(count, length_range):
        return " ".join(
            "".join(rng.choices(string.ascii_letters, k=rng.randint(*length_range)))
            for _ in range(count)
        )

    passages = [generate_words(51, letters) for _ in range(100)] + [
        generate_words(50, (1, 2)) for _ in range(20)
    ]
    copies = [
        separator + passage + separator for separator in "\n " for passage in passages
    ]
    values = [f"{doc_id}<{copy}>{doc_id}" for doc_id, copy in enumerate(copies)]
    rows = collect_sorted_by_id(remove_repeated_passages(texts(spark, values)))
    assert [row.text for row in rows[:120] + rows[220:]] == values[:120] + values[220:]
    for row, passage in zip(rows[120:220], passages):
        assert (row.text, row.removed_spans) == (
            f"{row.doc_id}<  >{row.doc_id}",
            [(5, len(passage))],
        )


def test_removed_spans_match_repeated_word_windows(spark):
    rng = random.Random(5)
    word_lists = [
        generate_text(9, 150, "cc").split(),
        ["a"] * 70,
        ["to", "be", "or"] * 25,
    ]
    values, expected, seen = [], [], set()
    for _ in range(300):
        segments = (
            word_list[rng.randrange(40) :][: rng.randrange(90)]
            for word_list in rng.choices(word_lists, k=3)
        )
        words = [word for segment in segments for word in segment]
        values.append(
            "".join(
                word + rng.choice([" ", " ", "\n\n", "\xa0", "\u3000"])
                for word in words
            )
        )
        word_spans = [match.span() for match in re.finditer(r"\S+", values[-1])]
        removed_offsets = set()
        for i in range(len(words) - 50):
            if (passage := tuple(words[i : i + 51])) in seen:
                removed_offsets.update(range(word_spans[i][0], word_spans[i + 50][1]))
            seen.add(passage)
        expected.append(removed_offsets)
    # No run of chunks reaches min_bytes, so only word-window deduplication applies.
    rows = collect_sorted_by_id(
        remove_repeated_passages(texts(spark, values, 7), min_bytes=10**6)
    )
    assert [
        {i for start, length in row.removed_spans for i in range(start, start + length)}
        for row in rows
    ] == expected


def test_hot_passage_chunks_are_emitted_once_per_batch():
    columns = {
        "doc": range(300),
        "content": [0] * 300,
        "text": [generate_text(6, 100)] * 300,
    }
    first_occurrences, duplicates = _hash_chunks(pa.record_batch(columns), 48)
    assert (len(first_occurrences), len(duplicates)) == (
        len(split_into_chunks(generate_text(6, 100))),
        299,
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    first = generate_text(7, 100)
    second = generate_text(8, 100)
    rows = [
        (1, first),
        (1, first),
        (1, second),
        (None, first),
        (2, second),
        (3, None),
        (4, ""),
        (None, None),
    ]
    docs_df = create_df(spark, rows, "doc_id bigint, text string", 8)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["doc", "content", "span", "removed_chars"], F.lit("clash"))
    )
    expected = [(*row, 0) for row in rows[:3] + rows[5:]] + [
        (None, "", len(first)),
        (2, "", len(second)),
    ]
    assert_rows(
        remove_repeated_passages(docs_df).select("doc_id", "text", "removed_chars"),
        expected,
    )
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []
