from collections import Counter

import pytest
import regex

from loadbay.plans import words as plans
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def counts(tables):
    return Counter(
        word
        for document in tables.documents
        for word in regex.findall(r"\p{L}+", document.text or "")
    )


def test_word_count(run, counts):
    assert_rows(run(plans.word_count), counts.items())


def test_approx_frequent_words(run, counts):
    result = collect_rows(run(plans.approx_frequent_words))
    total = counts.total()
    assert {row.word for row in result} >= {
        word for word, count in counts.items() if count >= total / 1000
    }
    for row in result:
        assert row.total_words == total
        assert counts[row.word] >= total / 2000
        assert abs(row.estimate - counts[row.word]) <= total / 2000
