"""Tests for HTML extraction. The pages are handwritten, independently of the labeller's training layouts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadbay.llm import recurrent
from loadbay.llm.html_blocks import Page, describe
from loadbay.llm.html_extraction import extract_main_text, train_block_labeller
from loadbay.llm.page_layouts import SyntheticPageGenerator
from tests.llm.corpus import create_df, collect_sorted_by_id, generate_text

TITLE = generate_text(0, 6)
BODY = [
    f"{generate_text(seed, num_words)}."
    for seed, num_words in enumerate([60, 45, 4, 70], 1)
]
HTML_FRAGMENTS = {
    "head": f"<!DOCTYPE html><head><title>{TITLE} - Site</title><script>let end = '</p>';</script></head>",
    "title": TITLE,
    "first": "".join(f"<p>{text}</p>" for text in BODY[:2]),
    "rest": "".join(f"<p>{text}" for text in BODY[2:]),
    "divs": "".join(f"<div>{text}</div>" for text in BODY),
    "links": "".join(
        f"<li><a href=/{n}>{generate_text(n, 2)}</a>" for n in range(10, 15)
    ),
    **{
        name: f"{generate_text(name, num_words)}."
        for name, num_words in {
            "blurb": 25,
            "remark": 50,
            "reply": 30,
            "legal": 9,
        }.items()
    },
}
LAYOUTS = {
    "semantic": """{head}<header><h1><a href=/>Site</a></h1><nav><ul>{links}</ul></nav></header>
        <div id=cookieConsent>{blurb}<button>OK</button></div><main><article><header><h1>{title}</h1></header>{first}
        <aside>{blurb}</aside>{rest}<footer>{legal}</footer></article><section id=comments><h2>Replies</h2>
        <article><b>ann</b><p>{remark}</article><article><b>bo</b><p>{reply}</article></section></main>
        <aside><h3>About</h3><p>{blurb}</aside><footer>&copy; {legal}</footer>""",
    "named": """{head}<div class="wrap has-sidebar"><div class=top-menu><ul>{links}</ul></div><div class=post>
        <h1>{title}</h1><div class=entry-content>{first}<div class="inline-ad"><p>{blurb}</p></div>{rest}</div>
        <div class=comments><div class=comment><div class=content><p>{remark}</p></div></div></div></div>
        <div id=sidebar><p>{blurb}</p></div></div><div id=footer>{legal}</div>""",
    "nameless": """{head}<div class=x1><ul>{links}</ul></div><div class=x2>{blurb}</div><div class=x3><h1>{title}</h1>
        {first}{rest}</div><div class=x4><h3>2 replies</h3><div><a href=/u>ann</a><p>{remark}</p></div>
        <div><a href=/u>bo</a><p>{reply}</p></div></div><div class=x5>{legal}</div>""",
    "table": """{head}<table><tr><td colspan=2>{legal}<tr><td><ul>{links}</ul><td><h2>{title}</h2>{divs}
        <tr><td colspan=2>&copy; {legal}</table>""",
    "form": """{head}<form><div><ul>{links}</ul></div><div><h1>{title}</h1>{first}{rest}</p>
        <div style="display: none">{remark}</div></div><div><label>{legal}</label><input></div></form>""",
    "bare": "<h1>{title}</h1>{first}{rest}",
}


@pytest.fixture(scope="module")
def labeller(spark):
    pages = [(f"<p>{generate_text(seed, 100, 'bb')}.",) for seed in range(50)] + [
        (None,),
        ("",),
    ]
    return train_block_labeller(create_df(spark, pages, "html string"))


def run_extraction(spark, labeller, html_pages):
    pages_df = create_df(
        spark, enumerate(html_pages), "page_id bigint, html string"
    ).withColumn("text", F.lit("clash"))
    return [
        row.text
        for row in collect_sorted_by_id(
            extract_main_text(pages_df, labeller).drop("html")
        )
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(spark, labeller, layout):
    assert run_extraction(spark, labeller, [LAYOUTS[layout].format(**HTML_FRAGMENTS)])[
        0
    ].split("\n") == [TITLE, *BODY]


def test_generalises_to_held_out_layouts_in_another_language(labeller):
    generator = SyntheticPageGenerator(
        [f"{generate_text(seed, seed, 'cc')}." for seed in range(3, 100)], seed=99
    )
    pages = [
        page for page in (Page(generator.page()) for _ in range(300)) if page.blocks
    ]
    expected_labels = [block.label != "0" for page in pages for block in page.blocks]
    assert (
        np.mean(recurrent.predict(labeller, [*map(describe, pages)]) == expected_labels)
        > 0.98
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n\t<b>b</b>c &amp;&#x1FA81; &lt;p&gt;&nbsp;</p><p>", ["a bc &🪁 <p>"]),
        ("one<br>line<br> <br/>next<hr>last", ["one line", "next", "last"]),
        (
            "<style>p{}</style><!-- <p>no --><svg><title>no</title><p>no</svg>yes<![x[no]]>",
            ["yes"],
        ),
        ("</div></p>a<div>b<li>c<li>d</div>e 1 < 2", ["a", "b", "c", "d", "e 1 < 2"]),
    ],
)
def test_splits_pages_into_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [f"{generate_text(seed, 40)}." for seed in range(6000)]
    long_page = f"<nav><ul>{HTML_FRAGMENTS['links']}</ul></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>&copy;</footer>"
    empty_pages = [
        None,
        None,
        "",
        "<",
        "<div>" * 20_000,
        f"<nav><ul>{HTML_FRAGMENTS['links']}</ul></nav>",
        "<script>never closed",
    ]
    extracted_texts = run_extraction(
        spark, labeller, [*empty_pages, BODY[0], long_page, "<div><b>x" * 3000]
    )
    assert [text.strip("<") for text in extracted_texts[:-1]] == [""] * len(
        empty_pages
    ) + [BODY[0], "\n".join(paragraphs)]
    assert run_extraction(spark, labeller, []) == []


def test_training_on_empty_input_is_deterministic(spark):
    first, second = (
        train_block_labeller(
            create_df(spark, [], "html string"), composed_pages=9, steps=3
        )
        for _ in "12"
    )
    assert all(np.array_equal(first[name], second[name]) for name in first)


def generate_sequences(rng, lengths):
    bags = ((rng.integers(0, 5, 2 * length), np.full(length, 2)) for length in lengths)
    return [
        recurrent.FeatureSequence(rng.normal(size=(length, 3)), (bag,))
        for length, bag in zip(lengths, bags)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sequences = generate_sequences(rng, [3, 1, 5, 5])
    upstream_gradient = rng.normal(size=14)
    initial_weights = recurrent._init_weights(sequences[0], rng)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }
    for name, gradient in (
        recurrent._ForwardPass(weights, sequences).gradients(upstream_gradient).items()
    ):
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        plus, minus = (
            recurrent._ForwardPass(
                {**weights, name: weights[name] + sign * perturbation}, sequences
            )
            for sign in (1, -1)
        )
        assert (plus.logits - minus.logits) @ upstream_gradient / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_model_learns_bidirectional_context():
    rng = np.random.default_rng(1)
    sequences = generate_sequences(rng, rng.integers(4, 9, 2100))
    labels = [
        np.full(len(features), float(features[0, 0] + features[-1, 1] > 0))
        for features, _ in sequences
    ]
    weights = recurrent.fit(sequences[100:], labels[100:], steps=400, seed=0)
    assert (
        np.mean(
            recurrent.predict(weights, sequences[:100]) == np.concatenate(labels[:100])
        )
        > 0.9
    )
