"""Extract the main text of web pages with a recurrent block labeller (after Leonhardt, Anand and Khosla, WWW 2020).

A bidirectional LSTM reads the tag paths and hashed words of a page's leaf blocks in order, so each block is classified
with the whole page as context. It is trained once on a bounded sample and then labels all pages in Spark tasks,
without a shuffle.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm import recurrent
from loadbay.llm.batches import with_arrow_columns
from loadbay.llm.html_blocks import TextBlock, Page, describe
from loadbay.llm.page_layouts import SyntheticPageGenerator

_FALLBACK_PROSE = "This sentence stands in for the prose of a corpus that has none, so that layouts can still be learnt."


def _sample_pages(
    pages_df: DataFrame, html_col: str, sample_size: int, max_chars: int, seed: int
) -> list[str]:
    """Sample up to ``sample_size`` distinct pages by hash, independently of partitioning and row order."""
    fraction = min(1.0, 2 * sample_size / max(pages_df.count(), 1))
    html = F.col(html_col).cast("string")
    sample_df = pages_df.select(
        html.alias("html"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), html), 11).alias("draw"),
    )
    sample_df = sample_df.where(
        (F.col("draw") <= fraction * 2**53) & (F.length("html") <= max_chars)
    )
    return [row.html for row in sample_df.distinct().sort("draw").take(sample_size)]


def _infer_weak_labels(page: Page) -> np.ndarray:
    """Infer block labels from the page's markup where it is unambiguous, and return NaN for the other blocks."""

    def is_article_block(block: TextBlock) -> bool:
        element = block.element
        return (
            element.tag in ("p", "h1", "h2")
            and element.parent.tag == "article"
            and not element.furniture
        )

    article_starts = {
        block.element.parent.first for block in page.blocks if is_article_block(block)
    }
    labels = np.full(len(page.blocks), np.nan)
    for index, block in enumerate(page.blocks):
        boilerplate = block.element.furniture
        if block.label in ("0", "1"):
            labels[index] = int(block.label)
        elif (
            len(article_starts) == 1
            and is_article_block(block)
            and 2 * block.link_chars < len(block.text)
        ):
            labels[index] = 1
        elif len(article_starts) == 1 and boilerplate and block.element.tag != "h1":
            labels[index] = (
                np.nan
                if boilerplate.first <= min(article_starts) < boilerplate.stop
                else 0
            )
    return labels


def _generate_synthetic_examples(
    spark: SparkSession, paragraphs: list[str], num_pages: int, seed: int
) -> Iterator[tuple[recurrent.FeatureSequence, np.ndarray]]:
    """Generate features and labels for ``num_pages`` synthetic pages on executors. Each example is a few kilobytes."""
    paragraphs_bc = spark.sparkContext.broadcast(paragraphs)

    def generate_example(page_id: int) -> bytes | None:
        if not (
            page := Page(
                SyntheticPageGenerator(
                    paragraphs_bc.value, seed * num_pages + page_id
                ).page()
            )
        ).blocks:
            return None
        return pickle.dumps(
            (
                *describe(page),
                np.array([block.label != "0" for block in page.blocks], float),
            )
        )

    @F.arrow_udf("binary")
    def generate_examples(page_ids: pa.Array) -> pa.Array:
        return pa.array(map(generate_example, page_ids.to_pylist()), pa.binary())

    for serialized in (
        spark.range(num_pages).select(generate_examples("id")).toArrow()[0].drop_null()
    ):
        numeric_features, token_bags, labels = pickle.loads(serialized.as_py())
        yield recurrent.FeatureSequence(numeric_features, token_bags), labels


def train_block_labeller(
    pages_df: DataFrame,
    html_col: str = "html",
    sample_size: int = 200,
    max_page_chars: int = 200_000,
    composed_pages: int = 6000,
    steps: int = 900,
    seed: int = 0,
) -> recurrent.Weights:
    """Train the block labeller without manual labels. The weights take about half a megabyte.

    Training uses at most ``sample_size`` pages of up to ``max_page_chars`` characters. Their blocks are labelled
    where semantic markup is unambiguous, or where the attribute ``data-main-text`` is "1" or "0". Their text is also
    used to generate ``composed_pages`` synthetic pages with random layouts and known labels. Null pages are skipped,
    and an empty input trains on synthetic layouts only. Training is deterministic for the same pages and ``seed``.
    """
    raw_pages = _sample_pages(pages_df, html_col, sample_size, max_page_chars, seed)
    sample = [page for page in map(Page, raw_pages) if page.blocks]
    plain_texts = (
        block.text for page in sample for block in page.blocks if not block.link_chars
    )
    paragraphs = [text for text in plain_texts if " " in text and "©" not in text]
    synthetic = _generate_synthetic_examples(
        pages_df.sparkSession, [*paragraphs, _FALLBACK_PROSE], composed_pages, seed
    )
    sequences, labels = zip(
        *((describe(page), _infer_weak_labels(page)) for page in sample), *synthetic
    )
    return recurrent.fit(sequences, labels, steps, seed)


def extract_main_text(
    pages_df: DataFrame,
    labeller: recurrent.Weights,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add each page's main text as ``output_col``, plus ``n_blocks`` and ``n_kept``, replacing them if they exist.

    Character references are decoded, whitespace within a block is collapsed to one space, and the retained blocks are
    joined with newlines in document order. One ``<br>`` becomes a space and two end a block. Scripts, styles and HTML
    comments are always excluded. A null or empty page, or one without main text, yields an empty string; malformed
    markup is parsed on a best-effort basis. Rows are processed independently, so duplicates are preserved.
    """
    weights_bc = pages_df.sparkSession.sparkContext.broadcast(labeller)

    def extract_batch(raw_pages: pa.Array) -> list[pa.Array]:
        pages = [
            Page((raw_page or b"").decode("utf-8-sig", "replace"))
            for raw_page in raw_pages.to_pylist()
        ]
        labels = iter(
            recurrent.predict(
                weights_bc.value, [describe(page) for page in pages if page.blocks]
            ).tolist()
        )
        main_blocks = [
            [block.text for block in page.blocks if next(labels)] for page in pages
        ]
        columns = (
            [*map("\n".join, main_blocks)],
            [len(page.blocks) for page in pages],
            [*map(len, main_blocks)],
        )
        return [*map(pa.array, columns)]

    output_fields = {
        output_col: pa.string(),
        "n_blocks": pa.int64(),
        "n_kept": pa.int64(),
    }
    return with_arrow_columns(
        pages_df, [F.col(html_col).cast("binary")], extract_batch, output_fields
    )
