"""Query plans that apply the LLM operators to the tables in a snapshot folder. Each plan takes ``(spark, folder)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html).
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.exact_search import fixed_point, top_inner_products
from loadbay.llm.html_extraction import extract_main_text, train_block_labeller
from loadbay.llm.language_id import identify_languages, train_language_model
from loadbay.llm.mixing import (
    CorpusMixer,
    assign_round_robin_weights,
    prose_ratio,
    word_count,
)
from loadbay.llm.neighbours import nearest_neighbours
from loadbay.llm.pii import pseudonymize
from loadbay.llm.simhash import find_near_duplicate_groups
from loadbay.llm.substring_dedup import remove_repeated_passages
from loadbay.llm.tokenization import PieceCodec
from loadbay.operators.frames import spread
from loadbay.session import materialize

PIECE_MODEL_SETTING = "spark.loadbay.pieceModel"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.loadbay.pseudonym.secret"
SOURCE_WEIGHTS = [1, 2, 3]

_INSECURE_DEFAULT_KEY = "a public key that protects nothing"

# Brute-force DuckDB reference queries for cross-checking the two vector searches on small tables.
EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS fixed FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.fixed, c.fixed)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS exact FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.exact, c.exact) AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def load_piece_codec(spark: SparkSession) -> PieceCodec:
    """The model file that ``spark.loadbay.pieceModel`` names, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    path = spark.conf.get(PIECE_MODEL_SETTING, None) or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    return PieceCodec.from_file(spark, path)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key set in ``spark.loadbay.pseudonym.secret``. The default is public and only suitable for testing."""
    if not (key := spark.conf.get(PSEUDONYM_KEY_SETTING, None)):
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add the ``size`` (word count) and ``quality`` (prose ratio) columns used for corpus mixing."""
    return docs.withColumns(
        {"size": word_count(F.col("text")), "quality": prose_ratio(F.col("text"))}
    )


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(_read_table(spark, folder, "documents"))


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids, and whether they match the reference library and round-trip to the text."""
    return (
        load_piece_codec(spark)
        .encode(_read_documents(spark, folder).select("doc_id", "text"))
        .drop("text")
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, in fixed point with 8 fractional bits."""
    vectors = _read_table(spark, folder, "embeddings").withColumn(
        "embedding", fixed_point(F.col("embedding"), 256)
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    docs = with_size_and_quality(_read_table(spark, folder, "documents"))
    docs = materialize(docs.select("doc_id", "source", "size", "quality"))
    mixer = CorpusMixer()
    assigned = mixer.assign(
        docs, mixer.plan(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages. The quarter of documents marked ``held_out`` is excluded from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = _read_documents(spark, folder).withColumn("held_out", held_out)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pii_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its PII pseudonymized, along with the replacement spans and their count."""
    docs = pseudonymize(
        _read_documents(spark, folder).select("doc_id", "text"),
        get_pseudonym_key(spark),
    )
    return docs.withColumn("n_pii", F.size("pii_spans").cast("bigint"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    return remove_repeated_passages(
        _read_documents(spark, folder).select("doc_id", "text")
    )


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, dropping menus, ads, comments and other boilerplate."""
    pages = _read_table(spark, folder, "pages")
    extracted = extract_main_text(spread(pages), train_block_labeller(pages))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_kept",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th embedding."""
    vectors = _read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors, k=10)
