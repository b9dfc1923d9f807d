"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, TACL 2014).

Each language is modelled as a distribution over hashed byte n-grams, estimated from all labelled documents. A document
is a mixture in which each word is drawn from one language and scored by the likelihood of its n-grams. Expectation-
maximisation (EM) estimates the mixture proportions, and a language is selected for a document only if it improves the
log likelihood by more than a penalty.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.buffers import (
    from_bytes,
    sizes_to_offsets,
    iter_batch_slices,
    get_utf8_buffers,
)
from loadbay.functions.text import decode_utf8
from loadbay.llm.batches import with_arrow_columns

UNDETERMINED = "und"

_ORDERS, _BUCKET_BITS = 4, 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SLICE_BYTES = 1 << 20
_WORD_CHARACTERS = 12
_PASSES = 8
# Lower bound on a word's log-likelihood ratio, which limits how much a single word can penalise a language.
_MIN_LOG_RATIO = -12.0
# Likelihoods for an n-gram unseen in a language's training data, and for any n-gram in an unknown language.
_UNSEEN, _FOREIGN = 1e-7, 1e-6
_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


class LanguageModel(NamedTuple):
    """N-gram model whose ``log_likelihoods`` has one row per hash bucket and one column per language.

    An extra row of zeros represents positions without an n-gram, and an extra column represents unknown languages.
    """

    languages: list[str]
    log_likelihoods: np.ndarray


class _BagOfWords(NamedTuple):
    """Sparse word counts, sorted by text: ``vocabulary[words[i]]`` occurs ``counts[i]`` times in text ``texts[i]``."""

    vocabulary: pa.Array
    texts: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def _iter_word_bags(texts: pa.Array, window: int) -> Iterator[_BagOfWords]:
    """Yield lower-cased word counts for ``texts``, processing ``window`` bytes at a time."""
    data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    for start in range(0, len(data), window):
        letters = _LETTERS_ONLY[data[start : start + window]]
        word_lists = pc.split_pattern(
            from_bytes(letters, np.clip(offsets - start, 0, len(letters))), b" "
        )
        words = word_lists.flatten()
        non_empty = pc.greater(pc.binary_length(words), 0)
        words = words.filter(non_empty).dictionary_encode()
        if len(words):
            text_indices = (
                word_lists.value_parent_indices().filter(non_empty).to_numpy()
            )
            pairs, counts = np.unique(
                text_indices << 32 | words.indices.to_numpy(), return_counts=True
            )
            yield _BagOfWords(words.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts)


def _hash_ngrams(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash buckets by n-gram order and byte position in the space-padded words, and the word offsets."""
    space, separator = (pa.scalar(value, vocabulary.type) for value in (b" ", b""))
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(space, vocabulary, space, separator)
    )
    ngrams = np.zeros(len(data), np.uint32)
    valid = np.ones(len(data), bool)
    buckets = []
    for order in range(1, _ORDERS + 1):
        ngrams = ngrams << 8 | np.roll(data, 1 - order)
        buckets.append(
            np.where(
                valid,
                ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS,
                np.uint32(_NUM_BUCKETS),
            )
        )
        valid[np.maximum(offsets[1:] - order, offsets[:-1])] = False
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = counts_by_language.setdefault(language, np.zeros(_NUM_BUCKETS + 1))
            for batch_slice in iter_batch_slices(texts, _SLICE_BYTES):
                for bag in _iter_word_bags(texts[batch_slice], 2 * _SLICE_BYTES):
                    buckets_by_order, offsets = _hash_ngrams(bag.vocabulary)
                    weights = np.repeat(
                        np.bincount(bag.words, bag.counts), np.diff(offsets)
                    )
                    counts += sum(
                        np.bincount(buckets, weights, _NUM_BUCKETS + 1)
                        for buckets in buckets_by_order
                    )
    for language, counts in counts_by_language.items():
        seen = np.flatnonzero(counts[:_NUM_BUCKETS])
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(seen)),
                "bucket": seen,
                "count": counts[seen],
            }
        )


def train_language_model(
    docs: DataFrame, text: str = "text", label: str = "lang", max_languages: int = 256
) -> LanguageModel:
    """Train an n-gram model on rows with a non-null text and label. If there are none, the model has no languages.

    Counts are pre-aggregated per partition before the shuffle, so a dominant language causes no skew. The model uses
    512 KiB per language regardless of corpus size. Raises ValueError for more than ``max_languages`` distinct labels.
    """
    labelled_df = docs.select(
        decode_utf8(F.col(text)), F.col(label).cast("string")
    ).toDF("text", "language")
    languages = sorted(
        row[0]
        for row in labelled_df.select("language")
        .dropna()
        .distinct()
        .take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"column {label} has more than {max_languages} distinct values"
        )
    partial_counts_df = labelled_df.dropna().mapInArrow(
        _count_ngrams, "language string, bucket bigint, count double"
    )
    counts_table = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((_NUM_BUCKETS, len(languages)), np.float32)
    language_indices = pc.index_in(
        counts_table["language"], pa.array(languages, pa.string())
    )
    counts[counts_table["bucket"].to_numpy(), language_indices.to_numpy()] = (
        counts_table["count"].to_numpy()
    )
    trained_indices = np.flatnonzero(counts.any(axis=0))
    probs = counts[:, trained_indices] / counts[:, trained_indices].sum(axis=0)
    # Apply the same smoothing to every language so that an n-gram unseen in training does not bias the prediction.
    smoothed = (
        0.99 * probs
        + 0.01 * probs.sum(axis=1, keepdims=True) / max(len(trained_indices), 1)
        + _UNSEEN
    )
    log_probs = np.log(np.pad(smoothed, ((0, 0), (0, 1)), constant_values=_FOREIGN))
    return LanguageModel(
        [languages[index] for index in trained_indices],
        np.pad(log_probs, ((0, 1), (0, 0))),
    )


class _Evidence(NamedTuple):
    """Word statistics for a batch of documents: likelihoods by language and word, weights, and words per document."""

    likelihoods: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of per-word ``values`` for each document."""
        return np.add.reduceat(
            values * self.weights, sizes_to_offsets(self.sizes)[:-1], axis=-1
        )

    def of(self, doc_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(doc_mask, self.sizes)
        return _Evidence(
            self.likelihoods.compress(word_mask, axis=1),
            self.weights[word_mask],
            self.sizes[doc_mask],
        )

    def explain(self, proportions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the E-step: return the responsibilities by language and word, and each word's mixture likelihood."""
        joint = np.repeat(proportions, self.sizes, axis=1)
        joint *= self.likelihoods
        mixture = joint.sum(axis=0)
        joint *= 1 / mixture
        return joint, mixture

    def fit(self, proportions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return the fitted proportions and log likelihoods. Proportions initialised to zero stay zero."""
        for _ in range(_PASSES):
            soft_counts = self.total(self.explain(proportions)[0])
            proportions = np.maximum(
                soft_counts / soft_counts.sum(axis=0),
                np.float32(1e-9) * (proportions > 0),
            )
        return proportions, self.total(np.log(self.explain(proportions)[1]))


def _compute_evidence(
    bags: Iterator[_BagOfWords], ngram_table: np.ndarray, num_docs: int
) -> _Evidence:
    likelihoods = [np.empty((ngram_table.shape[1], 0), np.float32)]
    weights = [np.empty(0, np.float32)]
    sizes = np.zeros(num_docs, np.int64)
    for bag in bags:
        buckets_by_order, offsets = _hash_ngrams(bag.vocabulary)
        log_lik = np.add.reduceat(
            sum(ngram_table.take(buckets, axis=0) for buckets in buckets_by_order),
            offsets[:-1],
        ).T
        # Normalise: each byte is counted once per order, and a long token (e.g. in unspaced scripts) is several words.
        word_lengths = pc.utf8_length(bag.vocabulary.view(pa.large_string())).to_numpy()
        word_units = np.ceil(np.maximum(word_lengths, 1) / _WORD_CHARACTERS).astype(
            np.float32
        )
        log_lik = np.ascontiguousarray(log_lik) / (_ORDERS * word_units)
        likelihoods.append(
            np.exp(np.maximum(log_lik - log_lik.max(axis=0), _MIN_LOG_RATIO)).take(
                bag.words, axis=1
            )
        )
        weights.append(bag.counts.astype(np.float32) * word_units[bag.words])
        sizes += np.bincount(bag.texts, minlength=num_docs)
    return _Evidence(
        np.concatenate(likelihoods, axis=1), np.concatenate(weights), sizes
    )


def _select_languages(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Return proportions by language and document, using forward selection while the gain exceeds the penalty."""
    language_ids = np.arange(len(evidence.likelihoods))[:, None]
    mono_log_lik = evidence.total(np.log(evidence.likelihoods))
    proportions = (language_ids == mono_log_lik.argmax(axis=0)).astype(np.float32)
    log_lik = mono_log_lik.max(axis=0)
    full_proportions, max_log_lik = evidence.fit(np.ones_like(proportions))
    min_gain = penalty * np.log(2 + evidence.total(np.float32(1)))
    active = np.ones(len(min_gain), bool)
    while (
        active := active
        & (max_log_lik - log_lik > min_gain)
        & (proportions == 0).any(axis=0)
    ).any():
        selected = proportions > 0
        selected |= language_ids == np.where(selected, -1, full_proportions).argmax(
            axis=0
        )
        new_proportions, new_log_lik = evidence.of(active).fit(
            (full_proportions * selected)[:, active]
        )
        accepted = new_log_lik - log_lik[active] > min_gain[active]
        active[np.flatnonzero(active)] = accepted
        proportions[:, active], log_lik[active] = (
            new_proportions[:, accepted],
            new_log_lik[accepted],
        )
    return proportions


def _compute_confidence(evidence: _Evidence, proportions: np.ndarray) -> np.ndarray:
    """Return the posterior of each document's primary language for its words, over all known and unknown languages."""
    primary = proportions.argmax(axis=0)[None]
    weights = np.take_along_axis(
        evidence.explain(proportions)[0],
        np.repeat(primary, evidence.sizes, axis=1),
        axis=0,
    )
    log_lik = evidence.total(np.log(evidence.likelihoods) * weights)
    odds = np.exp(log_lik - log_lik.max(axis=0))
    return np.take_along_axis(odds, primary, axis=0)[0] / odds.sum(axis=0)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 1.5
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score``, ``languages`` and ``proportions``, computed from each full text.

    ``languages`` lists the selected languages in descending order of word proportion, ``proportions`` holds those
    proportions, and ``lang_pred`` is the top language, with ties broken by name. ``score`` (0 to 1) is the top
    language's proportion times its posterior probability, which is low for scripts not seen in training. Each
    additional language must improve the log likelihood by ``penalty`` times the log of the word count.

    Rows get ``und``, a score of 0 and empty lists if the text is null or has no letters, or if the model has no
    languages. Rows are processed independently without a shuffle, so duplicates are preserved.
    """
    table_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = [*model.languages, UNDETERMINED]
    slice_bytes = _SLICE_BYTES * 8 // max(8, len(labels))

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        doc_proportions = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        if len(labels) > 1:
            texts = pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, None)
            evidence = _compute_evidence(
                _iter_word_bags(texts, 2 * slice_bytes), table_bc.value, len(texts)
            )
            if (has_words := evidence.sizes > 0).any():
                evidence = evidence._replace(sizes=evidence.sizes[has_words])
                known_evidence = evidence._replace(
                    likelihoods=evidence.likelihoods[:-1]
                )
                proportions = np.pad(
                    _select_languages(known_evidence, penalty), ((0, 1), (0, 0))
                )
                doc_proportions[has_words] = proportions.T
                scores[has_words] = proportions.max(axis=0) * _compute_confidence(
                    evidence, proportions
                )
        order = np.argsort(-doc_proportions, axis=1, kind="stable")
        doc_proportions = np.take_along_axis(doc_proportions, order, axis=1)
        offsets = sizes_to_offsets((doc_proportions > 0).sum(axis=1))
        return [
            pa.array(labels).take(
                np.where(doc_proportions[:, 0] > 0, order[:, 0], len(labels) - 1)
            ),
            pa.array(scores.round(4)),
            pa.ListArray.from_arrays(
                offsets, pa.array(labels).take(order[doc_proportions > 0])
            ),
            pa.ListArray.from_arrays(
                offsets, doc_proportions[doc_proportions > 0].round(4)
            ),
        ]

    output_fields = {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(pa.string()),
        "proportions": pa.list_(pa.float64()),
    }
    return with_arrow_columns(
        docs, [decode_utf8(F.col(text))], predict_batch, output_fields, slice_bytes
    )
