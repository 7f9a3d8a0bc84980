"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded
sample with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them
zero. Probabilities are calibrated by temperature scaling on held-out rows.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_run_offsets,
    to_lists,
)
from tallyboard.llm.texts import map_characters, map_texts, slice_batches, sanitize_text
from tallyboard.llm.training import SAMPLE_BYTES, sample_by_hash, text_sample

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# A feature index and its row index within a slice are packed into one 32-bit sort key.
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLANK, _LETTER = 1, 1 << 21
_BATCH_ROWS = 32
_MIN_STEPS = 300
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format; `offsets` marks row boundaries in `features` and `values`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[indices], self.values[indices]
        )

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to sublinear TF-IDF weights and L2-normalize each row."""
        rows = segment_ids(self.offsets)
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.bincount(rows, values**2))
        return SparseRows(self.offsets, self.features, values / norms[rows])

    def times(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Multiply by a matrix whose nonzero rows are `weights`, at the indices in `features`."""
        feature_to_index = np.full(_NUM_FEATURES, -1, np.int32)
        feature_to_index[features] = np.arange(len(features))
        idx = feature_to_index[self.features]
        active = np.flatnonzero(idx >= 0)
        rows, idx, values = (
            segment_ids(self.offsets)[active],
            idx[active],
            self.values[active],
        )
        num_rows = len(self.offsets) - 1
        return np.stack(
            [np.bincount(rows, values * col[idx], num_rows) for col in weights.T], 1
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` has a row per active feature and a column per language."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely `lang` and its probability, `score`.

        Returns 'und' and 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically.
        """
        return map_texts(self._predict, "struct<lang: string, score: double>", text)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        lang = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.languages:
            counts = ngram_counts(texts)
            has_ngrams = np.diff(counts.offsets) > 0
            logits = counts.tf_idf(self.idf).times(self.features, self.weights)[
                has_ngrams
            ]
            lang[has_ngrams] = np.array(self.languages, object)[logits.argmax(axis=1)]
            score[has_ngrams] = _softmax(logits / self.temperature).max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), score], ["lang", "score"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = SAMPLE_BYTES,
    l1: float = 0.2,
    l2: float = 0.1,
) -> LanguageModel:
    """Train a language classifier on `text` and `lang`, skipping rows where `lang` is null.

    Weights are fitted on up to `sample_rows` distinct, untruncated texts, sampled with an equal
    quota per language and capped at `sample_bytes`. Other columns are ignored.
    """
    df = labelled_df.filter("lang IS NOT NULL").select(
        sanitize_text("text").alias("text"), F.col("lang").cast("string")
    )
    class_sizes = dict(df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    idf = _compute_idf(df, sum(class_sizes.values()))

    fraction = F.lit(1.0)
    for lang, size in class_sizes.items():
        fraction = F.when(
            F.col("lang") == lang, sample_rows / len(class_sizes) / size
        ).otherwise(fraction)
    sample_df = text_sample(
        sample_by_hash(df, sample_rows, fraction), sample_rows, sample_bytes
    )
    langs, counts = _build_training_examples(sample_df)
    if not len(langs):
        return LanguageModel([], idf, np.zeros(0, int), np.zeros((0, 0)), 1.0)

    languages, labels = np.unique(langs, return_inverse=True)
    vectors = counts.tf_idf(idf)
    holdout = _calibration_rows(labels)
    train = np.setdiff1d(np.arange(len(labels)), holdout)
    features, weights = fit_ftrl(vectors.take(train), labels[train], l1, l2)
    temperature = fit_temperature(
        vectors.take(holdout).times(features, weights), labels[holdout]
    )
    return LanguageModel(languages.tolist(), idf, features, weights, temperature)


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose `text` contains letters and has a language score of at least `min_score`.

    Rows are returned unchanged. If the model has no languages, only texts without letters are
    dropped.
    """
    if not model.languages:
        return documents.filter(sanitize_text("text").rlike(r"\p{L}"))
    score = model.predict("text")["score"]
    return documents.filter(score >= max(min_score, np.finfo(float).tiny))


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed 1- to 3-grams of each lowercased text; texts without letters have none.

    Characters other than letters and combining marks are treated as blanks. Blank unigrams and
    n-grams with consecutive blanks are skipped.
    """
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    symbols, bounds = map_characters(padded, _encode_character)
    has_letters = np.maximum.reduceat(symbols, bounds[:-1]) >= _LETTER
    unigram_mask = (symbols != _BLANK) & np.repeat(has_letters, np.diff(bounds))
    bigram_mask = unigram_mask[:-1] | unigram_mask[1:]
    row_bits = segment_ids(bounds, np.uint32) << _FEATURE_BITS
    hashes = np.zeros_like(symbols)
    keys = []
    for shift, mask in enumerate(
        [unigram_mask, bigram_mask, bigram_mask[:-1] & bigram_mask[1:]]
    ):
        hashes = hashes[: len(mask)]
        hashes = (hashes ^ (hashes >> 15) ^ symbols[shift:]) * _HASH_MULTIPLIER
        keys.append((row_bits[: len(mask)] | hashes >> (32 - _FEATURE_BITS))[mask])
    sorted_keys = np.sort(np.concatenate(keys))
    run_offsets = find_run_offsets(sorted_keys)
    unique_keys = sorted_keys[run_offsets[:-1]]
    offsets = np.searchsorted(unique_keys >> _FEATURE_BITS, np.arange(len(texts) + 1))
    return SparseRows(
        offsets, (unique_keys % _NUM_FEATURES).astype(np.int32), np.diff(run_offsets)
    )


def fit_ftrl(
    vectors: SparseRows,
    labels: np.ndarray,
    l1: float,
    l2: float,
    learning_rate: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression; return the active features and their weights.

    `z`, `n` (the sum of squared gradients) and `sigma` follow the notation of McMahan et al.
    """
    features = np.unique(vectors.features)
    z = np.zeros((len(features), labels.max() + 1))
    n = np.zeros_like(z)

    def compute_weights(indices) -> np.ndarray:
        thresholded = np.sign(z[indices]) * np.maximum(np.abs(z[indices]) - l1, 0)
        return -thresholded / ((1 + np.sqrt(n[indices])) / learning_rate + l2)

    batches = np.array_split(np.arange(len(labels)), -(-len(labels) // _BATCH_ROWS))
    for rows in batches * max(2, -(-_MIN_STEPS // len(batches))):
        batch = vectors.take(rows)
        batch_features, columns = np.unique(batch.features, return_inverse=True)
        dense = np.zeros((len(rows), len(batch_features)))
        dense[segment_ids(batch.offsets), columns] = batch.values
        indices = np.searchsorted(features, batch_features)
        weights = compute_weights(indices)
        errors = _softmax(dense @ weights)
        errors[np.arange(len(rows)), labels[rows]] -= 1
        gradient = dense.T @ errors
        sigma = (
            np.sqrt(n[indices] + gradient**2) - np.sqrt(n[indices])
        ) / learning_rate
        z[indices] += gradient - sigma * weights
        n[indices] += gradient**2
    weights = compute_weights(slice(None))
    is_active = weights.any(axis=1)
    return features[is_active], weights[is_active]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes cross-entropy, or 1 if there are no rows.

    Targets are smoothed as in Platt scaling to avoid overconfidence on an error-free sample.
    """
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_rows + 1) / (num_rows + num_classes)

    def loss(temperature: float) -> float:
        return -np.sum(targets * np.log(_softmax(logits / temperature) + 1e-300))

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def _encode_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category == "L":
        return _LETTER | ord(character.lower()[0])
    return ord(character) if category == "M" else _BLANK


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_idf(df: DataFrame, num_docs: int) -> np.ndarray:
    """Compute the smoothed IDF of each feature.

    Counts are pre-aggregated per partition, so each task emits at most one row per feature.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                ngram_counts(batch["text"]).features, minlength=_NUM_FEATURES
            )
        features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": features, "texts": counts[features]})

    partial_counts_df = df.select("text").mapInArrow(
        count_documents, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freq = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), _NUM_FEATURES
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_freq))).astype(np.float32)


def _build_training_examples(sample_df: DataFrame) -> tuple[np.ndarray, SparseRows]:
    """Collect the language labels and n-gram counts of the sampled texts that contain letters."""

    def count_ngrams(texts: pa.Array) -> pa.StructArray:
        rows = ngram_counts(texts)
        columns = [
            to_lists(rows.features, rows.offsets),
            to_lists(rows.values, rows.offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["features", "counts"])

    ngrams = map_texts(
        count_ngrams, "struct<features: array<int>, counts: array<int>>", "text"
    )
    table = (
        sample_df.select("lang", ngrams.alias("ngrams"))
        .select("lang", "ngrams.*")
        .toArrow()
    )
    features, offsets = from_lists(table["features"])
    langs = table["lang"].to_numpy()[np.diff(offsets) > 0]
    return langs, SparseRows(
        np.unique(offsets), features, from_lists(table["counts"])[0]
    )


def _calibration_rows(labels: np.ndarray) -> np.ndarray:
    """Return the indices of every fifth row per language, to hold out for calibration.

    A language with fewer than five rows keeps all of them for training.
    """
    stride = _CALIBRATION_STRIDE
    return np.concatenate(
        [
            np.flatnonzero(labels == label)[stride - 1 :: stride]
            for label in np.unique(labels)
        ]
    )
