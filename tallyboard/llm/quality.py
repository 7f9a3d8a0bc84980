"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its emission score depends on its own features and those of the
adjacent lines; a transition matrix links consecutive labels. Forward-backward gives each line's
probability of being good, and the document score is their length-weighted mean.

Labels exist only at document level, so each training line inherits its document's label. Documents
are concatenated in pairs during training so the model sees transitions between good and bad text.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.ragged import (
    from_lists,
    segment_ids,
    find_run_offsets,
    iter_timesteps,
    to_lists,
)
from tallyboard.llm.texts import Words, map_characters, map_texts, sanitize_text
from tallyboard.llm.training import SAMPLE_BYTES, Adam, bounded_sample, text_sample

THRESHOLD = 0.5

_KINDS = _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _SYMBOL = range(7)
# Sentence-ending and mid-sentence punctuation found in prose.
_SENTENCE_TERMINATORS = ".!?…。！？"
_INLINE_PUNCTUATION = ",;:'\"()-–—‘’“”«»、，"
_NUM_FEATURES = 24

# Maximum chain length, since each training iteration takes one step per line of its longest chain.
_CHAIN_LINES = 256

# L2 penalty per training line on the current, previous and next line's weights. Document-level
# labels make adjacent lines look more predictive than they are, so they are penalised more.
_SHRINKAGE = np.array([0.001, 0.1, 0.1])


class Lines:
    """The trimmed, non-blank lines of a batch of texts; `offsets` marks document boundaries."""

    def __init__(self, texts: pa.Array):
        raw_lines = pc.split_pattern(texts, "\n")
        trimmed = pc.utf8_trim_whitespace(raw_lines.flatten())
        non_empty = pc.binary_length(trimmed).to_numpy() > 0
        self.texts = trimmed.filter(non_empty)
        self.lengths = pc.utf8_length(self.texts).to_numpy()
        self.document = pc.list_parent_indices(raw_lines).to_numpy()[non_empty]
        self.offsets = np.searchsorted(self.document, np.arange(len(texts) + 1))

    def features(self) -> np.ndarray:
        """Return one feature row per line, adding each ratio's square root to boost small values."""
        if not len(self.texts):
            return np.zeros((0, _NUM_FEATURES), np.float32)
        char_classes, char_offsets = map_characters(self.texts, _classify_character)
        flat_idx = segment_ids(char_offsets) * len(_KINDS) + char_classes
        counts = np.bincount(flat_idx, minlength=len(self.texts) * len(_KINDS))
        is_duplicate = _is_duplicated(
            self.document, self.texts.dictionary_encode().indices.to_numpy()
        )
        ratios = [
            *counts.reshape(-1, len(_KINDS)).T[1:] / self.lengths,
            *self._word_shares(is_duplicate),
        ]
        other_features = [
            np.ones(len(self.texts)),
            np.minimum(np.log(self.lengths) / 4, 2),
            char_classes[char_offsets[:-1]] == _UPPER,
            char_classes[char_offsets[1:] - 1] == _STOP,
            char_classes[char_offsets[1:] - 1] == _SYMBOL,
            is_duplicate,
        ]
        return np.array([*ratios, *np.sqrt(ratios), *other_features], np.float32).T

    def _word_shares(self, is_duplicate: np.ndarray) -> list[np.ndarray]:
        """Return per-line ratios of short words, consecutive repeats and duplicate trigrams.

        Trigrams are compared across the document, except in duplicate lines (such as running
        headers), where they are only compared within the line.
        """
        words = Words(self.texts)
        line_idx = segment_ids(words.offsets)
        word_ids = words.strings().dictionary_encode().indices.to_numpy() + 1
        doc_offsets = words.offsets[self.offsets]
        prev_word_ids = _shift_within_sequences(word_ids, doc_offsets, 1)
        scope_ids = np.where(
            is_duplicate, ~np.arange(len(is_duplicate)), self.document
        )[line_idx]
        flags = [
            words.ends - words.starts <= 3,
            word_ids == prev_word_ids,
            _is_duplicated(
                scope_ids,
                word_ids,
                prev_word_ids,
                _shift_within_sequences(prev_word_ids, doc_offsets, 1),
            ),
        ]
        return [np.bincount(line_idx, flag) / words.counts for flag in flags]


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF with one `weights` column each for the current, previous and next line.

    `transitions[a, b]` is the score for label b following label a, where 1 means good.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the expected fraction of the full text in good lines, or 0 if null or blank."""
        return map_texts(self._score, "double", text)

    def label_lines(self, text: Column | str) -> Column:
        """Return an array of each non-blank `line` and its probability of being `good`."""
        return map_texts(
            self._label_lines, "array<struct<line: string, good: double>>", text
        )

    def marginals(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        current_scores, prev_scores, next_scores = (features @ self.weights).T
        emissions = (
            current_scores
            + _shift_within_sequences(prev_scores, offsets, 1)
            + _shift_within_sequences(next_scores, offsets, -1)
        )
        return forward_backward(emissions, self.transitions, offsets)

    def _score(self, texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        good_probs, _ = self.marginals(lines.features(), lines.offsets)
        total_chars = np.bincount(lines.document, lines.lengths, len(texts))
        expected_good_chars = np.bincount(
            lines.document, lines.lengths * good_probs, len(texts)
        )
        return pa.array(expected_good_chars / np.maximum(total_chars, 1))

    def _label_lines(self, texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        good_probs, _ = self.marginals(lines.features(), lines.offsets)
        labelled = pa.StructArray.from_arrays(
            [lines.texts, good_probs], ["line", "good"]
        )
        return to_lists(labelled, lines.offsets)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = SAMPLE_BYTES,
    l2: float = 1.0,
    iterations: int = 80,
) -> QualityModel:
    """Train on the `text` of documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Uses at most `sample_rows` full texts, stopping at `sample_bytes`. A document with both labels
    counts once per label. If there are no labels, every non-blank text scores 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sampled_labels = bounded_sample(
        valid_labels.join(documents, "doc_id", "left_semi"), sample_rows
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    labelled_texts = texts.join(F.broadcast(sampled_labels), "doc_id")
    candidates = labelled_texts.groupBy("draw", "quality").agg(
        F.max("text").alias("text")
    )
    sample = text_sample(candidates, sample_rows, sample_bytes)
    features_col = map_texts(_flat_features, "array<float>", "text").alias("features")
    table = sample.select("quality", features_col).toArrow()

    values, offsets = from_lists(table["features"])
    offsets //= _NUM_FEATURES
    line_labels = np.repeat(table["quality"].to_numpy(), np.diff(offsets))
    chain_offsets = np.union1d(
        offsets[::2], [*range(0, len(line_labels), _CHAIN_LINES), len(line_labels)]
    )
    return fit_linear_chain_crf(
        values.reshape(-1, _NUM_FEATURES).astype(float),
        line_labels,
        chain_offsets,
        l2,
        iterations,
    )


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows whose `text` scores at least `threshold`, unchanged. Null or blank text scores 0."""
    return documents.filter(model.score("text") >= threshold)


def fit_linear_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2: float,
    iterations: int,
) -> QualityModel:
    """Fit the CRF by maximising the L2-regularised conditional likelihood of labelled chains."""
    # Scale the features so that those with small values are not penalised disproportionately.
    scale = np.sqrt(np.sum(features**2, axis=0) / max(len(features), 1)) + 0.02
    features = features / scale
    model = QualityModel(np.zeros((features.shape[1], 3)), np.zeros((2, 2)))
    has_previous = _shift_within_sequences(np.ones(len(labels), bool), offsets, 1)
    observed_counts = np.bincount(
        (2 * np.roll(labels, 1) + labels)[has_previous], minlength=4
    ).reshape(2, 2)
    optimiser = Adam([model.weights, model.transitions])
    penalty = l2 + len(labels) * _SHRINKAGE
    for iteration in range(iterations):
        good_probs, expected_counts = model.marginals(features, offsets)
        error = good_probs - labels
        errors = np.stack(
            [
                error,
                _shift_within_sequences(error, offsets, -1),
                _shift_within_sequences(error, offsets, 1),
            ],
            1,
        )
        gradients = [
            features.T @ errors + penalty * model.weights,
            expected_counts - observed_counts + l2 * model.transitions,
        ]
        optimiser.descend(gradients, 0.1 * (1 - iteration / iterations))
    return QualityModel(model.weights / scale[:, None], model.transitions)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probability of being good and the expected transition counts.

    With two labels, each emission score and message is a scalar: the log odds of good versus bad.
    """
    forward = _pass_messages(emissions, transitions, iter_timesteps(offsets))
    backward = _pass_messages(
        emissions, transitions.T, iter_timesteps(offsets, backwards=True)
    )
    successor_idx = np.flatnonzero(
        _shift_within_sequences(np.ones(len(emissions), bool), offsets, 1)
    )
    log_joint = np.repeat(transitions[:, :, None], len(successor_idx), axis=2)
    log_joint[1, :] += forward[successor_idx - 1]
    log_joint[:, 1] += backward[successor_idx]
    odds = np.exp(log_joint - log_joint.max(axis=(0, 1)))
    good_probs = 0.5 + 0.5 * np.tanh((forward + backward - emissions) / 2)
    return good_probs, (odds / odds.sum(axis=(0, 1))).sum(axis=2)


def _pass_messages(
    emissions: np.ndarray, transitions: np.ndarray, timesteps
) -> np.ndarray:
    """Return each line's log odds given itself and the lines that precede it in `timesteps`."""
    beliefs, prev_beliefs = emissions.copy(), None
    for line_idx in timesteps:
        if prev_beliefs is not None:
            messages = np.logaddexp(
                transitions[0], prev_beliefs[: len(line_idx), None] + transitions[1]
            )
            beliefs[line_idx] += messages[:, 1] - messages[:, 0]
        prev_beliefs = beliefs[line_idx]
    return beliefs


def _shift_within_sequences(
    values: np.ndarray, offsets: np.ndarray, shift: int
) -> np.ndarray:
    """Lag (`shift` = 1) or lead (`shift` = -1) values within each sequence, padding with zero."""
    shifted = np.roll(values, shift)
    non_empty = np.diff(offsets) > 0
    shifted[(offsets[:-1] if shift > 0 else offsets[1:] - 1)[non_empty]] = 0
    return shifted


def _is_duplicated(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that match another row on all columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = (hashes + column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    order = np.argsort(hashes)
    run_lengths = np.diff(find_run_offsets(hashes[order]))
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[order] = np.repeat(run_lengths > 1, run_lengths)
    return is_duplicate


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isnumeric():
        return _DIGIT
    if character.isspace():
        return _SPACE
    if character in _SENTENCE_TERMINATORS:
        return _STOP
    return _PAUSE if character in _INLINE_PUNCTUATION else _SYMBOL


def _flat_features(texts: pa.Array) -> pa.Array:
    lines = Lines(texts)
    return to_lists(lines.features().ravel(), lines.offsets * _NUM_FEATURES)
