"""Quality classifier using regularised quadratic discriminant analysis on document-level features.

Based on Friedman, "Regularized Discriminant Analysis" (JASA 1989). Each class is a Gaussian whose
covariance is shrunk towards the pooled covariance, then towards a diagonal matrix. Training
aggregates the moments of all labelled rows in one pass, so no sampling is needed. Scoring is a
single pass with no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.corpus import sanitize_text
from tickloom.operators.joins import lookup

KEEP_THRESHOLD = 0.3
POOLING, SHRINKAGE = 0.1, 0.1

FEATURE_NAMES = (
    "words",
    "mean_word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "line_breaks",
    "one_letter_words",
    "commonest_word",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
)
# Character classes to count: uppercase letters, digits, periods and commas, symbols, and newlines.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    string.punctuation.replace(".", "").replace(",", ""),
    "\n",
)
_TRIGRAM_BASE = 0xD1342543DE82EF95
# Smoothing terms added to the denominators so that short texts cannot produce extreme ratios.
_PRIOR_BYTES, _PRIOR_WORDS = 30, 5
_MIN_VARIANCE = 1e-4


def _count_duplicate_hashes(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum per-hash duplicate count, excluding first occurrences."""
    composite_keys = np.sort(text_idx.astype(np.uint64) << 40 | hashes >> 24)
    run_offsets = arrays.find_run_offsets(composite_keys)
    run_text_idx = (composite_keys[run_offsets[:-1]] >> 40).astype(np.int64)
    duplicate_counts = np.diff(run_offsets) - 1
    max_duplicates = np.zeros(n_texts, np.int64)
    np.maximum.at(max_duplicates, run_text_idx, duplicate_counts)
    return np.bincount(run_text_idx, duplicate_counts, n_texts), max_duplicates


def _extract_chunk_features(texts: pa.Array) -> np.ndarray:
    data, byte_offsets = arrays.get_text_buffers(texts)
    byte_counts = []
    for char_class in _CHARACTER_CLASSES:
        mask = data.tobytes().translate(
            bytes(chr(byte) in char_class for byte in range(256))
        )
        byte_positions = np.flatnonzero(np.frombuffer(mask, bool))
        byte_counts.append(np.diff(np.searchsorted(byte_positions, byte_offsets)))

    words = arrays.Words.of(pc.ascii_lower(texts))
    lengths = words.ends - words.starts
    hashes = words.hashes()
    text_idx, word_positions = arrays.places(words.counts)
    repeated_words, max_word_repeats = _count_duplicate_hashes(
        hashes, text_idx, len(texts)
    )
    last_word_idx = np.flatnonzero(word_positions >= 2)
    trigrams = arrays.hash_spans(
        hashes, last_word_idx - 2, last_word_idx + 1, _TRIGRAM_BASE
    )
    word_counts = [
        arrays.sum_segments(lengths == 1, words.bounds),
        max_word_repeats,
        arrays.sum_segments(
            (hashes == np.roll(hashes, 1)) & (word_positions > 0), words.bounds
        ),
        repeated_words,
        _count_duplicate_hashes(trigrams, text_idx[last_word_idx], len(texts))[0],
    ]
    mean_length = arrays.sum_segments(lengths, words.bounds) / np.maximum(
        words.counts, 1
    )
    ratios = [count / (np.diff(byte_offsets) + _PRIOR_BYTES) for count in byte_counts]
    ratios += [count / (words.counts + _PRIOR_WORDS) for count in word_counts]
    # Log and arcsine square root transforms make the sizes and ratios approximately normal.
    return np.column_stack(
        [*np.log1p([words.counts, mean_length]), *np.arcsin(np.sqrt(ratios))]
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return each text's transformed features in ``FEATURE_NAMES`` order; zeros for empty texts."""
    features = np.zeros((len(texts), len(FEATURE_NAMES)))
    for chunk in arrays.iter_chunks(texts):
        features[chunk] = _extract_chunk_features(texts[chunk])
    return features


def _compute_class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Return the per-class sum of the outer products of ``(1, *features)`` with itself."""
    n_dims = len(FEATURE_NAMES) + 1

    @F.arrow_udf("array<double>")
    def build_feature_vectors(texts: pa.Array) -> pa.Array:
        vectors = np.insert(extract_text_features(texts), 0, 1, axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * n_dims, vectors.ravel()
        )

    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    # Extract features before the join, since they are much smaller than the texts.
    features = docs.select("doc_id", build_feature_vectors(sanitize_text()).alias("x"))
    examples = lookup(features, valid_labels, ["doc_id"], "inner")
    rows, columns = np.triu_indices(n_dims)
    moment_exprs = [
        F.expr(f"sum(x[{row}] * x[{column}])") for row, column in zip(rows, columns)
    ]
    moments = np.zeros((2, n_dims, n_dims))
    for label, *sums in examples.groupBy("label").agg(*moment_exprs).collect():
        moments[label, rows, columns] = moments[label, columns, rows] = sums
    return moments


@dataclass(frozen=True)
class ClassDensity:
    """A class's prior probability, mean, and the lower Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` for each row, up to an additive constant."""
        whitened = features - self.mean
        for i, row in enumerate(self.factor):
            whitened[:, i] -= (whitened[:, :i] * row[:i]).sum(axis=1)
            whitened[:, i] /= row[i]
        mahalanobis = np.square(whitened).sum(axis=1)
        return np.log(self.prior) - np.log(np.diag(self.factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier defined by the class densities of poor and good documents."""

    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = POOLING,
        shrinkage: float = SHRINKAGE,
    ) -> "QualityModel":
        """Fit the model on all ``docs`` whose ``quality`` in ``labels`` is 0 (poor) or 1 (good).

        ``pooling`` is the weight of the pooled covariance in each class covariance. ``shrinkage``
        is the weight then given to the diagonal matrix of overall feature variances.

        Other label values, null labels and null ids are ignored. An id with both labels is treated
        as poor, and duplicate documents count as separate examples. A class with no examples uses
        the other class's density, so every score equals the prior (0.5 if there are no labels).
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1], and shrinkage in (0, 1]")
        return cls.from_moments(
            _compute_class_moments(docs, labels), pooling, shrinkage
        )

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from the per-class sums of outer products of ``(1, *features)``."""

        def compute_mean_cov(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            means = sums / max(sums[0, 0], 1)
            return means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])

        counts = moments[:, 0, 0]
        total_moments = moments.sum(axis=0)
        priors = (counts + 1) / (counts.sum() + 2)
        class_stats = [
            compute_mean_cov(sums if sums[0, 0] else total_moments) for sums in moments
        ]
        pooled_cov = sum(
            prior * class_cov for prior, (_, class_cov) in zip(priors, class_stats)
        )
        diagonal_cov = np.diag(
            np.diag(compute_mean_cov(total_moments)[1]) + _MIN_VARIANCE
        )
        densities = []
        for prior, (mean, class_cov) in zip(priors, class_stats):
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            covariance = (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
            densities.append(ClassDensity(prior, mean, np.linalg.cholesky(covariance)))
        return cls(*densities)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        log_odds = self.good.log_joint(features) - self.poor.log_joint(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the document is good. Only ``text`` is read.

        Null texts are scored as empty texts, whose features are all zero. Duplicate rows and null
        ids are preserved. Empty input returns an empty DataFrame.
        """
        return docs.withColumn("score", self._scores())

    def keep_good(
        self, docs: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._scores() >= threshold)

    def _scores(self) -> Column:
        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(extract_text_features(texts)))

        return quality_score(sanitize_text())
