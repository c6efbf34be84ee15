"""Document quality classification using regularised quadratic discriminant analysis (QDA) on text statistics.

Each class is modelled as a Gaussian with its own covariance, regularised as in Friedman, "Regularized
Discriminant Analysis" (1989). QDA suits the task because high-quality text clusters tightly, while
low-quality text deviates in any direction. Fitting needs only sufficient statistics, so it uses all labelled rows.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.corpus import doc_id, sanitize_text
from wattshed.llm.words import raw_bytes, shingles, hash_words
from wattshed.llm.workers import batched_column, map_batches
from wattshed.session import materialize_for_join

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "upper_case",
    "digits",
    "symbols",
    "pauses",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
)

# Punctuation that ends a sentence or separates clauses.
_PAUSE_PUNCTUATION = ".,;:?。，、؟،।"
_LETTER, _UPPER, _DIGIT, _PAUSE, _SYMBOL, _SPACE, _NEWLINE = range(7)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3
# Added to the denominator of every ratio to avoid extreme values for very short texts.
_SMOOTHING = 30


@cache
def _character_classes() -> np.ndarray:
    by_category = {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "Z": _SPACE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.array(
        [
            _UPPER if name == "Lu" else by_category.get(name[0], _SYMBOL)
            for name in categories
        ],
        np.uint8,
    )
    for characters, char_class in (
        (_PAUSE_PUNCTUATION, _PAUSE),
        ("\t\v\f\r", _SPACE),
        ("\n", _NEWLINE),
    ):
        classes[list(map(ord, characters))] = char_class
    return classes


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per full text, transformed to be closer to Gaussian.

    Counts and lengths are log-transformed. Ratios use the variance-stabilising arcsine square root transform.
    """
    code_points = np.frombuffer(
        raw_bytes(texts).values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    bins = np.repeat(
        8 * np.arange(len(texts)), pc.utf8_length(texts).to_numpy()
    ) + _character_classes().take(code_points)
    counts = np.bincount(bins, minlength=8 * len(texts)).reshape(-1, 8).T
    n_visible = counts[:_SPACE].sum(axis=0)
    words, lengths = hash_words(texts)
    phrases = shingles(words, _PHRASE_WORDS)
    repeats_previous = np.zeros(len(words.values) + 1, bool)
    repeats_previous[1:-1] = words.values[1:] == words.values[:-1]
    repeats_previous[words.bounds] = False

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + _SMOOTHING)))

    features = {
        "words": np.log1p(words.sizes),
        "word_length": np.log1p(n_visible / np.maximum(words.sizes, 1)),
        "words_per_line": np.log1p(words.sizes / (counts[_NEWLINE] + 1)),
        "upper_case": arcsine_ratio(counts[_UPPER], counts[_UPPER] + counts[_LETTER]),
        "digits": arcsine_ratio(counts[_DIGIT], n_visible),
        "symbols": arcsine_ratio(counts[_SYMBOL], n_visible),
        "pauses": arcsine_ratio(counts[_PAUSE], n_visible),
        "short_words": arcsine_ratio(
            words.where(lengths <= _SHORT_WORD_BYTES).sizes, words.sizes
        ),
        "doubled_words": arcsine_ratio(
            words.where(repeats_previous[:-1]).sizes, words.sizes
        ),
        "repeated_words": arcsine_ratio(
            words.sizes - words.distinct().sizes, words.sizes
        ),
        "repeated_phrases": arcsine_ratio(
            phrases.sizes - phrases.distinct().sizes, phrases.sizes
        ),
    }
    return np.column_stack([features[name] for name in STATISTICS])


class _Gaussian:
    """Class-conditional Gaussian. The covariance is factorised once, so each distance is one triangular product."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray):
        cholesky = np.linalg.cholesky(covariance)
        self.mean = mean
        self.whitening = np.linalg.inv(cholesky)
        self.half_log_determinant = np.log(cholesky.diagonal()).sum()

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,nj->ni", self.whitening, statistics - self.mean)
        return -0.5 * np.square(whitened).sum(axis=1) - self.half_log_determinant


@dataclass(frozen=True)
class QualityModel:
    """Binary QDA classifier. Falls back to the prior if either class has no training examples."""

    prior_log_odds: float
    junk: _Gaussian | None = None
    good: _Gaussian | None = None

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build a model from per-class (junk, good) sums of ``outer(x, x)``, where ``x = [1, *statistics]``."""
        counts = moments[:, 0, 0]
        prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(prior)

        def covariance(sums: np.ndarray) -> np.ndarray:
            return (
                sums[1:, 1:] / sums[0, 0]
                - np.outer(sums[0, 1:], sums[0, 1:]) / sums[0, 0] ** 2
            )

        class_covs = np.array([covariance(sums) for sums in moments])
        pooled_covs = (1 - pooling) * class_covs + pooling * np.average(
            class_covs, axis=0, weights=counts
        )
        diagonal = np.diag(covariance(moments.sum(axis=0)).diagonal() + 1e-4)
        shrunk_covs = (1 - shrinkage) * pooled_covs + shrinkage * diagonal
        return cls(
            prior, *map(_Gaussian, moments[:, 0, 1:] / counts[:, None], shrunk_covs)
        )

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability that each row is high quality."""
        log_odds = np.full(len(statistics), self.prior_log_odds)
        if self.good and self.junk:
            log_odds += self.good.log_density(statistics) - self.junk.log_density(
                statistics
            )
        return np.exp(-np.logaddexp(0, -log_odds))


def _compute_moments(batch: pa.RecordBatch) -> list:
    rows = np.column_stack([np.ones(len(batch)), text_statistics(batch["text"])])
    labels = batch["quality"].to_numpy()
    sums = np.ravel(
        [
            np.einsum("ni,nj->ij", rows[labels == label], rows[labels == label])
            for label in (0, 1)
        ]
    )
    return [np.arange(len(sums)), sums]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.2, shrinkage: float = 0.05
) -> QualityModel:
    """Fit the classifier on all documents whose ``quality`` in `labels` is 0 (junk) or 1 (good).

    `pooling` shrinks each class covariance towards the pooled covariance, and `shrinkage` towards the
    diagonal of the overall covariance. Other label values, null ids and ids with conflicting labels are
    ignored. Each document row with a labelled id is one training example.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling and shrinkage must lie between 0 and 1, and shrinkage above 0"
        )
    consensus_label = (
        F.when(F.min("quality") == F.max("quality"), F.min("quality"))
        .cast("int")
        .alias("quality")
    )
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(consensus_label)
        .dropna()
    )
    examples = docs.select(doc_id(), sanitize_text()).join(
        materialize_for_join(valid_labels, "labels"), "doc_id"
    )
    partial_sums = map_batches(
        examples.select("text", "quality"),
        _compute_moments,
        "cell BIGINT, value DOUBLE",
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[cell] = value
    return QualityModel.from_moments(moments, pooling, shrinkage)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return batched_column(docs.sparkSession, score_batch, "double", sanitize_text())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each document is high quality.

    The score depends only on the text, which is never truncated. Null text is scored as empty, and duplicate
    rows get the same score. An existing ``score`` column is replaced. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `min_score`, with their columns unchanged."""
    return docs.where(_score_column(docs, model) >= min_score)
