"""Document quality scoring using regularised quadratic discriminant analysis (Friedman 1989) on text statistics.

Each class is modelled as a Gaussian whose moments Spark aggregates over all labelled rows, without sampling. Each
covariance is shrunk and factorised once, and scoring compares the two log-densities using the cached factors.
"""

import math
import operator
import sys
from collections import Counter
from functools import cache
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.batches import apply_arrow_udf
from gridpulse.llm.columns import sanitize_text

# Size features are log-transformed and ratio features are arcsine-square-root-transformed to stabilise their variance.
SIZE_FEATURES = ("words", "chars_per_word", "words_per_line")
CHARACTER_CLASSES = ("capitals", "digits", "spaces", "stops", "symbols")
RATIO_FEATURES = (
    *CHARACTER_CLASSES,
    "short_words",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_lines",
)
N_STATISTICS = len(SIZE_FEATURES) + len(RATIO_FEATURES) + 1

# Common prose punctuation, and the maximum length of a short word (a proxy for function words).
PUNCTUATION = ".,;:'\"()-?’“”。、，"
SHORT_WORD_LENGTH = 3

# Shrinkage of each class covariance towards the pooled covariance, then towards the diagonal of overall variances.
POOLING, RIDGE = 0.05, 0.01

# Added to the overall variances so that a feature that was constant in training cannot dominate the score.
MIN_VARIANCE = 1e-4

QUALITY_THRESHOLD = 0.7


class Gaussian(NamedTuple):
    """The distribution of one class. ``whitening`` is the inverse of the Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return the log of prior times density, up to a constant shared by all classes."""
        mahalanobis = np.square((statistics - self.mean) @ self.whitening.T).sum(axis=1)
        return (
            self.log_prior + np.log(self.whitening.diagonal()).sum() - mahalanobis / 2
        )


class QualityModel(NamedTuple):
    poor: Gaussian
    good: Gaussian


def text_statistics() -> Column:
    """Return the transformed statistics of the full ``text`` as an array. Values are finite even for an empty text."""
    class_runs = _build_character_class_runs()

    def featurize_batch(texts: pa.Array) -> pa.Array:
        class_lookup = np.repeat(*class_runs)
        raw_features = np.reshape(
            [_compute_statistics(text, class_lookup) for text in texts.to_pylist()],
            (-1, N_STATISTICS),
        )
        sizes, ratios = np.hsplit(raw_features, [len(SIZE_FEATURES)])
        transformed = np.hstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * N_STATISTICS, transformed.ravel()
        )

    return apply_arrow_udf(featurize_batch, sanitize_text(), "array<double>")


def train_quality_model(
    examples: DataFrame, pooling: float = POOLING, ridge: float = RIDGE
) -> QualityModel:
    """Fit on all rows whose ``quality`` is 0 or 1 and whose ``statistics`` are not null, including duplicates.

    A class with no rows falls back to the other's distribution, so every score is the smoothed fraction of good rows,
    or 0.5 if there are no rows at all. Constant features are handled safely.
    """
    pairs = list(combinations_with_replacement(range(N_STATISTICS), 2))
    terms = [
        "1D",
        *[f"x[{i}]" for i in range(N_STATISTICS)],
        *[f"x[{i}] * x[{j}]" for i, j in pairs],
    ]
    term_sums = (
        examples.filter("quality IN (0, 1) AND statistics IS NOT NULL")
        .selectExpr("int(quality) AS quality", "statistics AS x")
        .selectExpr(
            "quality", f"posexplode(array({', '.join(terms)})) AS (term, value)"
        )
        .groupBy("quality", "term")
        .sum("value")
    )
    moments = np.zeros((2, len(terms)))
    for quality, term, total in term_sums.collect():
        moments[quality, term] = total
    counts = moments[:, 0]
    sums = moments[:, 1 : N_STATISTICS + 1]
    products = np.zeros((2, N_STATISTICS, N_STATISTICS))
    rows, columns = np.transpose(pairs)
    products[:, rows, columns] = products[:, columns, rows] = moments[
        :, N_STATISTICS + 1 :
    ]
    return _fit_discriminant(counts, sums, products, pooling, ridge)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``, which is 1 if ``score >= threshold``.

    Only ``statistics`` is read, so identical texts get the same score. Null statistics produce null outputs.
    """

    def score_batch(statistics: pa.Array) -> pa.Array:
        values = statistics.flatten().to_numpy().reshape(-1, N_STATISTICS)
        is_null = np.asarray(statistics.is_null())
        scores = np.zeros(len(statistics))
        scores[~is_null] = np.exp(
            -np.logaddexp(
                0, model.poor.log_density(values) - model.good.log_density(values)
            )
        )
        return pa.array(scores, mask=is_null)

    scored = docs.withColumn(
        "score", apply_arrow_udf(score_batch, "statistics", "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _fit_discriminant(
    counts: np.ndarray,
    sums: np.ndarray,
    products: np.ndarray,
    pooling: float,
    ridge: float,
) -> QualityModel:
    n_rows = max(counts.sum(), 1)
    overall_mean = sums.sum(axis=0) / n_rows
    variances = (
        np.maximum(products.sum(axis=0).diagonal() / n_rows - overall_mean**2, 0)
        + MIN_VARIANCE
    )
    means = [
        total / count if count else overall_mean for count, total in zip(counts, sums)
    ]
    scatters = [
        product - count * np.outer(mean, mean)
        for count, mean, product in zip(counts, means, products)
    ]
    pooled_cov, gaussians = sum(scatters) / n_rows, []
    for count, mean, scatter in zip(counts, means, scatters):
        # Stabilise small classes by using the pooled covariance as a prior worth N_STATISTICS pseudo-observations.
        class_cov = (scatter + N_STATISTICS * pooled_cov) / (count + N_STATISTICS)
        shrunk_cov = (1 - ridge) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + ridge * np.diag(variances)
        gaussians.append(
            Gaussian(
                mean, np.linalg.inv(np.linalg.cholesky(shrunk_cov)), math.log(count + 1)
            )
        )
    return QualityModel(*gaussians)


def _compute_statistics(text: str, class_lookup: np.ndarray) -> list[float]:
    """Return ``SIZE_FEATURES``, then ``RATIO_FEATURES``, then the fraction of characters in duplicate lines."""
    words = text.lower().split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    n_chars = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    class_counts = np.bincount(
        class_lookup.take(code_points), minlength=len(CHARACTER_CLASSES)
    )[: len(CHARACTER_CLASSES)]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    distinct_lines = set(lines)
    return [
        len(words),
        word_lengths.sum() / n_words,
        len(words) / n_lines,
        *(class_counts / n_chars).tolist(),
        np.count_nonzero(word_lengths <= SHORT_WORD_LENGTH) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(distinct_lines)) / n_lines,
        (sum(map(len, lines)) - sum(map(len, distinct_lines))) / n_chars,
    ]


@cache
def _build_character_class_runs() -> tuple[np.ndarray, np.ndarray]:
    """Return each code point's index in ``CHARACTER_CLASSES``, run-length encoded as (values, lengths).

    Letters that match no class get the index ``len(CHARACTER_CLASSES)``.
    """
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    class_masks = [
        np.strings.isupper(characters),
        np.strings.isdigit(characters),
        np.strings.isspace(characters),
        np.isin(characters, list(PUNCTUATION)),
        ~np.strings.isalpha(characters),
    ]
    class_ids = np.select(
        class_masks, range(len(class_masks)), len(class_masks)
    ).astype(np.uint8)
    run_starts = np.flatnonzero(np.diff(class_ids, prepend=-1))
    return class_ids[run_starts], np.diff(run_starts, append=len(class_ids))
