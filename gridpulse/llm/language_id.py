"""Language identification using averaged hashed-subword embeddings and a linear softmax (Joulin et al. 2017).

Executors extract subwords from a bounded, class-balanced sample of labelled texts, and a small model is trained on
them with stochastic gradient descent. Each full text is then scored within its partition, without a shuffle.
"""

from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.batches import (
    lengths_to_offsets,
    broadcast_with_cloudpickle,
    unpack_list_array,
    apply_arrow_udf,
    segment_sums,
)
from gridpulse.llm.columns import sanitize_text

UNDETERMINED = "und"
SEED = 42

# Subwords are character n-grams of these lengths, including word boundaries, hashed into 2 ** BUCKET_BITS buckets.
SUBWORD_LENGTHS = (2, 3, 4)
BUCKET_BITS = 17
DIMENSIONS = 16

# Training sample limits (16 MB in total). Subwords are sampled at even intervals across each text.
MAX_EXAMPLES = 8000
SUBWORDS_PER_EXAMPLE = 512

# Each step samples only a few subwords per text in the batch, so the model also learns to classify short texts.
STEPS, BATCH_SIZE, LEARNING_RATE = 1200, 32, 2.0
TRUNCATION_LENGTHS = (8, 16, 32, 64)

# Every nth example is held out from training for calibration.
CALIBRATION_STRIDE = 5

# A text is rejected if its most likely language has a calibrated probability below this (Chow 1970).
MIN_CONFIDENCE = 0.6


class LanguageModel(NamedTuple):
    """Language classifier with length-dependent calibration.

    Logits are scaled by ``sharpness * n / (n + damping)`` for ``n`` subwords, since short texts give less evidence.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    damping: float = 1.0

    def probabilities(self, means: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            means
            @ self.weights
            * (self.sharpness * n_subwords / (n_subwords + self.damping))[:, None]
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability as ``score``, and a ``rejected`` flag for low confidence.

    Only ``text`` is read. A text that is null or has no letters is ``und``, scores 0 and is rejected. Ties go to the
    language that sorts first. A model trained without labels predicts ``und`` for every text but rejects only those
    without letters.
    """
    class_names = np.array([*model.languages, UNDETERMINED], object)
    threshold = min_confidence if model.languages else 0
    broadcast_model = broadcast_with_cloudpickle(
        docs.sparkSession,
        model._replace(embeddings=np.asfortranarray(model.embeddings)),
    )

    def identify_batch(texts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        means, n_subwords = Subwords.of(texts).means(local_model.embeddings)
        probabilities = (
            local_model.probabilities(means, n_subwords)
            if local_model.languages
            else np.zeros((len(texts), 1))
        )
        best_class = np.where(n_subwords > 0, probabilities.argmax(axis=1), -1)
        score = np.where(n_subwords > 0, probabilities.max(axis=1), 0.0)
        columns = [
            pa.array(class_names[best_class], pa.string()),
            score,
            (n_subwords == 0) | (score < threshold),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    prediction = apply_arrow_udf(
        identify_batch,
        sanitize_text(),
        "lang_pred string, score double, rejected boolean",
    )
    output_columns = {
        name: F.col("lang_pred")[name] for name in ("lang_pred", "score", "rejected")
    }
    return docs.withColumn("lang_pred", prediction).withColumns(output_columns)


def train_language_model(
    labelled_docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Train on at most ``max_examples`` rows that have a ``lang`` and a ``text`` containing letters.

    One fifth of the sample is held out to calibrate the probabilities. The result is independent of row order and
    cluster configuration.
    """
    sample = _sample_balanced(labelled_docs, max_examples)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(SEED)
    # Embeddings start at zero and stay zero for unseen subwords, so an unknown script favours no language.
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))).astype(
        np.float32
    )
    model = LanguageModel(languages.tolist(), embeddings, weights)
    if not model.languages:
        return model
    buckets, offsets = unpack_list_array(sample["subwords"].combine_chunks())
    buckets, is_holdout = buckets.to_numpy(), np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    _run_sgd(model, buckets, offsets, labels, np.flatnonzero(~is_holdout), rng)
    calibration_rows = (
        np.flatnonzero(is_holdout) if is_holdout.any() else np.arange(len(labels))
    )
    examples = [buckets[offsets[row] : offsets[row + 1]] for row in calibration_rows]
    # Add a small random subsample of each example to simulate short texts, which the sample may lack.
    examples += [
        rng.permutation(example)[: rng.choice(TRUNCATION_LENGTHS)]
        for example in examples
    ]
    means = np.array([embeddings[example].mean(axis=0) for example in examples])
    return _calibrate(
        model,
        means,
        np.array(list(map(len, examples))),
        np.tile(labels[calibration_rows], 2),
    )


class Subwords(NamedTuple):
    """A batch of texts as dictionary-encoded ``words`` and each distinct word's subword ``buckets``, with offsets."""

    words: np.ndarray
    text_bounds: np.ndarray
    buckets: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Subwords":
        words, text_bounds = unpack_list_array(pc.ascii_split_whitespace(texts))
        encoded_words = words.dictionary_encode()
        vocab_text = " ".join(
            ["", *encoded_words.dictionary.to_numpy(zero_copy_only=False), ""]
        ).lower()
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4")
        letters = np.pad(
            code_points * np.strings.isalpha(code_points.view("<U1")),
            (0, max(SUBWORD_LENGTHS)),
        )
        # Extend the n-gram at each position one character at a time. A word boundary (0) may only be first or last.
        hashes = letters[: len(code_points)] + np.uint32(1)
        can_extend = np.ones(len(code_points), bool)
        bucket_columns = []
        valid_masks = []
        has_letter = letters[: len(code_points)] > 0
        for length in range(2, max(SUBWORD_LENGTHS) + 1):
            last_char = letters[length - 1 : length - 1 + len(code_points)]
            hashes = (hashes * np.uint32(0x01000193) + last_char) * np.uint32(
                0x9E3779B1
            )
            has_letter = has_letter | (last_char > 0)
            if length in SUBWORD_LENGTHS:
                bucket_columns.append(hashes >> (32 - BUCKET_BITS))
                valid_masks.append(can_extend & has_letter)
            can_extend = can_extend & (last_char > 0)
        word_bounds = lengths_to_offsets(sum(valid_masks))[
            np.flatnonzero(code_points == ord(" "))
        ]
        buckets = np.column_stack(bucket_columns)[np.column_stack(valid_masks)].astype(
            np.intp
        )
        return cls(
            encoded_words.indices.to_numpy().astype(np.intp),
            text_bounds,
            buckets,
            word_bounds,
        )

    def means(self, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean embedding and subword count, summing each distinct word's subwords only once."""
        n_subwords = segment_sums(
            np.diff(self.word_bounds)[self.words], self.text_bounds
        )
        word_sums = (
            segment_sums(column.take(self.buckets), self.word_bounds)
            for column in embeddings.T
        )
        text_sums = np.column_stack(
            [
                segment_sums(column.take(self.words), self.text_bounds)
                for column in word_sums
            ]
        )
        return text_sums / np.maximum(n_subwords, 1)[:, None], n_subwords

    def drawn(self, max_subwords: int) -> pa.ListArray:
        """Return up to ``max_subwords`` buckets per text, sampled at even intervals across the whole text."""
        lengths, samples = np.diff(self.word_bounds), []
        for start, end in pairwise(self.text_bounds):
            words = self.words[start:end]
            offsets = lengths_to_offsets(lengths[words])
            positions = np.linspace(
                0, offsets[-1], min(max_subwords, offsets[-1]), endpoint=False
            ).astype(np.int64)
            word_indices = np.searchsorted(offsets, positions, side="right") - 1
            samples.append(
                self.buckets[
                    self.word_bounds[words[word_indices]]
                    + positions
                    - offsets[word_indices]
                ].astype(np.int32)
            )
        return pa.array(samples, pa.list_(pa.int32()))


def _sample_balanced(labelled_docs: DataFrame, max_examples: int) -> pa.Table:
    """Return ``lang`` and ``subwords`` for a stratified sample of roughly equal size per language, ordered by hash."""
    labelled_docs = labelled_docs.filter("lang IS NOT NULL").select(
        "doc_id", "lang", "text"
    )
    counts = (
        labelled_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_examples)
        .collect()
    )
    fractions = [(lang, max_examples / len(counts) / count) for lang, count in counts]
    fraction = F.create_map(
        *[F.lit(value) for pair in fractions or [("", 0.0)] for value in pair]
    )[F.col("lang")]
    sample_key = F.expr("xxhash64(doc_id, text) / pow(2, 64) + 0.5")
    subwords = apply_arrow_udf(
        lambda texts: Subwords.of(texts).drawn(SUBWORDS_PER_EXAMPLE),
        sanitize_text(),
        "array<int>",
    )
    sampled = labelled_docs.filter(sample_key < fraction).select(
        sample_key.alias("lot"), "lang", subwords.alias("subwords")
    )
    return (
        sampled.filter("size(subwords) > 0")
        .orderBy("lot", "lang")
        .limit(max_examples)
        .toArrow()
    )


def _run_sgd(
    model: LanguageModel,
    buckets: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    train_rows: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update ``model`` in place to minimise cross-entropy on ``train_rows``, with linear learning rate decay."""
    lengths = np.diff(offsets)
    targets = np.eye(len(model.languages), dtype=np.float32)
    for learning_rate in np.linspace(LEARNING_RATE, 0, STEPS, endpoint=False).tolist():
        batch = rng.choice(train_rows, BATCH_SIZE)
        n_subwords = int(rng.choice(TRUNCATION_LENGTHS))
        batch_buckets = buckets[
            offsets[batch, None]
            + rng.integers(lengths[batch, None], size=(BATCH_SIZE, n_subwords))
        ]
        means = model.embeddings[batch_buckets].mean(axis=1)
        logit_grads = _softmax(means @ model.weights) - targets[labels[batch]]
        embedding_updates = np.repeat(
            logit_grads @ model.weights.T * (learning_rate / n_subwords),
            n_subwords,
            axis=0,
        )
        flat_indices = batch_buckets.reshape(-1, 1) * DIMENSIONS + np.arange(DIMENSIONS)
        np.subtract.at(
            model.embeddings.reshape(-1),
            flat_indices.ravel(),
            embedding_updates.ravel(),
        )
        model.weights[:] -= means.T @ logit_grads * (learning_rate / BATCH_SIZE)


def _calibrate(
    model: LanguageModel, means: np.ndarray, n_subwords: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Grid-search the logit scale that minimises held-out cross-entropy. Soft targets (Platt 1999) keep it finite."""
    n_languages = len(model.languages)
    targets = (len(labels) * np.eye(n_languages)[labels] + 1) / (
        len(labels) + n_languages
    )
    param_grid = product(
        np.geomspace(0.25, 8, 16).tolist(), (1.0, 4.0, 16.0, 64.0, 256.0)
    )
    return min(
        (
            model._replace(sharpness=sharpness, damping=damping)
            for sharpness, damping in param_grid
        ),
        key=lambda candidate: -np.sum(
            targets * np.log(candidate.probabilities(means, n_subwords) + 1e-300)
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
