import numpy as np
import pandas as pd
import pytest
from pytest import approx

from gridpulse.llm import quality, queries
from gridpulse.llm.quality import (
    N_STATISTICS,
    score_quality,
    text_statistics,
    train_quality_model,
)
from tests.compare import collect_sorted_rows
from tests.llm import made_up
from tests.llm.brute_force import is_held_out
from tests.llm.made_up import generate_text

EXAMPLES_SCHEMA = "doc_id bigint, quality int, statistics array<double>"


def test_held_out_accuracy_on_both_classes(spark, sample_dir):
    predictions = queries.quality_classifier(spark, sample_dir).toPandas()
    assert list(predictions.held_out) == list(map(is_held_out, predictions.doc_id))
    assert predictions.score.between(0, 1).all() and list(
        predictions.predicted
    ) == list(predictions.score >= 0.7)
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    low_quality_recall, high_quality_recall = (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    )
    assert low_quality_recall >= 0.9 and high_quality_recall >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    # Simulate low-quality documents: uppercase every third text and add exclamation marks.
    docs = [
        (n, generate_text(n) if n % 3 else generate_text(n).upper().replace(" ", "!! "))
        for n in range(120)
    ]

    def compute_scores(flip_held_out):
        labels = [
            (n, int(bool(n % 3) != (flip_held_out and is_held_out(n)))) for n, _ in docs
        ]
        folder = made_up.write_corpus(
            tmp_path_factory.mktemp("docs"), documents=docs, labels=labels
        )
        return collect_sorted_rows(
            queries.quality_classifier(spark, folder), "doc_id", "score", "predicted"
        )

    baseline = compute_scores(flip_held_out=False)
    assert baseline == compute_scores(flip_held_out=True) and [
        row[2] for row in baseline
    ] == [int(n % 3 > 0) for n, _ in docs]


def test_scores_match_reference_regularized_discriminant_analysis(table):
    rng = np.random.default_rng(0)
    labels = np.arange(400) % 4 > 0
    features = (
        rng.normal(size=(400, N_STATISTICS)) * np.where(labels, 1, 1.2)[:, None]
        + 0.2 * labels[:, None]
        + 3
    )
    examples = table(
        EXAMPLES_SCHEMA, zip(range(400), labels.astype(int).tolist(), features.tolist())
    )
    scored_df = score_quality(
        examples, train_quality_model(examples, pooling=0.3, ridge=0.1)
    )

    samples_by_class = [features[~labels], features[labels]]
    densities = []
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class)
        / 400
    )
    for samples in samples_by_class:
        covariance = (
            len(samples) * np.cov(samples.T, bias=True) + N_STATISTICS * pooled_cov
        ) / (len(samples) + N_STATISTICS)
        variances = np.diag(features.var(axis=0) + quality.MIN_VARIANCE)
        covariance = 0.9 * (0.7 * covariance + 0.3 * pooled_cov) + 0.1 * variances
        deviations = features - samples.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", deviations, np.linalg.inv(covariance), deviations
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    assert [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == approx(densities[1] / sum(densities))


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([None, 7], 0.5), ([1, 1, 1], 0.8), ([0], 1 / 3)]
)
def test_missing_class_falls_back_to_smoothed_prior(table, labels, expected):
    labelled_rows = [
        (n, label, [float(n)] * N_STATISTICS) for n, label in enumerate(labels)
    ]
    examples = table(EXAMPLES_SCHEMA, [*labelled_rows, (9, 0, None)])
    scored_df = score_quality(
        table(EXAMPLES_SCHEMA, [(1, 0, [0.5] * N_STATISTICS), (2, 0, None)]),
        train_quality_model(examples),
    )
    assert collect_sorted_rows(scored_df, "score") == [(None,), (approx(expected),)]


def test_edge_case_texts_are_scored_and_duplicates_score_equally(odd_docs):
    features_df = odd_docs.selectExpr(
        "*", "doc_id % 2 AS quality", "0 score"
    ).withColumn("statistics", text_statistics())
    actual = collect_sorted_rows(
        score_quality(features_df, train_quality_model(features_df)),
        "text",
        "score",
        "x",
    )
    assert len(actual) == len(made_up.make_edge_case_documents()) and all(
        0 <= score <= 1 and x == "mine" for _, score, x in actual
    )
    score_by_text = {text or "": score for text, score, _ in actual}
    assert [score for _, score, _ in actual] == approx(
        [score_by_text[text or ""] for text, _, _ in actual]
    )


def test_text_statistics_match_hand_computed_values(documents):
    ((actual,),) = collect_sorted_rows(
        documents([(1, "Go go 12!\n\nagain.\nagain.")]), text_statistics()
    )
    ratios = [
        1 / 24,
        2 / 24,
        5 / 24,
        2 / 24,
        1 / 24,
        3 / 5,
        2 / 5,
        1 / 5,
        2 / 5,
        1 / 3,
        6 / 24,
    ]
    assert actual == approx(
        [*np.log1p([5, 19 / 5, 5 / 3]), *np.arcsin(np.sqrt(ratios))]
    )
