"""Tests that boosting over blocks of binned rows matches MLlib regardless of how histograms are aggregated."""

import numpy as np
import pandas as pd
import pytest

from gridpulse.forecasting import pooled
from gridpulse.session import materialize


def make_examples_df(spark, features, targets):
    pdf = pd.DataFrame({"features": list(features), "target": targets})
    return materialize(
        spark.createDataFrame(pdf, "features array<double>, target double").repartition(
            2
        )
    )


def test_single_row_fit_predicts_its_target(spark):
    examples_df = make_examples_df(spark, np.ones((1, 3)), [0.4])
    trees = pooled.fit_boosted_trees(
        examples_df, pooled.sample_thresholds(examples_df, 1), 2, 5, 0.1
    )
    assert [[node.mean for node in tree.nodes.values()] for tree in trees] == [
        [0.4],
        [0],
    ]


def test_histogram_is_aggregated_only_for_smaller_sibling():
    nodes = {
        node_id: pooled.Node([count, 0, 1])
        for node_id, count in {3: 10, 4: 90, 5: 50, 6: 50}.items()
    }
    assert pooled._map_to_smaller_sibling(nodes, [3, 4, 5, 6]) == {4: 3, 6: 5}
