from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from gridpulse.operators.ranking import exact_quantiles
from gridpulse.operators.sampling import exact_sample
from gridpulse.operators.totals import rank_squares, square_totals
from gridpulse.queries import exports
from tests.compare import collect_sorted_rows
from tests.made_up import SLOT, SPLIT_TIME, TOTALS_SCHEMA, make_series_rows


@pytest.fixture
def many_partitions(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_ranks_are_consecutive_across_partitions_and_large_ties(table, many_partitions):
    totals = [
        (square_id, float(square_id % 3 and square_id % 101))
        for square_id in range(3000)
    ]
    ranked_df = rank_squares(table(TOTALS_SCHEMA, totals))
    expected = sorted(totals, key=lambda row: (-row[1], row[0]))
    assert [tuple(row) for row in ranked_df.collect()] == [
        (*row, rank) for rank, row in enumerate(expected, 1)
    ]
    assert (
        max(
            size
            for _, size in ranked_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 750
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"), st.sampled_from([0.0, 1.0]) | st.floats(-1e6, 1e6)
        ),
        min_size=1,
    )
)
def test_exact_quantiles_match_numpy(table, values):
    df = table(
        "square_id bigint, kind string, x double",
        [(i, *row) for i, row in enumerate(values)],
    )
    actual = collect_sorted_rows(
        exact_quantiles(df, "x", {"q1": 0.25, "median": 0.5, "top": 1.0}, by=["kind"])
    )
    assert [kind for kind, *_ in actual] == sorted({kind for kind, _ in values})
    for kind, *quantiles in actual:
        assert quantiles == approx(
            np.quantile([x for k, x in values if k == kind], [0.25, 0.5, 1]), abs=1e-6
        )


def test_totals_are_independent_of_row_order(table):
    rng = np.random.default_rng(1)
    values = 10 ** rng.uniform(-4, 6, 5000)
    rows = [
        row
        for square_id in range(6)
        for row in make_series_rows(
            square_id, SPLIT_TIME, rng.permutation(values), SLOT
        )
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    square_totals(table("readings", rows).repartition(7)), "total"
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "n_rows, n_drawn", [(0, 0), (50, 0), (51, 1), (150, 2), (250, 2), (351, 4)]
)
def test_sample_size_rounds_half_to_even(table, n_rows, n_drawn):
    assert (
        exact_sample(
            table("readings", make_series_rows(1, SPLIT_TIME, range(n_rows)))
        ).count()
        == n_drawn
    )


def test_sample_depends_on_seed_but_not_partitioning(awkward, many_partitions):
    def draw_sample(df, **options):
        return repr(collect_sorted_rows(exact_sample(df, Fraction(1, 10), **options)))

    readings_df = awkward("readings")
    assert draw_sample(readings_df) == draw_sample(
        readings_df.repartition(5).sortWithinPartitions("traffic")
    )
    assert draw_sample(readings_df) != draw_sample(readings_df, seed=1)


def test_full_sample_keeps_rows_with_missing_timestamp_or_traffic(awkward):
    assert repr(
        collect_sorted_rows(exact_sample(awkward("readings"), Fraction(1)))
    ) == repr(collect_sorted_rows(awkward("readings")))


def test_sample_is_uniform_subset(spark, data_dir):
    sample = exports.sample_rows(spark, data_dir).toArrow().to_pandas()
    readings = pd.read_parquet(f"{data_dir}/readings.parquet")
    assert (
        len(sample.drop_duplicates().merge(readings))
        == len(sample)
        == round(len(readings) / 100)
    )
    for key_fn in (lambda pdf: pdf.square_id, lambda pdf: pdf.ts.dt.date):
        group_sizes = key_fn(readings).value_counts()
        sample_sizes = key_fn(sample).value_counts()
        for key, size in group_sizes[group_sizes >= 1000].items():
            assert sample_sizes.get(key, 0) == approx(
                size / 100, abs=5 * (size / 100) ** 0.5
            )
