import numpy as np
import pytest

from gridpulse.operators.spatial import label_regions, spatial_grid
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.made_up import TOTALS_SCHEMA


def make_snake_region(width, n_rows):
    """Return the square IDs of one connected region that fills every other row, linked at alternating ends."""
    full_row_ids = [
        row * width + column for row in range(0, n_rows, 2) for column in range(width)
    ]
    return full_row_ids + [
        row * width + (width - 1) * (row % 4 == 1) for row in range(1, n_rows, 2)
    ]


SHAPES = {
    "snake": make_snake_region(10, 60),
    "random": np.flatnonzero(np.random.default_rng(3).random(600) < 0.58).tolist(),
    "joined only at the bottom": [
        row * 10 + column for row in range(40) for column in (0, 2)
    ]
    + [391],
    "corners, row ends and the largest id": [0, 11, 19, 20, 2**63 - 2, 2**63 - 1],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_label_regions_matches_flood_fill_across_many_bands(table, shape):
    labelled_df = label_regions(
        table("square_id bigint", [(square_id,) for square_id in SHAPES[shape]]),
        width=10,
        fan_in=4,
    )
    assert collect_sorted_rows(labelled_df) == sorted(
        brute_force.regions(SHAPES[shape], 10).items()
    )


def test_spatial_grid_supports_one_based_ids(table):
    grid_df = spatial_grid(
        table(TOTALS_SCHEMA, [(0, 9.0), (1, 0.0), (4, 7.0), (5, 9.0)]),
        width=2,
        first_id=1,
    )
    assert collect_sorted_rows(grid_df) == [
        (0, 0, 0.0, True),
        (0, 1, 0.0, False),
        (1, 0, 0.0, False),
        (1, 1, 7.0, True),
    ]
