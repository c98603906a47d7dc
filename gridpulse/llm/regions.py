"""Partition the vector space into regions, so that a query does not have to probe every shard of an index.

A single random-projection tree, fitted on a bounded sample, splits vectors by direction into roughly balanced regions.
"""

import math
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.batches import apply_arrow_udf
from gridpulse.llm.forest import iter_leaves_best_first, build_forest

MAX_REGIONS = 1024

# Limits on the sample that the tree is fitted on: the number of vectors, and the total number of values in them.
SAMPLE_ROWS, SAMPLE_VALUES = 32_768, 2 << 20


class Router(NamedTuple):
    """The tree's splitting hyperplanes (``planes``, laid out as in a forest) and the number of regions a query probes.

    The tree supports one vector dimension. Vectors and queries of any other dimension are routed to region 0.
    """

    planes: np.ndarray
    n_visits: int

    @property
    def n_regions(self) -> int:
        return self.planes.shape[1]

    @property
    def width(self) -> int:
        return self.planes.shape[2] - 1

    def everywhere(self) -> "Router":
        """Return a copy of this router that probes all regions for every query."""
        return self._replace(n_visits=self.n_regions)

    def route(self, query: np.ndarray) -> list[int]:
        """Return the regions to probe for a query, in best-first order."""
        return (
            list(islice(iter_leaves_best_first(self.planes, query), self.n_visits))
            if len(query) == self.width
            else [0]
        )

    def routes(self) -> Column:
        """Return a column with the regions to probe for each ``embedding``; see ``route``."""

        def route_batch(queries: pa.Array) -> pa.Array:
            return pa.array(
                [self.route(np.array(query.values, float)) for query in queries],
                pa.list_(pa.int32()),
            )

        return (
            apply_arrow_udf(route_batch, "embedding", "array<int>")
            if self.n_regions > 1
            else F.array(F.lit(0))
        )

    def home(self) -> Column:
        """Return a column with the region that contains each ``embedding``."""

        def assign_regions(vectors: pa.Array) -> pa.Array:
            has_expected_dim = vectors.value_lengths().to_numpy() == self.width
            points = normalize_rows(
                as_matrix(vectors.filter(has_expected_dim), self.width)
            )
            nodes = np.ones(len(points), np.int32)
            regions = np.zeros(len(vectors), np.int32)
            for _ in range(self.n_regions.bit_length() - 1):
                planes = self.planes[0, nodes]
                nodes = 2 * nodes + (
                    (planes[:, :-1] * points).sum(axis=1) + planes[:, -1] > 0
                )
            regions[has_expected_dim] = nodes - self.n_regions
            return pa.array(regions)

        return (
            apply_arrow_udf(assign_regions, "embedding", "int")
            if self.n_regions > 1
            else F.lit(0)
        )


def fit_router(
    vectors: DataFrame, n_regions: int, sample_rows: int = SAMPLE_ROWS
) -> Router:
    """Fit a router on the vectors of the most common dimension. The returned router probes all regions.

    ``vectors`` must be materialized and valid. ``n_regions`` is rounded up to a power of two, and is limited by
    ``MAX_REGIONS`` and by the number of distinct sampled vectors.
    """
    if n_regions <= 1:
        return Router(np.zeros((1, 1, 1), np.float32), 1)
    dim_counts = vectors.groupBy(F.size("embedding").alias("width")).count()
    dim, n_rows = dim_counts.orderBy(F.desc("count"), "width").first()
    max_rows = max(1, min(sample_rows, SAMPLE_VALUES // dim))
    sample = drawn(
        vectors.filter(F.size("embedding") == dim), n_rows, max_rows
    ).toArrow()
    points = np.unique(normalize_rows(as_matrix(sample["embedding"], dim)), axis=0)
    leaf_size = math.ceil(len(points) / min(n_regions, MAX_REGIONS))
    planes = build_forest(points, 1, leaf_size, np.random.default_rng(0)).planes
    return Router(planes, planes.shape[1])


def drawn(vectors: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of the ``n_rows`` vectors by id hash. A pre-filter avoids shuffling most other rows."""
    sample_key = F.expr("xxhash64(vec_id, 'lot') / pow(2, 64) + 0.5")
    return (
        vectors.filter(sample_key < (2 * max_rows + 64) / max(n_rows, 1))
        .orderBy(sample_key, "vec_id")
        .limit(max_rows)
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling it first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def as_matrix(lists: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert Arrow lists of length ``dim`` to a float64 matrix with one row per list."""
    return np.array(pc.list_flatten(lists), np.float64).reshape(-1, dim)
