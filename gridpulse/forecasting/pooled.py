"""Distributed training of a single gradient-boosted tree ensemble with squared loss.

Thresholds, splits and weights follow the rules of MLlib's ``GBTRegressor``, which keeps an object per row and visits
each at every level. Here the rows are cached in blocks with one byte per feature, which tasks aggregate into
histograms.
"""

import json
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from gridpulse.forecasting.fitting import raise_malloc_threshold
from gridpulse.session import materialize

# Bins per feature, and the approximate sample size for computing their thresholds. The seed matches the sampling seed
# of ``GBTRegressor(seed=42)``, so both choose the same thresholds.
N_BINS = 32
SAMPLE_ROWS = 10_000
SAMPLE_SEED = 444_206_279

# A block of about this many rows fits in the CPU cache during aggregation.
BLOCK_ROWS = 40_000

# Minimum row count at which the fast path pays off. It changes only the summation order: features are aggregated in
# pairs, the larger sibling's histogram is its parent's minus the smaller sibling's, and only residuals are cached.
FAST_PATH_MIN_ROWS = 200_000

# Cached predictions are updated every TREES_PER_REFRESH trees. Every TREES_PER_LINEAGE trees they are rebuilt from
# the materialized rows, which bounds their lineage.
TREES_PER_REFRESH, TREES_PER_LINEAGE = 5, 50

# With more partitions than this, histograms are merged on the executors first.
MERGE_FAN_IN = 128

NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class BinnedBlock(NamedTuple):
    """A block of rows as a (feature, row) array of bin indices, with targets and current ensemble predictions."""

    bins: np.ndarray
    targets: np.ndarray
    predictions: np.ndarray | float = 0.0


@dataclass
class Node:
    """``moments`` are the count, sum and sum of squares of the labels. Bins of ``feature`` above ``cut`` go right."""

    moments: list[float]
    feature: int = -1
    cut: int = -1
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return self.moments[1] / self.moments[0]


class Tree(NamedTuple):
    """A weighted regression tree. Nodes are keyed by heap index, with parents before their children."""

    nodes: dict[int, Node]
    weight: float


def sample_thresholds(examples: DataFrame, n_rows: int) -> list[np.ndarray]:
    """Compute each feature's candidate thresholds from a bounded sample, which depends on the physical row layout."""
    spark = examples.sparkSession
    fraction = min(SAMPLE_ROWS / n_rows, 1.0)
    sample = examples.select("features")
    if fraction < 1:
        # Sample the Java RDD, because the DataFrame and Python RDD samplers select different rows than MLlib's.
        sampled_rdd = sample._jdf.javaRDD().sample(False, fraction, SAMPLE_SEED)
        sample = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, sample._jdf.schema()),
            spark,
        )
    columns = np.array([row.features for row in sample.collect()]).T
    return [
        _equal_frequency_thresholds(column, fraction * n_rows, min(N_BINS, n_rows))
        for column in columns
    ]


def _equal_frequency_thresholds(
    sample: np.ndarray, expected_count: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split the values into similar-sized bins, padding with zeros up to ``expected_count``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_count - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    thresholds = []
    target_count = expected_count / n_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += expected_count / n_bins
    return np.array(thresholds)


def fit_boosted_trees(
    examples: DataFrame,
    thresholds: Sequence[np.ndarray],
    n_trees: int,
    max_depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees to every row's ``features`` and ``target``, with one task per partition and tree level.

    The first tree fits the targets and has weight 1. Each later tree fits twice the residuals and has weight
    ``learning_rate``.
    """
    binned = materialize(_bin_features(examples, thresholds))
    shape = len(thresholds), max(map(len, thresholds)) + 1
    use_fast_path = binned.selectExpr("sum(n_rows)").first()[0] >= FAST_PATH_MIN_ROWS
    trees, cached_rdds = [], []
    try:
        for start in range(0, n_trees, TREES_PER_REFRESH):
            if start % TREES_PER_LINEAGE:
                blocks = cached_rdds[-1].map(
                    partial(_update_predictions, trees[-TREES_PER_REFRESH:])
                )
            else:
                blocks = binned.rdd.map(_to_block).map(
                    partial(_update_predictions, trees.copy())
                )
            if use_fast_path:
                blocks = blocks.map(_to_residuals)
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            for _ in range(min(TREES_PER_REFRESH, n_trees - start)):
                slope, weight = (2.0, learning_rate) if trees else (1.0, 1.0)
                updated_blocks = blocks.map(partial(_update_predictions, trees[start:]))
                trees.append(
                    Tree(
                        _grow_tree(
                            updated_blocks, shape, max_depth, slope, use_fast_path
                        ),
                        weight,
                    )
                )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return trees


def _bin_features(examples: DataFrame, thresholds: Sequence[np.ndarray]) -> DataFrame:
    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        features = np.concatenate(
            [batch["features"].flatten().to_numpy() for batch in batches]
        )
        targets = np.concatenate([batch["target"].to_numpy() for batch in batches])
        bins = np.array(
            list(
                map(np.searchsorted, thresholds, features.reshape(len(targets), -1).T)
            ),
            np.uint8,
        )
        return pa.record_batch(
            {
                "n_rows": [len(targets)],
                "bins": [bins.tobytes()],
                "targets": [targets.tobytes()],
            }
        )

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            buffered.append(batch)
            if sum(map(len, buffered)) >= BLOCK_ROWS:
                yield build_block(buffered)
                buffered = []
        if buffered:
            yield build_block(buffered)

    return examples.select("features", "target").mapInArrow(
        bin_partition, "n_rows bigint, bins binary, targets binary"
    )


def _to_block(row) -> BinnedBlock:
    targets = np.frombuffer(row.targets)
    return BinnedBlock(
        np.frombuffer(row.bins, np.uint8).reshape(-1, len(targets)), targets
    )


def _to_residuals(block: BinnedBlock) -> BinnedBlock:
    return BinnedBlock(block.bins, block.targets - block.predictions)


def _find_leaf_indices(nodes: dict[int, Node], bins: np.ndarray) -> np.ndarray:
    """Return the heap index of the leaf that each row reaches."""
    leaf_indices = np.zeros(bins.shape[1], np.min_scalar_type(max(nodes, default=0)))
    for index, node in nodes.items():
        if node.feature >= 0:
            child_offsets = (bins[node.feature] > node.cut).view(
                np.uint8
            ) + leaf_indices.dtype.type(index + 1)
            leaf_indices += child_offsets * (leaf_indices == index).view(np.uint8)
    return leaf_indices


def _update_predictions(trees: Sequence[Tree], block: BinnedBlock) -> BinnedBlock:
    predictions = block.predictions
    for tree in trees:
        node_values = np.zeros(max(tree.nodes) + 1)
        node_values[list(tree.nodes)] = [
            node.mean * tree.weight for node in tree.nodes.values()
        ]
        predictions = predictions + node_values.take(
            _find_leaf_indices(tree.nodes, block.bins)
        )
    return block._replace(predictions=predictions)


def _grow_tree(
    blocks: RDD,
    shape: tuple[int, int],
    max_depth: int,
    slope: float,
    use_fast_path: bool,
) -> dict[int, Node]:
    """Grow a tree level by level to fit ``slope`` times the residuals, and return its nodes."""
    nodes, frontier, parent_histograms = {}, [0], {}
    reduce_depth = 1 + (blocks.getNumPartitions() > MERGE_FAN_IN)
    for _ in range(max_depth):
        smaller_siblings = (
            _map_to_smaller_sibling(nodes, frontier) if use_fast_path else {}
        )
        counted = sorted({smaller_siblings.get(index, index) for index in frontier})
        partial_histograms = blocks.mapPartitions(
            partial(_compute_histograms, nodes, counted, shape, slope, use_fast_path)
        )
        histograms = dict(
            zip(counted, partial_histograms.treeReduce(add, reduce_depth))
        )
        histograms |= {
            index: parent_histograms[(index - 1) // 2] - histograms[sibling]
            for index, sibling in smaller_siblings.items()
        }
        frontier, parent_histograms = [
            child
            for index in frontier
            for child in _split_node(nodes, index, histograms[index])
        ], histograms
        if not frontier:
            break
    return nodes


def _map_to_smaller_sibling(
    nodes: dict[int, Node], frontier: list[int]
) -> dict[int, int]:
    size_keys = {index: (node.moments[0], index) for index, node in nodes.items()}
    siblings = {
        index: index + 1 if index % 2 else index - 1 for index in frontier if index
    }
    return {
        index: sibling
        for index, sibling in siblings.items()
        if size_keys[index] > size_keys[sibling]
    }


def _compute_histograms(
    nodes: dict[int, Node],
    counted: list[int],
    shape: tuple[int, int],
    slope: float,
    paired: bool,
    blocks: Iterable,
) -> Iterator[np.ndarray]:
    """Yield histograms of the label moments for the ``counted`` nodes, with axes (node, moment, feature, bin).

    If ``paired``, each feature in the first half shares a joint histogram with one in the second half, and the
    per-feature histograms are recovered as its marginals.
    """
    raise_malloc_threshold()
    n_features, n_bins = shape
    n_tables, n_cells = ((n_features + 1) // 2, n_bins**2) if paired else shape
    counts = np.zeros((n_tables, len(counted) * n_cells), int)
    # Store labels in the real part and their squares in the imaginary part, so that one pass accumulates both.
    sums = np.zeros(counts.shape, complex)
    node_offsets = np.full(max(nodes, default=0) + 1, -1)
    node_offsets[counted] = n_cells * np.arange(len(counted))
    for bins, targets, predictions in blocks:
        offsets, labels = node_offsets.take(_find_leaf_indices(nodes, bins)), slope * (
            targets - predictions
        )
        if len(active_rows := np.flatnonzero(offsets >= 0)) < len(offsets):
            bins, offsets, labels = (
                array.take(active_rows, axis=-1) for array in (bins, offsets, labels)
            )
        codes = (
            bins[:n_tables] * np.uint16(n_bins) + bins[-n_tables:] if paired else bins
        )
        label_stats = np.empty(len(labels), complex)
        cell_indices = np.empty_like(offsets)
        label_stats.real, label_stats.imag = labels, labels * labels
        for table_codes, table_counts, table_sums in zip(codes, counts, sums):
            np.add(offsets, table_codes, out=cell_indices)
            table_counts += np.bincount(cell_indices, minlength=len(table_counts))
            np.add.at(table_sums, cell_indices, label_stats)
    if paired:
        counts, sums = (
            _marginal_histograms(tables, n_features, n_bins)
            for tables in (counts, sums)
        )
    yield np.stack([counts, sums.real, sums.imag]).reshape(
        3, n_features, -1, n_bins
    ).transpose(2, 0, 1, 3)


def _marginal_histograms(
    tables: np.ndarray, n_features: int, n_bins: int
) -> np.ndarray:
    joint = tables.reshape(len(tables), -1, n_bins, n_bins)
    return np.concatenate([joint[: n_features // 2].sum(axis=3), joint.sum(axis=2)])


def _variance(moments):
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count


def _split_node(nodes: dict[int, Node], index: int, histogram: np.ndarray) -> list[int]:
    """Apply the split with the largest positive variance reduction, if any, and return the splittable children."""
    left = histogram.cumsum(axis=-1)
    right = left[..., -1:] - left
    node = nodes.setdefault(index, Node((left[:, 0, 0] + right[:, 0, 0]).tolist()))
    n_rows = node.moments[0]
    with np.errstate(all="ignore"):
        gains = (
            _variance(node.moments)
            - left[0] / n_rows * _variance(left)
            - right[0] / n_rows * _variance(right)
        )
    gains[(left[0] == 0) | (right[0] == 0)] = 0
    feature, split_bin = divmod(int(gains.argmax()), gains.shape[1])
    if gains[feature, split_bin] <= 0:
        return []
    node.feature, node.cut, node.gain = (
        feature,
        split_bin,
        float(gains[feature, split_bin]),
    )
    children = {
        2 * index + 1: left[:, feature, split_bin].tolist(),
        2 * index + 2: right[:, feature, split_bin].tolist(),
    }
    nodes.update({child: Node(moments) for child, moments in children.items()})
    return [
        child
        for child, moments in children.items()
        if abs(_variance(moments)) >= np.finfo(float).eps
    ]


def save_gbt_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
    path: str,
    **params,
) -> None:
    """Write the trees to a new ``path`` readable by ``GBTRegressionModel.load``. ``params`` use MLlib's names."""

    def build_metadata(class_name: str, uid: str, param_map: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uid,
            "sparkVersion": spark.version,
        }
        settings = {
            "paramMap": param_map | {"impurity": "variance"},
            "defaultParamMap": {},
        }
        return json.dumps(
            header | settings | sizes | {"timestamp": int(1000 * time.time())}
        )

    node_rows, tree_rows = [], []
    for tree_id, tree in enumerate(trees):
        tree_rows.append(
            (
                tree_id,
                build_metadata("DecisionTreeRegressionModel", f"tree_{tree_id}", {}),
                tree.weight,
            )
        )
        node_ids = {index: node_id for node_id, index in enumerate(tree.nodes)}
        for index, node in tree.nodes.items():
            stats = (
                node.mean,
                _variance(node.moments),
                node.moments,
                int(node.moments[0]),
                node.gain,
            )
            children = node_ids.get(2 * index + 1, -1), node_ids.get(2 * index + 2, -1)
            split = (
                node.feature,
                (
                    [float(thresholds[node.feature][node.cut])]
                    if node.feature >= 0
                    else []
                ),
                -1,
            )
            node_rows.append((tree_id, (node_ids[index], *stats, *children, split)))
    model_metadata = build_metadata(
        "GBTRegressionModel",
        "pooled_trees",
        params,
        numFeatures=len(thresholds),
        numTrees=len(trees),
    )

    def single_file_writer(rows: list, schema: str):
        return spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write

    single_file_writer(node_rows, NODE_SCHEMA).parquet(f"{path}/data")
    single_file_writer(
        tree_rows, "treeID int, metadata string, weights double"
    ).parquet(f"{path}/treesMetadata")
    single_file_writer([(model_metadata,)], "value string").text(f"{path}/metadata")
