"""Incremental gradient boosting on sparse features.

Uses the same loss, binning and split criteria as MLlib's ``GBTClassifier`` and produces the same
model type. MLlib scans every feature of every row at each level, even though comment vectors are
sparse, and it cannot resume training. Here each level is one aggregation over non-zero features.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from desklens.ml.bins import BinnedBlock, compute_bin_edges, build_binned_blocks
from desklens.ml.trees import (
    Split,
    Node,
    Tree,
    to_mllib_model,
    predict_leaves,
    update_margins,
)

# Input partitions per task. Binned rows are much smaller than vectors, so a task can hold several.
_PARTITIONS_PER_TASK = 10
# Recompute margins from scratch every this many trees to keep the RDD lineage short.
_CHECKPOINT_INTERVAL = 20
# treeReduce fan-in: above this many tasks, partial sums are merged on the executors first.
_FAN_IN = 128
# Gains, and relative differences between gains, below these thresholds are floating-point noise.
_LEAST_GAIN, _TIE = 1e-15, 1e-10


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    max_rounds: int = 200
    max_depth: int = 4
    learning_rate: float = 0.05
    # Smaller leaves overfit to individual, heavily weighted escalations.
    min_leaf_rows: int = 20
    # Terms are near-binary and ticket fields have low cardinality; more bins only add network I/O.
    max_bins: int = 8
    # Early stopping: fraction of training rows held out, and minimum relative loss improvement.
    stopping_share: float = 0.15
    stopping_gain: float = 0.0005


class Booster:
    """Incremental trainer on ``features``, ``label`` and ``weight``, holding out ``stopping`` rows.

    The data stays cached until the ``with`` block exits.
    """

    def __init__(self, features_df: DataFrame, boosting: BoostingParams) -> None:
        self._spark = features_df.sparkSession
        self._boosting = boosting
        self.borders = compute_bin_edges(
            features_df.filter("NOT stopping"), boosting.max_bins
        )
        self.trees: list[Tree] = []
        self._roots: list[Node] = []
        self._weights: list[float] = []

        cores = self._spark.sparkContext.defaultParallelism
        partitions = features_df.rdd.getNumPartitions()
        self._tasks = min(
            partitions, cores * math.ceil(partitions / cores / _PARTITIONS_PER_TASK)
        )
        blocks_df = build_binned_blocks(features_df, self.borders).repartition(
            self._tasks
        )
        self._unscored = blocks_df.rdd.map(lambda row: (BinnedBlock.unpack(row), 0.0))
        self._cached: list[RDD] = []
        self._score(self._unscored, [])

    def __enter__(self) -> Booster:
        return self

    def __exit__(self, *_: object) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def grow(self) -> None:
        """Add a tree. The first fits the labels with weight 1; later ones use the learning rate."""
        root, leaves, cuts = self._next_tree()
        weight = self._boosting.learning_rate if self.trees else 1.0
        self.trees.append(
            Tree(cuts, weight * np.array([leaf.prediction for leaf in leaves]))
        )
        self._roots.append(root)
        self._weights.append(weight)
        if len(self.trees) % _CHECKPOINT_INTERVAL:
            self._score(self._cached[-1], self.trees[-1:])
        else:
            self._score(self._unscored, self.trees[:])

    def stopping_loss(self) -> float:
        """Return the current ensemble's weighted mean loss on the ``stopping`` rows."""
        total_loss, total_weight = self._summed(_compute_validation_loss)
        return total_loss / total_weight

    def model(self, num_trees: int) -> GBTClassificationModel:
        """Build an MLlib model from the first ``num_trees`` trees."""
        params = {
            "impurity": "variance",
            "maxIter": self._boosting.max_rounds,
            "maxDepth": self._boosting.max_depth,
            "stepSize": float(self._boosting.learning_rate),
            "minInstancesPerNode": self._boosting.min_leaf_rows,
            "maxBins": self._boosting.max_bins,
            "weightCol": "weight",
        }
        roots = self._roots[:num_trees]
        weights = self._weights[:num_trees]
        return to_mllib_model(self._spark, roots, weights, len(self.borders), params)

    def _next_tree(self) -> tuple[Node, list[Node], list[Split]]:
        """Grow a tree level by level, using histogram subtraction for the larger sibling."""
        num_bins, cuts = self.borders.shape[1], []
        level_hists = {0: self._histograms(cuts, [0])[0]}
        root = Node(*level_hists[0][:, 0].sum(axis=1))
        leaves = [root]
        for depth in range(1, self._boosting.max_depth + 1):
            siblings = {}
            for leaf, histogram in level_hists.items():
                gain, feature, split_bin = _find_best_split(
                    histogram, self._boosting.min_leaf_rows
                )
                if gain < _LEAST_GAIN:
                    continue
                node, child_hists = leaves[leaf], np.hsplit(
                    histogram[:, feature], [split_bin + 1]
                )
                node.gain, node.feature = gain, feature
                node.threshold = self.borders[feature, split_bin]
                node.children = leaves[leaf], right = tuple(
                    Node(*h.sum(axis=1)) for h in child_hists
                )
                leaves.append(right)
                cuts.append(
                    Split(
                        leaf,
                        feature * num_bins + split_bin + 1,
                        (feature + 1) * num_bins,
                    )
                )
                smaller, larger = sorted(
                    (leaf, len(cuts)), key=lambda index: leaves[index].rows
                )
                siblings[smaller] = larger, histogram
            if not siblings or depth == self._boosting.max_depth:
                break
            level_hists = dict(zip(siblings, self._histograms(cuts, list(siblings))))
            level_hists |= {
                larger: parent - level_hists[smaller]
                for smaller, (larger, parent) in siblings.items()
            }
        return root, leaves, cuts

    def _histograms(self, cuts: Sequence[Split], wanted: Sequence[int]) -> np.ndarray:
        """Aggregate the four ``Node`` statistics by ``wanted`` leaf, statistic, feature and bin."""
        num_cells = self.borders.size
        is_first = not self.trees
        stats = self._summed(
            partial(
                _compute_histograms,
                cuts=cuts,
                wanted=wanted,
                cells=num_cells,
                first=is_first,
            )
        )
        histograms = stats[..., :num_cells].reshape(
            -1, len(wanted), *self.borders.shape
        )
        histograms[..., 0] = stats[..., num_cells:] - histograms.sum(axis=-1)
        return histograms.swapaxes(0, 1)

    def _score(self, scored_rdd: RDD, trees: Sequence[Tree]) -> None:
        updated_rdd = scored_rdd.map(
            lambda pair: (pair[0], update_margins(pair[0], trees, pair[1]))
        )
        self._cached.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK))

    def _summed(
        self, stats_fn: Callable[[BinnedBlock, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        depth = max(math.ceil(math.log(self._tasks, _FAN_IN)), 1)
        totals = (
            self._cached[-1]
            .map(lambda pair: stats_fn(*pair))
            .treeReduce(operator.add, depth)
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return totals


def _compute_histograms(
    block: BinnedBlock,
    margins: np.ndarray,
    cuts: Sequence[Split],
    wanted: Sequence[int],
    cells: int,
    first: bool,
) -> np.ndarray:
    """Compute each ``wanted`` leaf's four statistics per (feature, bin) cell, then its totals."""
    targets = block.signs if first else 2 * (block.signs - np.tanh(margins))
    offsets = np.full(len(cuts) + 1, -1)
    offsets[wanted] = np.arange(len(wanted)) * (cells + 1)
    offsets = offsets.take(predict_leaves(block, cuts))
    mask = (offsets >= 0) & ~block.stopping

    entry_indices = np.flatnonzero(mask.take(block.rows))
    row_indices = np.flatnonzero(mask)
    rows = np.append(block.rows.take(entry_indices), row_indices)
    cell_counts = np.append(
        np.diff(np.searchsorted(entry_indices, block.starts)), len(row_indices)
    )
    keys = np.repeat(np.arange(cells + 1), cell_counts)
    keys += offsets.take(rows)
    size = len(wanted) * (cells + 1)
    stats = [np.bincount(keys, minlength=size)]
    stats += [
        np.bincount(keys, (block.weights * targets**n).take(rows), size)
        for n in range(3)
    ]
    return np.array(stats, np.float64).reshape(len(stats), len(wanted), -1)


def _compute_validation_loss(block: BinnedBlock, margins: np.ndarray) -> np.ndarray:
    weights = block.weights * block.stopping
    losses = 2 * np.logaddexp(0, -2 * block.signs * margins)
    return np.array([(weights * losses).sum(), weights.sum()])


def _find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[float, int, int]:
    """Return (gain, feature, last left bin) for the first split with maximum variance reduction."""
    left = histogram.cumsum(axis=-1)
    right = left[..., -1:] - left
    is_valid = np.minimum(left[0], right[0]) >= max(min_leaf_rows, 1)
    (_, left_weight, left_sum, _), (_, right_weight, right_sum, _) = (
        left[:, is_valid],
        right[:, is_valid],
    )
    mean_diff = left_sum / left_weight - right_sum / right_weight
    gains = np.zeros(is_valid.shape)
    gains[is_valid] = (
        left_weight * right_weight * (mean_diff / (left_weight + right_weight)) ** 2
    )
    feature, split_bin = np.argwhere(gains >= gains.max() * (1 - _TIE))[0].tolist()
    return float(gains[feature, split_bin]), feature, split_bin
