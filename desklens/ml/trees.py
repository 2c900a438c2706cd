"""Regression tree inference on binned rows and conversion to an MLlib ensemble."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from desklens.ml.bins import BinnedBlock
from desklens.operators.bounded import create_literal_df
from desklens.sources.scratch import scratch_path

_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
# Tree ID, metadata JSON and tree weight.
_TREES_SCHEMA = "_1 int, _2 string, _3 double"


@dataclass
class Node:
    """Tree node with row count, total weight, and weighted sums of targets and squared targets."""

    rows: float
    weight: float
    total: float
    squares: float
    feature: int = -1
    threshold: float = np.nan
    gain: float = -1.0
    children: tuple[Node, ...] = ()

    @property
    def prediction(self) -> float:
        """Weighted mean target, rounded so equal leaves match regardless of summation order."""
        return round(self.total / self.weight, 12)


class Split(NamedTuple):
    """A split that reassigns the rows of ``leaf`` within a cell range to the next leaf index."""

    leaf: int
    first_cell: int
    end_cell: int


class Tree(NamedTuple):
    """Executor-side tree representation: its splits and each leaf's margin contribution."""

    cuts: Sequence[Split]
    values: np.ndarray


def predict_leaves(block: BinnedBlock, cuts: Sequence[Split]) -> np.ndarray:
    """Return the leaf index of each row."""
    leaf_ids = np.zeros(len(block.signs), np.intp)
    for new_leaf_id, split in enumerate(cuts, start=1):
        row_indices = block.rows[
            block.starts[split.first_cell] : block.starts[split.end_cell]
        ]
        leaf_ids.put(
            row_indices.compress(leaf_ids.take(row_indices) == split.leaf), new_leaf_id
        )
    return leaf_ids


def update_margins(
    block: BinnedBlock, trees: Sequence[Tree], base_margins: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return each row's margin after adding the contributions of ``trees``."""
    margins = np.zeros(len(block.signs)) + base_margins
    for tree in trees:
        margins += tree.values.take(predict_leaves(block, tree.cuts))
    return margins


def to_mllib_model(
    spark: SparkSession,
    roots: Sequence[Node],
    weights: Sequence[float],
    num_features: int,
    params: Mapping[str, Any],
) -> GBTClassificationModel:
    """Write the trees in MLlib's format (node and tree tables, JSON metadata) and load them."""

    def build_metadata(class_name: str, **fields: Any) -> str:
        defaults = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"{class_name.rpartition('.')[2]}_{uuid.uuid4().hex[:12]}",
            "paramMap": {},
            "defaultParamMap": {},
        }
        return json.dumps(defaults | fields)

    path = scratch_path(spark, "trees")
    nodes = (
        (tree_id, row)
        for tree_id, root in enumerate(roots)
        for row in _flatten_nodes(root, 0)
    )
    create_literal_df(spark, nodes, _NODES_SCHEMA).coalesce(1).write.parquet(
        f"{path}/data"
    )
    tree_class = "regression.DecisionTreeRegressionModel"
    trees = (
        (tree_id, build_metadata(tree_class), weight)
        for tree_id, weight in enumerate(weights)
    )
    create_literal_df(spark, trees, _TREES_SCHEMA).coalesce(1).write.parquet(
        f"{path}/treesMetadata"
    )
    sizes = {"numFeatures": num_features, "numTrees": len(roots)}
    metadata = build_metadata(
        "classification.GBTClassificationModel", paramMap=params, **sizes
    )
    create_literal_df(spark, [[metadata]], "value string").write.text(
        f"{path}/metadata"
    )
    return GBTClassificationModel.read().session(spark).load(path)


def _flatten_nodes(node: Node, node_id: int) -> list[dict[str, Any]]:
    """Flatten a subtree into rows, assigning IDs in preorder starting at ``node_id``."""
    descendants, child_ids = [], []
    for child in node.children:
        child_ids.append(node_id + 1 + len(descendants))
        descendants += _flatten_nodes(child, child_ids[-1])
    left_id, right_id = child_ids or (-1, -1)
    row = {
        "id": node_id,
        "prediction": node.prediction,
        "impurity": max(node.squares / node.weight - node.prediction**2, 0.0),
        "impurityStats": [node.weight, node.total, node.squares],
        "rawCount": int(node.rows),
        "gain": node.gain,
        "leftChild": left_id,
        "rightChild": right_id,
        "split": {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": [node.threshold] if child_ids else [],
            "numCategories": -1,
        },
    }
    return [row, *descendants]
