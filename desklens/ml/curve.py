"""Per-round validation metrics and ROC-AUC early stopping for gradient boosting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from desklens.ml.bins import BinnedBlock, build_binned_blocks
from desklens.ml.boosting import Booster, BoostingParams
from desklens.ml.escalation import (
    DEFAULT_BOOSTING_PARAMS,
    EscalationModel,
    TrainingRows,
)
from desklens.ml.text import apply_stages
from desklens.ml.trees import Tree, update_margins
from desklens.operators.bounded import create_literal_df
from desklens.operators.evaluation import roc_auc, roc_counts
from desklens.sources.scratch import materialize

# Stop after this many consecutive rounds without an improvement in ROC-AUC.
EARLY_STOPPING_ROUNDS = 20

_CURVE_SCHEMA = "boosting_round int, validation_auc double, is_best boolean"


@dataclass(frozen=True)
class TrainingCurve:
    """Validation ROC-AUC for each boosting round, and the model from the best round."""

    aucs: Sequence[float]
    model: EscalationModel

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per round, flagging the earliest round with the highest ROC-AUC."""
        best_round = _best_num_trees(self.aucs)
        rows = ((i, auc, i == best_round) for i, auc in enumerate(self.aucs, start=1))
        return create_literal_df(spark, rows, _CURVE_SCHEMA)


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    stop_words: Sequence[str],
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> TrainingCurve:
    """Train until ROC-AUC on ``validation_df`` has not improved for ``patience`` rounds.

    Trees are trained up to the earliest possible stopping round and then evaluated as a batch, so
    no tree is trained unnecessarily or evaluated twice.
    """
    if (
        validation_df.dropna(subset="is_escalated")
        .select("is_escalated")
        .distinct()
        .count()
        < 2
    ):
        raise ValueError(
            "ROC-AUC needs both escalated and other tickets among the held-out rows"
        )
    train_data = TrainingRows.prepare(train_df, stop_words)
    features_df = apply_stages(
        train_data.stages, validation_df.dropna(subset="is_escalated")
    ).select(
        "features",
        col("is_escalated").cast("double").alias("label"),
        lit(1.0).alias("weight"),
        lit(True).alias("stopping"),
    )
    with Booster(train_data.vectors, boosting) as booster:
        validation_blocks_df = materialize(
            build_binned_blocks(features_df, booster.borders)
        )
        aucs, best_round = [], 1
        while len(aucs) < (
            stop_round := min(best_round + patience, boosting.max_rounds)
        ):
            for _ in range(len(aucs), stop_round):
                booster.grow()
            new_aucs = _compute_staged_aucs(
                booster.trees, len(aucs), validation_blocks_df
            )
            aucs = truncate_at_early_stop([*aucs, *new_aucs], patience)
            best_round = _best_num_trees(aucs)
        return TrainingCurve(aucs, train_data.model(booster.model(best_round)))


def truncate_at_early_stop(aucs: Sequence[float], patience: int) -> Sequence[float]:
    """Truncate ``aucs`` after the first run of ``patience`` rounds without improvement."""
    for num_rounds in range(1, len(aucs) + 1):
        if num_rounds - _best_num_trees(aucs[:num_rounds]) == patience:
            return aucs[:num_rounds]
    return aucs


def _compute_staged_aucs(
    trees: Sequence[Tree], start: int, blocks_df: DataFrame
) -> list[float]:
    """Compute the exact ROC-AUC after each tree from index ``start`` onward, in a single pass."""

    def predict_staged_margins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            BinnedBlock.unpack(row) for batch in batches for row in batch.to_pylist()
        ):
            margins = update_margins(block, trees[:start])
            labels = pa.array(block.signs > 0)
            for tree_id in range(start, len(trees)):
                margins = update_margins(block, [trees[tree_id]], margins)
                tree_ids = np.full(len(margins), tree_id, np.int32)
                yield pa.record_batch(
                    {"tree": tree_ids, "is_escalated": labels, "margin": margins}
                )

    scored_df = blocks_df.mapInArrow(
        predict_staged_margins, "tree int, is_escalated boolean, margin double"
    )
    # Margins rank tickets in the same order as probabilities, so ROC-AUC is unchanged.
    staged_df = scored_df.withColumnRenamed("margin", "escalation_probability")
    auc_df = roc_auc(roc_counts(staged_df, ["tree"]), ["tree"])
    return [auc for _, auc in sorted(auc_df.select("tree", "roc_auc").collect())]


def _best_num_trees(aucs: Sequence[float]) -> int:
    return int(np.argmax(aucs)) + 1
