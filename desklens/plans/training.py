"""Train the category and escalation models, evaluate them on held-out data, and score tickets.

``examples`` is an ``ml.examples.training_set`` materialized by ``ml.text.materialize_terms``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, isnull, lit

from desklens.functions import rules
from desklens.ml.category import CategoryModel
from desklens.ml.curve import fit_with_early_stopping
from desklens.ml.escalation import EscalationModel
from desklens.ml.examples import training_set
from desklens.ml.split import TEST, TRAIN, with_split
from desklens.ml.store import ModelStore
from desklens.ml.text import collect_stop_words, materialize_terms
from desklens.operators import evaluation
from desklens.operators.bounded import create_literal_df
from desklens.operators.groups import union_all
from desklens.operators.staging import stage_table
from desklens.parallel import run_in_parallel
from desklens.plans.build import publish_scores
from desklens.plans.reports import publish_reports
from desklens.sources.schemas import TICKET_ML_SCORES
from desklens.sources.scratch import materialize
from desklens.sources.warehouse import Warehouse

_OUTPUT_COLUMNS = (
    "ticket_id",
    "predicted_category",
    "category_confidence",
    "escalation_probability",
)

_log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """A fitted model and all examples with their train/test split assignments."""

    model: CategoryModel | EscalationModel
    examples: DataFrame

    def predictions(self) -> DataFrame:
        """Return predictions for all examples."""
        return self.model.predict(self.examples)

    def held_out(self) -> DataFrame:
        """Return predictions for the held-out test split."""
        return self.model.predict(_filter_split(self.examples, TEST))


def load_examples(warehouse: Warehouse) -> DataFrame:
    """Build training examples from the warehouse's ticket facts and raw comments."""
    comments = stage_table("ticket_comments", warehouse.read("raw", "ticket_comments"))
    return training_set(warehouse.read("marts", "fct_tickets"), comments)


def load_training_inputs(warehouse: Warehouse) -> tuple[DataFrame, list[str]]:
    """Load the examples and stop words, tokenizing once for reuse across training passes."""
    examples = load_examples(warehouse)
    stop_words = collect_stop_words(warehouse.read("raw", "stop_words"))
    return materialize_terms(examples, stop_words), stop_words


def train_category(examples: DataFrame, stop_words: Sequence[str]) -> TrainingResult:
    """Fit the category model on a stratified 80% training split."""
    split_df = with_split(examples, "category")
    return TrainingResult(
        CategoryModel.fit(_filter_split(split_df, TRAIN), stop_words), split_df
    )


def train_escalation(examples: DataFrame, stop_words: Sequence[str]) -> TrainingResult:
    """Fit the escalation model on a stratified 80% training split."""
    split_df = with_split(examples, "is_escalated")
    return TrainingResult(
        EscalationModel.fit(_filter_split(split_df, TRAIN), stop_words), split_df
    )


def train_models(
    examples: DataFrame, stop_words: Sequence[str]
) -> tuple[TrainingResult, TrainingResult]:
    """Fit the category and escalation models in parallel."""
    training_tasks = {
        "category": partial(train_category, examples, stop_words),
        "escalation": partial(train_escalation, examples, stop_words),
    }
    trained = run_in_parallel(examples.sparkSession, training_tasks)
    return trained["category"], trained["escalation"]


def train_and_save(
    examples: DataFrame, stop_words: Sequence[str], store: ModelStore
) -> DataFrame:
    """Train and save both models, and return dataset statistics and a test score for each.

    ``test_score`` is accuracy for the category model and ROC-AUC for the escalation model.
    """
    category, escalation = train_models(examples, stop_words)
    store.save(category.model, escalation.model)
    is_correct = col("predicted_category") == col("category")
    accuracy = category.held_out().agg(avg(is_correct.cast("double")))
    auc = evaluation.roc_auc(evaluation.roc_counts(escalation.held_out())).select(
        "roc_auc"
    )

    def summarize(
        trained: TrainingResult, label_col: str, test_score: DataFrame
    ) -> DataFrame:
        return trained.examples.agg(
            lit(trained.model.name).alias("model"),
            count(label_col).alias("labelled"),
            count_if(isnull(label_col)).alias("unlabelled"),
            count_distinct(label_col).alias("classes"),
            *(
                count_if(col("split") == name).alias(f"{name}_rows")
                for name in (TRAIN, TEST)
            ),
            lit(trained.model.vocabulary_size).cast("bigint").alias("terms"),
            lit(test_score.first()[0]).cast("double").alias("test_score"),
        )

    return union_all(
        [
            summarize(category, "category", accuracy),
            summarize(escalation, "is_escalated", auc),
        ]
    )


def report_category(trained: TrainingResult, warehouse: Warehouse) -> DataFrame:
    """Write the held-out confusion matrix and classification report; return per-class metrics."""
    counts = evaluation.confusion_counts(trained.held_out())
    publish_reports(
        warehouse,
        category_holdout_confusion=evaluation.confusion_matrix(counts),
        category_holdout_report=evaluation.classification_report(counts),
    )
    labelled = trained.examples.dropna(subset="category")
    class_counts = labelled.groupBy("category").agg(count("*").alias("examples"))
    class_scores = evaluation.class_scores(counts).withColumnRenamed(
        "label", "category"
    )
    return class_counts.join(class_scores, "category", "left").fillna(0)


def report_escalation(trained: TrainingResult, warehouse: Warehouse) -> DataFrame:
    """Write the held-out ROC-AUC, ROC curve and classification report, plus feature importances.

    Returns the confusion matrix and per-class metrics with an added ``roc_auc`` column.
    """
    held_out = materialize(
        trained.held_out().select("is_escalated", "escalation_probability")
    )
    counts = evaluation.roc_counts(held_out)
    tables = publish_reports(
        warehouse,
        escalation_holdout_auc=evaluation.roc_auc(counts),
        escalation_holdout_roc=evaluation.roc_curve(counts),
        escalation_holdout_report=evaluation.escalation_report(held_out),
        escalation_feature_importance=trained.model.structured_importances(
            warehouse.spark
        ),
    )
    auc = tables["escalation_holdout_auc"].select("roc_auc").scalar()
    return tables["escalation_holdout_report"].withColumn("roc_auc", auc)


def train_escalation_with_early_stopping(
    examples: DataFrame, stop_words: Sequence[str], store: ModelStore
) -> DataFrame:
    """Boost until held-out ROC-AUC plateaus, save the best model, and return the learning curve."""
    df = with_split(examples, "is_escalated")
    curve = fit_with_early_stopping(
        _filter_split(df, TRAIN), _filter_split(df, TEST), stop_words
    )
    store.save(curve.model)
    return curve.table(examples.sparkSession)


def score(
    examples: DataFrame, category: CategoryModel, escalation: EscalationModel
) -> DataFrame:
    """Score each example with both models, row by row and without a shuffle."""
    return escalation.predict(category.predict(examples)).select(*_OUTPUT_COLUMNS)


def train_score_publish(
    examples: DataFrame,
    stop_words: Sequence[str],
    warehouse: Warehouse,
    store: ModelStore,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Train, evaluate and save both models, then overwrite the score table and return it.

    Models are saved first, so every published score has its model in the store. If ``examples``
    is empty, the score table is truncated and the saved models are left unchanged.
    """
    if examples.isEmpty():
        _log.warning(
            "no ticket has a first customer comment, so nothing is trained or scored"
        )
        empty_outputs = create_literal_df(warehouse.spark, [], TICKET_ML_SCORES.toDDL())
        return publish_scores(empty_outputs, warehouse).read()

    category, escalation = train_models(examples, stop_words)
    run_in_parallel(
        warehouse.spark,
        {
            "category": partial(report_category, category, warehouse),
            "escalation": partial(report_escalation, escalation, warehouse),
            "models": partial(store.save, category.model, escalation.model),
        },
    )
    timestamp = lit(scored_at or datetime.now(timezone.utc))
    outputs = score(examples, category.model, escalation.model).withColumn(
        "scored_at", timestamp
    )
    return publish_scores(outputs, warehouse).read()


def score_unresolved(examples: DataFrame, store: ModelStore) -> DataFrame:
    """Score unresolved tickets with the saved models, without retraining."""
    load_tasks = {
        cls.name: partial(store.load, cls) for cls in (CategoryModel, EscalationModel)
    }
    unresolved = examples.filter(~rules.is_resolved(col("status"))).drop("all_terms")
    outputs = score(unresolved, **run_in_parallel(store.spark, load_tasks))
    risk_tier = rules.risk_tier(col("escalation_probability"))
    return outputs.withColumn("escalation_risk_tier", risk_tier)


def _filter_split(examples: DataFrame, split_name: str) -> DataFrame:
    return examples.filter(col("split") == split_name)
