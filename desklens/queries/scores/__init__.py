"""Queries that publish, evaluate and apply model scores from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from desklens.data import SupportData
from desklens.operators import evaluation, scores
from desklens.plans import build
from desklens.sources.landing import Landing
from desklens.sources.warehouse import Warehouse


def publish_ticket_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish model outputs with their predictions and risk tiers to the score table."""
    scores_df = Landing(spark, data_dir).read("model_scores")
    return build.publish_scores(scores_df, Warehouse.scratch(spark)).read()


def risk_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored tickets per escalation risk tier."""
    return scores.risk_tier_counts(SupportData(spark, data_dir).scores())


def risk_tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted escalation rates per risk tier."""
    return scores.risk_tier_calibration(_outcomes(spark, data_dir))


def category_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 for category predictions, per class and overall."""
    return evaluation.classification_report(
        evaluation.confusion_counts(_outcomes(spark, data_dir))
    )


def category_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted categories."""
    return evaluation.confusion_matrix(
        evaluation.confusion_counts(_outcomes(spark, data_dir))
    )


def escalation_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the escalation confusion matrix, precision, recall and F1 at a 0.5 threshold."""
    return evaluation.escalation_report(_outcomes(spark, data_dir))


def escalation_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of the escalation probabilities."""
    return evaluation.roc_auc(evaluation.roc_counts(_outcomes(spark, data_dir)))


def escalation_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve, with one point per distinct escalation probability."""
    return evaluation.roc_curve(evaluation.roc_counts(_outcomes(spark, data_dir)))


def escalation_threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return escalation alert thresholds and their precision at 80, 90, 95 and 99% recall."""
    return evaluation.thresholds_for_recall(
        evaluation.roc_counts(_outcomes(spark, data_dir))
    )


def high_value_at_risk_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-team queue of high-value customers' open tickets that are likely to escalate."""
    data = SupportData(spark, data_dir)
    tickets_df = data.staged("tickets")
    customers_df = data.staged("customers")
    return scores.high_value_at_risk_queue(data.scores(), tickets_df, customers_df)


def routing_recommendation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommended and assigned teams, and report the ticket outcomes."""
    data = SupportData(spark, data_dir)
    tickets_df = data.staged("tickets")
    agents_df = data.current_agents()
    return scores.routing_recommendation_audit(data.scores(), tickets_df, agents_df)


def routing_confidence_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report auto-routing coverage and accuracy at each minimum confidence threshold."""
    return scores.routing_confidence_tradeoff(_outcomes(spark, data_dir))


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    data = SupportData(spark, data_dir)
    return scores.with_outcomes(data.scores(), data.staged("tickets"))
