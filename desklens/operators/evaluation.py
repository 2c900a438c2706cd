"""Exact evaluation metrics for category and escalation predictions.

``predictions_df`` contains ``category`` and ``predicted_category``, or ``is_escalated`` and
``escalation_probability``; rows where either is null are excluded. Every metric first aggregates
by label pair or distinct score, so ticket-level rows are never sorted or collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from desklens import domain
from desklens.functions.numeric import ratio_or_zero
from desklens.operators.ordering import with_running_totals
from desklens.sources.scratch import materialize

TARGET_RECALLS_PCT = (80, 90, 95, 99)

_SCORES = ("precision_score", "recall_score", "f1_score")


def confusion_counts(predictions_df: DataFrame) -> DataFrame:
    """Count tickets per observed (actual, predicted) category pair and materialize the result."""
    return materialize(
        _drop_null_pairs(predictions_df, "category", "predicted_category")
        .groupBy(col("category").alias("actual_category"), "predicted_category")
        .agg(count("*").alias("tickets"))
    )


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Zero-fill ``confusion_counts`` to a square matrix over all actual and predicted labels."""
    zeros_df = (
        counts_df.select(
            explode(array("actual_category", "predicted_category")).alias("label")
        )
        .agg(collect_set("label").alias("labels"))
        .select(explode("labels").alias("actual_category"), "labels")
        .select("actual_category", explode("labels").alias("predicted_category"))
        .withColumn("tickets", lit(0))
    )
    grouped = counts_df.unionByName(zeros_df).groupBy(
        "actual_category", "predicted_category"
    )
    return grouped.agg(F.sum("tickets").alias("tickets"))


def class_scores(counts_df: DataFrame) -> DataFrame:
    """Compute per-label metrics from ``confusion_counts``.

    Returns support, predicted and correct counts, precision, recall and F1.
    """
    actual = col("actual_category")
    predicted = col("predicted_category")

    def sum_tickets_if(condition: Column) -> Column:
        return F.sum(when(condition, col("tickets")).otherwise(0))

    return (
        counts_df.withColumn("label", explode(array_distinct(array(actual, predicted))))
        .groupBy("label")
        .agg(
            sum_tickets_if(actual == col("label")).alias("support"),
            sum_tickets_if(predicted == col("label")).alias("predicted"),
            sum_tickets_if(actual == predicted).alias("correct"),
        )
        .select("*", *_metric_columns(col("correct"), col("predicted"), col("support")))
    )


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Return ``class_scores`` metrics plus macro average, weighted average and accuracy rows."""
    scores_df = class_scores(counts_df)
    support = F.sum("support")
    averages = {
        "macro_avg": avg,
        "weighted_avg": lambda score: F.sum(col(score) * col("support")) / support,
        "accuracy": lambda score: F.sum("correct") / support,
    }
    summary_rows = [
        struct(
            lit(row_type).alias("row_type"),
            *(average(score).alias(score) for score in _SCORES),
            support.alias("support"),
        )
        for row_type, average in averages.items()
    ]
    summary_df = scores_df.agg(array(summary_rows).alias("rows")).select(inline("rows"))
    per_class_df = scores_df.select(
        lit("class").alias("row_type"), "label", *_SCORES, "support"
    )
    return per_class_df.unionByName(
        summary_df.filter("support > 0"), allowMissingColumns=True
    )


def escalation_report(predictions_df: DataFrame) -> DataFrame:
    """Compute per-class confusion counts, precision, recall and F1 at the alert threshold."""
    actual = col("is_escalated")
    flagged = col("escalation_probability") > domain.ESCALATION_THRESHOLD

    def build_class_row(label: bool) -> Column:
        support = count_if(actual == label)
        predicted = count_if(flagged == label)
        counts = {
            flag: count_if((actual == label) & (flagged == flag))
            for flag in (False, True)
        }
        return struct(
            lit(label).alias("is_escalated"),
            support.alias("support"),
            counts[False].alias("predicted_not_escalated"),
            counts[True].alias("predicted_escalated"),
            *_metric_columns(counts[label], predicted, support),
        )

    return (
        _drop_null_pairs(predictions_df, "is_escalated", "escalation_probability")
        .agg(array(build_class_row(False), build_class_row(True)).alias("rows"))
        .select(inline("rows"))
    )


def roc_counts(predictions_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals at or above it."""
    per_score_df = (
        _drop_null_pairs(predictions_df, "is_escalated", "escalation_probability")
        .groupBy(*groups, col("escalation_probability").alias("threshold"))
        .agg(
            count_if("is_escalated").alias("positives"),
            count_if(~col("is_escalated")).alias("negatives"),
        )
    )
    totals = {"true_positives": col("positives"), "false_positives": col("negatives")}
    return with_running_totals(per_score_df, groups, [desc("threshold")], totals)


def roc_auc(counts_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC from ``roc_counts``, counting tied positive-negative pairs as half."""
    positives, negatives = (
        coalesce(F.sum(c), lit(0)) for c in ("positives", "negatives")
    )
    # Use doubles, since the pair count overflows a bigint at a few billion tickets.
    u_statistic = F.sum(
        col("negatives") * (col("true_positives") - col("positives") / 2)
    )
    return counts_df.groupBy(*groups).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("roc_auc"),
    )


def roc_curve(counts_df: DataFrame) -> DataFrame:
    """Compute every point on the ROC curve from ``roc_counts``."""
    return _with_class_sizes(counts_df).select(
        "threshold",
        "true_positives",
        "false_positives",
        try_divide("true_positives", "all.positives").alias("true_positive_rate"),
        try_divide("false_positives", "all.negatives").alias("false_positive_rate"),
    )


def thresholds_for_recall(
    counts_df: DataFrame, target_recalls_pct: Sequence[int] = TARGET_RECALLS_PCT
) -> DataFrame:
    """Find the highest threshold that meets each target recall, and the resulting alert count."""
    true_positives = col("true_positives")
    positives = col("all.positives")
    predicted_positives = true_positives + col("false_positives")
    operating_point = struct(
        "threshold",
        predicted_positives.alias("flagged"),
        true_positives,
        (true_positives / positives).alias("recall_score"),
        (true_positives / predicted_positives).alias("precision_score"),
    )
    return (
        _with_class_sizes(counts_df)
        .filter("positives > 0")
        .withColumn("target_recall_pct", explode(lit(list(target_recalls_pct))))
        .filter(true_positives * 100 >= col("target_recall_pct") * positives)
        .groupBy("target_recall_pct")
        .agg(F.max(operating_point).alias("point"))
        .select("target_recall_pct", "point.*")
    )


def _drop_null_pairs(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    return predictions_df.filter(
        col(label_col).isNotNull() & col(prediction_col).isNotNull()
    )


def _with_class_sizes(counts_df: DataFrame) -> DataFrame:
    sizes = struct(*(F.sum(name).alias(name) for name in ("positives", "negatives")))
    return counts_df.withColumn("all", counts_df.agg(sizes).scalar())


def _metric_columns(
    correct: Column, predicted: Column, support: Column
) -> list[Column]:
    return [
        ratio_or_zero(correct, predicted).alias("precision_score"),
        ratio_or_zero(correct, support).alias("recall_score"),
        ratio_or_zero(2 * correct, predicted + support).alias("f1_score"),
    ]
