"""Tests for the built-in model queries: schemas, unique keys, saved artifacts and metrics."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from desklens.data import SupportData
from desklens.ml.category import CategoryModel
from desklens.ml.curve import fit_with_early_stopping
from desklens.ml.escalation import BoostingParams, EscalationModel
from desklens.ml.split import TEST, TRAIN, with_split
from desklens.ml.store import ModelStore
from desklens.queries import models, streams
from desklens.sources.warehouse import Warehouse
from tests.helpers import assert_frames_equal, by_sql, records_by_key, to_records
from tests.test_models import (
    compute_pairwise_auc,
    build_design_matrices,
    compute_loss_and_optimality_gap,
)

SCORES_SCHEMA = (
    "ticket_id string, predicted_category string, category_confidence double, "
    "escalation_probability double"
)
CATEGORY_REPORTS = {"category_holdout_confusion", "category_holdout_report"}
ESCALATION_REPORTS = {f"escalation_holdout_{name}" for name in ("auc", "roc", "report")}


@pytest.fixture
def stored(spark, warehouse, tmp_path, monkeypatch):
    """Redirect scratch storage so tests can inspect the tables and models a query saves."""
    store = ModelStore(spark, tmp_path / "models")
    monkeypatch.setattr(Warehouse, "scratch", lambda _spark: warehouse)
    monkeypatch.setattr(ModelStore, "scratch", lambda _spark: store)
    list_reports = (warehouse.root / "reports").names
    return SimpleNamespace(
        model=store.load, read=warehouse.read, reports=lambda: {*list_reports()}
    )


def validate_result(df, expected_schema, *key_cols):
    assert (
        ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
        == expected_schema
    )
    rows = to_records(df)
    assert len({tuple(row[name] for name in key_cols) for row in rows}) == len(rows)
    return rows


def join_labels(rows, data_dir):
    tickets = records_by_key(by_sql("stg_tickets", data_dir), "ticket_id")
    return [
        tickets[row["ticket_id"]] | row for row in rows if row["ticket_id"] in tickets
    ]


def accuracy(rows):
    return np.mean(
        [r["predicted_category"] == r["category"] for r in rows if r["category"]]
    )


def test_category_classifier(spark, sample_dir, stored):
    schema = (
        "ticket_id string, category string, split string, predicted_category string, "
        "category_confidence double"
    )
    rows = validate_result(
        models.category_classifier(spark, sample_dir), schema, "ticket_id"
    )
    assert len(rows) == by_sql("ml_training_set", sample_dir).num_rows
    assert accuracy([row for row in rows if row["split"] == "test"]) >= 0.75
    assert 0 < stored.model(CategoryModel).vocabulary_size <= 5000


def test_category_classifier_report(spark, sample_dir, stored):
    schema = (
        "category string, examples bigint, support bigint, predicted bigint, correct bigint, "
        "precision_score double, recall_score double, f1_score double"
    )
    rows = validate_result(
        models.category_classifier_report(spark, sample_dir), schema, "category"
    )
    assert sum(row["correct"] for row in rows) >= 0.75 * sum(
        row["support"] for row in rows
    )
    assert min(row["recall_score"] for row in rows) >= 0.6
    assert stored.reports() == CATEGORY_REPORTS


def test_coefficients_and_top_terms(spark, sample_dir):
    schema = "category string, term string, coefficient double, intercept double"
    coefficients_df = models.category_model_coefficients(spark, sample_dir)
    rows = validate_result(coefficients_df, schema, "category", "term")
    loss, optimality_gap = compute_loss_and_optimality_gap(rows, sample_dir)
    assert optimality_gap <= 1e-6 * loss

    x, y, term_index, classes = build_design_matrices(sample_dir)
    pasted_log_terms = {
        term for term, idx in term_index.items() if 0 < x[:, idx].max() < 0.02
    }
    assert len(pasted_log_terms) > 100
    assert all(
        row["coefficient"] != 0 for row in rows if row["term"] in pasted_log_terms
    )

    schema = "category string, rank int, term string, coefficient double"
    top_rows = validate_result(
        models.top_terms_per_category(spark, sample_dir), schema, "category", "rank"
    )
    sorted_rows = sorted(rows, key=lambda row: -row["coefficient"])
    for name, class_mask in zip(classes, y.T):
        candidate_terms = [
            row["term"] for row in sorted_rows if row["category"] == name
        ][:30]
        class_rows = [row for row in top_rows if row["category"] == name]
        assert (
            sum(
                row["term"] in candidate_terms and row["coefficient"] > 0
                for row in class_rows
            )
            == 15
        )
        has_term = x[:, [term_index[row["term"]] for row in class_rows]] > 0
        assert (
            has_term[class_mask].mean(axis=0) > has_term[~class_mask].mean(axis=0)
        ).all()


def test_escalation_model_on_large_dataset(spark, large_dir, stored):
    schema = (
        "ticket_id string, is_escalated boolean, split string, escalation_probability double, "
        "escalation_prediction bigint"
    )
    rows = validate_result(
        models.escalation_model(spark, large_dir), schema, "ticket_id"
    )
    holdout_rows = [row for row in rows if row["split"] == "test"]
    assert len(rows) > 20_000
    assert compute_pairwise_auc(holdout_rows) >= 0.82
    assert (
        np.mean([r["escalation_prediction"] for r in holdout_rows if r["is_escalated"]])
        >= 0.75
    )
    assert stored.reports() >= ESCALATION_REPORTS
    assert stored.model(EscalationModel).vocabulary_size == 500


def test_escalation_report_and_feature_importance(spark, sample_dir):
    report = records_by_key(
        models.escalation_model_report(spark, sample_dir), "is_escalated"
    )[True]
    assert report["roc_auc"] >= 0.70
    assert report["recall_score"] >= 0.45
    schema = "feature string, importance double, rank int"
    rows = validate_result(
        models.escalation_feature_importance(spark, sample_dir), schema, "feature"
    )
    assert {row["feature"] for row in rows if row["rank"] <= 2} == {
        "priority",
        "sla_breached",
    }


def test_escalation_training_curve(spark, sample_dir, stored):
    schema = "boosting_round int, validation_auc double, is_best boolean"
    rows = validate_result(
        models.escalation_training_curve(spark, sample_dir), schema, "boosting_round"
    )
    [best] = [row for row in rows if row["is_best"]]
    assert best == max(
        rows, key=lambda row: (row["validation_auc"], -row["boosting_round"])
    )
    assert best["validation_auc"] >= 0.70
    assert len(rows) == min(best["boosting_round"] + 20, 200)
    assert (
        stored.model(EscalationModel).pipeline.stages[-1].getNumTrees
        == best["boosting_round"]
    )


def test_early_boosting_rounds_reach_min_auc_on_large_dataset(spark, large_dir):
    examples_df, stop_words = SupportData(spark, large_dir).training_inputs()
    split_df = with_split(examples_df, "is_escalated")
    train_df, test_df = (
        split_df.filter(split_df["split"] == split) for split in (TRAIN, TEST)
    )
    curve = fit_with_early_stopping(
        train_df, test_df, stop_words, BoostingParams(max_rounds=20)
    )
    assert max(curve.aucs) >= 0.82


def test_train_score_publish(spark, sample_dir, stored):
    scores_df = models.train_score_publish(spark, sample_dir)
    decision_schema = (
        "escalation_prediction bigint, escalation_risk_tier string, scored_at timestamp"
    )
    rows = join_labels(
        validate_result(scores_df, f"{SCORES_SCHEMA}, {decision_schema}", "ticket_id"),
        sample_dir,
    )
    assert accuracy(rows) >= 0.78
    assert compute_pairwise_auc(rows) >= 0.80
    assert_frames_equal(stored.read("raw", "ticket_ml_scores"), scores_df)
    assert stored.reports() >= CATEGORY_REPORTS | ESCALATION_REPORTS


def test_score_with_saved_models(spark, sample_dir):
    scores_df = models.score_with_saved_models(spark, sample_dir)
    rows = validate_result(
        scores_df, f"{SCORES_SCHEMA}, escalation_risk_tier string", "ticket_id"
    )
    rows = join_labels(rows, sample_dir)
    assert not {row["status"] for row in rows} & {"solved", "closed"}
    assert min(accuracy(rows), compute_pairwise_auc(rows)) >= 0.75


@pytest.mark.parametrize(
    ("data_set", "least_auc"), [("sample_dir", 0.70), ("large_dir", 0.82)]
)
def test_train_from_warehouse(spark, stored, request, data_set, least_auc):
    data_dir = request.getfixturevalue(data_set)
    schema = (
        "model string, labelled bigint, unlabelled bigint, classes bigint, train_rows bigint, "
        "test_rows bigint, terms bigint, test_score double"
    )
    rows = validate_result(
        models.train_from_warehouse(spark, data_dir), schema, "model"
    )
    examples = to_records(by_sql("ml_training_set", data_dir))
    expected = (
        (CategoryModel, "category", 0.75),
        (EscalationModel, "is_escalated", least_auc),
    )
    for row, (model_cls, label_col, min_score) in zip(rows, expected, strict=True):
        label_counts = Counter(example[label_col] for example in examples)
        assert (row["model"], row["unlabelled"]) == (
            model_cls.name,
            label_counts.pop(None),
        )
        assert (
            row["labelled"]
            == row["train_rows"] + row["test_rows"]
            == label_counts.total()
        )
        assert (
            abs(row["test_rows"] - 0.2 * row["labelled"])
            <= row["classes"]
            == len(label_counts)
        )
        assert row["terms"] == stored.model(model_cls).vocabulary_size
        assert row["test_score"] >= min_score


def test_stream_ticket_scoring(spark, sample_dir):
    schema = (
        "ticket_id string, comment_id string, predicted_category string, "
        "category_confidence double, recommended_team string"
    )
    rows = validate_result(
        streams.stream_ticket_scoring(spark, sample_dir), schema, "ticket_id"
    )
    assert accuracy(join_labels(rows, sample_dir)) >= 0.78
