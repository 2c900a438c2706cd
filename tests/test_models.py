"""Tests for both models: holdout metrics, brute-force fit checks and save/load round trips."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, desc

from desklens.data import SupportData
from desklens.ml import category, curve, regression
from desklens.ml.category import CategoryModel
from desklens.ml.escalation import BoostingParams, EscalationModel
from desklens.ml.examples import first_customer_comments
from desklens.ml.split import with_split
from desklens.ml.store import MissingModelError, ModelStore
from desklens.operators.bounded import create_literal_df
from desklens.plans import training
from desklens.queries import features
from desklens.sources.landing import Landing
from desklens.streaming import comments
from tests import messy
from tests.helpers import (
    Stopped,
    assert_frames_equal,
    by_sql,
    column,
    records_by_key,
    write_landing_files,
    to_records,
    stopping_at,
)

TICKET_TEXT_SCHEMA = "ticket_id string, category string, first_comment string"


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    examples_df, stop_words = SupportData(spark, sample_dir).training_inputs()
    category_result, escalation_result = training.train_models(examples_df, stop_words)
    store = ModelStore(spark, tmp_path_factory.mktemp("store") / "models")
    store.save(category_result.model, escalation_result.model)
    return SimpleNamespace(
        examples=examples_df,
        stop_words=stop_words,
        category=category_result,
        escalation=escalation_result,
        store=store,
    )


def compute_pairwise_auc(rows, score_col="escalation_probability") -> float:
    pos_scores, neg_scores = (
        [r[score_col] for r in rows if r["is_escalated"] is label]
        for label in (True, False)
    )
    return float((np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2)


def build_design_matrices(data_dir):
    """Return the TF-IDF matrix, one-hot labels, term index and classes of the labelled examples."""
    examples = [
        row
        for row in to_records(by_sql("ml_training_set", data_dir))
        if row["category"]
    ]
    ticket_index = {row["ticket_id"]: i for i, row in enumerate(examples)}
    term_index = {
        term: i
        for i, term in enumerate(
            records_by_key(by_sql("term_vocabulary", data_dir), "term")
        )
    }
    classes = sorted({row["category"] for row in examples})

    x = np.zeros((len(ticket_index), len(term_index)))
    for entry in to_records(by_sql("tfidf_weights", data_dir)):
        if entry["ticket_id"] in ticket_index:
            x[ticket_index[entry["ticket_id"]], term_index[entry["term"]]] = entry[
                "weight"
            ]
    y = np.array([[row["category"] == name for name in classes] for row in examples])
    return x, y, term_index, classes


def compute_loss_and_optimality_gap(coefficients, data_dir) -> tuple[float, float]:
    """Return the L2-regularised log loss and an upper bound on its gap to the minimum."""
    x, y, term_index, classes = build_design_matrices(data_dir)
    assert len(coefficients) == len(classes) * len(term_index)
    w = np.zeros((len(term_index), len(classes)))
    b = np.zeros(len(classes))
    for row in coefficients:
        w[term_index[row["term"]], classes.index(row["category"])] = row["coefficient"]
        b[classes.index(row["category"])] = row["intercept"]

    def compute_probs_and_loss(exp_logits):
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        return probs, -np.log(probs[y]).sum() + (w * w).sum() / 2

    probs, loss = compute_probs_and_loss(np.exp(x @ w + b))
    for _ in range(200):
        probs, optimal_intercept_loss = compute_probs_and_loss(
            probs * y.sum(axis=0) / probs.sum(axis=0)
        )
    gradient = x.T @ (probs - y) + w
    return loss, loss - optimal_intercept_loss + (gradient**2).sum() / 2


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_stratified_split_holds_out_20_percent_per_class(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = records_by_key(features.stratified_split(spark, data_dir), "ticket_id")
    assert (
        rows.keys()
        == records_by_key(by_sql("ml_training_set", data_dir), "ticket_id").keys()
    )
    for label_col, split_col in (
        ("category", "category_split"),
        ("is_escalated", "escalation_split"),
    ):
        split_counts = Counter(
            (row[label_col], row[split_col]) for row in rows.values()
        )
        assert all((label is None) == (split is None) for label, split in split_counts)
        for label, _ in split_counts:
            test_count = split_counts[label, "test"]
            assert (
                abs(test_count - 0.2 * (test_count + split_counts[label, "train"]))
                <= 0.5
            )


@pytest.mark.usefixtures("as_if_huge")
def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(60_000).selectExpr(
        "string(id) AS ticket_id", "id % 3 = 0 AS label"
    )

    def get_holdout_ids(examples_df, **kwargs):
        split_df = with_split(examples_df, "label", **kwargs)
        return set(column(split_df.filter("split = 'test'"), "ticket_id"))

    holdout_ids = get_holdout_ids(df)
    assert len(holdout_ids) == 12_000
    assert (
        get_holdout_ids(df.repartition(5).sortWithinPartitions(desc("ticket_id")))
        == holdout_ids
    )
    assert len(get_holdout_ids(df, seed=1) & holdout_ids) == pytest.approx(
        2400, rel=0.1
    )


def test_category_model_holdout_metrics(trained, warehouse):
    rows = to_records(trained.category.predictions())
    holdout_rows = [row for row in rows if row["split"] == "test"]
    true_positives = Counter(
        r["category"] for r in holdout_rows if r["category"] == r["predicted_category"]
    )
    assert true_positives.total() >= 0.75 * len(holdout_rows)
    assert all(1 / 6 <= row["category_confidence"] <= 1 for row in rows)

    report = records_by_key(
        training.report_category(trained.category, warehouse), "category"
    )
    assert report.keys() == {row["category"] for row in rows} - {None}
    for name, metrics in report.items():
        assert metrics["examples"] == sum(row["category"] == name for row in rows)
        assert metrics["support"] == sum(
            row["category"] == name for row in holdout_rows
        )
        assert metrics["predicted"] == sum(
            row["predicted_category"] == name for row in holdout_rows
        )
        assert metrics["precision_score"] == pytest.approx(
            true_positives[name] / metrics["predicted"]
        )
        assert metrics["recall_score"] == pytest.approx(
            true_positives[name] / metrics["support"]
        )
        assert metrics["recall_score"] >= 0.6
    confusion_counts = column(
        warehouse.read("reports", "category_holdout_confusion"), "tickets"
    )
    assert (len(confusion_counts), sum(confusion_counts)) == (
        len(report) ** 2,
        len(holdout_rows),
    )


def test_holdout_comments_do_not_leak_into_vocabulary(trained, sample_dir):
    train_ids = set(
        column(trained.category.examples.filter("split = 'train'"), "ticket_id")
    )
    occurrences = to_records(by_sql("term_occurrences", sample_dir))
    doc_freq = Counter(
        row["term"] for row in occurrences if row["ticket_id"] in train_ids
    )
    expected = sorted(term for term, count in doc_freq.items() if count >= 2)
    assert trained.category.model.feature_names == expected


def test_escalation_model_holdout_metrics(trained, warehouse):
    holdout_rows = to_records(trained.escalation.held_out())
    is_detected = [
        row["escalation_probability"] > 0.5
        for row in holdout_rows
        if row["is_escalated"]
    ]
    report = records_by_key(
        training.report_escalation(trained.escalation, warehouse), "is_escalated"
    )[True]
    assert report["roc_auc"] == pytest.approx(compute_pairwise_auc(holdout_rows))
    assert report["recall_score"] == pytest.approx(np.mean(is_detected))
    assert report["roc_auc"] >= 0.82
    assert report["recall_score"] >= 0.75

    features_by_rank = records_by_key(
        warehouse.read("reports", "escalation_feature_importance"), "rank"
    )
    assert {features_by_rank[1]["feature"], features_by_rank[2]["feature"]} == {
        "priority",
        "sla_breached",
    }
    assert 0 < sum(feature["importance"] for feature in features_by_rank.values()) <= 1


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_coefficients_minimise_regularised_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    coefficients_df = category.fit_coefficients(
        *SupportData(spark, data_dir).training_inputs()
    )
    coefficients = to_records(coefficients_df)
    loss, optimality_gap = compute_loss_and_optimality_gap(coefficients, data_dir)
    assert optimality_gap <= 0.002 * loss

    top_rows = to_records(category.top_terms(coefficients_df).orderBy("rank"))
    sorted_rows = sorted(
        coefficients, key=lambda row: (-row["coefficient"], row["term"])
    )
    for name in {row["category"] for row in coefficients}:
        actual, expected = (
            [r["term"] for r in rows if r["category"] == name]
            for rows in (top_rows, sorted_rows)
        )
        assert actual == expected[:15]


def test_fit_learns_predictive_terms_with_low_tfidf_weight(spark):
    noise = "log " * 60
    rows = [
        (f"t{i}", label, noise + label)
        for i, label in enumerate(["refund", "crash"] * 200)
    ]
    coefficients_df = category.fit_coefficients(
        create_literal_df(spark, rows, TICKET_TEXT_SCHEMA), []
    )
    signal_coefficients = column(
        coefficients_df.filter("category = term"), "coefficient"
    )
    assert len(signal_coefficients) == 2
    assert min(signal_coefficients) > 0.5 * regression.INVERSE_PENALTY


def test_single_class_fit_has_no_coefficients_and_full_confidence(spark):
    df = create_literal_df(
        spark,
        [("t1", "bug", ""), ("t2", "bug", "?"), ("t3", None, "hi")],
        TICKET_TEXT_SCHEMA,
    )
    assert category.fit_coefficients(df, []).isEmpty()
    predictions = to_records(CategoryModel.fit(df, []).predict(df))
    assert {
        (r["predicted_category"], r["category_confidence"]) for r in predictions
    } == {("bug", 1.0)}
    with pytest.raises(ValueError, match="no example with a category"):
        CategoryModel.fit(df.filter("category IS NULL"), [])


def test_early_stopping_counts_patience_from_first_best_round():
    assert curve.truncate_at_early_stop([0.5, 0.7, 0.7, 0.6, 0.9], 2) == [
        0.5,
        0.7,
        0.7,
        0.6,
    ]
    assert curve.truncate_at_early_stop([0.5, 0.4, 0.6, 0.5, 0.7], 2) == [
        0.5,
        0.4,
        0.6,
        0.5,
        0.7,
    ]


def test_early_stopping_returns_model_from_best_round(spark, trained, tmp_path):
    train_df, test_df = (
        trained.escalation.examples.filter(f"split = '{s}'") for s in ("train", "test")
    )
    training_curve = curve.fit_with_early_stopping(
        train_df, test_df, trained.stop_words, BoostingParams(max_rounds=8), patience=3
    )
    rows = to_records(training_curve.table(spark))
    [best] = [row for row in rows if row["is_best"]]
    assert [row["boosting_round"] for row in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == min(best["boosting_round"] + 3, 8)
    assert best["validation_auc"] == max(training_curve.aucs)

    store = ModelStore(spark, tmp_path)
    store.save(training_curve.model)
    loaded_pipeline = store.load(EscalationModel).pipeline
    margin = vector_to_array(col("rawPrediction"))[1].alias("margin")
    margins = to_records(
        loaded_pipeline.transform(test_df.drop("all_terms")).select(
            "is_escalated", margin
        )
    )
    assert loaded_pipeline.stages[-1].getNumTrees == best["boosting_round"]
    assert compute_pairwise_auc(margins, "margin") == pytest.approx(
        best["validation_auc"]
    )


def test_reloaded_models_give_identical_scores_on_messy_data(spark, trained, messy_dir):
    examples_df = SupportData(spark, messy_dir).examples()
    scores_df = training.score_unresolved(examples_df, trained.store)
    original_scores_df = training.score(
        examples_df, trained.category.model, trained.escalation.model
    )
    unresolved_df = examples_df.filter(
        "status IS NULL OR status NOT IN ('solved', 'closed')"
    )
    assert_frames_equal(
        scores_df.drop("escalation_risk_tier"),
        original_scores_df.join(unresolved_df, "ticket_id", "semi"),
    )
    assert all(None not in row.values() for row in to_records(scores_df))


def test_model_save_is_atomic_and_load_reports_corrupt_artifact(
    spark, trained, tmp_path
):
    store = ModelStore(spark, tmp_path / "models")
    store.save(trained.category.model)
    with stopping_at("models"), pytest.raises(Stopped):
        store.save(CategoryModel(trained.category.model.pipeline, ["unfinished"]))
    assert (
        store.load(CategoryModel).feature_names == trained.category.model.feature_names
    )
    with pytest.raises(MissingModelError, match="no escalation model"):
        store.load(EscalationModel)

    [vocabulary_file] = tmp_path.glob(
        "models/version=1/**/*cntVecModel*/data/*.parquet"
    )
    vocabulary_file.write_bytes(b"")
    with pytest.raises(
        MissingModelError, match="cntVecModel.* is missing or incomplete"
    ):
        store.load(CategoryModel)


def test_streaming_routes_match_batch_predictions(
    spark, trained, messy_dir, tmp_path, warehouse
):
    # Send the newer batch first so late-arriving comments, some with no body, replace scored ones.
    sorted_comments = sorted(
        messy.tables()["ticket_comments"], key=lambda row: row["created_at"] or ""
    )
    for batch in (
        sorted_comments[len(sorted_comments) // 2 :],
        sorted_comments[: len(sorted_comments) // 2],
    ):
        landing = Landing(spark, write_landing_files(tmp_path, ticket_comments=batch))
        expect_interruption = pytest.raises(StreamingQueryException, match="Stopped")
        with stopping_at(comments.ROUTED_COMMENTS), expect_interruption:
            comments.route_tickets(landing, warehouse, trained.store).awaitTermination()
        comments.route_tickets(landing, warehouse, trained.store).awaitTermination()

    first_comments_df = first_customer_comments(
        SupportData(spark, messy_dir).staged("ticket_comments")
    )
    predictions_df = trained.category.model.predict(
        first_comments_df.dropna(subset="first_comment")
    )
    routes_df = warehouse.read("live", comments.ROUTES)
    assert_frames_equal(
        routes_df.drop("recommended_team"),
        predictions_df.drop("first_comment", "created_at"),
    )
    billing_df = routes_df.filter("predicted_category = 'billing'")
    assert set(column(billing_df, "recommended_team")) == {"billing"}
