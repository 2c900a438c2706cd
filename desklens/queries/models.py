"""Queries that train, explain and apply the category and escalation models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from desklens.data import SupportData
from desklens.functions import rules
from desklens.ml import category
from desklens.ml.store import ModelStore
from desklens.parallel import run_in_parallel
from desklens.plans import build, load, training
from desklens.sources.warehouse import Warehouse


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the category model, and return predictions for all examples."""
    trained = training.train_category(*SupportData(spark, data_dir).training_inputs())
    ModelStore.scratch(spark).save(trained.model)
    return trained.predictions().select(
        "ticket_id", "category", "split", "predicted_category", "category_confidence"
    )


def category_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the category model and report per-category metrics on the holdout set."""
    trained = training.train_category(*SupportData(spark, data_dir).training_inputs())
    return training.report_category(trained, Warehouse.scratch(spark))


def category_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the category model on all labelled examples and return its coefficients."""
    return category.fit_coefficients(*SupportData(spark, data_dir).training_inputs())


def top_terms_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most predictive unigrams and bigrams for each category."""
    return category.top_terms(category_model_coefficients(spark, data_dir))


def escalation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the escalation model, and return predictions for all examples."""
    trained = training.train_escalation(*SupportData(spark, data_dir).training_inputs())
    tasks = {
        "reports": partial(
            training.report_escalation, trained, Warehouse.scratch(spark)
        ),
        "model": partial(ModelStore.scratch(spark).save, trained.model),
    }
    run_in_parallel(spark, tasks)
    probability = col("escalation_probability")
    prediction = rules.escalation_prediction(probability).alias("escalation_prediction")
    return trained.predictions().select(
        "ticket_id", "is_escalated", "split", probability, prediction
    )


def escalation_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the escalation model and report precision, recall and ROC-AUC on the holdout set."""
    trained = training.train_escalation(*SupportData(spark, data_dir).training_inputs())
    return training.report_escalation(trained, Warehouse.scratch(spark))


def escalation_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the escalation model with early stopping and return holdout ROC-AUC after each tree."""
    examples_df, stop_words = SupportData(spark, data_dir).training_inputs()
    return training.train_escalation_with_early_stopping(
        examples_df, stop_words, ModelStore.scratch(spark)
    )


def escalation_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the escalation model's feature importances for the four structured ticket fields."""
    trained = training.train_escalation(*SupportData(spark, data_dir).training_inputs())
    return trained.model.structured_importances(spark)


def train_score_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save both models, and publish a score for every example."""
    examples_df, stop_words = SupportData(spark, data_dir).training_inputs()
    warehouse = Warehouse.scratch(spark)
    store = ModelStore.scratch(spark)
    return training.train_score_publish(examples_df, stop_words, warehouse, store)


def train_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models from warehouse tables; summarise training data and metrics."""
    data = SupportData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.publish("raw", "ticket_comments", data.landing.read("ticket_comments"))
    load.load_stop_words(data.landing, warehouse)
    build.publish_mart("fct_tickets", data.fct_tickets(), warehouse)
    return training.train_and_save(
        *training.load_training_inputs(warehouse), ModelStore.scratch(spark)
    )


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then reload them to score unresolved tickets."""
    examples_df, stop_words = SupportData(spark, data_dir).training_inputs()
    store = ModelStore.scratch(spark)
    store.save(
        *(trained.model for trained in training.train_models(examples_df, stop_words))
    )
    return training.score_unresolved(examples_df, store)
