"""Queries for the training set and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from desklens.data import SupportData
from desklens.ml import category, examples, text
from desklens.ml.escalation import EscalationFeatures
from desklens.ml.split import with_split
from desklens.sources.scratch import materialize


def first_customer_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's first customer comment, which usually describes the problem."""
    return examples.first_customer_comments(
        SupportData(spark, data_dir).staged("ticket_comments")
    )


def ml_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with their labels and first customer comment."""
    return SupportData(spark, data_dir).examples()


def training_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training set's category counts, escalation rate and class imbalance."""
    return examples.training_set_profile(SupportData(spark, data_dir).example_labels())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign examples to two 80/20 train/test splits, stratified by category and by escalation."""
    tickets_df = SupportData(spark, data_dir).example_labels()
    labels_df = materialize(tickets_df.select("ticket_id", "category", "is_escalated"))
    category_split_df = with_split(labels_df, "category", "category_split")
    return with_split(category_split_df, "is_escalated", "escalation_split")


def comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tokens and bigrams from each first customer comment, excluding stop words."""
    data = SupportData(spark, data_dir)
    documents_df = text.with_terms(data.examples(), data.stop_words())
    return documents_df.select("ticket_id", "tokens", "bigrams")


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent unigrams and bigrams with their IDF values."""
    data = SupportData(spark, data_dir)
    documents_df = text.with_terms(data.examples(), data.stop_words())
    return text.vocabulary_table(documents_df, category.VOCABULARY_CONFIG)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalised TF-IDF weights per vocabulary term and first customer comment."""
    data = SupportData(spark, data_dir)
    comments_df = materialize(data.examples().select("ticket_id", "first_comment"))
    return text.TfIdf.fit(
        comments_df, data.stop_words(), category.VOCABULARY_CONFIG
    ).weights(comments_df)


def escalation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build escalation model features: four encoded ticket fields and up to 500 text features."""
    data = SupportData(spark, data_dir)
    examples_df = materialize(data.examples())
    return EscalationFeatures.fit(examples_df, data.stop_words()).table(examples_df)
