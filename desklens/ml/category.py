"""Predict a ticket's category from its first customer comment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, desc, row_number

from desklens.ml.fitting import SCORE_DECIMALS, TicketModel
from desklens.ml.regression import get_coefficient_matrix, fit_regression
from desklens.ml.text import TfIdf, VocabularyConfig, apply_stages
from desklens.operators.bounded import collect_bounded, create_literal_df

VOCABULARY_CONFIG = VocabularyConfig(size=5000, min_documents=2)

_MAX_CATEGORIES = 1000
_COEFFICIENTS_SCHEMA = (
    "category string, term string, coefficient double, intercept double"
)


class CategoryModel(TicketModel):
    """Multinomial logistic regression on the TF-IDF weights of ``first_comment``."""

    name = "category"

    @classmethod
    def fit(cls, train_df: DataFrame, stop_words: Sequence[str]) -> CategoryModel:
        """Fit the vocabulary and coefficients on ``train_df``."""
        class_counts = _count_by_category(train_df)
        if not class_counts:
            raise ValueError("there is no example with a category to train on")
        return _fit(
            train_df, TfIdf.fit(train_df, stop_words, VOCABULARY_CONFIG), class_counts
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable category and its probability."""
        confidence = F.round(
            array_max(vector_to_array(col("probability"))), SCORE_DECIMALS
        )
        return apply_stages(self.pipeline.stages, df).select(
            *df.columns, "predicted_category", confidence.alias("category_confidence")
        )


def fit_coefficients(examples: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Fit on all labelled examples and return one coefficient per category and term.

    Returns an empty DataFrame if there are fewer than two categories to distinguish.
    """
    class_counts = _count_by_category(examples)
    rows = []
    if len(class_counts) > 1:
        model = _fit(
            examples, TfIdf.fit(examples, stop_words, VOCABULARY_CONFIG), class_counts
        )
        regression = model.pipeline.stages[-2]
        coefficients = get_coefficient_matrix(regression).tolist()
        intercepts = regression.interceptVector.toArray().tolist()
        rows = [
            (
                category,
                term,
                coefficients[class_index][term_index],
                intercepts[class_index],
            )
            for class_index, category in enumerate(sorted(class_counts))
            for term_index, term in enumerate(model.feature_names)
        ]
    return create_literal_df(examples.sparkSession, rows, _COEFFICIENTS_SCHEMA)


def top_terms(coefficients_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return each category's ``top_n`` terms by coefficient, from ``fit_coefficients`` output."""
    rank_window = Window.partitionBy("category").orderBy(desc("coefficient"), "term")
    rank = row_number().over(rank_window).alias("rank")
    ranked_df = coefficients_df.select("category", rank, "term", "coefficient")
    return ranked_df.filter(col("rank") <= top_n)


def _count_by_category(examples: DataFrame) -> dict[str, int]:
    counts_df = examples.dropna(subset="category").groupBy("category").count()
    return dict(collect_bounded(counts_df, "categories", _MAX_CATEGORIES))


def _fit(
    examples: DataFrame, tfidf: TfIdf, class_counts: Mapping[str, int]
) -> CategoryModel:
    categories = sorted(class_counts)
    num_rows = sum(class_counts.values())
    text_stages = tfidf.stages()
    indexer = StringIndexerModel.from_labels(categories, "category", "label")
    features_df = apply_stages(
        [*text_stages, indexer], examples.dropna(subset="category")
    )
    regression = fit_regression(features_df, num_rows, max(len(tfidf.terms), 1))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=categories
    )
    return CategoryModel(
        PipelineModel([*text_stages, *regression.stages, decoder]), tfidf.terms
    )
