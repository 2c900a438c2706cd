"""Train MLlib's multinomial logistic regression on all TF-IDF terms in one fast-converging fit.

MLlib always divides each feature by its standard deviation before optimising. A term that occurs
only in long pasted logs has near-zero variance, which inflates its penalty a millionfold and makes
the optimiser need twenty times as many iterations. This scaling cannot be disabled, but the
variance can be increased without changing the optimum.

Each term's feature is duplicated, and its coefficient is the sum over both copies. One padding
(ballast) row per term, with near-zero weight, has a large value in one copy and its negative in the
other. It increases the variance of both, but its loss depends only on the difference between their
coefficients, which affects no real row.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from desklens.ml.fitting import for_many_passes

MAX_ITERATIONS = 1000

# Relative convergence tolerance, regardless of dataset size.
TOLERANCE = 1e-6

# Inverse regularisation strength: weight of the summed log loss against half the squared L2 norm.
INVERSE_PENALTY = 1.0

# A padding row's contribution to a term's sum of squares, and its sample weight. The contribution
# is chosen so that the loss and the penalty have similar curvature.
_BALLAST_SQUARES, _BALLAST_WEIGHT = 10.0, 1e-9
_ROWS_PER_TASK = range(10_000, 1_000_000)


def fit_regression(features_df: DataFrame, count: int, terms: int) -> PipelineModel:
    """Fit ``label`` on ``tfidf`` with an L2 penalty, given ``count`` rows of ``terms`` features."""
    estimator = LogisticRegression(
        family="multinomial",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        # MLlib averages the loss over the rows, and duplicating features halves the L2 penalty.
        regParam=2 / (INVERSE_PENALTY * count),
        standardization=False,
        weightCol="weight",
    )
    train_df = (
        _duplicate_features_assembler()
        .transform(features_df)
        .select("ticket_id", "features", "label", lit(1.0))
    )
    padded_df = _build_padding_rows(features_df.sparkSession, terms).union(train_df)
    checkpointed_df = for_many_passes(
        padded_df, count, _ROWS_PER_TASK, whole_waves=True
    )
    return PipelineModel(
        [_duplicate_features_assembler(), estimator.fit(checkpointed_df)]
    )


def get_coefficient_matrix(model: LogisticRegressionModel) -> np.ndarray:
    """Return the class-by-term coefficient matrix, summed over both copies of each feature."""
    return sum(np.hsplit(model.coefficientMatrix.toArray(), 2))


def _duplicate_features_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=["tfidf", "tfidf"], outputCol="features")


def _build_padding_rows(spark: SparkSession, terms: int) -> DataFrame:
    term_ids_df = spark.range(terms, numPartitions=1)
    encoder = OneHotEncoder(inputCol="id", outputCol="tfidf", handleInvalid="keep").fit(
        term_ids_df
    )
    scales = Vectors.dense(
        np.repeat([1, -1], terms) * (_BALLAST_SQUARES / _BALLAST_WEIGHT) ** 0.5
    )
    scaler = ElementwiseProduct(
        scalingVec=scales, inputCol="features", outputCol="opposed"
    )
    return (
        PipelineModel([encoder, _duplicate_features_assembler(), scaler])
        .transform(term_ids_df)
        .select(
            col("id").cast("string").alias("ticket_id"),
            col("opposed").alias("features", metadata={}),
            lit(0.0).alias("label"),
            lit(_BALLAST_WEIGHT).alias("weight"),
        )
    )
