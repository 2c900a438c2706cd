"""Tests that regression training data is partitioned to use all cores on each iteration."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from desklens.ml import regression
from desklens.ml.fitting import for_many_passes


def test_partition_count_rounds_to_multiple_of_cores_without_changing_fit(
    spark, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    rng = np.random.default_rng(1)
    partition_counts = []
    rows = [
        (f"t{i}", Vectors.dense(rng.random(2)), i % 2.0)
        for i in range(10 * num_cores + 1)
    ]
    vectors_df = spark.createDataFrame(rows, ["ticket_id", "tfidf", "label"])

    def record_partition_count(*args, **kwargs):
        partitioned_df = for_many_passes(*args, **kwargs)
        partition_counts.append(partitioned_df.rdd.getNumPartitions())
        return partitioned_df

    def fit():
        return regression.get_coefficient_matrix(
            regression.fit_regression(vectors_df, len(rows), 2).stages[-1]
        )

    monkeypatch.setattr(regression, "for_many_passes", record_partition_count)
    expected = fit()
    monkeypatch.setattr(regression, "_ROWS_PER_TASK", range(1, 10))
    assert fit() == pytest.approx(expected, abs=1e-6)
    assert partition_counts == [1, 2 * num_cores]
