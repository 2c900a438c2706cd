"""Test that gradient boosting on binned features matches MLlib and avoids unnecessary work."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, expr, greatest, lit, rand

from desklens.ml.boosting import Booster, BoostingParams
from desklens.ml.curve import fit_with_early_stopping
from desklens.ml.split import SEED
from desklens.sources.scratch import reliable_checkpoint


def random_vectors(spark, count):
    """Generate weighted rows of sparse and dense vectors, labelled from two features plus noise."""
    feature_exprs = {f"x{n}": greatest(rand(100 * n) - 0.5, lit(0.0)) for n in range(8)}
    feature_exprs["code"] = col("id") % 3
    features_df = spark.range(count, numPartitions=3).withColumns(feature_exprs)
    label = (col("x0") * col("code") + rand(7) > 1).cast("double")
    assembled_df = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(features_df)
    labelled_df = assembled_df.select(
        "features", label.alias("label"), expr("id % 7 = 0 AS stopping")
    )
    return reliable_checkpoint(labelled_df.withColumn("weight", 1 + 2.3 * col("label")))


@pytest.mark.parametrize(("count", "rounds", "depth"), [(3_001, 22, 2), (15_000, 3, 4)])
def test_booster_matches_mllib_gbt_classifier(spark, count, rounds, depth):
    vectors_df = random_vectors(spark, count)
    expected_model = GBTClassifier(
        maxIter=rounds,
        maxDepth=depth,
        stepSize=0.05,
        minInstancesPerNode=20,
        maxBins=8,
        weightCol="weight",
        seed=SEED,
    ).fit(vectors_df.filter("NOT stopping"))
    with Booster(vectors_df, BoostingParams(max_depth=depth)) as booster:
        for _ in range(rounds):
            booster.grow()
        actual_model = booster.model(rounds)
        validation_loss = booster.stopping_loss()

    actual_margins, expected_margins = (
        np.array(
            [row.rawPrediction[1] for row in model.transform(vectors_df).collect()]
        )
        for model in (actual_model, expected_model)
    )
    assert actual_margins == pytest.approx(expected_margins, abs=1e-9)
    expected_importances = expected_model.featureImportances.toArray()
    assert actual_model.featureImportances.toArray() == pytest.approx(
        expected_importances, abs=1e-9
    )
    assert validation_loss == pytest.approx(
        expected_model.evaluateEachIteration(vectors_df.filter("stopping"))[-1]
    )


def test_early_stopping_trains_no_extra_trees(spark):
    # Synthetic tickets whose classes are perfectly separated by the first tree.
    tickets_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS ticket_id",
        *(
            f"'any' AS {name}"
            for name in ("priority", "channel", "category", "first_comment")
        ),
        *(f"id % 4 = 0 AS {name}" for name in ("sla_breached", "is_escalated")),
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "curve")
    try:
        curve = fit_with_early_stopping(tickets_df, tickets_df, [], patience=2)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert curve.aucs == [1.0, 1.0, 1.0]
    assert (
        len(sc.statusTracker().getJobIdsForGroup("curve"))
        < BoostingParams().max_rounds / 2
    )
