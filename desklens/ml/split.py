"""Exact, deterministic stratified train/test split that avoids a full sort of each class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from desklens.operators.joins import broadcast_if_small, skew_safe_join
from desklens.sources.scratch import materialize

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
SEED = 42

# Each class is counted in 2 ** _BAND_BITS hash range buckets.
_BAND_BITS = 14


def with_split(
    examples: DataFrame,
    label: str,
    output: str = "split",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``output``, assigning ``test_fraction`` of each class to test and the rest to train.

    Test counts are rounded to the nearest row, and unlabelled rows get null. Test rows are those
    with the smallest ticket id hashes, so the split is unaffected by row order or task retries.
    ``examples`` is scanned three times and should be materialised.
    """
    ticket_id = col("ticket_id")
    sort_key = struct(
        xxhash64(lit(seed), lit(label), ticket_id).alias("hash"), ticket_id
    )
    keys_df = examples.filter(col(label).isNotNull()).select(
        label, sort_key.alias("draw")
    )
    cutoffs_df = materialize(_compute_test_cutoffs(keys_df, label, test_fraction))
    split = when(sort_key <= col("last_test_draw"), TEST).when(
        col(label).isNotNull(), TRAIN
    )
    joined_df = skew_safe_join(examples, cutoffs_df, label, spread_by="ticket_id")
    return joined_df.select(*examples.columns, split.alias(output))


def _compute_test_cutoffs(
    keys_df: DataFrame, label: str, test_fraction: float
) -> DataFrame:
    """Return the largest sort key (``draw``) assigned to the test set for each class.

    Cumulative bucket counts locate the bucket containing the cutoff; only that bucket is ranked.
    """
    bucketed_df = keys_df.withColumn("band", shiftright("draw.hash", 64 - _BAND_BITS))
    class_window = Window.partitionBy(label)
    test_count = F.round(F.sum("count").over(class_window) * test_fraction).cast(
        "bigint"
    )
    preceding_count = F.sum("count").over(class_window.orderBy("band")) - col("count")
    cutoff_buckets_df = (
        bucketed_df.groupBy(label, "band")
        .count()
        .withColumn("still_needed", test_count - preceding_count)
        .filter(col("still_needed").between(1, col("count")))
    )
    return (
        bucketed_df.join(
            broadcast_if_small(materialize(cutoff_buckets_df)), [label, "band"]
        )
        .withColumn("position", row_number().over(class_window.orderBy("draw")))
        .filter(col("position") == col("still_needed"))
        .select(label, col("draw").alias("last_test_draw"))
    )
