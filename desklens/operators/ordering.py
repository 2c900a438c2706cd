"""Running totals and row numbers over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from desklens.sources.scratch import reliable_checkpoint

_SLICE, _OFFSET = "_slice", "_offset"


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in ``totals``.

    A plain window sorts each group in a single task. This range-partitions the rows instead, sums
    within each partition, and adds the totals of preceding partitions as an offset. Range bounds
    are sampled, so the data is checkpointed to give both downstream branches the same partitions.
    ``order`` must have no ties within a group.
    """
    partitioned = df.repartitionByRange(*groups, *order)
    # The literal puts all rows in one group when there are no grouping columns.
    group = struct(lit(0), *groups).alias("group")
    sliced = reliable_checkpoint(
        partitioned.withColumn(_SLICE, struct(group, spark_partition_id().alias("n")))
    )

    offset_window = (
        Window.partitionBy(f"{_SLICE}.group")
        .orderBy(f"{_SLICE}.n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        coalesce(F.sum(name).over(offset_window), lit(0)).alias(name) for name in totals
    ]
    offsets = (
        sliced.groupBy(_SLICE)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(_SLICE, struct(*offset_cols).alias(_OFFSET))
    )

    window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumns(
            {name: F.sum(value).over(window) for name, value in totals.items()}
        )
        .join(offsets, _SLICE)
        .select(*df.columns, *((col(n) + col(_OFFSET)[n]).alias(n) for n in totals))
    )


def with_row_number(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, like ``row_number`` for groups of any size."""
    return with_running_totals(df, groups, order, {name: lit(1)})


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")
