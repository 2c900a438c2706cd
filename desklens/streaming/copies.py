"""Deduplication of redelivered rows, however late they arrive, without streaming state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from desklens.operators.bounded import collect_bounded
from desklens.sources.tables import Table


def deduplicate_against_table(
    df: DataFrame, key: str, table: Table, kind: Column | None = None
) -> DataFrame:
    """Return one row for each ``key`` that is not already in the table.

    A duplicate falls in the same partition as its original, so keys are read only from the
    partitions present in ``df``. If given, ``kind`` is part of the deduplication key: rows that
    differ in it are not duplicates.
    """
    extra_keys = {} if kind is None else {"_kind": kind}
    deduped_df = df.withColumns(extra_keys).dropDuplicates([key, *extra_keys])
    if not table.exists():
        return deduped_df.drop(*extra_keys)
    existing_df = table.read()
    for column in table.state().partition_by:
        partition_values = collect_bounded(
            df.select(column).distinct(), f"values of {column}"
        )
        existing_df = existing_df.filter(
            col(column).isin([value for (value,) in partition_values])
        )
    # Semi-join on the batch's keys first so that a small batch can be the broadcast side.
    matched_df = existing_df.join(df.select(key).distinct(), key, "semi")
    return deduped_df.join(
        matched_df.withColumns(extra_keys), [key, *extra_keys], "anti"
    ).drop(*extra_keys)
