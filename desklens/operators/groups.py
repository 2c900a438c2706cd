"""Helpers for deduplicating by key, filtering without predicate pushdown, and unions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, max_by, min_by, struct, when


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` (ascending, nulls first).

    This uses an aggregate instead of a window: each task shuffles one candidate per key, so a
    heavily skewed key costs no more than any other. It also works on streaming DataFrames.
    """
    return _select_row_per_key(df, key_cols, order_by, min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``. See ``first_per_key``."""
    return _select_row_per_key(df, key_cols, order_by, max_by)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as parsed timestamps, without predicate pushdown.

    Spark pushes a plain ``where`` down to the scan, which recomputes each column for every
    reference without skipping any data. A generator is not pushed down.
    """
    filter_generator = explode(when(condition, array(lit(True))))
    return df.withColumn("_kept", filter_generator).drop("_kept")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in key_cols]
    selected_row = agg_func(struct(*value_cols), struct(*order_by)).alias("picked")
    output_cols = [
        column if column in key_cols else f"picked.{column}" for column in df.columns
    ]
    return df.groupBy(*key_cols).agg(selected_row).select(output_cols)
