"""Helpers for array expressions that run entirely in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    concat,
    element_at,
    flatten,
    from_json,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside lambdas, Spark would otherwise re-evaluate it on every reference.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def cumulative_sums(values: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so sums are computed within blocks of about sqrt(n) elements
    and then offset by the total of the preceding blocks.
    """

    def scan_from_zero(array: Column) -> Column:
        return aggregate(
            array,
            F.array(lit(0)).cast("array<int>"),
            lambda acc, x: concat(acc, F.array(element_at(acc, -1) + x)),
        )

    def scan_blocks(array: Column) -> Column:
        block_size = ceil(sqrt(size(array))).cast("int")
        starts = sequence(lit(1), size(array), block_size)
        return transform(
            starts,
            lambda i: F.slice(
                scan_from_zero(F.slice(array, i, block_size)), 2, block_size
            ),
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = scan_from_zero(transform(blocks, lambda sums: element_at(sums, -1)))
        shifted = zip_with(
            blocks,
            F.slice(offsets, 1, size(blocks)),
            lambda sums, offset: transform(sums, lambda x: x + offset),
        )
        return flatten(shifted)

    return let(let(values, scan_blocks), merge_blocks)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from a plan literal, so reading it starts no Python worker."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
