"""Estimate a DataFrame's input size from plan statistics without executing the query."""

from __future__ import annotations

from pyspark.sql import DataFrame

MEGABYTE = 1024**2


def input_bytes(df: DataFrame) -> int:
    """Sum the sizes of ``df``'s sources in bytes. Unknown sizes default to a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)
