"""Helpers for moving small, bounded sets of rows between Python and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of narrow rows, such as labels or words, that one process can safely hold.
SMALL_ROWS = 100_000


def collect_bounded(
    df: DataFrame, description: str, limit: int = SMALL_ROWS
) -> list[Row]:
    """Collect rows to the driver for a model or filter, raising if there are over ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit:,} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
