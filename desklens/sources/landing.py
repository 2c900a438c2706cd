"""Landing zone for help-desk exports and change feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from desklens.functions.casts import number_sql
from desklens.sources.files import Location
from desklens.sources.schemas import LANDING_SCHEMAS, enforce_schema


class Landing:
    """Reader for ``<folder>/<table>.parquet`` (a file or directory) using its declared schema.

    Values are returned unchanged, except that NaN is converted to null. Spark treats NaN as larger
    than any other number, so a single NaN would corrupt downstream means and threshold checks.

    Spark reads missing columns as null. With ``validating``, each table's schema is validated
    before first use, at the cost of reading every Parquet footer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike[str],
        validating: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, os.fspath(folder))
        self._unchecked = set(LANDING_SCHEMAS) if validating else set()

    def location(self, table: str) -> Location:
        """Return the table's location in the landing zone."""
        return self.folder / f"{table}.parquet"

    def validate(self, table: str) -> None:
        """Raise ``SchemaError`` if a declared column is missing or has the wrong type."""
        source = self.location(table)
        if not source.exists():
            raise FileNotFoundError(f"{table} has not been delivered to {source.path}")
        source_df = self.spark.read.parquet(source.path, mergeSchema=True)
        enforce_schema(source_df, LANDING_SCHEMAS[table], table)
        self._unchecked.discard(table)

    def read(self, table: str) -> DataFrame:
        """Read all available rows of the table as a batch DataFrame."""
        if table in self._unchecked:
            self.validate(table)
        df = self.spark.read.schema(LANDING_SCHEMAS[table]).parquet(
            self.location(table).path
        )
        return _nan_to_null(df, table)

    def stream(self, table: str, batch_bytes: int) -> DataFrame:
        """Read the table as a file stream, with a soft limit of ``batch_bytes`` per micro-batch."""
        if table in self._unchecked:
            self.validate(table)
        source = self.location(table)
        if not source.is_folder():
            # File stream sources require a directory or glob, so match a single file with a glob.
            source = self.folder / f"{{{table}.parquet}}"
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[table])
        df = reader.option("maxBytesPerTrigger", batch_bytes).parquet(source.path)
        return _nan_to_null(df, table)


def _nan_to_null(df: DataFrame, table: str) -> DataFrame:
    double_cols = {
        field.name for field in LANDING_SCHEMAS[table] if field.dataType == DoubleType()
    }
    cols = LANDING_SCHEMAS[table].names
    return df.selectExpr(
        *(f"{number_sql(c)} AS {c}" if c in double_cols else c for c in cols)
    )
