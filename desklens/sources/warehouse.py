"""Layered warehouse tables and their registration in the Spark catalog."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from desklens.sources.files import Location
from desklens.sources.scratch import scratch_path
from desklens.sources.tables import Table

LAYERS = ("raw", "staging", "marts", "reports", "quality", "live")


class Warehouse:
    """Tables stored under ``<root>/<schema>/<table>``.

    Each schema is named after its layer by default. Override the names with ``schemas`` to let
    several environments share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike[str],
        schemas: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, os.fspath(root))
        self.schemas = {**{layer: layer for layer in LAYERS}, **(schemas or {})}
        for layer, schema in self.schemas.items():
            if layer not in LAYERS:
                raise ValueError(
                    f"unknown layer {layer!r}; the layers are {', '.join(LAYERS)}"
                )
            if not re.fullmatch(r"\w+", schema, re.ASCII):
                raise ValueError(
                    f"schema name {schema!r} may hold only letters, digits and _"
                )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory for ad hoc runs.

        Schema names get a unique suffix, so it never repoints tables that other jobs read.
        """
        suffix = f"_scratch_{uuid.uuid4().hex[:8]}"
        schemas = {layer: layer + suffix for layer in LAYERS}
        return cls(spark, scratch_path(spark, "warehouse"), schemas)

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table in the given layer. The table need not exist yet."""
        return Table(self.root / self.schemas[layer] / name)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table's current snapshot. Later writes do not affect the returned DataFrame."""
        return self.table(layer, name).read()

    def publish(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        shuffled: bool = False,
    ) -> DataFrame:
        """Overwrite a table, register it in the catalog, and read it back."""
        table = self.table(layer, name)
        table.replace(df, partition_by=partition_by, shuffled=shuffled)
        self.attach(layer, name)
        return table.read()

    def publish_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a catalog view and return it as a DataFrame."""
        view = self._catalog_name(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return self.spark.table(view)

    def attach(self, layer: str, name: str) -> str:
        """Register a table's current snapshot in the catalog and return its qualified name.

        Partitioning would reorder the columns and delta versions need merging, so in either case
        the table is registered as a view over the external table ``<name>__files``.
        """
        table = self.table(layer, name)
        state = table.state()
        qualified_name = self._catalog_name(layer, name)
        catalog = self.spark.catalog
        base_dir = table.folder.location(state.versions[0])
        table_type = (
            catalog.getTable(qualified_name).tableType
            if catalog.tableExists(qualified_name)
            else None
        )
        if len(state.versions) > 1:
            external_table = self.declare(
                layer, f"{name}__files", table.location, state.stored_schema
            )
        elif state.partition_by or table_type == "VIEW":
            external_table = self.declare(
                layer, f"{name}__files", base_dir, state.schema
            )
        else:
            return self.declare(layer, name, base_dir, state.schema)
        if table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.publish_view(layer, name, state.query(external_table))
        return qualified_name

    def attach_all(self) -> dict[tuple[str, str], str]:
        """Register every stored table and return the qualified names keyed by (layer, table)."""
        return {
            (layer, name): self.attach(layer, name)
            for layer, schema in self.schemas.items()
            for name in (self.root / schema).names()
            if self.table(layer, name).exists()
        }

    def declare(
        self, layer: str, name: str, location: Location, schema: StructType
    ) -> str:
        """Point a catalog table at Parquet files in a single step and return its qualified name.

        The table is external, so none of these statements modify data files.
        """
        table = self._catalog_name(layer, name)
        quoted_uri = "'" + location.uri.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and is not an external table")
            column_types = {
                field.name: field.dataType.simpleString() for field in schema
            }
            if column_types == self._catalog_columns(table):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {quoted_uri}")
                return table
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION {quoted_uri}"
        )
        return table

    def _catalog_columns(self, table: str) -> dict[str, str]:
        columns = self.spark.sql(f"DESCRIBE TABLE {table}").collect()
        return {column.col_name: column.data_type for column in columns}

    def _catalog_name(self, layer: str, name: str) -> str:
        schema = self.schemas[layer]
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION :folder",
            args={"folder": (self.root / schema).uri},
        )
        return f"`{schema}`.`{name}`"
