"""Load full exports into the warehouse's raw layer."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from desklens.operators.groups import union_all
from desklens.parallel import run_in_parallel
from desklens.sources.landing import Landing
from desklens.sources.schemas import LANDING_SCHEMAS, RAW_TABLES
from desklens.sources.warehouse import Warehouse


def load_raw_tables(landing: Landing, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the five raw tables and return them as read back from storage.

    All inputs are validated before any write, so an invalid one leaves the warehouse unchanged.
    """
    _validate(landing, RAW_TABLES)
    write_tasks = {
        t: partial(warehouse.publish, "raw", t, landing.read(t)) for t in RAW_TABLES
    }
    return run_in_parallel(warehouse.spark, write_tasks)


def load_stop_words(landing: Landing, warehouse: Warehouse) -> None:
    """Overwrite the stop words table, so that training depends only on the warehouse."""
    landing.validate("stop_words")
    warehouse.publish("raw", "stop_words", landing.read("stop_words"))


def attach_raw_tables(warehouse: Warehouse) -> dict[str, str]:
    """Register raw tables loaded by this or another session, and return their catalog names."""
    return {table: warehouse.attach("raw", table) for table in RAW_TABLES}


def attach_landed_tables(
    landing: Landing, warehouse: Warehouse, tables: tuple[str, ...] = RAW_TABLES
) -> dict[str, str]:
    """Validate landing files, register them in place as raw tables, and return catalog names."""
    _validate(landing, tables)
    return {
        t: warehouse.declare("raw", t, landing.location(t), LANDING_SCHEMAS[t])
        for t in tables
    }


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's position, type, row count and null count in one pass per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(position).alias("position"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                (count("*") - count(column)).alias("null_count"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(array(column_stats).alias("columns")).select(inline("columns"))

    return union_all(profile_table(name, df) for name, df in tables.items())


def _validate(landing: Landing, tables: tuple[str, ...]) -> None:
    run_in_parallel(
        landing.spark, {table: partial(landing.validate, table) for table in tables}
    )
