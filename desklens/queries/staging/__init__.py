"""Queries for the raw layer and staging views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from desklens.plans import build, load
from desklens.sources.landing import Landing
from desklens.sources.warehouse import Warehouse


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five exports and return each stored column's type, row count and null count."""
    raw_tables = load.load_raw_tables(
        Landing(spark, data_dir), Warehouse.scratch(spark)
    )
    return load.describe_columns(raw_tables)


def stg_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage agents, parsing the hire date and creation timestamp."""
    return _staging_view(spark, data_dir, "agents")


def stg_agent_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage team assignment periods, parsing the effective dates."""
    return _staging_view(spark, data_dir, "agent_team_history")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customer accounts, parsing the creation timestamp."""
    return _staging_view(spark, data_dir, "customers")


def stg_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage tickets, parsing the three timestamps and converting the SLA target to whole hours."""
    return _staging_view(spark, data_dir, "tickets")


def stg_ticket_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage comments, parsing the creation timestamp. Duplicates are retained."""
    return _staging_view(spark, data_dir, "ticket_comments")


def _staging_view(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    raw_names = load.attach_landed_tables(Landing(spark, data_dir), warehouse, (table,))
    return build.publish_staging_view(table, raw_names[table], warehouse)
