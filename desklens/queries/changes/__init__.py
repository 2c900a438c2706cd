"""Queries over team history and the team and ticket change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from desklens.data import SupportData
from desklens.operators import team_history
from desklens.plans import merges
from desklens.sources.warehouse import Warehouse


def tickets_team_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket to its agent's team as of ticket creation."""
    data = SupportData(spark, data_dir)
    return team_history.tickets_team_asof(data.ticket_facts(), data.team_timeline())


def team_breach_current_vs_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's volume and breach rate under current and point-in-time membership."""
    data = SupportData(spark, data_dir)
    return team_history.team_breach_current_vs_asof(
        data.ticket_facts(), data.team_timeline()
    )


def scd2_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 validity periods from team change events."""
    return team_history.periods_from_changes(
        SupportData(spark, data_dir).staged("team_changes")
    )


def scd2_merge_team_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the live team history, merge the team change feed, and return the result."""
    data = SupportData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merges.initialize_live_team_history(data.staged("agent_team_history"), warehouse)
    return merges.merge_team_changes(data.landing.read("team_changes"), warehouse)


def tickets_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the live tickets, merge the change feed, and return the non-deleted tickets."""
    data = SupportData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merges.initialize_live_tickets(data.staged("tickets"), warehouse)
    return merges.merge_ticket_updates(data.staged("ticket_updates"), warehouse)


def agent_performance_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly agent KPIs, then recompute only the weeks affected by the change feed."""
    data = SupportData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    agents = data.current_agents()
    merges.initialize_live_tickets(data.staged("tickets"), warehouse)
    merges.refresh_agent_performance(agents, warehouse)
    merges.merge_ticket_updates(data.staged("ticket_updates"), warehouse)
    return merges.refresh_agent_performance(agents, warehouse)
