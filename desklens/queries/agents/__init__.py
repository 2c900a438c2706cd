"""Performance queries by agent, level and team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from desklens.data import SupportData
from desklens.operators import agents
from desklens.plans import reports
from desklens.sources.scratch import materialize
from desklens.sources.warehouse import Warehouse


def agent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's resolved volume and mean weekly KPIs, ordered by CSAT descending."""
    return agents.agent_summary(_agent_totals(spark, data_dir))


def top_agents_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agents by CSAT."""
    return agents.top_agents_csat(_agent_totals(spark, data_dir))


def agent_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each agent to a quadrant by CSAT and SLA breach rate."""
    return agents.agent_matrix(materialize(_agent_totals(spark, data_dir)))


def level_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly agent KPIs by level (junior, mid and senior)."""
    return agents.level_performance(SupportData(spark, data_dir).agent_weeks())


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly agent KPIs by team."""
    return agents.team_performance(SupportData(spark, data_dir).agent_weeks())


def weekly_team_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resolved volume, CSAT and SLA breach rate by team and week."""
    return agents.weekly_team_trend(SupportData(spark, data_dir).agent_weeks())


def pivot_csat_week_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot average CSAT by week and team."""
    return agents.pivot_week_team(weekly_team_trend(spark, data_dir), "avg_csat")


def pivot_breach_week_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot SLA breach rate by week and team."""
    return agents.pivot_week_team(weekly_team_trend(spark, data_dir), "breach_rate")


def tenure_vs_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SLA performance by agent level and years of tenure at ticket creation."""
    data = SupportData(spark, data_dir)
    return agents.tenure_vs_sla(data.ticket_facts(), data.staged("agents"))


def agent_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight agent tables and return the key findings."""
    weekly_kpis = materialize(
        SupportData(spark, data_dir).agent_weeks().drop("performance_key")
    )
    return reports.agent_report(weekly_kpis, Warehouse.scratch(spark))


def _agent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return agents.agent_totals(SupportData(spark, data_dir).agent_weeks())
