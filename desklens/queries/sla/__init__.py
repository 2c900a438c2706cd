"""Queries for SLA breaches and their effect on customer satisfaction (CSAT)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from desklens.data import SupportData
from desklens.operators import csat_factors, satisfaction, threads, ticket_changes
from desklens.plans import reports
from desklens.sources.warehouse import Warehouse


def ticket_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ticket's SLA target, durations and breach flag from priority and timestamps."""
    return ticket_changes.ticket_durations(
        SupportData(spark, data_dir).staged("tickets")
    )


def csat_by_priority_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CSAT by priority and SLA breach status."""
    return satisfaction.csat_by_priority_breach(
        SupportData(spark, data_dir).ticket_facts()
    )


def csat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate 20-bin CSAT histograms for breached and non-breached tickets."""
    return satisfaction.csat_histogram(SupportData(spark, data_dir).ticket_facts())


def csat_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample t-test comparing CSAT for breached and non-breached tickets."""
    return satisfaction.csat_ttest(SupportData(spark, data_dir).ticket_facts())


def csat_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CSAT variance explained by each of breach, priority, channel, level and team."""
    data = SupportData(spark, data_dir)
    return csat_factors.explained_variance(
        data.staged("tickets"), data.current_agents()
    )


def ticket_thread_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's agent replies, customer wait time and start of any ongoing wait."""
    data = SupportData(spark, data_dir)
    return threads.ticket_thread_metrics(
        data.staged("tickets"), data.staged("ticket_comments")
    )


def sla_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine SLA tables and return the summary metrics."""
    data = SupportData(spark, data_dir)
    facts_df = reports.sla_snapshot(data.ticket_facts())
    return reports.sla_report(facts_df, data.current_agents(), Warehouse.scratch(spark))
