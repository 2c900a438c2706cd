"""Queries on customer support usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from desklens.data import SupportData
from desklens.operators import customers
from desklens.queries import DEFAULT_AS_OF


def customer_latest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest category, latest CSAT score and most frequent category."""
    return customers.customer_latest_category(
        SupportData(spark, data_dir).staged("tickets")
    )


def repeat_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which each customer opens multiple tickets on the same day."""
    return customers.repeat_contact_rate(SupportData(spark, data_dir).ticket_facts())


def mrr_by_health_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly recurring revenue (MRR) by plan and health tier."""
    health = SupportData(spark, data_dir).customer_health(DEFAULT_AS_OF, corrected=True)
    return customers.mrr_by_health_tier(health)


def sla_by_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response SLA compliance between the highest-paying customers and the rest."""
    data = SupportData(spark, data_dir)
    return customers.sla_by_customer_value(
        data.ticket_facts(), data.staged("customers")
    )


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer and agent counts by month, by year and overall."""
    return customers.monthly_active_customers(
        SupportData(spark, data_dir).ticket_facts()
    )
