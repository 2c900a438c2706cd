"""Customer support usage metrics and the associated revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from desklens import domain
from desklens.functions.dates import format_year_month
from desklens.functions.numeric import percent, rounded_percent, round_half_up
from desklens.operators.groups import filter_without_pushdown

# HyperLogLog sketches of 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def customer_latest_category(tickets_df: DataFrame) -> DataFrame:
    """Return each customer's latest ticket and category, latest CSAT, and most common category."""
    recency_cols = ("created_at", "ticket_id")
    csat_struct = when(
        col("csat_score").isNotNull(), struct(*recency_cols, "csat_score")
    )
    per_category_df = (
        tickets_df.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "category")
        .agg(
            count("*").alias("tickets"),
            F.max(struct(*recency_cols)).alias("latest"),
            F.max(csat_struct).alias("latest_scored"),
        )
    )
    frequency_sort_key = when(
        col("category").isNotNull(), struct(-col("tickets"), "category")
    )
    return per_category_df.groupBy("customer_id").agg(
        F.max("latest")["ticket_id"].alias("latest_ticket_id"),
        max_by("category", "latest").alias("latest_category"),
        F.max("latest_scored")["csat_score"].alias("latest_csat"),
        min_by("category", frequency_sort_key).alias("most_common_category"),
    )


def repeat_contact_rate(facts_df: DataFrame) -> DataFrame:
    """Compute the percentage of each customer's tickets that were not their first of the day."""
    num_tickets = F.sum("count")
    num_days = count("*")
    daily_df = (
        facts_df.filter(isnotnull("customer_id"))
        .groupBy("customer_id", "ticket_date")
        .count()
    )
    return (
        filter_without_pushdown(daily_df, isnotnull("ticket_date"))
        .groupBy("customer_id")
        .agg(
            num_tickets.alias("tickets"),
            num_days.alias("days_with_tickets"),
            count_if(col("count") > 1).alias("repeat_days"),
            F.max("count").alias("max_tickets_per_day"),
            rounded_percent(num_tickets - num_days, num_tickets).alias(
                "repeat_contact_rate"
            ),
        )
    )


def mrr_by_health_tier(health_df: DataFrame) -> DataFrame:
    """Aggregate customers, tickets and MRR by plan and tier from a customer health mart."""
    tiers_df = health_df.groupBy("plan", "health_tier").agg(
        count("*").alias("customers"),
        F.sum("total_tickets").alias("tickets"),
        coalesce(F.sum("mrr"), lit(0.0)).alias("total_mrr"),
    )
    plan_mrr = F.sum("total_mrr").over(Window.partitionBy("plan"))
    return tiers_df.withColumn("plan_mrr_pct", percent("total_mrr", plan_mrr))


def sla_by_customer_value(facts_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Aggregate SLA breaches and CSAT by plan and high-value flag, for customers with tickets."""
    is_high_value = (col("mrr") > domain.HIGH_VALUE_MRR).eqNullSafe(True)
    return (
        facts_df.groupBy("customer_id")
        .agg(
            count("*").alias("tickets"),
            count_if("sla_breached").alias("breached"),
            F.sum("csat_score").alias("csat_sum"),
            count("csat_score").alias("csat_count"),
        )
        .join(customers_df, "customer_id")
        .groupBy("plan", is_high_value.alias("is_high_value"))
        .agg(
            count("*").alias("customers"),
            count_if(col("breached") > 0).alias("breached_customers"),
            F.sum("tickets").alias("tickets"),
            rounded_percent(F.sum("breached"), F.sum("tickets")).alias("breach_rate"),
            round_half_up(try_divide(F.sum("csat_sum"), F.sum("csat_count")), 2).alias(
                "avg_csat"
            ),
        )
    )


def monthly_active_customers(facts_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and agents per month, per year and overall.

    Tickets are scanned once to build monthly HLL sketches, which are merged for longer periods.
    """

    def build_sketch(id_col: str) -> Column:
        # Hash first, because the sketch would skip empty-string IDs.
        hashed_id = when(col(id_col).isNotNull(), xxhash64(id_col))
        return hll_sketch_agg(hashed_id, _SKETCH_BITS).alias(id_col)

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col))

    monthly_df = facts_df.groupBy(format_year_month("ticket_date").alias("month")).agg(
        count("*").alias("tickets"),
        build_sketch("customer_id"),
        build_sketch("agent_id"),
    )
    month = col("month")
    periods = when(month.isNotNull(), array(month, substring(month, 1, 4), lit("all")))
    return (
        monthly_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("tickets").alias("tickets"),
            estimate_distinct("customer_id").alias("active_customers"),
            estimate_distinct("agent_id").alias("active_agents"),
        )
    )
