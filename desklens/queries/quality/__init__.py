"""Data quality checks and queries that return the failing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from desklens.data import SupportData
from desklens.operators import audits, checks, scores
from desklens.plans import build, quality
from desklens.queries import DEFAULT_AS_OF
from desklens.sources.warehouse import Warehouse


def dq_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 14 data quality checks on the raw tables."""
    return checks.evaluate_checks(SupportData(spark, data_dir).raw_tables()).drop(
        "layer"
    )


def dq_staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 16 data quality checks on the staging models."""
    return checks.evaluate_checks(SupportData(spark, data_dir).staging_models()).drop(
        "layer"
    )


def dq_mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five marts and run the 17 data quality checks on the stored tables."""
    warehouse = _build_warehouse_with_marts(spark, SupportData(spark, data_dir))
    return checks.evaluate_checks(quality.read_marts(warehouse)).drop("layer")


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 47 checks and return pass and fail counts per layer and in total."""
    data = SupportData(spark, data_dir)
    return quality.run_suite(
        data.raw_tables(), _build_warehouse_with_marts(spark, data)
    )


def dq_null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that fail a not-null check."""
    return audits.find_null_key_rows(SupportData(spark, data_dir).raw_tables())


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate key values in the raw tables."""
    return audits.find_duplicate_keys(SupportData(spark, data_dir).raw_tables())


def dq_unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged values that fail an accepted-values check, with their frequencies."""
    return audits.find_unaccepted_values(SupportData(spark, data_dir).staging_models())


def dq_unreadable_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the dates and timestamps that staging cannot parse."""
    raw_tables = SupportData(spark, data_dir).raw_tables()
    return quality.quarantine_unparseable_timestamps(
        raw_tables, Warehouse.scratch(spark)
    )


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys that reference missing agents, customers or tickets."""
    data = SupportData(spark, data_dir)
    scores_df = data.landing.read("model_scores")
    return audits.find_orphan_references(
        {**data.raw_tables(), "model_scores": scores_df}
    )


def dq_team_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each agent's team history, reporting current periods, gaps and overlaps."""
    data = SupportData(spark, data_dir)
    return audits.check_team_history_integrity(
        data.staged("agents"), data.staged("agent_team_history")
    )


def sla_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets whose stored SLA target, hours or breach flag differ from derived values."""
    return audits.audit_sla_fields(SupportData(spark, data_dir).landing.read("tickets"))


def _build_warehouse_with_marts(spark: SparkSession, data: SupportData) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    build.publish_support_marts(data.staging_models(), warehouse, DEFAULT_AS_OF)
    score_mart_df = scores.fct_ticket_scores(
        data.scores(), warehouse.read("marts", "fct_tickets")
    )
    build.publish_mart("fct_ticket_scores", score_mart_df, warehouse)
    return warehouse
