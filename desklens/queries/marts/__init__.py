"""Queries that build individual marts or run full warehouse builds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from desklens.data import SupportData
from desklens.ml.store import ModelStore
from desklens.operators import marts
from desklens.operators.scores import score_coverage
from desklens.operators.staging import stage_table, staging_name
from desklens.plans import ad_hoc, build, feeds, load, refresh
from desklens.queries import DEFAULT_AS_OF
from desklens.sources.landing import Landing
from desklens.sources.warehouse import Warehouse
from desklens.streaming.comments import ingest_comments
from desklens.streaming.tickets import track_ticket_state


def dim_agents(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the SCD Type 2 agent dimension, with one row per agent and team assignment period."""
    data = SupportData(spark, data_dir)
    agents_df = marts.dim_agents(
        data.staged("agents"), data.staged("agent_team_history"), as_of
    )
    return _publish("dim_agents", agents_df)


def fct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticket fact table with agent, customer, calendar and SLA performance columns."""
    return _publish("fct_tickets", SupportData(spark, data_dir).fct_tickets())


def fct_agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly volume, speed, CSAT, SLA breach and escalation metrics per agent."""
    return _publish("fct_agent_performance", SupportData(spark, data_dir).agent_weeks())


def fct_customer_health(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the customer health mart using the original definition, which overcounts breaches."""
    return _publish(
        "fct_customer_health", SupportData(spark, data_dir).customer_health(as_of)
    )


def fct_customer_health_corrected(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the health mart with correct breach counts and a tier for customers without tickets."""
    health_df = SupportData(spark, data_dir).customer_health(as_of, corrected=True)
    return _publish("fct_customer_health_corrected", health_df)


def fct_ticket_scores(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the score mart: scores joined to tickets, with routing and high-value alerts.

    Scores are read from the Parquet path ``location``, defaulting to the landing zone's scores.
    """
    data = SupportData(spark, data_dir)
    scores_df = build.read_scores(
        spark, location or data.landing.location("model_scores").path
    )
    return build.build_score_mart(
        scores_df, data.fct_tickets(), Warehouse.scratch(spark)
    )


def import_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score mart from plain Parquet and return its monthly coverage of stored tickets."""
    data = SupportData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts_df = build.publish_mart("fct_tickets", data.fct_tickets(), warehouse)
    scores_df = build.read_scores(spark, data.landing.location("model_scores").path)
    return score_coverage(
        build.build_score_mart(scores_df, facts_df, warehouse), facts_df
    )


def build_support_marts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and validate five views and four marts, returning each model's size and failures."""
    warehouse = Warehouse.scratch(spark)
    raw_names = load.attach_landed_tables(Landing(spark, data_dir), warehouse)
    return build.build_support_marts(raw_names, warehouse, as_of)


def full_refresh(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the load, build, train, score and score mart steps; return one row per stored table."""
    warehouse = Warehouse.scratch(spark)
    store = ModelStore.scratch(spark)
    return refresh.full_refresh(Landing(spark, data_dir), warehouse, store, as_of)


def apply_feeds_to_marts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the marts, apply both change feeds, and return the changed rows."""
    landing = Landing(spark, data_dir)
    return feeds.apply_feeds(landing, _build_warehouse(landing, as_of), as_of)


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query marts and live tables with SQL for current tickets and comments by team and status."""
    landing = Landing(spark, data_dir)
    warehouse = _build_warehouse(landing, DEFAULT_AS_OF)
    for start_stream in (track_ticket_state, ingest_comments):
        start_stream(landing, warehouse).awaitTermination()
    return ad_hoc.run_query(
        ad_hoc.CURRENT_WORKLOAD_SQL.format(**warehouse.schemas), warehouse
    )


def _build_warehouse(landing: Landing, as_of: date) -> Warehouse:
    warehouse = Warehouse.scratch(landing.spark)
    raw_tables = load.load_raw_tables(landing, warehouse)
    staged_tables = {
        staging_name(table): stage_table(table, df) for table, df in raw_tables.items()
    }
    build.publish_support_marts(staged_tables, warehouse, as_of)
    return warehouse


def _publish(name: str, rows: DataFrame) -> DataFrame:
    return build.publish_mart(name, rows, Warehouse.scratch(rows.sparkSession))
