"""Queries that run a stream over all available landing files and return its live table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from desklens.data import SupportData
from desklens.ml.store import ModelStore
from desklens.plans import training
from desklens.sources.landing import Landing
from desklens.sources.warehouse import Warehouse
from desklens.streaming import comments, tickets


def stream_comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and ingest, exactly once, each comment that has a ticket and a valid timestamp."""
    comments_df = _run_stream_to_completion(
        spark, data_dir, comments.ingest_comments, comments.COMMENTS
    )
    return comments_df.drop("comment_month")


def stream_first_customer_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ticket's first customer comment, handling out-of-order arrivals."""
    return _run_stream_to_completion(
        spark, data_dir, comments.track_first_comments, comments.FIRST_COMMENTS
    )


def stream_ticket_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the category model, then route each ticket as its first comment arrives."""
    store = ModelStore.scratch(spark)
    store.save(
        training.train_category(*SupportData(spark, data_dir).training_inputs()).model
    )
    return _run_stream_to_completion(
        spark, data_dir, partial(comments.route_tickets, store=store), comments.ROUTES
    )


def stream_ticket_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state of every ticket in the change feed, including deleted tickets."""
    return _run_stream_to_completion(
        spark, data_dir, tickets.track_ticket_state, tickets.TICKET_STATE
    )


def stream_sla_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily volume, SLA breaches and response time per priority as tickets arrive."""
    return _run_stream_to_completion(
        spark, data_dir, tickets.monitor_sla, tickets.SLA_DAILY
    )


def stream_customer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's health tier as tickets arrive."""
    return _run_stream_to_completion(
        spark, data_dir, tickets.track_customer_health, tickets.CUSTOMER_HEALTH
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[[Landing, Warehouse], StreamingQuery],
    table: str,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    start_stream(Landing(spark, data_dir), warehouse).awaitTermination()
    return warehouse.read("live", table)
