"""Training examples for both models: tickets joined to their first customer comment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    isnull,
    try_divide,
    when,
)

from desklens.functions.numeric import rounded_percent
from desklens.operators.groups import first_per_key

_TICKET_COLUMNS = (
    "ticket_id",
    "category",
    "priority",
    "channel",
    "is_escalated",
    "sla_breached",
    "csat_score",
    "status",
)


def comment_order() -> list[Column]:
    """Return the comment sort keys: ``created_at`` with nulls last, then ``comment_id``."""
    return [isnull("created_at").alias("undated"), col("created_at"), col("comment_id")]


def first_customer_comments(comments_df: DataFrame) -> DataFrame:
    """Return each ticket's first customer comment by ``comment_order``, from staged comments."""
    customer_comments_df = comments_df.filter(
        (col("author_type") == "customer") & col("ticket_id").isNotNull()
    ).select(
        "ticket_id", "comment_id", col("body").alias("first_comment"), "created_at"
    )
    return first_per_key(customer_comments_df, ["ticket_id"], comment_order())


def training_set(tickets_df: DataFrame, comments_df: DataFrame) -> DataFrame:
    """Inner join tickets to the body of their first customer comment, excluding null bodies."""
    first_comments_df = first_customer_comments(comments_df).filter(
        col("first_comment").isNotNull()
    )
    bodies_df = first_comments_df.select("ticket_id", "first_comment")
    return tickets_df.select(*_TICKET_COLUMNS).join(bodies_df, "ticket_id")


def example_labels(tickets_df: DataFrame, comments_df: DataFrame) -> DataFrame:
    """Return ``training_set`` without the text, blanking it first to avoid shuffling it."""
    blanked_df = comments_df.withColumn("body", when(col("body").isNotNull(), ""))
    return training_set(tickets_df, blanked_df).drop("first_comment")


def training_set_profile(examples: DataFrame) -> DataFrame:
    """Compute the row count, escalation rate and class imbalance, per category and overall."""
    counts_df = examples.rollup("category").agg(
        when(grouping("category") == 1, "all").otherwise("category").alias("scope"),
        count("*").alias("examples"),
        count_if("is_escalated").alias("escalated"),
        count_if(~col("is_escalated")).alias("not_escalated"),
    )
    # A rollup of empty input has no grand total row, so union in a row of zeros.
    zeros_df = examples.sparkSession.sql(
        "SELECT 'all' AS scope, 0L AS examples, 0L AS escalated, 0L AS not_escalated"
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("examples", "escalated", "not_escalated")
    ]
    labelled_count = col("escalated") + col("not_escalated")
    return (
        counts_df.unionByName(zeros_df, allowMissingColumns=True)
        .groupBy("scope", "category")
        .agg(*sum_exprs)
        .withColumn("escalation_rate", rounded_percent("escalated", labelled_count))
        .withColumn("positive_class_weight", try_divide("not_escalated", "escalated"))
    )
