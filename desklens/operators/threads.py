"""Customer and agent conversation metrics, computed from ticket comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.window import WindowSpec

from desklens.functions.dates import hours_between
from desklens.operators.groups import filter_without_pushdown

_AUTHORS = ("customer", "agent")
_TICKET_HOUR = ("ticket_id", "hour")
_COUNT_COLUMNS = ("customer_comments", "agent_comments", "replies")


def ticket_thread_metrics(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute comment counts by author, agent replies and customer wait times per staged ticket.

    A turn is a run of consecutive comments by one author type. A reply is an agent turn following
    a customer turn, and its wait time is the gap between their starts. Comments can be heavily
    skewed by ticket, so turns are computed per hour first, and at most three per hour enter the
    ticket-level window.
    """
    thread_window = Window.partitionBy("ticket_id").orderBy("hour", "turn")
    is_continuation = (col("turn") == 1) & lag("by_agent").over(
        thread_window
    ).eqNullSafe(col("by_agent"))
    turns = (
        _boundary_turns(_hourly_turns(comments))
        .withColumn("start", when(~is_continuation, col("start")))
        .withColumn("wait", when(col("turn") <= 2, _wait_hours(thread_window)))
    )
    reply_count = F.sum("replies") + count("wait")
    total_wait = F.sum(coalesce("waited", lit(0)) + coalesce("wait", lit(0)))
    is_waiting = ~max_by("by_agent", struct("hour", "turn"))
    metrics = turns.groupBy("ticket_id").agg(
        *(
            F.sum(f"{author}_comments").alias(f"{author}_comments")
            for author in _AUTHORS
        ),
        reply_count.alias("replies"),
        try_divide(total_wait, reply_count).alias("avg_wait_hours"),
        F.max(greatest("longest", "wait")).alias("max_wait_hours"),
        when(is_waiting, F.max("start")).alias("waiting_since"),
    )
    ticket_attributes = tickets.select("ticket_id", "category", "sla_breached")
    return ticket_attributes.join(metrics, "ticket_id", "left").fillna(
        0, list(_COUNT_COLUMNS)
    )


def _hourly_turns(comments: DataFrame) -> DataFrame:
    """Group comments into turns, numbered from 1 independently for each ticket and hour."""
    valid_comments = comments.filter(
        col("author_type").isin(*_AUTHORS) & isnotnull("ticket_id")
    )
    bucketed = filter_without_pushdown(valid_comments, isnotnull("created_at")).select(
        "ticket_id",
        "comment_id",
        "created_at",
        floor(unix_seconds("created_at") / 3600).alias("hour"),
        (col("author_type") == "agent").alias("by_agent"),
    )
    hour_window = Window.partitionBy(*_TICKET_HOUR).orderBy("created_at", "comment_id")

    def has_changed(column: str) -> Column:
        return ~lag(column).over(hour_window).eqNullSafe(col(column))

    return (
        bucketed.withColumns(
            {"is_original": has_changed("comment_id"), "opens": has_changed("by_agent")}
        )
        .withColumn("turn", count_if("opens").over(hour_window))
        .groupBy(*_TICKET_HOUR, "turn", "by_agent")
        .agg(
            F.min("created_at").alias("start"),
            count_if("is_original").alias("comments"),
        )
    )


def _boundary_turns(turns: DataFrame) -> DataFrame:
    """Return each hour's first two turns and last turn, the only ones other hours can affect.

    The first turn also holds the hour's comment counts and the wait aggregates from turn 3 onward.
    """
    hour_window = Window.partitionBy(*_TICKET_HOUR).orderBy("turn")
    is_boundary = (col("turn") <= 2) | lead("turn").over(hour_window).isNull()
    aggregates = {
        "customer_comments": F.sum(when(~col("by_agent"), col("comments"))),
        "agent_comments": F.sum(when(col("by_agent"), col("comments"))),
        "replies": count("wait"),
        "waited": F.sum("wait"),
        "longest": F.max("wait"),
    }
    boundaries = collect_list(
        when(col("is_outer"), struct("turn", "by_agent", "start"))
    )
    return (
        turns.withColumns(
            {
                "is_outer": is_boundary,
                "wait": when(col("turn") > 2, _wait_hours(hour_window)),
            }
        )
        .groupBy(*_TICKET_HOUR)
        .agg(
            boundaries.alias("outer"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*_TICKET_HOUR, *aggregates, inline("outer"))
        .withColumns({name: when(col("turn") == 1, col(name)) for name in aggregates})
    )


def _wait_hours(window: WindowSpec) -> Column:
    previous_start = F.max("start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return when(col("by_agent"), hours_between(previous_start, "start"))
