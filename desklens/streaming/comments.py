"""Streaming jobs for ticket comments. Each maintains a table in the warehouse's ``live`` layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from desklens.functions import rules
from desklens.functions.casts import instant_sql
from desklens.functions.dates import format_year_month, to_utc_date
from desklens.ml.category import CategoryModel
from desklens.ml.examples import comment_order, first_customer_comments
from desklens.ml.store import ModelStore
from desklens.operators.staging import stage_table
from desklens.sources.landing import Landing
from desklens.sources.schemas import LANDING_SCHEMAS
from desklens.sources.tables import Table
from desklens.sources.warehouse import Warehouse
from desklens.streaming.batches import kept, make_batch_key_filter
from desklens.streaming.copies import deduplicate_against_table
from desklens.streaming.runner import AVAILABLE_NOW, Pace, start

COMMENTS = "comments"
FIRST_COMMENTS = "first_customer_comment"
ROUTES = "ticket_routes"
REJECTED_COMMENTS = "rejected_comments"
ROUTED_COMMENTS = "routed_comments"

_PARTITION_COLUMN = "comment_month"


def ingest_comments(
    landing: Landing, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append deduplicated comments to a typed table, quarantining invalid ones with a reason.

    Duplicates can arrive arbitrarily late, and streaming state for every comment id would be about
    as large as the table. A duplicate has the same timestamp as its original, so only that month's
    partition is checked instead.

    Rejected comments have a null month, so the table write separates them out. The quarantine is
    loaded from that output, avoiding a second pass over the batch.
    """
    rejection_reason = (
        when(isnull("ticket_id"), "missing_ticket")
        .when(isnull("created_at"), "missing_time")
        .when(isnull("instant"), "unreadable_time")
    )
    comments_df = (
        landing.stream("ticket_comments", pace.batch_bytes)
        .withColumn("instant", expr(instant_sql("created_at")))
        .withColumn("reason", rejection_reason)
    )
    target = warehouse.table("live", COMMENTS)
    quarantine = warehouse.table("quality", REJECTED_COMMENTS)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if target.exists():
            # Deduplicating against the target reads the batch several more times.
            batch_df.persist()
        rejection = when(isnotnull("reason"), struct("created_at", "reason"))
        typed_df = batch_df.withColumns(
            {
                "created_at": when(isnull("reason"), col("instant")),
                "rejection": rejection,
            }
        ).drop("instant", "reason")
        try:
            deduped_df = deduplicate_against_table(
                _with_date_columns(typed_df),
                "comment_id",
                target,
                kind=isnull(_PARTITION_COLUMN),
            )
            # Recompute the date columns to keep them out of the deduplication sort and shuffle.
            rejected_df = target.append_or_set_aside(
                _with_date_columns(deduped_df), _PARTITION_COLUMN, remark="rejection"
            )
            quarantine_df = rejected_df.withColumn(
                "created_at", col("rejection.created_at")
            ).select(*LANDING_SCHEMAS["ticket_comments"].names, "rejection.reason")
            quarantine.append(
                deduplicate_against_table(quarantine_df, "comment_id", quarantine)
            )
        finally:
            batch_df.unpersist()

    return start(COMMENTS, comments_df, write_batch, warehouse, pace)


def track_first_comments(
    landing: Landing, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the first customer comment for each ticket.

    An earlier comment replaces the stored one no matter how late it arrives. There is no streaming
    state: each batch is compared with the stored rows for its tickets.
    """
    table = warehouse.table("live", FIRST_COMMENTS)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with kept(first_customer_comments(batch_df)) as incoming_df:
            table.upsert(_filter_earlier_comments(incoming_df, table), ["ticket_id"])

    return start(
        FIRST_COMMENTS,
        _read_comment_stream(landing, pace),
        write_batch,
        warehouse,
        pace,
    )


def route_tickets(
    landing: Landing,
    warehouse: Warehouse,
    store: ModelStore,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Recommend a team for each ticket by scoring its first customer comment with the saved model.

    A late-arriving earlier comment rescores the ticket, or deletes the recommendation if it has no
    body. The model is loaded once; restart the stream to pick up a newer one.

    Only the id and timestamp of each ticket's comment are tracked. They are written after the
    routes, so a batch that fails between the two writes is rescored on replay.
    """
    model = store.load(CategoryModel)
    routes_table = warehouse.table("live", ROUTES)
    processed_table = warehouse.table("live", ROUTED_COMMENTS)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with (
            kept(first_customer_comments(batch_df)) as incoming_df,
            kept(
                _filter_earlier_comments(incoming_df, processed_table)
            ) as first_comments_df,
        ):
            routes_table.upsert(
                _recommend_routes(first_comments_df, model),
                ["ticket_id"],
                remove_if=isnull("comment_id"),
            )
            processed_table.upsert(
                first_comments_df.drop("first_comment"), ["ticket_id"]
            )

    return start(
        ROUTES, _read_comment_stream(landing, pace), write_batch, warehouse, pace
    )


def _with_date_columns(comments_df: DataFrame) -> DataFrame:
    comment_date = to_utc_date("created_at")
    return comments_df.withColumns(
        {
            "comment_date": comment_date,
            _PARTITION_COLUMN: format_year_month(comment_date),
        }
    )


def _recommend_routes(first_comments_df: DataFrame, model: CategoryModel) -> DataFrame:
    """Recommend a team for each first comment. ``comment_id`` is set to null if it has no body."""
    has_body = col("first_comment").isNotNull()
    comments_df = first_comments_df.withColumn(
        "comment_id", when(has_body, col("comment_id"))
    )
    return model.predict(comments_df.fillna({"first_comment": ""})).select(
        "ticket_id",
        "comment_id",
        "predicted_category",
        "category_confidence",
        rules.recommended_team(col("predicted_category")).alias("recommended_team"),
    )


def _filter_earlier_comments(incoming_df: DataFrame, table: Table) -> DataFrame:
    """Return comments that sort before their ticket's stored comment, or whose ticket has none."""
    if not table.exists():
        return incoming_df
    sort_key = struct(*comment_order())
    existing_df = table.read(make_batch_key_filter(incoming_df, "ticket_id")).select(
        "ticket_id", sort_key.alias("to_beat")
    )
    is_earliest = isnull("to_beat") | (sort_key < col("to_beat"))
    return (
        incoming_df.join(existing_df, "ticket_id", "left")
        .filter(is_earliest)
        .drop("to_beat")
    )


def _read_comment_stream(landing: Landing, pace: Pace) -> DataFrame:
    return stage_table(
        "ticket_comments", landing.stream("ticket_comments", pace.batch_bytes)
    )
