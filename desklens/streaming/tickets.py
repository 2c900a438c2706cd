"""Streaming jobs for tickets and ticket updates. Each maintains a table in the ``live`` layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from desklens.functions import rules
from desklens.functions.dates import format_year_month, to_utc_date
from desklens.functions.numeric import flag_rate, rounded_mean
from desklens.operators.marts import ticket_facts
from desklens.operators.staging import stage_table
from desklens.operators.ticket_changes import (
    STATE_INPUT_COLUMNS,
    merge_ticket_states,
    ticket_states,
)
from desklens.sources.landing import Landing
from desklens.sources.warehouse import Warehouse
from desklens.streaming.batches import kept, make_batch_key_filter
from desklens.streaming.copies import deduplicate_against_table
from desklens.streaming.runner import AVAILABLE_NOW, Pace, start

TICKET_STATE = "ticket_state"
SLA_DAILY = "sla_daily"
CUSTOMER_HEALTH = "customer_health"
SEEN_UPDATES = "seen_ticket_updates"

_PARTITION_COLUMN = "update_month"


def track_ticket_state(
    landing: Landing, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each ticket's latest state from the change feed, handling late and duplicate rows.

    State lives in the table, one row per ticket, rather than in the state store. Updates are
    deduplicated against the stored update ids for their month. The table records the last applied
    batch id and is written before the update ids, so replays are idempotent wherever a batch failed.
    """
    updates_df = stage_table(
        "ticket_updates", landing.stream("ticket_updates", pace.batch_bytes)
    )
    state_table = warehouse.table("live", TICKET_STATE)
    seen_ids_table = warehouse.table("live", SEEN_UPDATES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with kept(
            deduplicate_against_table(batch_df, "update_id", seen_ids_table)
        ) as deduped_df:
            batch_states_df = ticket_states(deduped_df)
            if not state_table.exists():
                state_table.upsert(
                    batch_states_df, ["ticket_id"], notes={"batch": batch_id}
                )
            elif state_table.state().notes["batch"] != batch_id:
                existing_df = state_table.read(
                    make_batch_key_filter(deduped_df, "ticket_id")
                )
                merged_df = merge_ticket_states(
                    batch_states_df.unionByName(existing_df)
                )
                state_table.upsert(merged_df, ["ticket_id"], notes={"batch": batch_id})
            seen_ids_table.append(
                deduped_df.select("update_id", _PARTITION_COLUMN), [_PARTITION_COLUMN]
            )

    with_month_df = updates_df.withColumn(
        _PARTITION_COLUMN, format_year_month(to_utc_date("updated_at"))
    )
    # Spark does not prune micro-batch columns, so unused ones would be parsed, shuffled and cached.
    return start(
        TICKET_STATE,
        with_month_df.select(*STATE_INPUT_COLUMNS, _PARTITION_COLUMN),
        write_batch,
        warehouse,
        pace,
    )


def monitor_sla(
    landing: Landing, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ticket volume, SLA breaches and response time per day and priority.

    Late-arriving tickets update the aggregates for their day.
    """
    key_columns = ["ticket_date", "priority"]
    daily_metrics_df = (
        _read_ticket_stream(landing, pace)
        .groupBy(*key_columns)
        .agg(
            count("*").alias("tickets"),
            count_if("sla_breached").alias("breached"),
            count_if("is_escalated").alias("escalated"),
            flag_rate("sla_breached").alias("breach_rate"),
            rounded_mean("first_response_hours", 2).alias("avg_response_hours"),
        )
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.table("live", SLA_DAILY).upsert(
            batch_df.dropna(subset="ticket_date"), key_columns
        )

    # The state stays small: one row per day and priority, regardless of ticket volume.
    return start(
        SLA_DAILY, daily_metrics_df, write_batch, warehouse, pace, state_partitions=4
    )


def track_customer_health(
    landing: Landing, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the health tier of every known customer with at least one ticket.

    Tickets are aggregated per customer first, so only updated customers are looked up.
    """
    customer_metrics_df = (
        _read_ticket_stream(landing, pace)
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_tickets"),
            count_if("is_escalated").alias("escalated_tickets"),
            avg("csat_score").alias("avg_csat"),
            F.max("created_at").alias("last_ticket_at"),
        )
        .withColumn(
            "health_tier", rules.health_tier(col("escalated_tickets"), col("avg_csat"))
        )
    )
    customers_df = landing.read("customers").select("customer_id", "plan", "mrr")

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with kept(batch_df) as updated_df:
            matched_customers_df = customers_df.transform(
                make_batch_key_filter(updated_df, "customer_id")
            )
            health_df = matched_customers_df.join(updated_df, "customer_id")
            warehouse.table("live", CUSTOMER_HEALTH).upsert(health_df, ["customer_id"])

    return start(CUSTOMER_HEALTH, customer_metrics_df, write_batch, warehouse, pace)


def _read_ticket_stream(landing: Landing, pace: Pace) -> DataFrame:
    return ticket_facts(
        stage_table("tickets", landing.stream("tickets", pace.batch_bytes))
    )
