"""Tests that CDC merges give the same tables regardless of batching, order or interruptions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from desklens.data import SupportData
from desklens.plans import merges
from desklens.sources import tables
from tests import messy
from tests.helpers import (
    Stopped,
    assert_frames_equal,
    by_sql,
    records_by_key,
    write_landing_files,
    to_records,
    stopping_at,
)


@pytest.mark.parametrize("upkeep", [False, True])
def test_incremental_refresh_rewrites_only_affected_agent_weeks(
    spark, tmp_path, warehouse, monkeypatch, upkeep
):
    def make_solved_ticket(ticket_id, agent_id, day):
        created_at = f"{day}T09:00:00"
        return {
            "ticket_id": ticket_id,
            "agent_id": agent_id,
            "status": "solved",
            "created_at": created_at,
        }

    reassignment = {
        "update_id": 1,
        "op": "upsert",
        "updated_at": 0,
        **make_solved_ticket("t1", "bo", "2024-01-31"),
    }
    tickets = [
        make_solved_ticket("t1", "al", "2024-01-31"),
        make_solved_ticket("t2", "bo", "2024-02-02"),
        make_solved_ticket("t3", "bo", "2024-06-03"),
    ]
    write_landing_files(
        tmp_path,
        tickets=tickets,
        ticket_updates=[reassignment],
        agents=[],
        agent_team_history=[],
    )
    data = SupportData(spark, tmp_path)
    merges.initialize_live_tickets(data.staged("tickets"), warehouse)
    merges.refresh_agent_performance(data.current_agents(), warehouse)
    merges.merge_ticket_updates(data.staged("ticket_updates"), warehouse)
    if upkeep:
        monkeypatch.setattr(tables, "MERGE_RUN", 1)
        merges.merge_ticket_updates(data.staged("ticket_updates"), warehouse)
        warehouse.table("live", merges.TICKETS).compact()
    agent_weeks_df = merges.refresh_agent_performance(data.current_agents(), warehouse)

    def get_resolved_counts(df):
        return {
            (r["agent_id"], r["ticket_week"]): r["tickets_resolved"]
            for r in to_records(df)
        }

    table = warehouse.table("live", merges.AGENT_WEEKS)
    assert table.state().versions == [1, 2]
    rewritten_df = spark.read.parquet(table.folder.location(2).path)
    assert get_resolved_counts(agent_weeks_df) == {
        ("bo", "2024-05"): 2,
        ("bo", "2024-23"): 1,
    }
    assert get_resolved_counts(rewritten_df) == {
        ("bo", "2024-05"): 2,
        ("al", "2024-05"): None,
    }


def test_scd2_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, messy_dir, warehouse
):
    data = SupportData(spark, messy_dir)
    changes_df = data.landing.read("team_changes")
    merges.initialize_live_team_history(data.staged("agent_team_history"), warehouse)
    initial_df = warehouse.read("live", merges.TEAM_HISTORY)
    with stopping_at(merges.TEAM_HISTORY), pytest.raises(Stopped):
        merges.merge_team_changes(changes_df, warehouse)
    assert_frames_equal(warehouse.read("live", merges.TEAM_HISTORY), initial_df)

    for batch_id in (2, 0, 1, 2):
        batch_df = changes_df.filter(col("change_id") % 3 == batch_id)
        history_df = merges.merge_team_changes(batch_df, warehouse)
    assert_frames_equal(history_df, by_sql("scd2_merge_team_changes", messy_dir))
    source_changes = messy.tables()["team_changes"]
    invalid_date_ids = {
        change["change_id"]
        for change in source_changes
        if change["effective_from"] in messy.BAD_DATES
    }
    assert (
        records_by_key(
            warehouse.read("quality", merges.REJECTED_CHANGES), "change_id"
        ).keys()
        == invalid_date_ids
    )
