"""Check that live tables converge to the batch result regardless of arrival order or restarts."""

from __future__ import annotations

import random
import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from desklens.plans.ad_hoc import run_query
from desklens.sources.landing import Landing
from desklens.sources.schemas import LANDING_SCHEMAS
from desklens.sources.versions import VersionedFolder
from desklens.streaming import comments, tickets
from desklens.streaming.copies import deduplicate_against_table
from desklens.streaming.runner import Pace
from tests import messy
from tests.helpers import (
    Stopped,
    assert_frames_equal,
    by_sql,
    records_by_key,
    write_landing_files,
    session_settings,
)

FILE_BY_FILE = Pace(batch_bytes=1)

# Query name -> (function that starts the stream, source landing table, target live table).
STREAMS = {
    "stream_comment_ingest": (
        comments.ingest_comments,
        "ticket_comments",
        comments.COMMENTS,
    ),
    "stream_first_customer_comment": (
        comments.track_first_comments,
        "ticket_comments",
        comments.FIRST_COMMENTS,
    ),
    "stream_ticket_state": (
        tickets.track_ticket_state,
        "ticket_updates",
        tickets.TICKET_STATE,
    ),
    "stream_sla_daily": (tickets.monitor_sla, "tickets", tickets.SLA_DAILY),
    "stream_customer_health": (
        tickets.track_customer_health,
        "tickets",
        tickets.CUSTOMER_HEALTH,
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.usefixtures("as_if_huge", "far_from_utc")
@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_late_rows_duplicates_restarts_and_replays(
    spark, messy_dir, tmp_path, warehouse, monkeypatch, name
):
    start_stream, source, target = STREAMS[name]
    messy_tables = messy.tables()
    rows = random.Random(3).sample(messy_tables[source], len(messy_tables[source]))
    landing_dir = tmp_path / "landing"
    landing = Landing(
        spark,
        write_landing_files(
            landing_dir, customers=messy_tables["customers"], **{source: rows[::3]}
        ),
    )
    run_stream = partial(start_stream, landing, warehouse, FILE_BY_FILE)
    run_stream().awaitTermination()

    original_publish = VersionedFolder.publish

    def publish_then_stop(*args):
        original_publish(*args)
        raise Stopped

    write_landing_files(landing_dir, **{source: rows[1::3]})
    write_landing_files(landing_dir, **{source: rows[2::3]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(VersionedFolder, "publish", publish_then_stop)
        run_stream().awaitTermination()
    run_stream().awaitTermination()
    assert_frames_equal(
        warehouse.read("live", target).drop("comment_month"), by_sql(name, messy_dir)
    )


def test_every_comment_is_either_stored_or_quarantined_with_a_reason(
    spark, messy_dir, warehouse
):
    comments.ingest_comments(Landing(spark, messy_dir), warehouse).awaitTermination()

    def get_rejection_reason(comment):
        if comment["ticket_id"] is None:
            return "missing_ticket"
        if comment["created_at"] is None:
            return "missing_time"
        return (
            "unreadable_time"
            if comment["created_at"] in messy.UNPARSEABLE_TIMESTAMPS
            else None
        )

    stored_df = warehouse.read("live", comments.COMMENTS).select("comment_id")
    rejected_df = warehouse.read("quality", comments.REJECTED_COMMENTS)
    outcomes = records_by_key(
        rejected_df.unionByName(stored_df, allowMissingColumns=True), "comment_id"
    )
    expected = {
        row["comment_id"]: get_rejection_reason(row)
        for row in messy.tables()["ticket_comments"]
    }
    assert {
        comment_id: row["reason"] for comment_id, row in outcomes.items()
    } == expected


def test_comment_batch_is_read_once(spark, messy_dir, warehouse):
    stream = comments.ingest_comments(Landing(spark, messy_dir), warehouse)
    stream.awaitTermination()
    input_row_count = sum(progress.numInputRows for progress in stream.recentProgress)
    assert input_row_count == len(messy.tables()["ticket_comments"])


@pytest.mark.parametrize(
    "batches", [["good bad good bad", ""], ["bad", "good", "bad good"]]
)
def test_valid_and_invalid_comments_with_same_id_are_both_kept(
    spark, tmp_path, warehouse, batches
):
    # Synthetic test data: the "bad" timestamp is deliberately unparseable.
    timestamps = {"good": "2024-05-01T09:00:00", "bad": "yesterday"}
    seen_kinds = set()
    for batch in map(str.split, batches):
        rows = [
            {
                "comment_id": comment_id,
                "ticket_id": "t",
                "body": kind,
                "created_at": timestamps[kind],
            }
            for kind in batch
            for comment_id in ("c", None)
        ]
        landing = Landing(spark, write_landing_files(tmp_path, ticket_comments=rows))
        comments.ingest_comments(landing, warehouse).awaitTermination()
        seen_kinds.update(batch)
        stored = run_query(
            "SELECT comment_id, body FROM live.comments", warehouse
        ).collect()
        assert set(stored) == {
            (comment_id, kind)
            for kind in seen_kinds - {"bad"}
            for comment_id in ("c", None)
        }
    assert stored.count(("c", "good")) == 1
    rejected_df = warehouse.read("quality", comments.REJECTED_COMMENTS)
    assert rejected_df.columns == [*LANDING_SCHEMAS["ticket_comments"].names, "reason"]
    rejected = rejected_df.select("comment_id", "created_at", "reason").collect()
    assert set(rejected) == {
        (comment_id, "yesterday", "unreadable_time") for comment_id in ("c", None)
    }
    assert rejected.count(("c", "yesterday", "unreadable_time")) == 1


def test_running_stream_updates_daily_sla_for_late_ticket(spark, tmp_path, warehouse):
    def make_ticket(ticket_id, breached):
        return {
            "ticket_id": ticket_id,
            "created_at": "2024-05-01T09:00:00",
            "sla_breached": breached,
        }

    landing = Landing(
        spark, write_landing_files(tmp_path, tickets=[make_ticket("t1", False)])
    )
    stream = tickets.monitor_sla(landing, warehouse, Pace("100 milliseconds"))
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
        stream.processAllAvailable()
        assert warehouse.read("live", tickets.SLA_DAILY).first().breach_rate == 0.0
        write_landing_files(tmp_path, tickets=[make_ticket("t2", True)])
        stream.processAllAvailable()
        assert warehouse.read("live", tickets.SLA_DAILY).first().breach_rate == 50.0
        assert run_query(
            "SELECT breach_rate FROM live.sla_daily", warehouse
        ).collect() == [(50.0,)]
    finally:
        stream.stop()


def test_deduplication_prunes_month_partitions_from_first_batch(
    spark, tmp_path, warehouse, capsys
):
    rows = [
        {"comment_id": month, "ticket_id": "t", "created_at": f"{month}-05T09:00:00"}
        for month in ("2024-01", "2024-02")
    ]
    landing = Landing(spark, write_landing_files(tmp_path, ticket_comments=rows))
    comments.ingest_comments(landing, warehouse).awaitTermination()
    table = warehouse.table("live", comments.COMMENTS)
    assert all("comment_month=" in file for file in table.read().inputFiles())
    batch_df = spark.sql("SELECT '2024-02' AS comment_id, '2024-02' AS comment_month")
    deduplicate_against_table(batch_df, "comment_id", table).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*comment_month#\d+ = 2024-02", capsys.readouterr().out
    )


def test_ticket_state_keeps_one_row_per_ticket(spark, tmp_path, warehouse):
    for start_id in (0, 30):
        updates = [
            {
                "update_id": update_id,
                "ticket_id": "t",
                "op": "upsert",
                "updated_at": update_id,
            }
            for update_id in range(start_id, start_id + 50)
        ]
        landing = Landing(spark, write_landing_files(tmp_path, ticket_updates=updates))
        stream = tickets.track_ticket_state(landing, warehouse)
        stream.awaitTermination()
        assert stream.lastProgress.stateOperators == []
    state_df = warehouse.read("live", tickets.TICKET_STATE)
    assert state_df.select("last_update_id", "versions").collect() == [(79, 80)]


def test_ticket_state_stream_prunes_unused_columns(spark, messy_dir, warehouse, capsys):
    stream = tickets.track_ticket_state(Landing(spark, messy_dir), warehouse)
    stream.awaitTermination()
    stream.explain()
    [scanned_cols] = re.findall(r"FileScan parquet \[(.*?)\]", capsys.readouterr().out)
    assert (
        "update_id" in scanned_cols
        and "created_at" not in scanned_cols
        and "customer_id" not in scanned_cols
    )


def test_first_comment_stream_upserts_only_earlier_comments_without_state_store(
    spark, tmp_path, warehouse
):
    table = warehouse.table("live", comments.FIRST_COMMENTS)
    for day, earliest_day in ((5, 5), (7, 5), (5, 5), (3, 3)):
        comment = {
            "comment_id": f"c{day}",
            "ticket_id": "t",
            "author_type": "customer",
            "body": f"day {day}",
            "created_at": f"2024-05-0{day}T09:00:00",
        }
        landing = Landing(
            spark, write_landing_files(tmp_path, ticket_comments=[comment])
        )
        stream = comments.track_first_comments(landing, warehouse)
        stream.awaitTermination()
        assert stream.lastProgress.stateOperators == []
        assert table.read().select("first_comment").collect() == [
            (f"day {earliest_day}",)
        ]
    assert spark.read.parquet(*table.read().inputFiles()).count() == 2
