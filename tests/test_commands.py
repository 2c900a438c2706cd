"""End-to-end CLI tests, from an empty warehouse to the score mart."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from desklens.cli import main
from desklens.commands import BAD_INPUT, CHECK_FAILED
from desklens.sources.warehouse import Warehouse
from tests.helpers import (
    Stopped,
    assert_frames_equal,
    by_sql,
    column,
    records_by_key,
    stopping_at,
)

AS_OF = ("--as-of", "2025-12-31")


@pytest.fixture(scope="module")
def refreshed(spark, messy_dir, tmp_path_factory):
    """Complete a warehouse refresh after interrupting it in stage two and, a day later, in stage four."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("refreshed"))

    def run_cli(*args):
        return main([*args, "--warehouse", warehouse.root.path])

    with stopping_at("dim_agents"), pytest.raises(Stopped):
        run_cli("refresh", "--input", messy_dir, *AS_OF)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("desklens.plans.refresh.today", lambda: date(2026, 1, 1))
        with stopping_at("fct_ticket_scores"), pytest.raises(Stopped):
            run_cli("refresh", "--input", messy_dir)
    assert run_cli("refresh", "--input", messy_dir, *AS_OF) == 0
    return SimpleNamespace(run=run_cli, warehouse=warehouse, read=warehouse.read)


def test_published_scores_are_complete_and_consistent(refreshed, messy_dir):
    scores = records_by_key(refreshed.read("raw", "ticket_ml_scores"), "ticket_id")
    examples = records_by_key(by_sql("ml_training_set", messy_dir), "ticket_id")
    assert scores.keys() == examples.keys()
    assert len({row["scored_at"] for row in scores.values()}) == 1
    predictions_by_text = {}
    for ticket_id, row in scores.items():
        assert None not in row.values()
        assert row["escalation_prediction"] == (row["escalation_probability"] > 0.5)
        prediction = row["predicted_category"], row["category_confidence"]
        assert (
            predictions_by_text.setdefault(
                examples[ticket_id]["first_comment"], prediction
            )
            == prediction
        )


def test_training_from_warehouse_does_not_modify_tables(refreshed, tmp_path):
    size_before = refreshed.warehouse.root.size()
    assert refreshed.run("train", "--models-only", "--models", str(tmp_path)) == 0
    assert refreshed.warehouse.root.size() == size_before
    assert {path.name for path in tmp_path.glob("version=1/*/")} == {
        "category",
        "escalation",
    }


@pytest.mark.parametrize("landed", [True, False])
def test_scoring_does_not_require_retraining(refreshed, messy_dir, landed):
    assert refreshed.run("score", *(["--input", messy_dir] if landed else [])) == 0
    scored_df = refreshed.read("marts", "open_ticket_scores")
    unresolved_df = refreshed.read("marts", "fct_tickets").filter("NOT is_resolved")
    published_df = refreshed.read("raw", "ticket_ml_scores").join(
        unresolved_df, "ticket_id", "semi"
    )
    assert_frames_equal(scored_df, published_df.select(scored_df.columns))


def test_failed_checks_set_exit_code(refreshed):
    assert refreshed.run("check") == CHECK_FAILED


def test_sql_command_queries_views_and_marts(refreshed):
    statement = "SELECT ticket_id FROM staging.stg_tickets JOIN marts.fct_tickets USING (ticket_id)"
    assert refreshed.run("sql", statement, "--save", "joined") == 0
    assert refreshed.read("reports", "joined").count() == 400


def test_builds_score_mart_from_external_score_table(spark, messy_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "here")
    external_warehouse = Warehouse(spark, tmp_path / "there")
    assert (
        main(
            [
                "publish-scores",
                "--input",
                messy_dir,
                "--warehouse",
                external_warehouse.root.path,
            ]
        )
        == 0
    )
    assert (
        main(["build", "--input", messy_dir, "--warehouse", warehouse.root.path]) == 0
    )
    scores_path = external_warehouse.table("raw", "ticket_ml_scores").location.path
    assert (
        main(
            ["score-mart", "--scores", scores_path, "--warehouse", warehouse.root.path]
        )
        == 0
    )
    assert_frames_equal(
        warehouse.read("marts", "fct_ticket_scores"),
        by_sql("fct_ticket_scores", messy_dir),
    )
    checked_tables = column(warehouse.read("quality", "check_results"), "table_name")
    assert checked_tables.count("fct_ticket_scores") == 4

    parquet_path = f"{messy_dir}/model_scores.parquet"
    score_mart_args = ["score-mart", "--warehouse", warehouse.root.path]
    assert main([*score_mart_args, "--scores", parquet_path]) == 0
    assert_frames_equal(
        warehouse.read("marts", "fct_ticket_scores"),
        by_sql("fct_ticket_scores", messy_dir),
    )
    external_scores_df = spark.read.parquet(parquet_path).selectExpr(
        "*", "'own' AS escalation_risk_tier"
    )
    external_scores_df.createOrReplaceTempView("outside_scores")
    assert main([*score_mart_args, "--scores-table", "outside_scores"]) == 0
    assert {
        *column(warehouse.read("marts", "fct_ticket_scores"), "escalation_risk_tier")
    } == {"own"}
    external_scores_df.drop("scored_at").createOrReplaceTempView("outside_scores")
    assert main([*score_mart_args, "--scores-table", "outside_scores"]) == BAD_INPUT


@pytest.mark.parametrize(
    ("arguments", "stored", "expected"),
    [
        (["merge-tickets"], "live.agent_performance", "agent_performance_incremental"),
        (["merge-teams"], "live.agent_team_history", "scd2_merge_team_changes"),
        (["stream", "sla_daily"], "live.sla_daily", "stream_sla_daily"),
        (["query", "risk_tier_counts"], "reports.risk_tier_counts", "risk_tier_counts"),
        (
            ["corrected-health", *AS_OF],
            "marts.fct_customer_health_corrected",
            "fct_customer_health_corrected",
        ),
    ],
)
def test_command_writes_its_output_table(
    spark, messy_dir, tmp_path, arguments, stored, expected
):
    assert main([*arguments, "--input", messy_dir, "--warehouse", str(tmp_path)]) == 0
    assert main(["compact", *stored.split("."), "--warehouse", str(tmp_path)]) == 0
    assert_frames_equal(spark.table(stored), by_sql(expected, messy_dir))


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["sla-report"], "no table has been published"),
        (["train"], "no table has been published"),
        (["sla-report", "--input", "/nowhere"], "tickets has not been delivered"),
        (["sql", "SELECT * FROM marts.typo"], "cannot be found"),
    ],
)
def test_missing_input_is_reported_without_traceback(
    tmp_path, caplog, arguments, message
):
    assert main([*arguments, "--warehouse", str(tmp_path)]) == BAD_INPUT
    assert message in caplog.text


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("arguments", [["agent-report"], ["stream", "sla_daily"]])
def test_input_with_missing_column_is_rejected_instead_of_null_filled(
    tmp_path, caplog, arguments
):
    pq.write_table(pa.table({"ticket_id": ["t"]}), tmp_path / "tickets.parquet")
    assert (
        main([*arguments, "--input", str(tmp_path), "--warehouse", str(tmp_path)])
        == BAD_INPUT
    )
    assert "sla_breached is missing" in caplog.text


@pytest.mark.usefixtures("spark")
def test_invalid_schema_name_is_a_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["build", "--warehouse", str(tmp_path), "--schema", "marts=a b"])
    assert "may hold only letters" in capsys.readouterr().err
