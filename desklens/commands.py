"""CLI command handlers. Docstrings are used as help text; a returned integer is the exit code."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from desklens.data import SupportData
from desklens.functions.dates import today
from desklens.ml.store import ModelStore
from desklens.operators.scores import score_coverage
from desklens.plans import ad_hoc, feeds, merges, quality, reports, training
from desklens.plans import build as building
from desklens.plans import load as loading
from desklens.plans.refresh import full_refresh
from desklens.queries.index import all_queries
from desklens.sources.schemas import RAW_TABLES
from desklens.sources.scratch import materialize
from desklens.sources.warehouse import Warehouse
from desklens.streaming import comments, tickets
from desklens.streaming.runner import Pace

CHECK_FAILED, BAD_INPUT = 3, 4

QUERIES = all_queries()
STREAMS = {
    comments.COMMENTS: comments.ingest_comments,
    comments.FIRST_COMMENTS: comments.track_first_comments,
    comments.ROUTES: comments.route_tickets,
    tickets.TICKET_STATE: tickets.track_ticket_state,
    tickets.SLA_DAILY: tickets.monitor_sla,
    tickets.CUSTOMER_HEALTH: tickets.track_customer_health,
}

_MAX_DISPLAY_ROWS = 50


def refresh(args: Namespace, warehouse: Warehouse) -> None:
    """Load the raw tables, build the marts, train and score, and build the score mart.

    An interrupted run resumes at its first unfinished stage when rerun with the same arguments.
    """
    landing = _load_landing_data(args, warehouse).landing
    _show(
        full_refresh(landing, warehouse, _get_model_store(args, warehouse), args.as_of)
    )


def load(args: Namespace, warehouse: Warehouse) -> None:
    """Overwrite the five raw tables with the landed exports, and load stop words if present."""
    landing = _load_landing_data(args, warehouse).landing
    raw_tables = loading.load_raw_tables(landing, warehouse)
    if landing.location("stop_words").exists():
        loading.load_stop_words(landing, warehouse)
    _show(loading.describe_columns(raw_tables))


def build(args: Namespace, warehouse: Warehouse) -> int:
    """Build and validate the staging views and the four support marts."""
    if args.input:
        raw_names = loading.attach_landed_tables(
            _load_landing_data(args, warehouse).landing, warehouse
        )
    else:
        raw_names = loading.attach_raw_tables(warehouse)
    summary = building.build_support_marts(
        raw_names, warehouse, args.as_of or today(), args.strict
    )
    _show(summary)
    failed_or_skipped = summary.filter("failed_checks IS DISTINCT FROM 0")
    return CHECK_FAILED if args.strict and not failed_or_skipped.isEmpty() else 0


def corrected_health(args: Namespace, warehouse: Warehouse) -> None:
    """Build the customer health mart with corrected breach counts and a no_contact tier."""
    health = _load_landing_data(args, warehouse).customer_health(
        args.as_of or today(), corrected=True
    )
    building.publish_mart("fct_customer_health_corrected", health, warehouse)


def check(args: Namespace, warehouse: Warehouse) -> int:
    """Run all 47 data quality checks and save the results; exit with code 3 if any fail."""
    if args.input:
        raw_tables = _load_landing_data(args, warehouse).raw_tables()
    else:
        raw_tables = {table: warehouse.read("raw", table) for table in RAW_TABLES}
    summary = quality.run_suite(raw_tables, warehouse)
    _show(summary)
    return 0 if summary.filter("failed > 0").isEmpty() else CHECK_FAILED


def sla_report(args: Namespace, warehouse: Warehouse) -> None:
    """Write the nine SLA tables and print the summary metrics."""
    if args.input:
        data = _load_landing_data(args, warehouse)
        facts = reports.sla_snapshot(data.ticket_facts())
        teams = data.current_agents()
    else:
        facts = warehouse.read("marts", "fct_tickets")
        teams = facts.select("agent_id", "assigned_team").distinct()
    _show(reports.sla_report(facts, teams, warehouse))


def agent_report(args: Namespace, warehouse: Warehouse) -> None:
    """Write the eight agent performance tables and print the key findings."""
    if args.input:
        weekly_kpis = materialize(_load_landing_data(args, warehouse).agent_weeks())
    else:
        weekly_kpis = warehouse.read("marts", "fct_agent_performance")
    _show(reports.agent_report(weekly_kpis, warehouse))


def train(args: Namespace, warehouse: Warehouse) -> None:
    """Train, evaluate and save both models, and publish scores for tickets with a description."""
    if args.input:
        examples, stop_words = _load_landing_data(args, warehouse).training_inputs()
    else:
        examples, stop_words = training.load_training_inputs(warehouse)
    if args.models_only:
        _show(
            training.train_and_save(
                examples, stop_words, _get_model_store(args, warehouse)
            )
        )
        return
    training.train_score_publish(
        examples, stop_words, warehouse, _get_model_store(args, warehouse)
    )
    for name in (
        "category_holdout_report",
        "escalation_holdout_report",
        "escalation_holdout_auc",
    ):
        _show(warehouse.read("reports", name))


def score(args: Namespace, warehouse: Warehouse) -> None:
    """Score unresolved tickets with the saved models and write to marts.open_ticket_scores."""
    if args.input:
        examples = _load_landing_data(args, warehouse).examples()
    else:
        examples = training.load_examples(warehouse)
    scores = training.score_unresolved(examples, _get_model_store(args, warehouse))
    building.publish_mart("open_ticket_scores", scores, warehouse)


def publish_scores(args: Namespace, warehouse: Warehouse) -> None:
    """Publish landed model outputs, with predictions and risk tiers, as the score table."""
    building.publish_scores(
        _load_landing_data(args, warehouse).landing.read("model_scores"), warehouse
    )


def score_mart(args: Namespace, warehouse: Warehouse) -> None:
    """Build and validate the mart that joins scores to tickets, and print score coverage."""
    if args.scores_table:
        scores = warehouse.spark.table(args.scores_table)
    elif args.scores:
        scores = building.read_scores(warehouse.spark, args.scores)
    else:
        scores = building.score_table(warehouse).read()
    facts = warehouse.read("marts", "fct_tickets")
    coverage = score_coverage(
        building.build_score_mart(scores, facts, warehouse), facts
    )
    _show(coverage.orderBy("month", ascending=False))


def apply_feeds(args: Namespace, warehouse: Warehouse) -> None:
    """Apply both change feeds to the four marts and record the changes in reports.mart_changes."""
    changes = feeds.apply_feeds(
        _load_landing_data(args, warehouse).landing, warehouse, args.as_of or today()
    )
    _show(changes.groupBy("mart", "change_type").count().orderBy("mart", "change_type"))


def merge_tickets(args: Namespace, warehouse: Warehouse) -> None:
    """Merge the ticket change feed into the live tickets and refresh the weekly agent KPIs."""
    data = _load_landing_data(args, warehouse)
    if args.reload or not warehouse.table("live", merges.TICKETS).exists():
        merges.initialize_live_tickets(data.staged("tickets"), warehouse)
    merges.merge_ticket_updates(data.staged("ticket_updates"), warehouse)
    merges.refresh_agent_performance(data.current_agents(), warehouse)


def merge_teams(args: Namespace, warehouse: Warehouse) -> None:
    """Merge the team change feed into the live team history."""
    data = _load_landing_data(args, warehouse)
    if args.reload or not warehouse.table("live", merges.TEAM_HISTORY).exists():
        merges.initialize_live_team_history(
            data.staged("agent_team_history"), warehouse
        )
    merges.merge_team_changes(data.landing.read("team_changes"), warehouse)


def stream(args: Namespace, warehouse: Warehouse) -> None:
    """Incrementally update a live table from the files that have landed since the last run."""
    extra_kwargs = (
        {"store": _get_model_store(args, warehouse)}
        if args.table == comments.ROUTES
        else {}
    )
    landing = _load_landing_data(args, warehouse).landing
    trigger_config = Pace(args.every, args.batch_bytes)
    STREAMS[args.table](
        landing, warehouse, pace=trigger_config, **extra_kwargs
    ).awaitTermination()


def compact(args: Namespace, warehouse: Warehouse) -> None:
    """Compact a table by merging its pending changes, and list the superseded directories."""
    table = warehouse.table(args.layer, args.table)
    table.compact()
    warehouse.attach(args.layer, args.table)
    print(*table.superseded(), sep="\n")


def query(args: Namespace, warehouse: Warehouse) -> None:
    """Run a predefined query on the landed tables and store its result in the reports layer."""
    _show(
        warehouse.publish(
            "reports", args.name, QUERIES[args.name](warehouse.spark, args.input)
        )
    )


def sql(args: Namespace, warehouse: Warehouse) -> None:
    """Run a Spark SQL statement on the warehouse tables (including live ones) and staging views."""
    result = ad_hoc.run_query(args.statement, warehouse)
    _show(warehouse.publish("reports", args.save, result) if args.save else result)


def _load_landing_data(args: Namespace, warehouse: Warehouse) -> SupportData:
    return SupportData(warehouse.spark, args.input, validating=True)


def _get_model_store(args: Namespace, warehouse: Warehouse) -> ModelStore:
    return ModelStore(warehouse.spark, args.models or (warehouse.root / "models").path)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
