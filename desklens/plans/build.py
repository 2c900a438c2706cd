"""Build the staging views and marts, and run their data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from desklens.operators import checks, marts, scores
from desklens.operators.bounded import create_literal_df
from desklens.operators.joins import is_broadcastable
from desklens.operators.staging import staging_name, staging_query
from desklens.parallel import run_in_parallel
from desklens.plans.quality import save_check_results, run_checks
from desklens.sources.files import Location
from desklens.sources.schemas import RAW_TABLES
from desklens.sources.scratch import materialize
from desklens.sources.tables import Table
from desklens.sources.warehouse import Warehouse

STAGING_MODELS = tuple(map(staging_name, RAW_TABLES))
SUPPORT_MARTS = (
    "dim_agents",
    "fct_tickets",
    "fct_agent_performance",
    "fct_customer_health",
)

_SUMMARY_SCHEMA = (
    "model string, layer string, materialized string, "
    "row_count bigint, checks bigint, failed_checks bigint"
)


def publish_staging_view(table: str, raw_name: str, warehouse: Warehouse) -> DataFrame:
    """Publish a staging model as a view, so it reflects later loads of its raw table."""
    return warehouse.publish_view(
        "staging", staging_name(table), staging_query(table, raw_name)
    )


def publish_mart(
    name: str, rows: DataFrame, warehouse: Warehouse, shuffled: bool = False
) -> DataFrame:
    """Overwrite a mart. Ticket facts are partitioned by month, which most queries filter on."""
    partition_by = ("ticket_year", "ticket_month") if name == "fct_tickets" else ()
    return warehouse.publish("marts", name, rows, partition_by, shuffled)


def publish_support_marts(
    staged: Mapping[str, DataFrame],
    warehouse: Warehouse,
    as_of: date,
    validate: Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]] = dict,
    ticket_keys: DataFrame | None = None,
) -> None:
    """Overwrite the four support marts in dependency order, reading upstream marts from storage.

    ``validate`` receives the marts as they are published and returns those usable downstream. A
    mart is skipped if an input is missing from ``staged`` or was rejected. If the staged tickets
    are expensive to compute, pass ``ticket_keys`` to use instead for detecting skewed join keys.
    """

    def publish(
        shuffled: bool = False, **mart_dfs: DataFrame
    ) -> Mapping[str, DataFrame]:
        write = partial(publish_mart, warehouse=warehouse, shuffled=shuffled)
        write_tasks = {name: partial(write, name, df) for name, df in mart_dfs.items()}
        return validate(run_in_parallel(warehouse.spark, write_tasks))

    models = dict(staged)
    if not {"stg_agents", "stg_agent_team_history"} <= models.keys():
        return
    agent_inputs = models["stg_agents"], models["stg_agent_team_history"]
    models |= publish(dim_agents=marts.dim_agents(*agent_inputs, as_of))

    if not {"dim_agents", "stg_tickets", "stg_customers"} <= models.keys():
        return
    agents = materialize(marts.current_agents(*agent_inputs))
    customers = models["stg_customers"]
    facts = marts.fct_tickets(models["stg_tickets"], agents, customers, ticket_keys)
    models |= publish(
        fct_tickets=facts,
        shuffled=not (is_broadcastable(agents) and is_broadcastable(customers)),
    )

    if "fct_tickets" in models:
        publish(
            fct_agent_performance=marts.fct_agent_performance(
                models["fct_tickets"], agents
            ),
            fct_customer_health=marts.fct_customer_health(
                customers, models["fct_tickets"], as_of
            ),
        )


def build_support_marts(
    raw_names: Mapping[str, str],
    warehouse: Warehouse,
    as_of: date,
    strict: bool = False,
) -> DataFrame:
    """Build and check the five staging views and four marts from the named raw tables.

    Returns one row per model with its row count and check counts. By default, failed checks are
    only reported. With ``strict``, models downstream of a failure are skipped, keep their existing
    data, and are listed with a null row count.
    """
    spark = warehouse.spark
    built_tables: dict[str, DataFrame] = {}
    check_results: list[Row] = []

    def validate(tables: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
        built_tables.update(tables)
        if strict:
            check_results.extend(run_checks(tables))
        failed_tables = {
            result.table_name for result in check_results if not result.passed
        }
        return {name: df for name, df in tables.items() if name not in failed_tables}

    sources = validate({table: spark.table(name) for table, name in raw_names.items()})
    views = {
        staging_name(t): publish_staging_view(t, raw_names[t], warehouse)
        for t in sources
    }
    publish_support_marts(validate(views), warehouse, as_of, validate)
    if not strict:
        check_results.extend(run_checks(built_tables))
    save_check_results(check_results, warehouse)
    return _build_summary(spark, built_tables, check_results)


def publish_scores(model_outputs: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite ``ticket_ml_scores`` with the model outputs, decisions and risk tiers."""
    warehouse.publish("raw", "ticket_ml_scores", scores.ticket_ml_scores(model_outputs))
    return score_table(warehouse)


def score_table(warehouse: Warehouse) -> Table:
    """Return the warehouse table that holds the published scores."""
    return warehouse.table("raw", "ticket_ml_scores")


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read scores from a warehouse table directory, or a plain Parquet file or directory."""
    table = Table(Location(spark, location))
    return (
        table.read()
        if table.exists()
        else spark.read.parquet(location, mergeSchema=True)
    )


def build_score_mart(
    scored: DataFrame, fct_tickets: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rebuild ``fct_ticket_scores`` from internal or external scores and run its checks."""
    name = "fct_ticket_scores"
    score_facts = scores.fct_ticket_scores(
        scores.normalize_external_scores(scored), fct_tickets
    )
    mart = publish_mart(name, score_facts, warehouse)
    save_check_results(run_checks({name: mart}), warehouse)
    return mart


def _build_summary(
    spark: SparkSession, tables: Mapping[str, DataFrame], results: Sequence[Row]
) -> DataFrame:
    models = (*STAGING_MODELS, *SUPPORT_MARTS)
    row_counts = run_in_parallel(
        spark, {m: tables[m].count for m in models if m in tables}
    )

    def summarize_model(name: str) -> tuple[object, ...]:
        metadata = ("staging", "view") if name in STAGING_MODELS else ("marts", "table")
        n_failed = sum(
            result.table_name == name and not result.passed for result in results
        )
        n_checks = len(checks.get_checks([name]))
        return (
            name,
            *metadata,
            row_counts.get(name),
            n_checks,
            n_failed if name in tables else None,
        )

    return create_literal_df(spark, map(summarize_model, models), _SUMMARY_SCHEMA)
