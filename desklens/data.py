"""Access to the landed help-desk tables and the lazily evaluated models derived from them."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from desklens.ml.examples import example_labels, training_set
from desklens.ml.text import collect_stop_words, materialize_terms
from desklens.operators import marts
from desklens.operators.scores import ticket_ml_scores
from desklens.operators.staging import stage_table, staging_name
from desklens.operators.team_history import team_timeline
from desklens.sources.landing import Landing
from desklens.sources.schemas import RAW_TABLES


class SupportData:
    """Data models built lazily from a landing directory, so Spark reads only what is used."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike[str],
        validating: bool = False,
    ) -> None:
        self.landing = Landing(spark, folder, validating)

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the five full exports as landed, keyed by table name."""
        return {table: self.landing.read(table) for table in RAW_TABLES}

    def staged(self, table: str) -> DataFrame:
        """Return the staging model for a landed table."""
        return stage_table(table, self.landing.read(table))

    def staging_models(self) -> dict[str, DataFrame]:
        """Return the staging models for the five full exports, keyed by model name."""
        return {staging_name(table): self.staged(table) for table in RAW_TABLES}

    def current_agents(self) -> DataFrame:
        """Return each agent's name, level and current team."""
        return marts.current_agents(
            self.staged("agents"), self.staged("agent_team_history")
        )

    def team_timeline(self) -> DataFrame:
        """Return each agent's team assignments over time."""
        return team_timeline(self.staged("agents"), self.staged("agent_team_history"))

    def ticket_facts(self) -> DataFrame:
        """Return tickets with their calendar and SLA columns."""
        return marts.ticket_facts(self.staged("tickets"))

    def fct_tickets(self) -> DataFrame:
        """Return ticket facts enriched with agent and customer attributes."""
        customers = self.staged("customers")
        return marts.fct_tickets(
            self.staged("tickets"), self.current_agents(), customers
        )

    def agent_weeks(self) -> DataFrame:
        """Return weekly KPIs for each agent."""
        return marts.fct_agent_performance(self.ticket_facts(), self.current_agents())

    def customer_health(self, as_of: date, corrected: bool = False) -> DataFrame:
        """Return each customer's health metrics and tier."""
        customers = self.staged("customers")
        return marts.fct_customer_health(
            customers, self.ticket_facts(), as_of, corrected
        )

    def scores(self) -> DataFrame:
        """Return the landed model outputs with their predictions and risk tiers."""
        return ticket_ml_scores(self.landing.read("model_scores"))

    def examples(self) -> DataFrame:
        """Return tickets joined to their first customer comment."""
        return training_set(self.staged("tickets"), self.staged("ticket_comments"))

    def example_labels(self) -> DataFrame:
        """Return the same tickets as ``examples``, without the comments."""
        return example_labels(self.staged("tickets"), self.staged("ticket_comments"))

    def stop_words(self) -> list[str]:
        """Return the stop words excluded from text features."""
        return collect_stop_words(self.landing.read("stop_words"))

    def training_inputs(self) -> tuple[DataFrame, list[str]]:
        """Return the examples, tokenized once for all training passes, and the stop words."""
        stop_words = self.stop_words()
        return materialize_terms(self.examples(), stop_words), stop_words
