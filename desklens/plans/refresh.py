"""Run the full pipeline, from landing files to the score mart, as one resumable job."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from desklens.functions.dates import today
from desklens.ml.store import ModelStore
from desklens.operators.groups import union_all
from desklens.plans import build, load, training
from desklens.sources.landing import Landing
from desklens.sources.schemas import RAW_TABLES
from desklens.sources.versions import VersionedFolder
from desklens.sources.warehouse import Warehouse

# Output layer and tables for each stage.
_STAGE_TABLES = {
    1: ("raw", RAW_TABLES),
    2: ("marts", build.SUPPORT_MARTS),
    3: ("raw", ("ticket_ml_scores",)),
    4: ("marts", ("fct_ticket_scores",)),
}

_log = logging.getLogger(__name__)


def full_refresh(
    landing: Landing, warehouse: Warehouse, store: ModelStore, as_of: date | None = None
) -> DataFrame:
    """Load, build the marts, train and score, and build the score mart; return table row counts.

    Each stage reads only the persisted output of earlier stages and is checkpointed on completion.
    An unfinished run with the same input files and arguments resumes at its first incomplete stage.
    If ``as_of`` is omitted, a resumed run keeps its original date and a new run uses today's.
    """

    def load_raw() -> None:
        load.load_raw_tables(landing, warehouse)
        load.load_stop_words(landing, warehouse)

    def build_marts() -> None:
        build.build_support_marts(load.attach_raw_tables(warehouse), warehouse, as_of)

    def train_and_score() -> None:
        training.train_score_publish(
            *training.load_training_inputs(warehouse), warehouse, store
        )

    def build_score_mart() -> None:
        facts = warehouse.read("marts", "fct_tickets")
        build.build_score_mart(build.score_table(warehouse).read(), facts, warehouse)

    checkpoints = VersionedFolder(warehouse.root / "runs" / "full_refresh")
    run_config = {
        "input": landing.folder.uri,
        "deliveries": {
            t: landing.location(t).fingerprint() for t in (*RAW_TABLES, "stop_words")
        },
        "schemas": warehouse.schemas,
        "models": store.folder.root.uri,
    }
    stages = (load_raw, build_marts, train_and_score, build_score_mart)
    latest = checkpoints.latest()
    n_completed = 0
    if (
        latest
        and latest.record["request"] == run_config
        and latest.record["done"] < len(stages)
    ):
        checkpoint_as_of = date.fromisoformat(latest.record["as_of"])
        if as_of in (None, checkpoint_as_of):
            as_of, n_completed = checkpoint_as_of, latest.record["done"]
    as_of = as_of or today()
    run_metadata = {"request": run_config, "as_of": as_of.isoformat()}
    for stage_number, run_stage in enumerate(
        stages[n_completed:], start=n_completed + 1
    ):
        _log.info("stage %d of %d: %s", stage_number, len(stages), run_stage.__name__)
        run_stage()
        checkpoints.publish(
            checkpoints.next_number(), run_metadata | {"done": stage_number}
        )
    return _table_row_counts(warehouse)


def _table_row_counts(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(layer, table).agg(
            lit(table).alias("table_name"),
            lit(stage_number).alias("stage"),
            count("*").alias("row_count"),
        )
        for stage_number, (layer, tables) in _STAGE_TABLES.items()
        for table in tables
    )
