"""Shared model base class and data partitioning for iterative training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from desklens.sources.scratch import reliable_checkpoint

# Number of decimal places in published probabilities.
SCORE_DECIMALS = 4


@dataclass(frozen=True)
class TicketModel:
    """A fitted pipeline that maps ticket columns to probabilities, with its feature names.

    The pipeline uses only built-in MLlib stages, which embed the stop words, vocabulary and label
    encodings, so it can be loaded and applied without this library.
    """

    name: ClassVar[str]
    ticket_fields: ClassVar[Sequence[str]] = ()

    pipeline: PipelineModel
    feature_names: Sequence[str]

    @property
    def vocabulary_size(self) -> int:
        """Number of features that are vocabulary terms."""
        return len(self.feature_names) - len(self.ticket_fields)


def for_many_passes(
    rows: DataFrame, count: int, rows_per_task: range, whole_waves: bool = False
) -> DataFrame:
    """Repartition ``count`` feature rows by ticket id and checkpoint them for iterative training.

    Each iteration waits for its slowest task and every task adds scheduling overhead, so all cores
    are used only if each gets enough rows. Checkpointing keeps the text stages out of task closures
    and avoids recomputation after an executor is lost. Sorting makes training independent of the
    input's partitioning and order. With ``whole_waves``, a task count above the core count is
    rounded up to a multiple of it, so the last wave of tasks does not leave most cores idle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(cores, math.ceil(count / rows_per_task.start))
    partitions = max(min_partitions, math.ceil(count / rows_per_task.stop))
    if whole_waves and partitions > cores:
        partitions = cores * math.ceil(partitions / cores)
    partitioned_df = rows.repartition(partitions, "ticket_id").sortWithinPartitions(
        "ticket_id"
    )
    return reliable_checkpoint(partitioned_df.drop("ticket_id"))
