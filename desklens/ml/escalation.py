"""Predict ticket escalation from structured fields and comment text."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from desklens.ml.boosting import Booster, BoostingParams
from desklens.ml.fitting import SCORE_DECIMALS, TicketModel, for_many_passes
from desklens.ml.split import SEED
from desklens.ml.text import TfIdf, VocabularyConfig, apply_stages
from desklens.operators.bounded import collect_bounded, create_literal_df

CATEGORICAL_FEATURES = ("priority", "channel", "category")
STRUCTURED_FEATURES = (*CATEGORICAL_FEATURES, "sla_breached")
VOCABULARY_CONFIG = VocabularyConfig(size=500)

# Fill value for a null priority, channel or category.
MISSING_LABEL = "None"

DEFAULT_BOOSTING_PARAMS = BoostingParams()

_ROWS_PER_TASK = range(10_000, 100_000)

# Lower bound on the loss used to scale the early stopping tolerance.
_SMALL_LOSS = 0.01

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EscalationFeatures:
    """Categorical label counts and TF-IDF vocabulary learned from the training data."""

    label_counts: Mapping[str, Mapping[str, int]]
    text: TfIdf

    @classmethod
    def fit(cls, examples: DataFrame, stop_words: Sequence[str]) -> EscalationFeatures:
        """Count the categorical labels and fit the vocabulary on ``examples``."""
        labels_df = examples.unpivot(
            [], list(CATEGORICAL_FEATURES), "field", "label"
        ).fillna(MISSING_LABEL)
        counts: dict[str, dict[str, int]] = {
            field: {} for field in CATEGORICAL_FEATURES
        }
        rows = collect_bounded(
            labels_df.groupBy("field", "label").count(), "ticket field labels"
        )
        for field, label, count in sorted(rows):
            counts[field][label] = count
        return cls(counts, TfIdf.fit(examples, stop_words, VOCABULARY_CONFIG))

    @property
    def names(self) -> list[str]:
        """Feature names, in ``features`` vector order."""
        return [*STRUCTURED_FEATURES, *(f"tfidf_{term}" for term in self.text.terms)]

    def stages(self) -> list[Transformer]:
        """Build the stages that transform ticket columns into the sparse ``features`` vector.

        Categorical labels are indexed in code point order. Labels unseen during training fall
        back to the index of the field's most frequent label, as the most likely value.
        """
        counts = {
            field: freqs or {MISSING_LABEL: 0}
            for field, freqs in self.label_counts.items()
        }
        fill_exprs = [
            f"coalesce({field}, '{MISSING_LABEL}') AS {field}_label" for field in counts
        ]
        code_exprs = []
        for field, freqs in counts.items():
            mode_index = list(freqs).index(max(freqs, key=freqs.get))
            code_expr = (
                f"coalesce(nullif(int({field}_index), {len(freqs)}), {mode_index})"
            )
            code_exprs.append(f"{code_expr} AS {field}_code")
        code_exprs.append("int(sla_breached IS TRUE) AS sla_breached_code")
        return [
            *self.text.stages(),
            SQLTransformer(
                statement=f"SELECT *, {', '.join(fill_exprs)} FROM __THIS__"
            ),
            StringIndexerModel.from_arrays_of_labels(
                [list(freqs) for freqs in counts.values()],
                inputCols=[f"{field}_label" for field in counts],
                outputCols=[f"{field}_index" for field in counts],
                handleInvalid="keep",
            ),
            SQLTransformer(
                statement=f"SELECT *, {', '.join(code_exprs)} FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=[
                    *(f"{field}_code" for field in STRUCTURED_FEATURES),
                    "tfidf",
                ],
                outputCol="features",
            ),
        ]

    def table(self, examples: DataFrame) -> DataFrame:
        """Return the model inputs in readable form: encoded fields, label, terms and weights."""
        return self.text.spell_out(apply_stages(self.stages(), examples)).select(
            "ticket_id",
            *(f"{field}_code" for field in CATEGORICAL_FEATURES),
            col("sla_breached_code").alias("sla_breached"),
            col("is_escalated").cast("int").alias("label"),
            "terms",
            "weights",
        )


@dataclass(frozen=True)
class TrainingRows:
    """Weighted feature vectors for boosting, and the pipeline stages that produced them."""

    vectors: DataFrame
    stages: Sequence[Transformer]
    feature_names: Sequence[str]
    can_stop_early: bool

    @classmethod
    def prepare(
        cls,
        train_df: DataFrame,
        stop_words: Sequence[str],
        validation_fraction: float = 0.0,
    ) -> TrainingRows:
        """Vectorise the labelled rows of ``train_df`` and flag a validation subset as ``stopping``.

        Escalated tickets are weighted by the negative-to-positive ratio. This balances the classes
        and favours recall, since a false negative costs more than a false positive.
        """
        uniform = xxhash64(lit(SEED), lit("stopping"), "ticket_id") / 2.0**64 + 0.5
        labelled_df = train_df.dropna(subset="is_escalated").withColumn(
            "stopping", uniform < validation_fraction
        )
        group_counts = labelled_df.groupBy("is_escalated", "stopping").count().collect()
        class_counts: Counter[bool] = Counter()
        for is_escalated, _, count in group_counts:
            class_counts[is_escalated] += count
        if not class_counts:
            raise ValueError("there is no example with an escalation flag to train on")
        positive_weight = (
            class_counts[False] / class_counts[True] if len(class_counts) == 2 else 1.0
        )

        features = EscalationFeatures.fit(labelled_df, stop_words)
        stages = features.stages()
        features_df = apply_stages(stages, labelled_df).select(
            "ticket_id",
            "features",
            col("is_escalated").cast("double").alias("label"),
            when(col("is_escalated"), positive_weight).otherwise(1.0).alias("weight"),
            "stopping",
        )
        checkpointed_df = for_many_passes(
            features_df, class_counts.total(), _ROWS_PER_TASK
        )
        all_classes_in_both_splits = len(group_counts) == 2 * len(class_counts)
        return cls(checkpointed_df, stages, features.names, all_classes_in_both_splits)

    def model(self, gbt_model: GBTClassificationModel) -> EscalationModel:
        """Combine the feature stages with a GBT model trained on these rows."""
        return EscalationModel(
            PipelineModel([*self.stages, gbt_model]), self.feature_names
        )


class EscalationModel(TicketModel):
    """Gradient-boosted trees on four ticket fields and the TF-IDF weights of ``first_comment``."""

    name = "escalation"
    ticket_fields = STRUCTURED_FEATURES

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        stop_words: Sequence[str],
        boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    ) -> EscalationModel:
        """Train until the loss stops improving on a validation subset held out from ``train_df``.

        Early stopping never uses the test set, so test metrics remain unbiased.
        """
        train_data = TrainingRows.prepare(train_df, stop_words, boosting.stopping_share)
        features_df = train_data.vectors
        if not train_data.can_stop_early:
            _log.warning(
                "too few rows to stop early: growing all %d trees", boosting.max_rounds
            )
            features_df = features_df.withColumn("stopping", lit(False))
        with Booster(features_df, boosting) as booster:
            num_trees, best_loss = 0, math.inf
            while num_trees < boosting.max_rounds:
                booster.grow()
                if train_data.can_stop_early:
                    loss = booster.stopping_loss()
                    if best_loss - loss < boosting.stopping_gain * max(
                        loss, _SMALL_LOSS
                    ):
                        break
                    best_loss = loss
                num_trees += 1
            return train_data.model(booster.model(num_trees))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the probability of escalation."""
        probability = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
        scored_df = apply_stages(self.pipeline.stages, df)
        return scored_df.select(
            *df.columns, probability.alias("escalation_probability")
        )

    def structured_importances(self, spark: SparkSession) -> DataFrame:
        """Rank the structured features by their share of total gain, including text splits."""
        importances = self.pipeline.stages[-1].featureImportances.toArray().tolist()
        by_feature = {
            name: importances[index] for index, name in enumerate(STRUCTURED_FEATURES)
        }
        ranking = sorted(by_feature, key=lambda name: (-by_feature[name], name))
        rows = (
            (name, by_feature[name], rank) for rank, name in enumerate(ranking, start=1)
        )
        return create_literal_df(
            spark, rows, "feature string, importance double, rank int"
        )
