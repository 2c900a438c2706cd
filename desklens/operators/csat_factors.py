"""Share of CSAT variance explained by each categorical factor."""

from __future__ import annotations

from collections.abc import Collection
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, var_pop

from desklens.functions.numeric import round_half_up, has_multiple_values
from desklens.operators.bounded import collect_bounded, create_literal_df
from desklens.operators.joins import skew_safe_join

FACTORS = ("sla_breached", "priority", "channel", "agent_level", "assigned_team")

# The normal equations have a row and a column for each value of each factor.
_MAX_VALUES = 2000
_R2_COLUMNS = ("r2_alone", "r2_without", "r2_all")


def explained_variance(facts_df: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Compute R-squared for each factor alone, for the other four, and for all five.

    Each model has one additive effect per factor value, including null, and is fitted on tickets
    with a finite score. Least squares only needs the values' co-occurrence counts and score sums,
    so all fits share one aggregation. R-squared is null with fewer than two distinct scores.
    """
    rated_df = facts_df.filter(F.abs("csat_score") < float("inf"))
    num_tickets, mean, variance, scores_vary = rated_df.agg(
        count("*"),
        avg("csat_score"),
        var_pop("csat_score"),
        has_multiple_values("csat_score"),
    ).first()
    joined_df = skew_safe_join(rated_df, agents_df, "agent_id", spread_by="ticket_id")
    factors, gram, sums = _normal_equations(joined_df, mean or 0.0)

    def r_squared(selected_factors: Collection[str]) -> float | None:
        if not scores_vary:
            return None
        mask = np.isin(factors, list(selected_factors))
        scale = np.diag(gram)[mask] ** -0.5
        scaled_gram = gram[np.ix_(mask, mask)] * np.outer(scale, scale)
        rhs = sums[mask] * scale
        return (
            float(np.linalg.lstsq(scaled_gram, rhs, rcond=1e-12)[0] @ rhs)
            / variance
            / num_tickets
        )

    subsets = {name: ({name}, {*FACTORS} - {name}, FACTORS) for name in FACTORS}
    rows = (
        (name, num_tickets, factors.count(name), *map(r_squared, subsets[name]))
        for name in FACTORS
    )
    r2_fields = ", ".join(f"{name} double" for name in _R2_COLUMNS)
    schema = f"factor string, tickets bigint, distinct_values bigint, {r2_fields}"
    result_df = create_literal_df(facts_df.sparkSession, rows, schema)
    return result_df.withColumns(
        {name: round_half_up(col(name), 6) for name in _R2_COLUMNS}
    )


def _normal_equations(
    rated_df: DataFrame, mean: float
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return each value's factor name, the Gram (co-occurrence) matrix and centred score sums."""
    factor_values = [array(lit(name), col(name).cast("string")) for name in FACTORS]
    pairs = (
        struct(left.alias("one"), right.alias("other"))
        for left, right in combinations_with_replacement(factor_values, 2)
    )
    pair_totals_df = (
        rated_df.groupBy(*FACTORS)
        .agg(
            count("*").alias("tickets"), F.sum(col("csat_score") - mean).alias("excess")
        )
        .select(inline(array(*pairs)), "tickets", "excess")
        .groupBy("one", "other")
        .sum("tickets", "excess")
    )
    pair_totals = collect_bounded(pair_totals_df, "pairs of factor values")
    value_to_index = {
        value: i for i, value in enumerate({tuple(pair.one) for pair in pair_totals})
    }
    if len(value_to_index) > _MAX_VALUES:
        raise ValueError(f"there are more than {_MAX_VALUES:,} factor values")
    gram, sums = np.zeros((2, len(value_to_index), len(value_to_index)))
    for left, right, num_tickets, centred_sum in pair_totals:
        row = value_to_index[tuple(left)]
        column = value_to_index[tuple(right)]
        gram[row, column] = gram[column, row] = num_tickets
        sums[row, column] = centred_sum
    return [factor for factor, _ in value_to_index], gram, np.diag(sums)
