"""The impact of SLA breaches on customer satisfaction (CSAT)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_element_at,
    var_samp,
    when,
)

from desklens.functions.distributions import student_t_two_sided
from desklens.functions.numeric import TOLERANCE, has_multiple_values

SIGNIFICANCE_LEVEL = 0.05

# P-values below this threshold are effectively zero and are reported as 0.
_NEGLIGIBLE_P = 1e-100


def csat_by_priority_breach(facts: DataFrame) -> DataFrame:
    """Compute mean CSAT by priority and SLA breach status."""
    return (
        _filter_rated_tickets(facts)
        .filter(col("priority").isNotNull())
        .groupBy("priority", "sla_breached")
        .agg(count("*").alias("tickets"), avg("csat_score").alias("mean_csat"))
    )


def csat_histogram(facts: DataFrame, bins: int = 20) -> DataFrame:
    """Build a CSAT histogram per breach status, with equal-width bins over each group's range.

    Bins include their lower edge; the last also includes its upper edge. Empty bins are returned.
    """
    rated = _filter_rated_tickets(facts)
    margin = when(has_multiple_values("csat_score"), 0.0).otherwise(0.5)
    low = F.min("csat_score") - margin
    high = F.max("csat_score") + margin
    # Safe to broadcast: at most two rows, one per value of sla_breached.
    ranges = broadcast(
        rated.groupBy("sla_breached").agg(
            low.alias("low"), ((high - low) / bins).alias("width")
        )
    )
    bin_index = floor((col("csat_score") - col("low") + TOLERANCE) / col("width"))
    counts = (
        rated.join(ranges, "sla_breached")
        .withColumn("bin", (least(bin_index, lit(bins - 1)) + 1).cast("int"))
        .groupBy("sla_breached", "low", "width", "bin")
        .count()
        .groupBy("sla_breached", "low", "width")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("per_bin"))
    )
    return counts.withColumn("bin", explode(sequence(lit(1), lit(bins)))).select(
        "sla_breached",
        "bin",
        (col("low") + (col("bin") - 1) * col("width")).alias("bin_low"),
        (col("low") + col("bin") * col("width")).alias("bin_high"),
        coalesce(try_element_at("per_bin", "bin"), lit(0)).alias("tickets"),
    )


def csat_ttest(facts: DataFrame) -> DataFrame:
    """Run Student's pooled two-sample t-test on CSAT (within SLA minus breached).

    Returns one row. Results are null if a group has fewer than two scores or both variances are 0.
    """
    scores = _filter_rated_tickets(facts).select(
        when(~col("sla_breached"), col("csat_score")).alias("within"),
        when(col("sla_breached"), col("csat_score")).alias("breached"),
    )
    statistics = {"n": count, "mean": avg, "variance": _sample_variance}
    moments = scores.agg(
        *(
            statistic(group).alias(f"{name}_{group}")
            for name, statistic in statistics.items()
            for group in scores.columns
        )
    )

    n1, n2 = col("n_within"), col("n_breached")
    sum_squares = (n1 - 1) * col("variance_within") + (n2 - 1) * col(
        "variance_breached"
    )
    dof = when(sum_squares > 0, n1 + n2 - 2)
    standard_error = when(sum_squares > 0, sqrt(sum_squares / dof * (1 / n1 + 1 / n2)))
    t = (col("mean_within") - col("mean_breached")) / standard_error
    p = col("p_value")
    two_sided_p = student_t_two_sided(col("t_statistic"), col("degrees_of_freedom"))
    return (
        moments.withColumns({"t_statistic": t, "degrees_of_freedom": dof})
        .withColumn("p_value", two_sided_p)
        .withColumn("p_value", when(p < _NEGLIGIBLE_P, 0.0).otherwise(p))
        .withColumn("significant", p < SIGNIFICANCE_LEVEL)
    )


def _filter_rated_tickets(facts: DataFrame) -> DataFrame:
    return facts.filter(col("csat_score").isNotNull() & col("sla_breached").isNotNull())


def _sample_variance(column: str) -> Column:
    # Force zero variance for identical scores: merging partial means can introduce rounding error.
    return var_samp(column) * has_multiple_values(column).cast("int")
