"""Check queries that have no SQL reference against brute-force results on the same data."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from desklens.queries import agents, customers, scores, sla
from tests.helpers import (
    by_sql,
    column,
    records_by_key,
    write_landing_files,
    to_records,
)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def write_rated_tickets(landing_dir, within, breached) -> str:
    ratings = [
        *((False, score) for score in within),
        *((True, score) for score in breached),
    ]
    tickets = (
        {"ticket_id": f"t{i}", "sla_breached": is_breached, "csat_score": score}
        for i, (is_breached, score) in enumerate(ratings)
    )
    return write_landing_files(landing_dir, tickets=tickets)


def integrate_two_sided_p_value(t_stat: float, dof: int) -> float:
    x = np.linspace(abs(t_stat), abs(t_stat) + 20, 2_000_001)
    gamma_ratio = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    density = (
        gamma_ratio / math.sqrt(dof * math.pi) * (1 + x * x / dof) ** (-(dof + 1) / 2)
    )
    return 2 * float(np.trapezoid(density, x))


def test_t_test(spark, data_dir):
    rated = [
        r
        for r in to_records(by_sql("stg_tickets", data_dir))
        if r["csat_score"] is not None
    ]
    a, b = (
        [r["csat_score"] for r in rated if r["sla_breached"] is flag]
        for flag in (False, True)
    )
    dof = len(a) + len(b) - 2
    pooled_var = (
        sum((len(group) - 1) * statistics.variance(group) for group in (a, b)) / dof
    )
    t_stat = (statistics.mean(a) - statistics.mean(b)) / math.sqrt(
        pooled_var / len(a) + pooled_var / len(b)
    )
    p_value = integrate_two_sided_p_value(t_stat, dof)
    expected = {
        "n_within": len(a),
        "n_breached": len(b),
        "mean_within": statistics.mean(a),
        "mean_breached": statistics.mean(b),
        "variance_within": statistics.variance(a),
        "variance_breached": statistics.variance(b),
        "t_statistic": t_stat,
        "degrees_of_freedom": dof,
        "p_value": p_value if p_value >= 1e-100 else 0.0,
        "significant": p_value < 0.05,
    }
    assert to_records(sla.csat_ttest(spark, data_dir)) == [
        pytest.approx(expected, rel=1e-7, abs=0)
    ]


@pytest.mark.parametrize(
    ("within", "breached"), [([], []), ([4.0, 5.0], [1.0]), ([4.1] * 7, [2.3] * 3)]
)
def test_t_test_is_null_for_too_few_scores_or_zero_variance(
    spark, tmp_path, within, breached
):
    [row] = to_records(
        sla.csat_ttest(spark, write_rated_tickets(tmp_path, within, breached))
    )
    assert (row["n_within"], row["n_breached"]) == (len(within), len(breached))
    assert list(row.values())[-4:] == [None] * 4


def test_histogram_handles_bin_edges_and_constant_scores(spark, tmp_path):
    landing_dir = write_rated_tickets(tmp_path, [1.0, 1.2, 1.6, 4.8, 5.0], [3.0, 3.0])
    rows = to_records(sla.csat_histogram(spark, landing_dir))
    nonempty_bins = {
        (row["sla_breached"], row["bin"]): row["tickets"]
        for row in rows
        if row["tickets"]
    }
    assert len(rows) == 40
    assert nonempty_bins == {
        (False, 1): 1,
        (False, 2): 1,
        (False, 4): 1,
        (False, 20): 2,
        (True, 11): 2,
    }


def test_active_counts_are_close_to_exact(spark, data_dir):
    tickets_by_period = defaultdict(list)
    for ticket in to_records(by_sql("stg_tickets", data_dir)):
        if created_at := ticket["created_at"]:
            for period in (f"{created_at:%Y-%m}", f"{created_at:%Y}", "all"):
                tickets_by_period[period].append(ticket)
    rows = records_by_key(customers.monthly_active_customers(spark, data_dir), "period")
    assert rows.keys() == tickets_by_period.keys()
    for period, tickets in tickets_by_period.items():
        assert rows[period]["tickets"] == len(tickets)
        for entity in ("customer", "agent"):
            exact_count = len({ticket[f"{entity}_id"] for ticket in tickets} - {None})
            assert rows[period][f"active_{entity}s"] == pytest.approx(
                exact_count, rel=0.02
            )


@pytest.mark.parametrize(
    ("query", "by", "descending"),
    [
        (agents.agent_summary, "avg_csat", True),
        (agents.level_performance, "agent_level", False),
        (agents.team_performance, "avg_csat", True),
        (agents.weekly_team_trend, "ticket_week", False),
        (scores.risk_tier_counts, "escalation_risk_tier", False),
    ],
)
def test_reports_are_sorted_with_nulls_lowest(spark, messy_dir, query, by, descending):
    values = column(query(spark, messy_dir), by)
    assert values == sorted(
        values, key=lambda v: (v is not None, v), reverse=descending
    )


def test_explained_variance_matches_ticket_level_least_squares(spark, data_dir):
    rated = [
        r
        for r in to_records(by_sql("fct_tickets", data_dir))
        if r["csat_score"] is not None
    ]
    y = np.array([row["csat_score"] for row in rated])

    def compute_r_squared(factors):
        levels = {(factor, row[factor]) for factor in factors for row in rated}
        x = np.array(
            [[row[factor] == level for factor, level in levels] for row in rated], float
        )
        return 1 - (y - x @ np.linalg.lstsq(x, y, rcond=1e-10)[0]).var() / y.var()

    drivers = records_by_key(sla.csat_drivers(spark, data_dir), "factor")
    assert len(drivers) == 5
    for factor, row in drivers.items():
        r2_scores = map(
            compute_r_squared, ([factor], drivers.keys() - {factor}, drivers)
        )
        expected = [
            factor,
            len(rated),
            len({ticket[factor] for ticket in rated}),
            *r2_scores,
        ]
        assert list(row.values()) == pytest.approx(expected, abs=6e-7)


@pytest.mark.parametrize("scores", [[], [3.0, 3.0, math.inf]])
def test_explained_variance_is_null_without_two_distinct_valid_scores(
    spark, tmp_path, scores
):
    tickets = [
        {"ticket_id": str(i), "csat_score": score} for i, score in enumerate(scores)
    ]
    landing_dir = write_landing_files(
        tmp_path, tickets=tickets, agents=[], agent_team_history=[]
    )
    rows = sla.csat_drivers(spark, landing_dir).drop("factor").collect()
    assert (
        rows == [(2, 1, None, None, None) if scores else (0, 0, None, None, None)] * 5
    )
