"""Tests for column expressions against hand-computed values and Python's datetime."""

from __future__ import annotations

import hashlib
import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit

from desklens.functions import casts, dates, numeric, rules
from desklens.functions.distributions import student_t_two_sided
from desklens.operators.bounded import create_literal_df
from tests.helpers import column


@pytest.fixture
def apply(spark):
    def evaluate(expression, data_type, values):
        df = create_literal_df(spark, ((value,) for value in values), f"x {data_type}")
        return column(df.select(expression.alias("result")), "result")

    return evaluate


@pytest.mark.usefixtures("far_from_utc")
def test_timestamps_are_parsed_as_utc(apply):
    cases = {
        "2024-05-01T10:00:00": datetime(2024, 5, 1, 10),
        "2024-05-01 10:00:00.5": datetime(2024, 5, 1, 10, 0, 0, 500_000),
        "2024-05-01T10:00:00.000001Z": datetime(2024, 5, 1, 10, 0, 0, 1),
        "2024-01-01T01:00:00+05:30": datetime(2023, 12, 31, 19, 30),
        "2023-12-31T23:30:00-05:00": datetime(2024, 1, 1, 4, 30),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "1969-12-31T23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "9999-12-31T23:59:59.999999": datetime.max,
    }
    assert apply(expr(casts.instant_sql("x")), "string", cases) == list(cases.values())


def test_malformed_dates_and_timestamps_parse_to_null(apply):
    # Synthetic malformed values.
    bad_dates = [
        None,
        "",
        "n/a",
        "now",
        "2024",
        "10:00:00",
        "0000-00-00",
        "17/03/2024",
        "2024-02-30",
    ]
    bad_timestamps = [
        *bad_dates,
        "2024-02-30T10:00:00",
        "2024-05-01T25:00:00",
        "2024-05-01T10:00:00+99:00",
    ]
    assert set(apply(expr(casts.instant_sql("x")), "string", bad_timestamps)) == {None}
    assert set(apply(expr(casts.date_sql("x")), "string", bad_dates)) == {None}


def test_integer_cast_rounds_half_away_from_zero(apply):
    values = [2.5, -2.5, 0.4, 0.0, 8.0, math.nan, math.inf, None]
    expected = [3, -3, 0, 0, 8, None, None, None]
    assert apply(expr(casts.whole_number_sql("x")), "double", values) == expected


def test_round_half_up_handles_float_representation_error(apply):
    values = [1.005, 0.285, 2.675, -2.675, 0.125, 1.00499999, -0.001, None]
    results = apply(numeric.round_half_up(col("x"), 2), "double", values)
    assert list(map(repr, results)) == "1.01 0.29 2.68 -2.68 0.13 1.0 0.0 None".split()


def test_year_week_and_year_month_match_strftime(apply):
    days = [date(1992, 1, 1) + timedelta(n) for n in range(14_610)]
    assert apply(dates.format_year_week("x"), "date", days) == [
        f"{day:%Y-%W}" for day in days
    ]
    assert apply(dates.format_year_month("x"), "date", days) == [
        f"{day:%Y-%m}" for day in days
    ]


def test_calendar_months_between_counts_month_boundaries(apply):
    start_dates = [
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2023, 2, 1),
        date(2024, 4, 1),
        None,
    ]
    months = dates.calendar_months_between(col("x"), lit(date(2024, 2, 1)))
    assert apply(months, "date", start_dates) == [1, 0, 12, -2, None]


def test_risk_tier_upper_bounds_are_inclusive(apply):
    values = [0.0, 0.0001, 0.25, 0.2501, 0.5, 0.75, 1.0, 1.0001, -0.5, math.nan, None]
    expected = "nan low low medium medium high critical nan nan nan nan".split()
    assert apply(rules.risk_tier(col("x")), "double", values) == expected


def test_sla_buckets(apply):
    cases = {
        (False, 99.0, 2): "within_sla",
        (True, 3.0, 2): "slightly_breached",
        (True, 3.01, 2): "severely_breached",
        (None, 1.0, 2): "slightly_breached",
        (True, None, 2): "severely_breached",
    }
    bucket = rules.sla_performance(col("x.flag"), col("x.hours"), col("x.target"))
    data_type = "struct<flag: boolean, hours: double, target: bigint>"
    assert apply(bucket, data_type, cases) == list(cases.values())


def test_health_tier_thresholds_tolerate_floating_point_error(apply):
    cases = {
        (3, 5.0): "at_risk",
        (2, 5.0): "needs_attention",
        (0, 2.49): "at_risk",
        (0, 2.4999999999999996): "needs_attention",
        (0, 3.4999999999999996): "healthy",
        (None, None): "healthy",
    }
    tier = rules.health_tier(col("x.escalations"), col("x.csat"))
    assert apply(tier, "struct<escalations: int, csat: double>", cases) == list(
        cases.values()
    )


def test_recommended_team_by_category(apply):
    categories = [
        "billing",
        "bug",
        "performance",
        "integration",
        "account",
        "Bug",
        None,
    ]
    expected = "billing bug technical technical general general general".split()
    assert apply(rules.recommended_team(col("x")), "string", categories) == expected


def test_surrogate_key_distinguishes_null_from_empty_string(apply):
    expected = [
        hashlib.md5(text.encode()).hexdigest() for text in ("a-a", "-", "_null_-_null_")
    ]
    assert apply(rules.surrogate_key("x", "x"), "string", ["a", "", None]) == expected


def test_student_t_p_values_match_closed_forms_and_tables(apply):
    t_statistics = (0.0, 0.01, -1.0, 2.5, 30.0)
    cases = {
        **{(t, 1): 1 - 2 * math.atan(abs(t)) / math.pi for t in t_statistics},
        **{(t, 2): 1 - abs(t) / math.sqrt(2 + t * t) for t in t_statistics},
        **{(t, 10**15): math.erfc(abs(t) / math.sqrt(2)) for t in t_statistics},
        (2.228138851986275, 10): 0.05,
        (2.749995653567, 30): 0.01,
    }
    p_value = student_t_two_sided(col("x.t"), col("x.df"))
    results = apply(p_value, "struct<t: double, df: bigint>", cases)
    assert results == pytest.approx(list(cases.values()), rel=1e-8, abs=0)
