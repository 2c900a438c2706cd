"""Tail probability functions that are not built into Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    hypot,
    lit,
    log1p,
    sequence,
    sinh,
    sqrt,
)

# Quadrature nodes lie at exp(k * _STEP) beyond the lower limit, for k in this range.
_FIRST_NODE, _LAST_NODE, _STEP = -520, 40, 0.1


def student_t_two_sided(t: Column, degrees_of_freedom: Column) -> Column:
    """Return P(|T| >= |t|) under Student's t distribution, to about twelve significant digits.

    With ``t = sqrt(df) * sinh(u)`` the density is proportional to ``cosh(u) ** -df``, so the
    probability is the ratio of two integrals of that function and needs no gamma function. The
    trapezoid rule on a logarithmic grid converges geometrically for it, from one degree of
    freedom to trillions. Intended for aggregated rows: each value takes about 1,000 evaluations.
    """

    def integrate_tail(limit: Column) -> Column:
        def add_node(acc: Column, k: Column) -> Column:
            log_cosh = log1p(F.pow(sinh(limit + exp(k * _STEP)), 2)) / 2
            return acc + exp(k * _STEP - degrees_of_freedom * log_cosh)

        nodes = sequence(lit(_FIRST_NODE), lit(_LAST_NODE))
        return aggregate(nodes, lit(0.0), add_node)

    # Compute asinh via log1p because Spark's built-in loses precision for small arguments.
    x = F.abs(t) / sqrt(degrees_of_freedom)
    lower_limit = log1p(x + x * x / (1 + hypot(x, lit(1.0))))
    return integrate_tail(lower_limit) / integrate_tail(lit(0.0))
