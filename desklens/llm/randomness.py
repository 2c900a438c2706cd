"""Statistical randomness tests for short tokens, implemented as column expressions.

Each test's null hypothesis is that the characters are drawn uniformly from the token's alphabet.
A small p-value indicates a word, path or counter. A token for which the null hypothesis is not
rejected is treated as a generated key.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    cbrt,
    ceil,
    coalesce,
    exp,
    floor,
    greatest,
    instr,
    least,
    length,
    lit,
    sequence,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from desklens.llm.expressions import let, total

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Abramowitz and Stegun erfc approximation 7.1.26: scale factor and coefficients from t^5 down.
_ERFC_SCALE = 0.3275911
_ERFC_POLYNOMIAL = (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592)
_MIN_EXPECTED_PER_CELL = 4


def detect_alphabet(token: Column) -> Column:
    """Return the smallest alphabet covering ``token``; null unless it has a letter and a digit."""
    candidates = (
        when(token.rlike(f"^[{alphabet}]+$"), lit(alphabet))
        for alphabet in ENCODINGS.values()
    )
    return when(token.rlike("[0-9]") & token.rlike("[A-Za-z]"), coalesce(*candidates))


def randomness_p_values(token: Column, alphabet: Column) -> Column:
    """Return an array of p-values from the uniformity, runs and serial-correlation tests."""

    def run_tests(symbols: Column) -> Column:
        values = transform(split(token, ""), lambda symbol: instr(symbols, symbol) - 1)
        size = length(symbols)
        tests = (_uniformity_test, _runs_test, _serial_correlation_test)
        return let(
            values, lambda indices: array(*(test(indices, size) for test in tests))
        )

    return let(alphabet, run_tests)


def combine_p_values(p_values: Column) -> Column:
    """Combine an array of p-values into one using the Simes method."""
    return let(
        sort_array(p_values),
        lambda ranked: array_min(
            transform(ranked, lambda p, i: p * F.size(ranked) / (i + 1))
        ),
    )


def filter_random_tokens(tokens: Column, false_discovery_rate: float) -> Column:
    """Keep the ``tokens`` (``start``, ``end``, ``p``) not rejected by weighted Benjamini-Hochberg.

    On average, at most ``false_discovery_rate`` of the rejected tokens are truly random. Weights
    are inversely proportional to the square root of the length: short tokens, where the tests have
    the least power and false alarms are most likely, get a larger share of the error budget.
    """

    def weight(token: Column) -> Column:
        return 1 / sqrt(token["end"] - token["start"])

    def weighted_p_value(token: Column) -> Column:
        return token["p"] / weight(token)

    def drop_rejected(candidates: Column) -> Column:
        ranked = sort_array(transform(candidates, weighted_p_value))
        cutoff = let(
            try_divide(lit(false_discovery_rate), total(transform(candidates, weight))),
            lambda step: array_max(F.filter(ranked, lambda p, i: p <= step * (i + 1))),
        )
        return let(
            coalesce(cutoff, lit(-1.0)),
            lambda threshold: F.filter(
                candidates, lambda token: weighted_p_value(token) > threshold
            ),
        )

    return let(tokens, drop_rejected)


def _uniformity_test(values: Column, size: Column) -> Column:
    """Run Pearson's chi-squared test, binning adjacent symbols for sufficient expected counts."""
    count = F.size(values)

    def compute_p_value(n_bins: Column) -> Column:
        def chi_squared_term(binned: Column, bin_id: Column) -> Column:
            n_symbols = ceil((bin_id + 1) * size / n_bins) - ceil(
                bin_id * size / n_bins
            )
            expected = count * n_symbols / size
            return (
                count - F.size(array_remove(binned, bin_id)) - expected
            ) ** 2 / expected

        statistic = let(
            transform(values, lambda value: floor(value * n_bins / size)),
            lambda binned: total(
                transform(
                    sequence(lit(0), n_bins - 1), lambda i: chi_squared_term(binned, i)
                )
            ),
        )
        # Wilson-Hilferty: the cube root of a chi-squared variable is approximately normal.
        variance = 2 / (9 * (n_bins - 1))
        return _normal_upper_tail(
            (cbrt(statistic / (n_bins - 1)) - 1 + variance) / sqrt(variance)
        )

    return let(
        least(size, greatest(floor(count / _MIN_EXPECTED_PER_CELL), lit(2))),
        compute_p_value,
    )


def _runs_test(values: Column, size: Column) -> Column:
    """Test runs in the alphabet's lower and upper halves, assuming transition probability 0.5."""
    n_pairs = F.size(values) - 1
    halves = transform(values, lambda value: (2 * value >= size).cast("int"))
    transitions = zip_with(
        *_adjacent_pairs(halves), lambda left, right: F.abs(left - right)
    )
    return 2 * _normal_upper_tail(
        F.abs(2 * total(transitions) - n_pairs) / sqrt(n_pairs)
    )


def _serial_correlation_test(values: Column, size: Column) -> Column:
    """Test lag-1 autocorrelation using the alphabet's theoretical mean and variance."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    products = zip_with(
        *_adjacent_pairs(values), lambda left, right: (left - mean) * (right - mean)
    )
    return 2 * _normal_upper_tail(
        F.abs(total(products)) / variance / sqrt(F.size(values) - 1)
    )


def _adjacent_pairs(values: Column) -> tuple[Column, Column]:
    n_pairs = F.size(values) - 1
    return F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs)


def _normal_upper_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def survival_function(z: Column) -> Column:
        t = 1 / (1 + _ERFC_SCALE / math.sqrt(2) * F.abs(z))
        polynomial = lit(0.0)
        for coefficient in _ERFC_POLYNOMIAL:
            polynomial = (polynomial + coefficient) * t
        tail_probability = polynomial * exp(-z * z / 2) / 2
        return F.abs((z < 0).cast("int") - tail_probability)

    return let(z_score, survival_function)
