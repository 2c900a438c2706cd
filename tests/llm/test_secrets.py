"""Test secret scanning against Python regex and statistics references. All credentials are fake."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from desklens.llm import randomness
from desklens.llm.secrets import SECRET_KINDS, RANDOM_KIND, redact_secrets, scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, make_corpus_df

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = ((ASSIGNMENT, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24))
FRAGMENTS = (
    "token",
    "PassWord",
    "api_key",
    "APIKEY",
    "ſecret",
    "=",
    " = ",
    ":",
    '"',
    "'",
    " ",
    "\n",
    "é",
    "😀",
    "AKIA",
    "MADEUP99",
    "0123456789ab",
    "fedcba987654",
    "abc",
    "made-up.value",
)


def reference_pattern_spans(text):
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return tuple((SECRET_KINDS[kind], start, end) for start, kind, end in spans)


def detect_random_spans(spark, texts):
    rows = (
        scan_secrets(make_corpus_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [span[1:] for span in row.spans if span.kind == RANDOM_KIND] for row in rows
    ]


def test_pattern_spans_match_reference_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=60))) for doc_id in range(300)]
    rows += [*EDGE_CASE_ROWS, (1000, "é secret=made-up " * 20_000)]
    actual = Counter(
        (
            row.doc_id,
            tuple(tuple(span) for span in row.spans if span.kind != RANDOM_KIND),
        )
        for row in scan_secrets(make_corpus_df(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, reference_pattern_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_randomness_tests_detect_generated_keys_in_every_encoding(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in randomness.ENCODINGS.values()
        for length in [24, 32, 40, 64, 300] * 8
    ]
    detected_spans = detect_random_spans(spark, [f"é {key}." for key in keys])
    assert sum(
        spans == [(2, 2 + len(key))] for key, spans in zip(keys, detected_spans)
    ) > 0.95 * len(keys)


def test_detects_and_redacts_keys_in_mixed_encoding_tokens(spark):
    # The URLs and keys are synthetic.
    rng = random.Random(3)
    templates = [
        ("é https://example.com/web-hooks/", "base62", ""),
        ("é https://example.com/", "base64url", "/a_b"),
        ("é a/b-", "base64", "_c"),
        ("é " + "a/" * 30, "hex", "-b" * 30),
    ]
    cases = [
        (prefix, "".join(rng.choices(randomness.ENCODINGS[encoding], k=32)), suffix)
        for prefix, encoding, suffix in templates * 50
    ]
    texts = ["".join(case) for case in cases]
    detected_spans = detect_random_spans(spark, texts)
    redacted_rows = (
        redact_secrets(make_corpus_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    num_redacted = 0
    for (prefix, key, _), spans, row in zip(cases, detected_spans, redacted_rows):
        assert all(prev[1] <= curr[0] for prev, curr in pairwise(spans))
        is_covered = any(start <= len(prefix) <= end - len(key) for start, end in spans)
        num_redacted += is_covered and key not in row.text
    assert num_redacted > 0.95 * len(cases)
    assert detect_random_spans(
        spark, ["docs/api-2024/AbstractSingletonProxyFactoryBean2"]
    ) == [[]]


def test_randomness_tests_do_not_flag_structured_tokens(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean2",
        "convertUtf8StringToInt64Representation",
        "docs/2024/release-notes/index",
        "31415926535897932384626433",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "a1" * 20,
        "0" * 30 + "f",
    ]
    assert detect_random_spans(spark, texts) == [[]] * len(texts)


def test_chi_squared_runs_and_serial_correlation_p_values(spark):
    token = "0f3a9c41e7b2d8560a1b2c3d4e5f6fff"
    values = [int(symbol, 16) for symbol in token]
    bin_counts = Counter(value // 2 for value in values)
    chi_squared = sum((bin_counts[i] - 4) ** 2 / 4 for i in range(8))
    transitions = sum((prev < 8) != (curr < 8) for prev, curr in pairwise(values))
    lag_product_sum = sum(
        (prev - 7.5) * (curr - 7.5) for prev, curr in pairwise(values)
    )
    normal_cdf = NormalDist().cdf
    expected = [
        normal_cdf(-((chi_squared / 7) ** (1 / 3) - 1 + 2 / 63) / math.sqrt(2 / 63)),
        2 * normal_cdf(-abs(2 * transitions - 31) / math.sqrt(31)),
        2 * normal_cdf(-abs(lag_product_sum) / (255 / 12) / math.sqrt(31)),
    ]
    p_values = randomness.randomness_p_values(
        lit(token), randomness.detect_alphabet(lit(token))
    )
    assert spark.range(1).select(p_values).first()[0] == pytest.approx(
        expected, abs=1e-6
    )


def test_fdr_control_uses_length_weighted_step_up_procedure(spark):
    families = [
        ([(0, 20, 0.09), (0, 20, 0.06)], []),
        ([(0, 20, 0.06), (0, 20, 0.5)], [0.06, 0.5]),
        ([(0, 20, 0.06), (0, 2000, 0.5)], [0.5]),
        ([], []),
    ]
    schema = (
        "tokens array<struct<start: int, end: int, p: double>>, expected array<double>"
    )
    retained_p_values = randomness.filter_random_tokens(col("tokens"), 0.1)["p"]
    rows = spark.createDataFrame(families, schema).select(retained_p_values).collect()
    assert [row[0] for row in rows] == [expected for _, expected in families]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    expected_redactions = {
        f'😀 token = "{"0f" * 20}" é passwd:made-up': '😀 <SECRET>" é <SECRET>',
        "AKIA" + "MADEUP99" * 2: "<SECRET>",
    }
    rows = [*EDGE_CASE_ROWS, *enumerate(expected_redactions)]
    docs_df = make_corpus_df(spark, rows)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = Counter(
        (doc_id, expected_redactions.get(text, text), "extra") for doc_id, text in rows
    )
    assert collect_multiset(redacted_df, "doc_id", "text", "spans") == expected


def test_scan_handles_empty_input(spark):
    assert scan_secrets(make_corpus_df(spark, [])).collect() == []
