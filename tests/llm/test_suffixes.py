"""Test suffix array deduplication against a brute-force dictionary of all byte n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from desklens.llm.multikey import common_prefix_lengths, multikey_quicksort
from desklens.llm.suffixes import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_overlapping_docs,
    make_corpus_df,
    random_text,
    rank,
)


def brute_force(rows, length):
    first_seen_rank = {}
    results = Counter()
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen_rank.setdefault(
                data[start : start + length], rank(doc_id)
            ) < rank(doc_id):
                removed_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, len(data), spans, retained_bytes] += 1
    return results


def collect_results(deduped_df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped_df.collect()
    )


@pytest.mark.parametrize(
    ("length", "bucket_suffixes", "block_bytes"),
    [(50, 2**17, 2**22), (50, 5, 900), (1, 400, 900)],
)
def test_matches_brute_force_on_overlapping_docs_and_edge_cases(
    spark, length, bucket_suffixes, block_bytes
):
    rows = [*make_overlapping_docs(length), *EDGE_CASE_ROWS]
    deduped_df = remove_repeated_bytes(
        make_corpus_df(spark, rows), length, bucket_suffixes, block_bytes
    )
    assert collect_results(deduped_df) == brute_force(rows, length)


def test_matches_brute_force_with_multi_hop_shuffle(spark):
    rows = [*make_overlapping_docs(7), *EDGE_CASE_ROWS]
    docs_df = make_corpus_df(spark, rows)
    deduped_df = remove_repeated_bytes(
        docs_df, bucket_suffixes=9, block_bytes=500, fan_out=3
    )
    assert collect_results(deduped_df) == brute_force(rows, 50)


def test_handles_binary_alphabet_with_null_bytes(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randrange(90))))
        for doc_id in range(80)
    ]
    deduped_df = remove_repeated_bytes(
        make_corpus_df(spark, rows), 12, bucket_suffixes=9, block_bytes=500
    )
    assert collect_results(deduped_df) == brute_force(rows, 12)


def test_handles_long_texts_and_high_frequency_passage_spanning_buckets(spark):
    rng = random.Random(5)
    passage = random_text(rng, 20)
    rows = [
        (doc_id, f"{random_text(rng, 3, 4)} {passage} {random_text(rng, 3, 4)}")
        for doc_id in range(500)
    ]
    rows += [
        (1000, f"{random_text(rng, 60_000)} {passage}"),
        (1001, "=" * 70),
        (1002, "=" * 9000),
    ]
    deduped_df = remove_repeated_bytes(
        make_corpus_df(spark, rows), bucket_suffixes=150, block_bytes=30_000
    )
    assert collect_results(deduped_df) == brute_force(rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_results(
        remove_repeated_bytes(make_corpus_df(spark, rows))
    ) == brute_force(rows, 50)


@pytest.mark.parametrize(("count", "width"), [(0, 5), (1, 8), (3000, 3), (3000, 21)])
def test_multikey_quicksort_matches_builtin_sort(count, width):
    strings = (
        np.random.default_rng(width)
        .choice([0, 0, 0, 200], (count, width))
        .astype(np.uint8)
    )
    assert strings[multikey_quicksort(strings)].tolist() == sorted(strings.tolist())


def test_common_prefix_lengths():
    strings = np.frombuffer(b"abcabcabdxbd", np.uint8).reshape(4, 3)
    assert common_prefix_lengths(strings).tolist() == [0, 3, 2, 0]
