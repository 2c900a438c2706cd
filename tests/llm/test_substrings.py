"""Test word n-gram deduplication against a brute-force dictionary of all n-grams."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from desklens.llm.blocks import BlockTable
from desklens.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_overlapping_docs,
    make_corpus_df,
    random_text,
    rank,
    split_words,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def brute_force(rows, window):
    first_seen_rank = {}
    results = Counter()
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if first_seen_rank.setdefault(
                tuple(words[start : start + window]), rank(doc_id)
            ) < rank(doc_id):
                removed_positions.update(range(start, start + window))
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[
            doc_id, len(words), len(removed_positions), " ".join(retained_words)
        ] += 1
    return results


@pytest.mark.parametrize(
    ("window", "first_level", "block_bytes"),
    [(13, 4, 2**22), (13, 1, 700), (3, 4, 300)],
)
def test_matches_brute_force_on_overlapping_docs_and_edge_cases(
    spark, window, first_level, block_bytes
):
    rows = [*make_overlapping_docs(window, vocabulary=6), *EDGE_CASE_ROWS]
    deduped_df = remove_repeated_passages(
        make_corpus_df(spark, rows), window, first_level, block_bytes
    )
    assert collect_multiset(deduped_df, *COLUMNS) == brute_force(rows, window)


def test_handles_long_text_and_high_frequency_passage(spark):
    rng = random.Random(3)
    passage = random_text(rng, 60)
    rows = [
        (doc_id, f"{random_text(rng, 9)} {passage} {random_text(rng, 5)}")
        for doc_id in range(400)
    ]
    rows.append((1000, f"{random_text(rng, 150_000)} {passage}"))
    deduped_df = remove_repeated_passages(
        make_corpus_df(spark, rows), block_bytes=20_000
    )
    assert collect_multiset(deduped_df, *COLUMNS) == brute_force(rows, 13)


def test_window_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    ask_calls, original_ask = [], BlockTable.ask
    monkeypatch.setattr(
        BlockTable, "ask", lambda *args: ask_calls.append(1) or original_ask(*args)
    )
    rows = [(doc_id, random_text(random.Random(doc_id), 300)) for doc_id in range(5)]
    deduped_df = remove_repeated_passages(make_corpus_df(spark, rows), window=128)
    assert collect_multiset(deduped_df, *COLUMNS) == brute_force(rows, 128)
    assert len(ask_calls) == 1

    # A 10-word passage shared by two blocks is a candidate at window sizes 4 and 8, but not 16.
    ask_calls.clear()
    rows.append((5, " ".join(rows[0][1].split()[:10])))
    deduped_df = remove_repeated_passages(
        make_corpus_df(spark, rows), window=128, block_bytes=1
    )
    assert collect_multiset(deduped_df, *COLUMNS) == brute_force(rows, 128)
    assert len(ask_calls) == 3


def test_removes_duplicates_within_single_block(spark):
    rows = make_overlapping_docs(8)
    deduped_df = remove_repeated_passages(make_corpus_df(spark, rows, partitions=1))
    assert collect_multiset(deduped_df, *COLUMNS) == brute_force(rows, 13)


def test_matches_brute_force_with_multi_hop_shuffle(spark):
    rows = [*make_overlapping_docs(7, vocabulary=6), *EDGE_CASE_ROWS]
    deduped_df = remove_repeated_passages(
        make_corpus_df(spark, rows), block_bytes=300, fan_out=3
    )
    assert collect_multiset(deduped_df, *COLUMNS) == brute_force(rows, 13)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_multiset(
        remove_repeated_passages(make_corpus_df(spark, rows)), *COLUMNS
    ) == brute_force(rows, 13)
