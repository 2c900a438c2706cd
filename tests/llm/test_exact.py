"""Tests for exact deduplication against an in-memory grouping by normalized text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from desklens.llm.corpus import deduplicate_by_key, select_keyed_texts
from desklens.llm.exact import (
    PRIME,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from desklens.llm.tasks import store
from tests.helpers import session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    random_text,
    rank,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    sorted_groups = [sorted(ids, key=rank) for ids in groups.values()]
    return Counter(
        (doc_id, ids[0], len(ids), i == 0)
        for ids in sorted_groups
        for i, doc_id in enumerate(ids)
    )


def test_matches_brute_force_on_edge_cases_long_texts_and_hot_key(spark):
    long_text = random_text(random.Random(1), 200_000)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (1, long_text),
            (2, long_text.replace(" ", "\r\n ")),
            (3, long_text[:-1] + "x"),
            (4, " " + long_text),
        ],
        *[(100 + i, "a hot" + " " * (1 + i % 3) + "text") for i in range(900)],
    ]
    assert collect_multiset(
        find_exact_duplicates(make_corpus_df(spark, rows)), *COLUMNS
    ) == brute_force(rows)


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    rows = list(
        enumerate(["abcdefgh", "abcdefgX", "Xbcdefgh", "abcdefgX", "abcdefgh", "short"])
    )
    result_df = find_exact_duplicates(
        make_corpus_df(spark, rows), chunk_bytes=3, modulus=1
    )
    assert collect_multiset(result_df, *COLUMNS) == brute_force(rows)


def test_fingerprint_is_independent_of_chunk_size(spark):
    docs = make_corpus_df(
        spark, [*EDGE_CASE_ROWS, (1, random_text(random.Random(2), 500))]
    )
    unchunked, chunked = (
        collect_multiset(compute_fingerprints(docs, size), "doc_key", "fingerprint")
        for size in (10_000, 7)
    )
    assert unchunked == chunked
    assert len({fingerprint for _, fingerprint in unchunked}) == 10


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = make_corpus_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    expected = Counter(
        (row[0], "extra") for row in brute_force(EDGE_CASE_ROWS).elements() if row[3]
    )
    assert collect_multiset(deduplicated_df, "doc_id", "kept") == expected


def test_deduplicate_by_key_shuffles_each_side_once(spark, capsys):
    docs = store(make_corpus_df(spark, EDGE_CASE_ROWS))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicate_by_key(docs, store(select_keyed_texts(docs))).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input(spark):
    assert find_exact_duplicates(make_corpus_df(spark, [])).count() == 0


def test_rejects_modulus_that_would_overflow(spark):
    with pytest.raises(ValueError):
        find_exact_duplicates(make_corpus_df(spark, []), modulus=PRIME + 2)
