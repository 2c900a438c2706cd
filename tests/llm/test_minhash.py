"""Tests for MinHash near-duplicate groups against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from desklens.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    random_text,
    connected_component_ids,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force(rows, shingle_words):
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    edges = (
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
    )
    ids = [doc_id for doc_id, _ in rows]
    return Counter(
        zip(ids, map(len, shingle_sets), connected_component_ids(ids, edges))
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_docs(seed):
    """Generate copies above and below the threshold, chained edits, and shared boilerplate."""
    rng = random.Random(seed)
    base = random_text(rng, 100)
    boilerplate = random_text(rng, 70)
    chain = [random_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    texts = [
        *chain,
        *[base, base.upper(), base],
        *(apply_random_edits(rng, base, rng.randrange(1, 9)) for _ in range(90)),
        *(f"{boilerplate} {random_text(rng, rng.randrange(5, 40))}" for _ in range(50)),
        *["a b c d e", "a b c d e f", "p q r s", "p q r s t"],
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("cell_bytes", [2**22, 20_000])
def test_matches_brute_force_with_and_without_group_splitting(spark, cell_bytes):
    rng = random.Random(2)
    long_text = random_text(rng, 100_000)
    rows = [
        *make_near_duplicate_docs(cell_bytes),
        *EDGE_CASE_ROWS,
        (2000, long_text),
        (2001, apply_random_edits(rng, long_text, 900)),
    ]
    result_df = find_near_duplicates(
        make_corpus_df(spark, rows), MinHash(shingle_words=2), cell_bytes
    )
    assert collect_multiset(result_df, *COLUMNS) == brute_force(rows, 2)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    rng = random.Random(3)
    text = random_text(rng, 300)
    rows = [
        (7, text),
        (7, text),
        (9, apply_random_edits(rng, text, 2)),
        (8, apply_random_edits(rng, text, 30)),
        (1, None),
    ]
    docs = make_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert collect_multiset(deduplicated_df, "doc_id", "root") == Counter(
        [(7, "extra"), (8, "extra"), (1, "extra")]
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).count() == 0


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=1, bands=400)
    left_signature, right_signature = (
        minhash.signature(
            minhash.shingles(b" ".join(b"%d" % n for n in range(start, start + 600)))
        )
        for start in (0, 200)
    )
    assert (left_signature == right_signature).mean() == pytest.approx(0.5, abs=0.04)
