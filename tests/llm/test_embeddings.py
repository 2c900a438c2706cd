"""Tests for hyperplane LSH against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from desklens.llm.embeddings import HyperplaneLsh, find_near_duplicate_vectors
from tests.llm.corpora import collect_multiset, connected_component_ids

COLUMNS = ("vec_id", "n_links", "component_id")
SCHEMA = "vec_id long, embedding array<double>, label int, key string, node string, vector string"

EDGE_CASE_ROWS = [
    (900, None, 1),
    (901, [], 1),
    *[(902 + i, [0.0, 0.0], 1) for i in range(2)],
    *[(904 + i, [1.0, None], 1) for i in range(2)],
    *[(906 + i, [1.0, math.nan], 1) for i in range(2)],
    *[(908 + i, [1.0, -math.inf], 1) for i in range(2)],
    *[(910 + i, [1.0, 2.0], None) for i in range(2)],
    *[(912, [1.0, 2.0], 1)] * 2,
    (912, [-1.0, 2.0], 1),
    (None, [1.0, 2.0], 1),
    (913, [1e300, 2e300], 1),
    (914, [1e-300, 2e-300], 1),
    (915, [1.0, 2.0, 0.0], 1),
    (916, [1.0, 2.0], 2),
]


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra", "extra") for row in rows], SCHEMA
    )


def brute_force(rows):
    valid_vectors = [
        (index, np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for index, (_, vector, label) in enumerate(rows)
        if label is not None and vector and None not in vector
        if np.isfinite(vector).all() and any(vector)
    ]
    edges = [
        (left, right)
        for (left, a, left_key), (right, b, right_key) in combinations(valid_vectors, 2)
        if left_key == right_key and a @ b >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    ids = [row[0] for row in rows]
    component_ids = connected_component_ids(ids, edges)
    return Counter((ids[i], degrees[i], component_ids[i]) for i in range(len(rows)))


@pytest.mark.parametrize("cell_vectors", [512, 20])
def test_matches_brute_force_near_threshold_and_on_edge_cases(spark, cell_vectors):
    rng = np.random.default_rng(cell_vectors)
    centroids = rng.standard_normal((30, 16))[
        np.minimum(rng.integers(45, size=400), 29)
    ]
    vectors = centroids + rng.standard_normal((400, 16)) * rng.choice(
        [0, 0.1, 0.3], (400, 1)
    )
    rows = [
        *zip(rng.permutation(400).tolist(), vectors.tolist(), [1, 1, 1, 2] * 100),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), cell_vectors=cell_vectors
    )
    assert collect_multiset(result_df, *COLUMNS) == brute_force(rows)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).count() == 0


@pytest.mark.parametrize("vectors", [10, 10**6, 10**10])
def test_lsh_recall_holds_across_corpus_sizes(vectors):
    lsh = HyperplaneLsh.sized_for(vectors, 0.93, 0.01)
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.standard_normal((2000, 32, 2)))[0].transpose(
        2, 0, 1
    )
    similar = 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal
    assert (lsh.codes(base) == lsh.codes(similar)).any(axis=1).mean() > 0.98
