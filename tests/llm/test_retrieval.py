"""Search pruning skips only work that cannot affect the top-k results."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from desklens.llm import bm25, retrieval
from desklens.llm.bm25 import (
    Bm25Index,
    CorpusStatistics,
    Postings,
    batch_similar_documents,
    count_terms,
)
from desklens.llm.tasks import collect_as_arrow, map_batches, use_small_batches

VOCABULARY, DTYPE = 1200, np.dtype(np.uint16)


@pytest.fixture(scope="module")
def corpus():
    """Build long and short documents from two disjoint vocabularies, with a dense BM25 weight matrix."""
    rng = np.random.default_rng(6)
    documents = [
        (rng.zipf(1.2, 3 if i % 5 else 300) % 600 + i % 2 * 600).astype(DTYPE)
        for i in range(12_000)
    ]
    doc_freqs = np.bincount(count_terms(documents, VOCABULARY)[1], minlength=VOCABULARY)
    statistics = CorpusStatistics.of(
        doc_freqs, len(documents), sum(map(len, documents))
    )
    index = Bm25Index(documents, statistics)
    weights = np.zeros((len(documents), VOCABULARY))
    for row, terms, values in zip(weights, index.terms, index.weights):
        row[terms] = values
    doc_numbers = np.arange(len(documents))
    columns = {
        "shard": doc_numbers // 500,
        "doc_key": doc_numbers,
        "ids": [d.tobytes() for d in documents],
    }
    return SimpleNamespace(
        rows=pa.record_batch(columns),
        statistics=statistics,
        terms=index.terms,
        weights=weights,
    )


def test_search_matches_brute_force_across_blocks_and_batches(spark, corpus):
    sharded_df = spark.createDataFrame(pa.table(corpus.rows))
    index = retrieval.ShardedIndex(sharded_df, corpus.statistics, DTYPE)
    seeds = np.arange(0, index.size, 19)
    unused_mask = np.arange(index.size) % 3 > 0
    hits = index.search(seeds, unused_mask, depth=20)
    assert sorted(hits) == seeds.tolist()
    for seed, scores in zip(seeds, (corpus.weights[seeds] > 0) @ corpus.weights.T):
        doc_numbers = hits[seed].numbers
        assert unused_mask[doc_numbers].all() and len(set(doc_numbers)) == 20
        assert scores[doc_numbers] == pytest.approx(
            np.sort(scores[unused_mask])[:-21:-1], rel=1e-5
        )
        assert hits[seed].lengths.tolist() == np.where(doc_numbers % 5, 3, 300).tolist()


def test_scan_prunes_documents_that_cannot_reach_top_k(corpus, monkeypatch):
    num_docs = len(corpus.rows)
    statistics = SimpleNamespace(value=corpus.statistics)
    unsorted_blocks = retrieval._build_index_blocks(
        corpus.rows, [slice(0, num_docs)], statistics, DTYPE
    )
    blocks = sorted(unsorted_blocks, key=lambda block: -max(block["lengths"][0]))
    scored_doc_counts = []

    def postings_spy(sizes, terms, weights):
        scored_doc_counts.append(len(sizes))
        return Postings(sizes, terms, weights)

    monkeypatch.setattr(retrieval, "Postings", postings_spy)
    unused_bitmap = np.packbits(np.ones(num_docs, bool))
    shard_offsets = np.arange(0, num_docs + 1, 500)
    request = SimpleNamespace(value=(corpus.terms[:1], unused_bitmap, shard_offsets))
    (result,) = retrieval._scan(
        map(pa.record_batch, blocks), request, 5, DTYPE, VOCABULARY
    )
    expected_top_k = np.argsort(corpus.weights[:, corpus.terms[0]].sum(axis=1))[-5:]
    assert set(
        retrieval._decode_doc_numbers(np.frombuffer(result["hits"][0], np.int64))
    ) == set(expected_top_k)
    assert sum(scored_doc_counts) < num_docs * 3 / 4


def test_scan_does_not_rebuild_postings_for_common_terms(corpus, monkeypatch):
    num_docs = len(corpus.rows)
    statistics = SimpleNamespace(value=corpus.statistics)
    blocks = list(
        retrieval._build_index_blocks(
            corpus.rows, [slice(0, num_docs)], statistics, DTYPE
        )
    )
    posting_counts = []

    def postings_spy(sizes, terms, weights):
        posting_counts.append(len(terms))
        return Postings(sizes, terms, weights)

    monkeypatch.setattr(retrieval, "Postings", postings_spy)
    unused_bitmap = np.packbits(np.ones(num_docs, bool))
    shard_offsets = np.arange(0, num_docs + 1, 500)
    request = SimpleNamespace(value=(corpus.terms[:1], unused_bitmap, shard_offsets))
    (result,) = retrieval._scan(
        map(pa.record_batch, blocks), request, num_docs, DTYPE, VOCABULARY
    )
    assert len(np.frombuffer(result["hits"][0], np.int64)) == num_docs
    assert sum(posting_counts) < np.count_nonzero(corpus.weights) / 4


def test_no_hits_are_lost_when_sampled_score_thresholds_are_too_high(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(retrieval, "_sample_rank", lambda depth: 1)
    sharded_df = spark.createDataFrame(pa.table(corpus.rows))
    index = retrieval.ShardedIndex(sharded_df, corpus.statistics, DTYPE)
    seeds = np.arange(0, index.size, 97)
    hits = index.search(seeds, np.ones(index.size, bool), depth=40)
    for seed, scores in zip(seeds, (corpus.weights[seeds] > 0) @ corpus.weights.T):
        doc_numbers = hits[seed].numbers
        assert len(set(doc_numbers)) == 40
        assert scores[doc_numbers] == pytest.approx(np.sort(scores)[:-41:-1], rel=1e-5)


def test_duplicates_across_blocks_are_ordered_by_doc_number(spark, corpus):
    duplicated_docs = corpus.rows["ids"].take(np.arange(len(corpus.rows)) % 1000)
    sharded_df = spark.createDataFrame(
        pa.table(corpus.rows).set_column(2, "ids", duplicated_docs)
    )
    index = retrieval.ShardedIndex(sharded_df, corpus.statistics, DTYPE)
    seeds = np.arange(0, 1000, 5)
    hits = index.search(seeds, np.ones(index.size, bool), depth=20)
    for seed in seeds:
        assert hits[seed].numbers[:12].tolist() == list(range(seed, 12_000, 1000))


@pytest.mark.parametrize("groups", [1, 2, 7])
def test_score_upper_bounds_hold_with_term_counts_above_255(corpus, groups):
    documents = retrieval.unpack_arrays(corpus.rows["ids"][:200], DTYPE)
    documents += [np.repeat(documents[0], 300), np.empty(0, DTYPE)]
    index = Bm25Index(documents, corpus.statistics)
    dense_weights = np.zeros((len(documents), VOCABULARY))
    for row, terms, values in zip(dense_weights, index.terms, index.weights):
        row[terms] = values
    scores = np.array([index.scores(query) for query in range(len(documents))])
    assert scores == pytest.approx((dense_weights > 0) @ dense_weights.T, rel=1e-5)

    block = bm25.ScoringBlock.of(
        index.terms, index.counts, index.damping, corpus.statistics.idf
    )
    doc_numbers = np.arange(len(documents))
    queries = bm25.QueryBatch(index.terms, VOCABULARY, doc_numbers % groups)
    for doc_mask in (
        doc_numbers >= 0,
        doc_numbers % 2 == 1,
        doc_numbers == 5,
        doc_numbers == 200,
    ):
        weights, rare_postings = block.weights(doc_mask)
        upper_bounds = queries.ceilings(block.common, weights, Postings(*rare_postings))
        assert (scores[:, doc_mask].max(axis=1) <= upper_bounds).all()


@pytest.mark.parametrize("kinds", [1, 2])
def test_batches_contain_each_document_once_and_do_not_mix_vocabularies(kinds):
    documents = [np.arange(40) + i % kinds * 100 for i in range(1001)]
    batches = batch_similar_documents(documents, np.zeros(1001), most=100)
    assert sorted(np.concatenate(batches)) == list(range(1001))
    assert all(len(batch) <= 100 and len(set(batch % kinds)) == 1 for batch in batches)


def test_use_small_batches_limits_wide_row_batches_only_within_context(spark):
    wide_df = spark.range(20, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )
    batch_sizes_df = map_batches(
        wide_df, lambda batch: [{"rows": [len(batch)]}], "rows long"
    )
    with use_small_batches(spark):
        assert max(collect_as_arrow(batch_sizes_df)["rows"].to_pylist()) <= 5
    assert collect_as_arrow(batch_sizes_df)["rows"].to_pylist() == [20]
