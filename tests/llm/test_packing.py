"""Tests that sequence packing preserves all tokens, leaves no gaps and groups related documents."""

from __future__ import annotations

import cProfile
import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from desklens.llm.bm25 import Bm25Index, CorpusStatistics
from desklens.llm.packing import pack_documents, build_padded_sequences
from desklens.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from desklens.llm.word_tokens import WordTokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    random_text,
)

TOPIC_VOCABULARIES = (
    "apple pear plum cherry grape lemon peach mango".split(),
    "engine piston clutch brake wheel diesel motor tyre".split(),
    "violin cello flute piano drum harp organ trumpet".split(),
)
FRAGMENTS = (
    " ",
    " ",
    "\n",
    " ",
    "\x1c",
    "\x85",
    "'",
    "'S",
    "ll",
    "Word",
    "ÉTÉ",
    "ß",
    "µ",
    "×",
    "İ",
    "ΟΣ",
    "é",
    "́",
    "東京",
    "😀",
    "42",
    ".",
    "!?",
    "-",
    "<|endoftext|>",
)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack(docs, **options):
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), end_id=1, **options
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, by_word):
    rng = random.Random(1)
    texts = ["", " ", *("".join(rng.choices(FRAGMENTS, k=30)) for _ in range(500))]
    tokenizer = WordTokenizer(resolve_tokenizer_path(name).read_text(encoding="utf-8"))
    encoded = tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
    actual = [np.frombuffer(ids, tokenizer.dtype).tolist() for ids in encoded]
    assert tokenizer.by_word == by_word
    assert actual == reference_token_ids(name, texts)


def test_encodes_distinct_words_without_per_word_calls():
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("aAenrstéÜß", k=rng.randrange(1, 30)))
        for _ in range(30_000)
    ]
    tokenizer = WordTokenizer(
        resolve_tokenizer_path(PACKING_TOKENIZER).read_text(encoding="utf-8")
    )
    with cProfile.Profile() as profile:
        encoded = tokenizer.encode(pa.array(texts))
    actual = [
        np.frombuffer(ids, tokenizer.dtype).tolist() for ids in encoded.to_pylist()
    ]
    assert actual == reference_token_ids(PACKING_TOKENIZER, texts)
    assert sum(entry.callcount for entry in profile.getstats()) < len(texts)


def test_encodes_empty_texts_and_long_runs_of_repeated_characters():
    runs = [
        fragment * count
        for fragment in ("a", "ha", "é", ".", "!?")
        for count in range(1, 70)
    ]
    tokenizer = WordTokenizer(
        resolve_tokenizer_path(PACKING_TOKENIZER).read_text(encoding="utf-8")
    )
    for texts in ([], [""], ["東京"], ["a"], runs):
        encoded = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
        actual = [np.frombuffer(ids, tokenizer.dtype).tolist() for ids in encoded]
        assert actual == reference_token_ids(PACKING_TOKENIZER, texts)


def test_packs_every_token_exactly_once_without_gaps(spark):
    rng = random.Random(2)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, random_text(rng, rng.randrange(60))) for n in range(200)),
    ]
    rows += [
        (500, random_text(rng, 20_000)),
        *((600 + i, "a hot text " * 9) for i in range(400)),
    ]
    segments = pack(make_corpus_df(spark, rows), window=64, shard_tokens=4000).collect()

    actual, sequences = Counter(), defaultdict(list)
    for segment in segments:
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert len(ids) == segment.length > 0
        actual.update(
            (segment.doc_id, segment.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, segment.start)
        )
        sequences[segment.sequence_id].append((segment.offset, segment.length))
    expected = Counter(
        (row[0], len(ids) + 1, *indexed_token)
        for row, ids in zip(
            rows, reference_token_ids(PACKING_TOKENIZER, [row[1] for row in rows])
        )
        for indexed_token in enumerate([*ids, 1])
    )
    assert actual == expected

    n_partial_sequences = 0
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= 64
        n_partial_sequences += sum(lengths) < 64
    assert n_partial_sequences <= math.ceil(expected.total() / 4000)


def test_groups_documents_by_topic_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices(TOPIC_VOCABULARIES[n % 3], k=12))) for n in range(90)
    ]
    packed_df = pack(make_corpus_df(spark, rows, partitions=1), window=100)
    topics = [
        row.doc_id % 3 for row in packed_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(previous != current for previous, current in pairwise(topics)) <= 4
    repacked_df = pack(make_corpus_df(spark, rows[::-1], partitions=5), window=100)
    assert collect_multiset(repacked_df, "*") == collect_multiset(packed_df, "*")


def reference_scores(texts):
    term_freqs = [
        Counter([*ids, 1]) for ids in reference_token_ids(PACKING_TOKENIZER, texts)
    ]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def bm25_weight(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return idf * tf[term] * 2.2 / (tf[term] + length_norm)

    return [
        [sum(bm25_weight(t, tf) for t in seed & tf) for tf in term_freqs]
        for seed in term_freqs
    ]


@pytest.mark.parametrize("options", [{}, {"search_seeds": 24}])
def test_selects_highest_scoring_unused_neighbour_across_shards(spark, options):
    rng = random.Random(5)
    texts = [random_text(rng, rng.randrange(1, 30), 300) for _ in range(60)] + [
        "a hot text " * 4
    ] * 20
    rows = list(enumerate(texts))
    scores = reference_scores(texts)
    packed_df = pack(
        make_corpus_df(spark, rows), window=64, shard_tokens=400, **options
    )

    unused_ids = set(range(len(texts)))
    token_counts = Counter()
    for segment in packed_df.orderBy("sequence_id", "offset").collect():
        assert (segment.sequence_id, segment.offset) == divmod(token_counts.total(), 64)
        assert segment.start == token_counts[segment.doc_id]
        token_counts[segment.doc_id] += segment.length
        unused_ids.discard(segment.doc_id)
        if segment.offset == 0:
            seed_scores = scores[segment.doc_id]
        else:
            assert all(
                seed_scores[doc_id] <= seed_scores[segment.doc_id] * (1 + 1e-5)
                for doc_id in unused_ids
            )
    encoded = reference_token_ids(PACKING_TOKENIZER, texts)
    assert token_counts == {doc_id: len(ids) + 1 for doc_id, ids in enumerate(encoded)}
    repacked_df = pack(
        make_corpus_df(spark, rows[::-1], partitions=5),
        window=64,
        shard_tokens=400,
        **options,
    )
    assert collect_multiset(repacked_df, "*") == collect_multiset(packed_df, "*")


def test_does_not_create_a_driver_side_row_per_placement(spark, monkeypatch):
    docs = make_corpus_df(spark, [(1, "a " * 69_999)])
    local_row_counts = []
    original_create_df = spark.createDataFrame

    def create_df_spy(rows):
        local_row_counts.append(len(rows))
        return original_create_df(rows)

    monkeypatch.setattr(spark, "createDataFrame", create_df_spy)
    segments = pack(docs, window=1).toArrow().sort_by("start")
    assert (
        segments["start"].to_pylist()
        == segments["sequence_id"].to_pylist()
        == list(range(70_000))
    )
    assert sum(local_row_counts) < 10


def test_padded_sequences(spark):
    sequences = build_padded_sequences(
        pack(make_corpus_df(spark, [(1, "a b c d e")]), window=4), 4, pad_id=9
    )
    rows = sequences.orderBy("sequence_id").collect()
    ids = np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()
    assert [row.n_tokens for row in rows] == [4, 2]
    assert ids == [*reference_token_ids(PACKING_TOKENIZER, ["a b c d e"])[0], 1, 9, 9]


def test_empty_input(spark):
    assert pack(make_corpus_df(spark, [])).collect() == []


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(4)
    documents = [
        (rng.zipf(1.3, rng.integers(1, 80)) % 500).astype(np.uint16) for _ in range(70)
    ]
    term_freqs = [Counter(ids.tolist()) for ids in documents]
    doc_freqs = np.array([sum(term in tf for tf in term_freqs) for term in range(500)])
    total_tokens = sum(map(len, documents))
    index = Bm25Index(documents, CorpusStatistics.of(doc_freqs, 70, total_tokens))

    def bm25_weight(term, tf):
        idf = math.log(1 + (70 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() * 70 / total_tokens)
        return idf * tf[term] * 2.2 / (tf[term] + length_norm)

    for query in range(0, 70, 7):
        expected = [
            sum(bm25_weight(term, tf) for term in term_freqs[query])
            for tf in term_freqs
        ]
        assert index.scores(query) == pytest.approx(expected, rel=1e-4)
