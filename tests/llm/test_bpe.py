"""Tests that chunked BPE encoding matches tiktoken on full texts and round-trips."""

from __future__ import annotations

import base64
import random
from collections import Counter
from functools import cache
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql.functions import col

from desklens.llm.bpe import SPLIT_PATTERN, BytePairCodec, ids_sha256, merge_pairs
from desklens.llm.queries import BYTE_PAIR_RANKS, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, random_text

FRAGMENTS = (
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    " ",
    " ",
    "\x1c",
    "'",
    "'",
    "s",
    "ll",
    "l",
    "re",
    "word",
    "Straße",
    "東京",
    "😀",
    "7",
    "٣",
    "!",
    "...",
    "́",
    "<|endoftext|>",
    "x" * 45,
)


@cache
def ranks():
    lines = map(
        bytes.split, resolve_tokenizer_path(BYTE_PAIR_RANKS).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def encoding():
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


def reference_encode(text):
    return encoding().encode_ordinary(text)


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS))


def collect_round_trips(codec, encoded_df):
    rows = encoded_df.withColumn("decoded", codec.decode(col("ids"))).collect()
    return Counter((row.doc_id, tuple(row.ids), row.decoded.decode()) for row in rows)


@pytest.mark.parametrize(
    ("chunk_bytes", "overlap_bytes"), [(16, 16), (61, 40), (50, 0)]
)
def test_chunked_encoding_matches_full_text_encoding(
    spark, codec, chunk_bytes, overlap_bytes
):
    rng = random.Random(chunk_bytes)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(FRAGMENTS, k=300))) for n in range(100)),
    ]
    encoded_df = codec.encode(make_corpus_df(spark, rows), chunk_bytes, overlap_bytes)
    expected = Counter(
        (doc_id, tuple(reference_encode(text or "")), text or "")
        for doc_id, text in rows
    )
    assert collect_round_trips(codec, encoded_df) == expected


def test_round_trips_very_long_texts_and_pre_tokens(spark, codec):
    texts = [
        random_text(random.Random(1), 100_000),
        "ab" * 150_000,
        "a" + " " * 300_000 + "b",
    ]
    encoded_df = codec.encode(make_corpus_df(spark, list(enumerate(texts))))
    expected = Counter(
        (doc_id, tuple(reference_encode(text)), text)
        for doc_id, text in enumerate(texts)
    )
    assert collect_round_trips(codec, encoded_df) == expected


def test_merge_pairs_matches_tiktoken():
    rng = random.Random(2)
    for _ in range(200):
        word = "".join(rng.choices("aaetnhéß東", k=rng.randrange(20, 80)))
        assert merge_pairs(word.encode(), ranks()) == reference_encode(word)


def test_decode_and_sha256_handle_null_empty_and_partial_utf8(spark, codec):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([ranks()[b"\xc3"]],)], "ids array<int>"
    )
    actual = ids_df.select(codec.decode(col("ids")), ids_sha256(col("ids"))).collect()
    token_hash, empty_hash = (
        sha256(ids).hexdigest() for ids in (ranks()[b"\xc3"].to_bytes(4, "little"), b"")
    )
    assert list(map(tuple, actual)) == [
        (None, None),
        (b"", empty_hash),
        (b"\xc3", token_hash),
    ]


def test_empty_input(spark, codec):
    assert codec.encode(make_corpus_df(spark, [])).collect() == []
