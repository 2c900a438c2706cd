"""Tests that many rows with the same ID and text give well-defined results without task skew."""

from __future__ import annotations

import io
import random
from collections import Counter
from contextlib import redirect_stdout

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from desklens.llm import queries
from desklens.llm.bpe import BytePairCodec
from desklens.llm.corpus import deduplicate_by_key, select_keyed_texts
from desklens.llm.embeddings import find_near_duplicate_vectors
from desklens.llm.exact import drop_exact_duplicates, find_exact_duplicates
from desklens.llm.groups import explode_repeats
from desklens.llm.minhash import MinHash, find_near_duplicates
from desklens.llm.packing import pack_documents
from desklens.llm.tasks import store
from tests.helpers import session_settings
from tests.llm.corpora import collect_multiset, make_corpus_df, random_text

REPEATS = 10_000
TEXT = random_text(random.Random(1), 30)


def test_explode_repeats_numbers_rows_and_spreads_them_across_partitions(spark):
    counts = {"once": 1, "a whole lot": 4096, "one more": 4097, "hot": 300_000}
    exploded_df = explode_repeats(
        spark.createDataFrame(counts.items(), "key string, repeats long"), "key"
    )
    stats_df = exploded_df.groupBy("key").agg(
        count("*"), count_distinct("repeat"), F.max("repeat")
    )
    assert collect_multiset(stats_df, "*") == Counter(
        (key, n, n, n - 1) for key, n in counts.items()
    )
    partition_counts = exploded_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < counts["hot"] / 4


def test_exact_dedup_keeps_one_copy_of_repeated_row(spark):
    result_df = find_exact_duplicates(
        make_corpus_df(spark, [*[(3, TEXT)] * REPEATS, (4, TEXT), (5, "other")])
    )
    assert collect_multiset(result_df, "doc_id", "keep_id", "group_size", "kept") == {
        (3, 3, REPEATS + 1, True): 1,
        (3, 3, REPEATS + 1, False): REPEATS - 1,
        (4, 3, REPEATS + 1, False): 1,
        (5, 5, 1, True): 1,
    }


def test_exact_dedup_breaks_ties_on_remaining_columns(spark):
    rows = [(3, TEXT, source, {"host": source}) for source in "bac"]
    schema = "doc_id long, text string, row string, `dotted.name` map<string, string>"
    deduplicated_df = drop_exact_duplicates(
        spark.createDataFrame(rows, schema).coalesce(1)
    )
    assert [tuple(row) for row in deduplicated_df.collect()] == [rows[1]]


def test_deduplicate_by_key_shuffles_texts_and_keys_once_each(spark):
    docs = store(make_corpus_df(spark, [(3, TEXT)] * 2))
    keys = store(select_keyed_texts(docs))
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings), redirect_stdout(io.StringIO()) as plan:
        deduplicate_by_key(docs, keys).explain()
    assert plan.getvalue().count("Exchange") == 2


def test_minhash_compares_repeated_text_once(spark):
    class SizeLimitedMinHash(MinHash):
        def compare_texts(self, texts):
            if len(texts) > 2:
                raise ValueError(f"a cell holds {len(texts)} texts")
            return super().compare_texts(texts)

    docs = make_corpus_df(
        spark, [*[(None, TEXT)] * REPEATS, (4, f"{TEXT} end"), (5, "other")]
    )
    actual = collect_multiset(
        find_near_duplicates(docs, SizeLimitedMinHash()), "doc_id", "component_id"
    )
    assert actual == {(None, 4): REPEATS, (4, 4): 1, (5, 5): 1}


def test_repeated_vectors_are_linked_with_each_other(spark):
    rows = [*[(2, [1.0, 0.0], 7)] * REPEATS, (1, [1.0, 0.1], 7), (3, [0.0, 1.0], 7)]
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    actual = collect_multiset(
        find_near_duplicate_vectors(vectors), "vec_id", "n_links", "component_id"
    )
    assert actual == {(2, REPEATS, 1): REPEATS, (1, REPEATS, 1): 1, (3, 0, 3): 1}


def test_bpe_encodes_every_copy_of_chunked_text(spark):
    codec = BytePairCodec(
        spark, queries.resolve_tokenizer_path(queries.BYTE_PAIR_RANKS)
    )
    encoded_df = codec.encode(
        make_corpus_df(spark, [(3, TEXT)] * REPEATS), chunk_bytes=64, overlap_bytes=32
    )
    assert collect_multiset(
        encoded_df, "doc_id", codec.decode(col("ids")).cast("string")
    ) == {(3, TEXT): REPEATS}


def test_packing_distributes_repeated_rows_across_shards_regardless_of_partitioning(
    spark,
):
    rows = [*[(None, None)] * REPEATS, (1, TEXT)]
    tokenizer_path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    # With a window larger than the corpus, each shard is one sequence.
    packed_df, repacked_df = (
        pack_documents(
            make_corpus_df(spark, rows, partitions),
            tokenizer_path,
            end_id=1,
            window=2 * REPEATS,
        )
        for partitions in (1, 5)
    )
    shard_sizes = collect_multiset(packed_df, "sequence_id")
    assert collect_multiset(packed_df, "doc_id") == {(None,): REPEATS, (1,): 1}
    assert max(shard_sizes.values()) < 2500
    assert collect_multiset(repacked_df, "*") == collect_multiset(packed_df, "*")
