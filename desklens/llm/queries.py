"""Predefined corpus reports. Each applies one operator to a full table in a landing directory.

When an operator returns text or token ids, the report returns their digest, so two runs can be
compared without storing their full output.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from desklens.llm import (
    bpe,
    embeddings,
    exact,
    language,
    licenses,
    minhash,
    packing,
    secrets,
    substrings,
    suffixes,
)
from desklens.llm.corpus import select_keyed_texts

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if directory is None:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(directory) / name


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table from a landing directory."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which row of the group is kept."""
    docs = read_documents(spark, sf_dir)
    digest = sha2(exact.normalize_whitespace(col("text")), 256)
    digests_df = (
        select_keyed_texts(docs)
        .select("doc_key", digest.alias("text_sha256"))
        .distinct()
    )
    return exact.find_exact_duplicates(docs).join(digests_df, "doc_key").drop("doc_key")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the effect of removing 13-word passages that occur in an earlier document."""
    deduped_df = substrings.remove_repeated_passages(
        read_documents(spark, sf_dir), window=13
    )
    digest = sha2("text", 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the effect of removing 50-byte substrings that occur in an earlier document."""
    deduped_df = suffixes.remove_repeated_bytes(
        read_documents(spark, sf_dir), min_length=50
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (word-bigram Jaccard similarity >= 0.8)."""
    minhash_config = minhash.MinHash(shingle_words=2, threshold=0.8)
    components_df = minhash.find_near_duplicates(
        read_documents(spark, sf_dir), minhash_config
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return components_df.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each vector's link count and near-duplicate group (same label, cosine >= 0.93)."""
    vectors_df = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    components_df = embeddings.find_near_duplicate_vectors(vectors_df, threshold=0.93)
    return components_df.withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of pattern matches and all spans."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != secrets.RANDOM_KIND)
    return secrets.scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(secrets.RANDOM_KIND),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the license phrases and notices found in each document.

    ``score`` is 1 if a phrase matches, otherwise the highest containment among matched templates,
    or 0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    max_containment = coalesce(array_max("notices.containment"), lit(0.0))
    return licenses.scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").cast("long").alias("first_word"),
        array_max("phrases.word").cast("long").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        when(size("phrases") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def retrieval_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the 2,048-token training sequences."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(
        read_documents(spark, sf_dir), tokenizer_path, END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded bytes."""
    codec = bpe.BytePairCodec(
        spark, resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir)
    )
    return codec.encode(read_documents(spark, sf_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        bpe.ids_sha256(col("ids")).alias("ids_sha256"),
        sha2(codec.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, fitting profiles without the 25% ``held_out`` split."""
    docs = read_documents(spark, sf_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = language.identify_languages(
        docs, language.fit_language_profiles(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
